"""Customer segmentation jobs: features, K-means, naming, centers, quality and views.

``segment_customers`` is the full job: it fits the scaler and the model,
saves both, writes the centers in original units and a metrics record with
the silhouette and k, and returns one row per customer with its named
segment. The other jobs reuse the same fitting steps.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from shelfmark.functions.scalars import with_row
from shelfmark.operators import reports as R
from shelfmark.operators import segments as SG
from shelfmark.operators.dbscan import dbscan
from shelfmark.operators.signups import customers_from_lines
from shelfmark.plans.common import load_clean
from shelfmark.session import ensure_checkpoint_dir, job_folder
from shelfmark.sources.writers import read_csv, read_json_record, write_csv, write_json_record, write_parquet


@dataclass
class Segmentation:
    features: DataFrame
    scaler: DataFrame
    scaled: DataFrame
    model: KMeansModel
    assigned: DataFrame
    names: DataFrame


def fit_segments(lines: DataFrame, k: int = 4, seed: int = 42, customers: DataFrame | None = None) -> Segmentation:
    ensure_checkpoint_dir(lines.sparkSession)
    features = SG.feature_table(lines, customers)
    scaler = SG.fit_scaler(features)
    # The scaler is one row; materialize it once so every use sees the same numbers.
    scaler = features.sparkSession.createDataFrame(scaler.collect(), scaler.schema)
    scaled = SG.apply_scaler(features, scaler).checkpoint()
    model = SG.fit_kmeans(scaled, k, seed)
    assigned = SG.assign(model, scaled)
    return Segmentation(features, scaler, scaled, model, assigned, SG.cluster_names(assigned))


def _fit(spark: SparkSession, data_dir: str) -> Segmentation:
    return fit_segments(load_clean(spark, data_dir))


def assignments(seg: Segmentation, lines: DataFrame) -> DataFrame:
    """One row per customer: business segment, the features, cluster and cluster name."""
    return (
        seg.assigned.join(seg.names, "cluster")
        .join(SG.customer_segments(lines), "customer_id", "left")
        .select("customer_id", "segment", "total_spent", "order_count", "avg_order_value", "purchase_frequency",
                "cluster", "cluster_name")
    )


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit(spark, data_dir).assigned.select("customer_id", "cluster")


def save_segmentation(seg: Segmentation, out: str) -> None:
    """Persist scaler, model, centers (as Parquet and CSV) and the metrics record under ``out``."""
    write_parquet(seg.scaler, os.path.join(out, "scaler"))
    seg.model.write().save(os.path.join(out, "kmeans_model"))
    centers = SG.centers_table(seg.model, seg.scaler, seg.assigned).join(seg.names, "cluster")
    write_parquet(centers, os.path.join(out, "centers"))
    write_csv(centers.sparkSession.read.parquet(os.path.join(out, "centers")), os.path.join(out, "centers_csv"))
    write_json_record(SG.silhouette(seg.assigned, seg.model.getK()), os.path.join(out, "metrics"))


def segment_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit, save and return each customer's features and named segment."""
    lines = load_clean(spark, data_dir)
    seg = fit_segments(lines)
    save_segmentation(seg, output_dir or job_folder(spark, "segments"))
    return seg.assigned.join(seg.names, "cluster").select(
        "customer_id", "total_spent", "order_count", "avg_order_value", "purchase_frequency", "cluster", "cluster_name"
    )


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _fit(spark, data_dir)
    means = seg.assigned.groupBy("cluster").agg(F.avg("x_total_spent").alias("mean_total_spent"))
    return seg.names.join(means, "cluster").orderBy("mean_total_spent")


def segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _fit(spark, data_dir)
    return SG.centers_table(seg.model, seg.scaler, seg.assigned).join(seg.names, "cluster")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _fit(spark, data_dir)
    return SG.silhouette(seg.assigned, seg.model.getK())


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    features = SG.feature_table(load_clean(spark, data_dir))
    return SG.pca_projection(SG.apply_scaler(features, SG.fit_scaler(features)))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _fit(spark, data_dir)
    return SG.segment_sizes(seg.assigned, seg.names)


def segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_clean(spark, data_dir)
    return SG.segment_crosstab(fit_segments(lines).assigned, SG.customer_segments(lines))


def clv_by_profile(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    lines = load_clean(spark, data_dir)
    return SG.clv_by_profile(assignments(fit_segments(lines), lines), segment)


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_clean(spark, data_dir)
    return SG.customer_ranking(assignments(fit_segments(lines), lines))


def buyer_profile_mix(
    spark: SparkSession, data_dir: str, level: str = "sub_category", value: str = "Chairs"
) -> DataFrame:
    lines = load_clean(spark, data_dir)
    buyers = R.item_buyers(lines, level, value)
    return SG.buyer_profile_mix(buyers, assignments(fit_segments(lines), lines))


# Features DBSCAN clusters on, z-scored with the population standard deviation.
DBSCAN_FEATURES = ("total_spent", "order_count", "avg_order_value")


def dbscan_segments(
    spark: SparkSession, data_dir: str, eps: float = 1.0, min_samples: int = 7
) -> DataFrame:
    """customer_id, cluster (0.. by smallest customer id, -1 for noise), is_core."""
    return _dbscan(_dbscan_points(spark, data_dir), eps, min_samples)


def _dbscan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    features = SG.feature_table(load_clean(spark, data_dir))
    return SG.apply_scaler(features, SG.fit_scaler(features, DBSCAN_FEATURES), DBSCAN_FEATURES)


def _dbscan(points: DataFrame, eps: float, min_samples: int) -> DataFrame:
    return dbscan(points, "customer_id", [f"z_{c}" for c in DBSCAN_FEATURES], eps, min_samples)


def dbscan_quality(spark: SparkSession, data_dir: str, eps: float = 1.0, min_samples: int = 7) -> DataFrame:
    """One row on the density clusters: silhouette_score, n_clusters and noise, the customers in none.

    The silhouette takes the noise as a group of its own, so scattered customers lower it.
    """
    points = _dbscan_points(spark, data_dir).checkpoint()
    clusters = _dbscan(points, eps, min_samples).checkpoint()
    found = clusters.agg(F.coalesce(F.max("cluster") + 1, F.lit(0)).alias("n"), F.count_if(F.col("cluster") < 0).alias("noise")).first()
    score = SG.silhouette(points.join(clusters.drop("is_core"), "customer_id"), found.n, DBSCAN_FEATURES)
    return score.withColumn("noise", F.lit(found.noise).cast("long"))


def score_with_saved(spark: SparkSession, lines: DataFrame, model_dir: str) -> DataFrame:
    """Assign customers of ``lines`` to segments with a scaler, model and names saved by
    :func:`save_segmentation`, without refitting: customer_id, cluster, cluster_name."""
    scaler = spark.read.parquet(os.path.join(model_dir, "scaler"))
    model = KMeansModel.load(os.path.join(model_dir, "kmeans_model"))
    names = spark.read.parquet(os.path.join(model_dir, "centers")).select("cluster", "cluster_name")
    scaled = SG.apply_scaler(SG.feature_table(lines), scaler)
    return SG.assign(model, scaled).join(F.broadcast(names), "cluster", "left").select(
        "customer_id", "cluster", "cluster_name"
    )


def score_saved_segments(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every customer with a saved segmentation; fit and save one first when none is given."""
    lines = load_clean(spark, data_dir)
    if model_dir is None:
        model_dir = job_folder(spark, "segments")
        save_segmentation(fit_segments(lines), model_dir)
    return score_with_saved(spark, lines, model_dir)


METRICS_SCHEMA = StructType([StructField("silhouette_score", DoubleType()), StructField("n_clusters", IntegerType())])
SEGMENT_EXPORT_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("segment", StringType()),
        StructField("cluster", IntegerType()),
        StructField("cluster_name", StringType()),
        StructField("total_spent", DecimalType(28, 4)),
        StructField("order_count", LongType()),
        StructField("avg_order_value", DoubleType()),
        StructField("purchase_frequency", DoubleType()),
        StructField("pca1", DoubleType()),
        StructField("pca2", DoubleType()),
    ]
)


def export_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, metrics_path: str | None = None
) -> DataFrame:
    """Write every customer's segment as CSV and read it back, with the score of the saved metrics record.

    The record is that of this run, or the one at ``metrics_path``. Without a readable record the score is null. Values
    may hold line breaks.
    """
    out = output_dir or job_folder(spark, "segment_export")
    lines = load_clean(spark, data_dir)
    seg = fit_segments(lines)
    save_segmentation(seg, os.path.join(out, "segments"))
    rows = (
        seg.assigned.join(seg.names, "cluster")
        .join(SG.pca_projection(seg.scaled), "customer_id")
        .join(customers_from_lines(lines), "customer_id")
        .select(*SEGMENT_EXPORT_SCHEMA.fieldNames())
    )
    write_csv(rows, os.path.join(out, "assignments_csv"))
    metrics = read_json_record(spark, metrics_path or os.path.join(out, "segments", "metrics"), METRICS_SCHEMA)
    stored = read_csv(spark, os.path.join(out, "assignments_csv"), SEGMENT_EXPORT_SCHEMA, multi_line=True)
    return stored.transform(with_row(metrics.select("silhouette_score")))
