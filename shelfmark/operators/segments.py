"""Customer segmentation with MLlib.

Features per customer: total spend, distinct orders, average order value and
purchase frequency (orders per year of the data span). Missing values become
0, and each feature is z-scored with the **population** standard deviation,
computed in one aggregation and kept as a one-row table (the fitted scaler).
K-means runs in the scaled space; clusters are then named by ascending mean
spend.

The silhouette is Euclidean and exact for up to ``sample_size`` customers;
beyond that it is the exact silhouette of a deterministic hash sample. The
sample (a few hundred kilobytes) is broadcast and every task scores its share
of sample points against it with NumPy, so no pair table is ever built.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from shelfmark.operators.features import segment_features
from shelfmark.operators.numbering import number_rows
from shelfmark.functions.scalars import with_row

FEATURES = ("total_spent", "order_count", "avg_order_value", "purchase_frequency")

# Segment names in ascending order of mean spend, with the playbook note for each.
SEGMENT_NAMES = ("Occasional", "Medium Value", "Regular", "VIP")
SEGMENT_NOTES = {
    "Occasional": "Re-engage with entry offers and reminders",
    "Medium Value": "Grow basket size with bundles",
    "Regular": "Reward loyalty and cross-sell adjacent categories",
    "VIP": "Personal service, early access and premium upsell",
}


def feature_table(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """customer_id, the four features as given (decimal spend) and as doubles with nulls as 0.

    With ``customers`` (a ``customer_id`` column), every listed customer gets
    a row, and one without lines has null features that count as 0.
    """
    f = segment_features(lines)
    if customers is not None:
        f = customers.select("customer_id").distinct().join(f, "customer_id", "left")
    return f.select(
        "customer_id",
        F.col("total_spent"),
        F.col("order_count"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
        F.col("purchase_frequency"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}") for c in FEATURES],
    )


def fit_scaler(features: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row: mean and population standard deviation of every ``x_{col}``."""
    aggs = []
    for c in cols:
        aggs += [F.avg(f"x_{c}").alias(f"mean_{c}"), F.stddev_pop(f"x_{c}").alias(f"std_{c}")]
    return features.agg(*aggs)


def apply_scaler(features: DataFrame, scaler: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Add ``z_{col}`` z-scores (0 for a constant feature) and a ``features`` vector."""
    z = {
        f"z_{c}": F.when(F.col(f"std_{c}") > 0, (F.col(f"x_{c}") - F.col(f"mean_{c}")) / F.col(f"std_{c}")).otherwise(F.lit(0.0))
        for c in cols
    }
    scaled = features.transform(with_row(scaler)).withColumns(z).drop(*scaler.columns)
    return VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(scaled)


def fit_kmeans(scaled: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="cluster").fit(scaled)


def assign(model: KMeansModel, scaled: DataFrame) -> DataFrame:
    return model.transform(scaled).withColumn("cluster", F.col("cluster").cast("int"))


def cluster_names(assigned: DataFrame, names: tuple[str, ...] = SEGMENT_NAMES) -> DataFrame:
    """cluster, cluster_name, note: clusters named by ascending mean spend (ties by id).

    The table has one row per cluster (k rows)."""
    means = assigned.groupBy("cluster").agg(F.avg("x_total_spent").alias("_m"))
    ranked = means.withColumn("_r", F.row_number().over(Window.orderBy("_m", "cluster")))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_r").cast("int"))
    fallback = F.concat(F.lit("Segment "), F.col("_r").cast("string"))
    named = ranked.select(
        "cluster", F.coalesce(F.when(F.col("_r") <= len(names), label), fallback).alias("cluster_name")
    )
    notes = F.create_map(*[x for n, t in SEGMENT_NOTES.items() for x in (F.lit(n), F.lit(t))])
    return named.withColumn("note", F.coalesce(notes[F.col("cluster_name")], F.lit("")))


def centers_table(model: KMeansModel, scaler: DataFrame, assigned: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Per cluster: the center in original units (center * std + mean), feature means and size."""
    spark = assigned.sparkSession
    centers = spark.createDataFrame(
        [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        StructType([StructField("cluster", IntegerType())] + [StructField(f"c_{c}", DoubleType()) for c in cols]),
    )
    original = centers.transform(with_row(scaler)).select(
        "cluster", *[(F.col(f"c_{c}") * F.col(f"std_{c}") + F.col(f"mean_{c}")).alias(f"center_{c}") for c in cols]
    )
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(f"x_{c}").alias(f"mean_{c}") for c in cols]
    )
    return original.join(means, "cluster", "left")


def silhouette(
    assigned: DataFrame, n_clusters: int, cols: tuple[str, ...] = FEATURES, sample_size: int = 10000, seed: int = 42
) -> DataFrame:
    """One row: mean Euclidean silhouette (4 dp) of up to ``sample_size`` customers, and the model's number of clusters."""
    spark = assigned.sparkSession
    zc = [f"z_{c}" for c in cols]
    order = F.xxhash64(F.col("customer_id"), F.lit(seed))
    sample = assigned.select("customer_id", "cluster", *zc).orderBy(order, "customer_id").limit(sample_size)
    local = sample.toPandas()
    points = local[zc].to_numpy(dtype=float)
    labels = local["cluster"].to_numpy()
    shared = spark.sparkContext.broadcast((points, labels))
    schema = StructType([StructField("customer_id", StringType()), StructField("s", DoubleType())])

    def score(batches):
        pts, lab = shared.value
        uniq = np.unique(lab)
        member = np.stack([lab == u for u in uniq], axis=1).astype(float)
        sizes = member.sum(axis=0)
        for pdf in batches:
            x_all = pdf[zc].to_numpy(dtype=float)
            own_all = pdf["cluster"].to_numpy()
            out = np.zeros(len(x_all))
            for start in range(0, len(x_all), 256):
                x = x_all[start:start + 256]
                own = own_all[start:start + 256]
                d = np.sqrt(((x[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
                sums = d @ member
                own_idx = np.searchsorted(uniq, own)
                n_own = sizes[own_idx]
                a = np.where(n_own > 1, sums[np.arange(len(x)), own_idx] / np.maximum(n_own - 1, 1), 0.0)
                means = sums / sizes[None, :]
                means[np.arange(len(x)), own_idx] = np.inf
                b = means.min(axis=1) if len(uniq) > 1 else np.zeros(len(x))
                denom = np.maximum(a, b)
                s_i = np.where((n_own > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
                out[start:start + len(x)] = s_i
            yield pd.DataFrame({"customer_id": pdf["customer_id"], "s": out})

    parts = max(1, min(len(local) // 500, 64))
    scored = sample.repartition(parts).mapInPandas(score, schema)
    return scored.agg(F.round(F.avg("s"), 4).alias("silhouette_score")).select(
        "silhouette_score", F.lit(n_clusters).alias("n_clusters")
    )


def pca_projection(scaled: DataFrame, cols: tuple[str, ...] = FEATURES, k: int = 2) -> DataFrame:
    """Projections on the first k principal components of the (centered) z-scores.

    Each component's sign makes its largest-magnitude loading positive; the
    projection is a column expression with the loadings as literals."""
    model = PCA(k=k, inputCol="features", outputCol="_pca").fit(scaled)
    pc = model.pc.toArray()
    exprs = []
    for j in range(k):
        w = pc[:, j]
        if w[np.argmax(np.abs(w))] < 0:
            w = -w
        proj = sum(F.col(f"z_{c}") * F.lit(float(w[i])) for i, c in enumerate(cols))
        exprs.append(proj.alias(f"pca{j + 1}"))
    return scaled.select("customer_id", *exprs)


def segment_sizes(assigned: DataFrame, names: DataFrame) -> DataFrame:
    total = assigned.agg(F.count(F.lit(1)).alias("_n"))
    return (
        assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
        .join(names, "cluster")
        .transform(with_row(total))
        .select("cluster", "cluster_name", "customers", F.round(F.col("customers") * 100.0 / F.col("_n"), 2).alias("percent"))
    )


def customer_segments(lines: DataFrame) -> DataFrame:
    """customer_id with the business segment of its latest line."""
    return lines.groupBy("customer_id").agg(F.max_by("segment", "row_id").alias("segment"))


def segment_crosstab(assigned: DataFrame, segments: DataFrame) -> DataFrame:
    """Cluster by business-segment customer counts (one column per segment, 0 when empty)."""
    joined = assigned.select("customer_id", "cluster").join(segments, "customer_id", "left")
    return joined.groupBy("cluster").pivot("segment").count().fillna(0).orderBy("cluster")


def clv_by_profile(assignments: DataFrame, segment: str | None = None) -> DataFrame:
    """Customers and mean spend (0 dp) per learned segment, optionally within one business segment."""
    df = assignments if segment is None else assignments.where(F.col("segment") == F.lit(segment))
    return df.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("customers"), F.round(F.avg("total_spent"), 0).cast("decimal(28,0)").alias("avg_spend")
    )


def customer_ranking(assignments: DataFrame) -> DataFrame:
    """Customers with their learned segment, spend, orders and order value, by spend descending."""
    keyed = assignments.withColumn("_neg", -F.coalesce(F.col("total_spent"), F.lit(0)).cast("decimal(28,4)"))
    ranked = number_rows(keyed, ["_neg", "customer_id"], "rank")
    return ranked.select(
        "rank", "customer_id", "segment", "cluster_name", "total_spent", "order_count", "avg_order_value"
    )


def buyer_profile_mix(buyers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Buyers per learned segment and per (learned segment, business segment), in one pass."""
    joined = buyers.select("customer_id").join(assignments, "customer_id")
    out = joined.rollup("cluster_name", "segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.grouping_id().alias("_g")
    )
    return out.where(F.col("_g") < 3).select(
        "cluster_name",
        F.when(F.col("_g") == 0, F.col("segment")).alias("segment"),
        F.when(F.col("_g") == 0, F.lit("cluster_segment")).otherwise(F.lit("cluster")).alias("grain"),
        "buyers",
    )
