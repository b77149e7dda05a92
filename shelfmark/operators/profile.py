"""Profiling of the order lines: summaries, histograms, frequencies, nulls, outliers.

Quantiles are exact (from counts of equal values, see :mod:`shelfmark.operators.stats`);
approximate variants use Spark's mergeable sketches, which aggregate
partially in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfmark.functions.dates import year_month
from shelfmark.operators.stats import exact_percentiles
from shelfmark.functions.scalars import with_row


def numeric_summary(lines: DataFrame, col: str = "sales") -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max of a column's non-null values."""
    values = lines.where(F.col(col).isNotNull())
    basic = values.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col(col).cast("double")).alias("mean"),
        F.stddev_samp(F.col(col).cast("double")).alias("std"),
        F.min(F.col(col)).cast("double").alias("min"),
        F.max(F.col(col)).cast("double").alias("max"),
    )
    q = exact_percentiles(values, col, [0.25, 0.5, 0.75])
    return basic.transform(with_row(q)).select("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def sales_histogram(lines: DataFrame, col: str = "sales", bins: int = 25) -> DataFrame:
    """Equal-width bins from min to max; bin i covers [lower, upper), the last one includes max.

    Every bin is listed, empty ones with count 0.
    """
    spark = lines.sparkSession
    values = lines.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    bounds = values.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    idx = F.when(F.col("_w") > 0, F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1).otherwise(F.lit(1))
    counted = (
        values.transform(with_row(bounds))
        .select(F.least(idx, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).transform(with_row(bounds))
    return all_bins.join(counted, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    ).where(F.col("_lo").isNotNull())


def value_counts(lines: DataFrame, columns: dict[str, int | None] | None = None) -> DataFrame:
    """Lines per value of each column; a limit keeps only that many most frequent values.

    The default counts state and category in full and keeps the ten most
    frequent cities (ties by name).
    """
    spec = columns or {"state": None, "city": 10, "category": None}
    parts = []
    for c, limit in spec.items():
        counts = (
            lines.where(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
        )
        if limit is not None:
            counts = counts.orderBy(F.desc("count"), F.asc("value")).limit(limit)
        parts.append(counts.select(F.lit(c).alias("column_name"), "value", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(lines: DataFrame, columns: tuple[str, ...] = ("country", "city", "state", "postal_code", "region")) -> DataFrame:
    stacked = lines.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.*")
    return stacked.where(F.col("value").isNotNull()).distinct()


def _row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns. Each value follows its length, so that different rows never give the same text."""
    texts = [(F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)).cast("string") for f in df.schema.fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Total rows and rows that repeat an earlier row in every column.

    Rows are told apart by their digests, which take far less memory and shuffle than whole rows.
    """
    total = raw.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = raw.select(_row_digest(raw).alias("_row")).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return total.transform(with_row(distinct)).select(
        "total_rows", (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows")
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: Spark type name, null count and non-null count, in one scan."""
    fields = raw.schema.fields
    agg = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n_{i}").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select("_rows", F.explode(rows).alias("_c")).select(
        "_c.column_name", "_c.data_type", "_c.nulls", (F.col("_rows") - F.col("_c.nulls")).alias("non_nulls")
    )


def iqr_outliers(lines: DataFrame, col: str = "sales", k: float = 1.5) -> DataFrame:
    """Lines strictly outside [max(0, q25 - k*IQR), q75 + k*IQR]; reported, not removed."""
    q = exact_percentiles(lines, col, [0.25, 0.75])
    iqr = F.col("p75") - F.col("p25")
    fences = q.select(
        F.greatest(F.lit(0.0), F.col("p25") - F.lit(k) * iqr).alias("lower_bound"),
        (F.col("p75") + F.lit(k) * iqr).alias("upper_bound"),
    )
    v = F.col(col).cast("double")
    return (
        lines.where(F.col(col).isNotNull())
        .transform(with_row(fences))
        .where((v < F.col("lower_bound")) | (v > F.col("upper_bound")))
        .select("row_id", col, "lower_bound", "upper_bound")
    )


def approx_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++ sketch, relative error ``rsd``)."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def approx_sales_percentiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of line sales per category.

    A rank error of at most 1/``accuracy`` of the values (0.01% by default).
    """
    q = F.percentile_approx(F.col("sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("sales").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )

