"""Exact order statistics without gathering a column in one task.

``percentile`` keeps every distinct value of a group in one task's memory.
Here equal values are counted before anything is sorted. The distinct values
are range-partitioned, and running counts over them tell which rows, in sorted
order, each value covers. Linear interpolation between the two values
around position ``p*(n-1)`` gives the exact percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.scalars import with_row
from shelfmark.session import ensure_checkpoint_dir


def running_counts(df: DataFrame, value_col: str) -> DataFrame:
    """value, n, before: each distinct non-null value as double, its rows and the rows with smaller values."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Range boundaries come from a sample, so the parts are stored once before two results build on them.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, "value").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = ranged.groupBy("_part").agg(F.sum("n").alias("_n"))  # one row per part
    offsets = sizes.select("_part", earlier("_n", Window.orderBy("_part")).alias("_offset"))
    before = F.col("_offset") + earlier("n", Window.partitionBy("_part").orderBy("value"))
    return ranged.join(F.broadcast(offsets), "_part").select("value", "n", before.alias("before"))


def exact_percentiles(df: DataFrame, value_col: str, probs: list[float]) -> DataFrame:
    """One row with a double column ``p{100*p}`` per probability (null for no values)."""
    counted = running_counts(df, value_col)
    total = counted.agg((F.sum("n") - 1).alias("_last"))
    covers = lambda position: (F.col("before") <= position) & (position < F.col("before") + F.col("n"))
    aggs = []
    for p in probs:
        position = F.lit(p) * F.col("_last")
        low = F.max(F.when(covers(F.floor(position)), F.col("value")))
        high = F.max(F.when(covers(F.ceil(position)), F.col("value")))
        aggs.append((low + (high - low) * F.max(position - F.floor(position))).alias(percentile_name(p)))
    return counted.transform(with_row(total)).agg(*aggs)


def percentile_name(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "_")
