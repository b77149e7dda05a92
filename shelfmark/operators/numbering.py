"""Gap-free numbering of rows in a global order.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key (the partitioner
samples the key, so partitions are balanced), sorted within each partition,
and tagged with ``monotonically_increasing_id``, whose upper bits are the
partition index and lower bits the position inside the partition. A small
table of per-partition row counts - one row per partition, so its size is
bounded by the partition count - gives each partition's starting offset and
is broadcast back. The sort key must be unique for the numbering to be
deterministic.

The range boundaries come from a sample of the input, and a re-run of the
input (a shuffle read, a lost executor) can return rows in another order and
so draw other boundaries. The tagged rows are therefore stored once under
the session's shared checkpoint folder, and both the counts and the final
numbering read that one copy. It is a Parquet table: sorted columns take less space than
serialized rows, and later steps read only the columns they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import job_folder
from shelfmark.sources.writers import write_parquet

_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_by`` (ascending, unique)."""
    spark = df.sparkSession
    stored = os.path.join(job_folder(spark, "numbered"), "rows")
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    write_parquet(tagged, stored)
    ranged = spark.read.schema(tagged.schema).parquet(stored).withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: cumulative counts over a bounded, tiny table.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def number_small(df: DataFrame, order_by: list[str], id_col: str) -> DataFrame:
    """Number a table whose size is bounded by a vocabulary (modes, categories).

    A single-partition window is the cheapest plan for a handful of rows; use
    :func:`number_rows` for anything that grows with the data.
    """
    w = Window.orderBy(*order_by)
    return df.withColumn(id_col, F.row_number().over(w).cast("int"))
