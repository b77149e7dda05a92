"""One-row results attached to every row without a join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.functions.scalars import attach_row


def test_attaches_every_column_once(spark):
    df = spark.range(6).withColumn("g", F.col("id") % 2)
    one = df.agg(F.max("id").alias("mx"), F.count(F.lit(1)).alias("n"))
    out = attach_row(df, one)
    assert out.columns == ["id", "g", "mx", "n"]
    assert {(r.id, r.mx, r.n) for r in out.collect()} == {(i, 5, 6) for i in range(6)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_empty_row_gives_nulls_and_two_rows_fail(spark):
    df = spark.range(3)
    empty = spark.createDataFrame([], "x long")
    assert [r.x for r in attach_row(df, empty).collect()] == [None, None, None]
    two = spark.createDataFrame([(1,), (2,)], "x long")
    with pytest.raises(Exception):
        attach_row(df, two).collect()
