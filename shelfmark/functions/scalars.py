"""Attaching a one-row result (a total, a date span, fitted statistics) to every row.

The one-row table becomes a scalar subquery: Spark computes it once, before
the query that uses it, and hands the value to every task. No join is
planned and nothing passes through the driver. The row is attached as one
struct column and then expanded, so the subquery runs once however many of
its fields are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the single row of ``one_row`` added to every row.

    ``one_row`` must hold at most one row: more is an error when the query
    runs, and none gives nulls.
    """
    packed = one_row.select(F.struct(*[F.col(_name(c)) for c in one_row.columns]).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(*[F.col(_name(c)) for c in df.columns], "_row.*")


def with_row(one_row: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """:func:`attach_row` for ``DataFrame.transform`` chains."""
    return lambda df: attach_row(df, one_row)
