"""Exact deduplication of documents by content.

Texts are equal when they are identical after each run of white space (space,
tab, line feed, vertical tab, form feed, carriage return) is replaced by one
space. Rows are grouped by a 128-bit hash of that text and, inside a hash group,
by the text itself, so different texts that collide stay apart. Grouping
combines copies before the shuffle: a text that a third of all rows share
arrives as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized(text: str | Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id among the rows of equal text and
    ``group_size`` their number. Rows that repeat a doc_id and its text are one
    document given several times: they count in the size and share one decision.
    A row without doc_id is kept only if no row of its group has one. An empty
    table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized(text_col).alias("body")).withColumn(
        "content_hash", content_hash(F.col("body"))
    )
    groups = (
        texts.groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
        .join(groups, ["content_hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without copies: of each group of equal texts the whole row with the smallest doc_id.

    Exactly one row stays per group, also where rows repeat a doc_id or have
    none. All columns come back as they were.
    """
    rows = docs.select(F.struct("*").alias("row"), normalized(text_col).alias("body"))
    row_id = F.col("row").getField(id_col)
    order = F.struct(row_id.isNull(), row_id, F.xxhash64("row"))
    return (
        rows.groupBy(F.md5("body").alias("content_hash"), "body").agg(F.min_by("row", order).alias("row")).select("row.*")
    )
