"""Cleaning the flat export into clean lines.

Clean lines are the export with one row per ``row_id`` (resent copies are
exact duplicates and count once), without lines that lack a postal code, and
with ``order_date`` and ``ship_date`` parsed day-first. The original date text
is kept in ``order_date_text`` and ``ship_date_text``.

Because copies of a row are identical, dropping lines without a postal code
before removing copies gives the same result as after, and lets the scan push
the null test down into the Parquet reader. Removing copies is one shuffle on
``row_id`` with map-side partial aggregation; Catalyst prunes the shuffled
columns to those the consuming job reads. Jobs that read most columns use
:func:`drop_copies`, which shuffles whole lines only if they may have copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import parse_day_first


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``; resent copies of a line are dropped."""
    return lines.dropDuplicates(["row_id"])


COPY_MARKS = 1 << 26  # in words of 64 marks, so at most a million rows go to every task


def drop_copies(lines: DataFrame) -> DataFrame:
    """One row per ``row_id`` like :func:`dedupe_lines`, for jobs that read most columns.

    Row ids are counted alone, and each one that repeats sets a mark at its hash. Lines without a mark have no copies and stay where they are;
    only the others are shuffled. A line that shares a repeated row's mark by chance is shuffled too, and kept. The marks
    never outgrow ``COPY_MARKS``, however many lines repeat.
    """
    mark = F.pmod(F.xxhash64("row_id"), F.lit(COPY_MARKS))
    word, bit = F.shiftright(mark, 6), mark.bitwiseAND(F.lit(63)).cast("int")
    repeated = lines.groupBy("row_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marks = repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    marked = lines.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))
    single = marked.where(~may_repeat).select(*lines.columns)
    return single.unionByName(dedupe_lines(marked.where(may_repeat).select(*lines.columns)))


def parse_dates(lines: DataFrame) -> DataFrame:
    """Replace the date text columns with parsed dates, keeping the text beside them."""
    return lines.withColumns(
        {
            "order_date_text": F.col("order_date"),
            "ship_date_text": F.col("ship_date"),
            "order_date": parse_day_first("order_date"),
            "ship_date": parse_day_first("ship_date"),
        }
    )


def drop_missing_postal(lines: DataFrame) -> DataFrame:
    """Lines with a postal code; an empty string counts as present."""
    return lines.where(F.col("postal_code").isNotNull())


def clean_lines(raw: DataFrame, dedupe: bool = True, whole: bool = False) -> DataFrame:
    """Clean lines from the raw export; ``whole`` suits consumers that read most columns.

    ``dedupe=False`` skips the copy-removal shuffle. It is only correct for
    consumers whose result does not change when an identical row repeats -
    distinct counts, sets, minima and maxima - and saves one full shuffle of
    the fact table for them.
    """
    out = drop_missing_postal(raw)
    if dedupe:
        out = drop_copies(out) if whole else dedupe_lines(out)
    return parse_dates(out)


def audit_lines(raw: DataFrame, whole: bool = False) -> DataFrame:
    """All lines, one per ``row_id``, dates parsed, nothing dropped (for quality checks); ``whole`` as in :func:`clean_lines`."""
    return parse_dates(drop_copies(raw) if whole else dedupe_lines(raw))
