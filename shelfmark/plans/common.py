"""Shared inputs of the jobs and the SQL statement of clean lines.

``CLEAN_LINES_SQL`` states, in plain SQL over a view named ``order_lines``,
what clean lines are: one row per ``row_id``, a postal code present, dates
parsed day-first with optional zero padding and anything else null. The SQL
constants beside each job build on it and restate the job's result
independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.cleaning import audit_lines, clean_lines
from shelfmark.session import job_folder
from shelfmark.sources.tables import read_order_lines
from shelfmark.sources.writers import write_parquet

# A day-first date text parsed as d/M/yyyy; other shapes and impossible dates give NULL.
_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)

_LINE_COLUMNS_SQL = f"""
    row_id, order_id,
    {_DATE_SQL.format(c="order_date")} AS order_date,
    {_DATE_SQL.format(c="ship_date")} AS ship_date,
    order_date AS order_date_text, ship_date AS ship_date_text,
    ship_mode, customer_id, customer_name, segment, country, city, state, postal_code,
    region, product_id, category, sub_category, product_name, sales, received_at"""

# Lines before any is dropped: one row per row_id, dates parsed.
AUDIT_LINES_SQL = f"""
audit AS (
  SELECT {_LINE_COLUMNS_SQL}
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
)"""

# Clean lines: one row per row_id, postal code present, dates parsed.
CLEAN_LINES_SQL = f"""
clean AS (
  SELECT {_LINE_COLUMNS_SQL}
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
  WHERE postal_code IS NOT NULL
)"""


def with_clean(sql_body: str) -> str:
    """A statement over the ``clean`` CTE."""
    return f"WITH {CLEAN_LINES_SQL}\n{sql_body}"


def with_audit(sql_body: str) -> str:
    return f"WITH {AUDIT_LINES_SQL}\n{sql_body}"


def load_clean(spark: SparkSession, data_dir: str, dedupe: bool = True, whole: bool = False) -> DataFrame:
    return clean_lines(read_order_lines(spark, data_dir), dedupe=dedupe, whole=whole)


def store_clean(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """These columns of the clean lines, stored once for a job that reads them many times."""
    path = os.path.join(job_folder(spark, "clean_lines"), "lines")
    write_parquet(load_clean(spark, data_dir, whole=True).select(*columns), path)
    return spark.read.parquet(path)


def load_audit(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    return audit_lines(read_order_lines(spark, data_dir), whole=whole)


def sql_div_half_up(num: str, num_scale: int, den: str, scale: int) -> str:
    """SQL for exact half-up (ties away from zero) ``num/den`` to ``scale`` places, as DOUBLE.

    ``num`` has ``num_scale`` decimal places and ``den`` is a positive count.
    """
    n = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {10**scale})"
    d = f"(CAST({den} AS HUGEINT) * {10**num_scale})"
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE)"
        f" / {10**scale}.0 END)"
    )
