"""Data-quality and profiling jobs over the raw and clean order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import profile as P
from shelfmark.operators import quality as Q
from shelfmark.plans.common import load_audit, load_clean, with_audit, with_clean
from shelfmark.session import job_folder
from shelfmark.sources.tables import read_order_lines
from shelfmark.sources.writers import write_parquet


def dq_zip_leading_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_zip_leading_zero(load_audit(spark, data_dir))


def dq_nbsp(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_nbsp(load_audit(spark, data_dir))


def dq_product_name_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_product_name_conflict(load_audit(spark, data_dir))


def dq_id_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_id_case(load_audit(spark, data_dir))


def dq_same_day_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_same_day_late(load_audit(spark, data_dir))


def dq_ambiguous_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_ambiguous_city(load_audit(spark, data_dir))


def dq_double_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_double_space(load_audit(spark, data_dir))


def dq_missing_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_missing_postal(load_audit(spark, data_dir))


def dq_tiny_sale(spark: SparkSession, data_dir: str, floor: float = 1.00) -> DataFrame:
    return Q.dq_tiny_sale(load_audit(spark, data_dir), floor)


def dq_order_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_order_prefix(load_audit(spark, data_dir))


# What the checks read of a line.
CHECKED_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "order_date_text", "ship_date_text", "ship_mode", "customer_id", "customer_name",
                   "country", "city", "state", "postal_code", "product_id", "product_name", "sales", "received_at")


def _stored_findings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Findings of all checks as a stored table, so that counts and examples do not run the checks again.

    The lines are stored first: several checks read them, and each would drop resent copies anew.
    """
    write_parquet(load_audit(spark, data_dir, whole=True).select(*CHECKED_COLUMNS), os.path.join(out, "lines"))
    write_parquet(Q.all_findings(spark.read.parquet(os.path.join(out, "lines"))), os.path.join(out, "findings"))
    return spark.read.parquet(os.path.join(out, "findings"))


def data_quality_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all ten checks, write the findings and the per-issue summary, return the findings."""
    out = output_dir or job_folder(spark, "quality_audit")
    findings = _stored_findings(spark, data_dir, out)
    write_parquet(Q.issue_summary(findings), os.path.join(out, "summary"))
    return findings


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.issue_summary(_stored_findings(spark, data_dir, job_folder(spark, "quality_audit")))


def short_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.short_postal_codes(load_clean(spark, data_dir, dedupe=False))


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_product_ids(load_clean(spark, data_dir, dedupe=False))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_summary(load_clean(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sales_histogram(load_clean(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(load_clean(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(load_clean(spark, data_dir, dedupe=False))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(read_order_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(read_order_lines(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.iqr_outliers(load_clean(spark, data_dir))


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_customers_by_month(load_clean(spark, data_dir, dedupe=False))


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_sales_percentiles(load_clean(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_F = "CAST({v} AS VARCHAR) AS value, CAST({s} AS VARCHAR) AS should_be, CAST({c} AS VARCHAR) AS context"
_CS = "city || ', ' || state"


def _finding_sql(issue: str, v: str, s: str, c: str, where: str) -> str:
    return f"SELECT '{issue}' AS issue, CAST(row_id AS BIGINT) AS row_id, {_F.format(v=v, s=s, c=c)} FROM audit WHERE {where}"


_ZIP = _finding_sql("zip_leading_zero", "postal_code", "lpad(postal_code, 5, '0')", _CS,
                    "postal_code IS NOT NULL AND length(postal_code) < 5")
_NBSP = _finding_sql("nbsp", "product_name", "replace(product_name, chr(160), ' ')", "product_id",
                     "contains(product_name, chr(160))")
_CONFLICT = """SELECT 'product_name_conflict' AS issue, CAST(row_id AS BIGINT) AS row_id, product_name AS value,
  first_name AS should_be, product_id AS context
FROM audit JOIN (SELECT product_id, min(product_name) AS first_name FROM audit GROUP BY ALL
                 HAVING count(DISTINCT product_name) >= 2) USING (product_id)"""
_IDCASE = _finding_sql("id_case", "customer_id", "upper(customer_id)", "customer_name", "customer_id <> upper(customer_id)")
_LATE = _finding_sql("same_day_late", "strftime(ship_date, '%Y-%m-%d')", "strftime(order_date, '%Y-%m-%d')", "order_id",
                     "ship_mode = 'Same Day' AND ship_date > order_date")
_CITY = f"""SELECT 'ambiguous_city' AS issue, CAST(row_id AS BIGINT) AS row_id, city AS value, {_CS} AS should_be,
  states AS context
FROM audit JOIN (SELECT city, array_to_string(list_sort(list(DISTINCT state)), ', ') AS states FROM audit
                 WHERE state IS NOT NULL GROUP BY ALL HAVING count(DISTINCT state) >= 2) USING (city)"""
_DOUBLE = _finding_sql("double_space", "product_name", "regexp_replace(product_name, ' {2,}', ' ', 'g')", "product_id",
                       "contains(product_name, '  ')")
_MISSING = _finding_sql("missing_postal", "''", "''", _CS, "postal_code IS NULL")
_TINY = _finding_sql("tiny_sale", "sales", "'>= 1.00'", "product_id", "sales IS NOT NULL AND sales < 1.00")
_PREFIX = """SELECT 'order_prefix' AS issue, CAST(NULL AS BIGINT) AS row_id, CAST(count(*) AS VARCHAR) AS value,
  'US' AS should_be, array_to_string(list_sort(list(DISTINCT split_part(order_id, '-', 1))), ', ') AS context
FROM audit WHERE country = 'United States' AND split_part(order_id, '-', 1) <> 'US'
HAVING count(*) > 0"""

DQ_ZIP_LEADING_ZERO_SQL = with_audit(_ZIP)
DQ_NBSP_SQL = with_audit(_NBSP)
DQ_PRODUCT_NAME_CONFLICT_SQL = with_audit(_CONFLICT)
DQ_ID_CASE_SQL = with_audit(_IDCASE)
DQ_SAME_DAY_LATE_SQL = with_audit(_LATE)
DQ_AMBIGUOUS_CITY_SQL = with_audit(_CITY)
DQ_DOUBLE_SPACE_SQL = with_audit(_DOUBLE)
DQ_MISSING_POSTAL_SQL = with_audit(_MISSING)
DQ_TINY_SALE_SQL = with_audit(_TINY)
DQ_ORDER_PREFIX_SQL = with_audit(_PREFIX)

_ALL_FINDINGS = "\nUNION ALL ".join([_ZIP, _NBSP, _CONFLICT, _IDCASE, _LATE, _CITY, _DOUBLE, _MISSING, _TINY, _PREFIX])

DATA_QUALITY_AUDIT_SQL = with_audit(_ALL_FINDINGS)

ISSUE_SUMMARY_SQL = with_audit(
    f""", f AS ({_ALL_FINDINGS})
SELECT issue, count(*) AS findings,
  coalesce(list_sort(list(row_id ORDER BY row_id) FILTER (WHERE row_id IS NOT NULL))[1:3], []) AS example_row_ids
FROM f GROUP BY issue"""
)

SHORT_POSTAL_CODES_SQL = with_clean(
    """SELECT postal_code, count(DISTINCT order_id) AS orders, lpad(postal_code, 5, '0') AS padded FROM clean
WHERE regexp_full_match(postal_code, '[0-9]+') AND CAST(postal_code AS DECIMAL(38,0)) < 10000 GROUP BY ALL"""
)

DUPLICATE_PRODUCT_IDS_SQL = with_clean(
    """SELECT product_id, count(*) AS variants, array_to_string(list_sort(list(product_name)), ' | ') AS names
FROM (SELECT DISTINCT product_id, product_name FROM clean WHERE product_name IS NOT NULL)
GROUP BY product_id HAVING count(*) >= 2"""
)

NUMERIC_SUMMARY_SQL = with_clean(
    """SELECT count(sales) AS count, avg(CAST(sales AS DOUBLE)) AS mean, stddev_samp(CAST(sales AS DOUBLE)) AS std,
  CAST(min(sales) AS DOUBLE) AS min, quantile_cont(CAST(sales AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(sales AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS p75,
  CAST(max(sales) AS DOUBLE) AS max
FROM clean WHERE sales IS NOT NULL"""
)

SALES_HISTOGRAM_SQL = with_clean(
    """, v AS (SELECT CAST(sales AS DOUBLE) AS v FROM clean WHERE sales IS NOT NULL)
, b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 25.0 AS w FROM v)
, c AS (SELECT CAST(least(CASE WHEN w > 0 THEN floor((v - lo) / w) + 1 ELSE 1 END, 25) AS INT) AS bin, count(*) AS n
        FROM v, b GROUP BY ALL)
SELECT CAST(i AS INT) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM range(1, 26) t(i) CROSS JOIN b LEFT JOIN c ON c.bin = t.i"""
)

VALUE_COUNTS_SQL = with_clean(
    """SELECT 'state' AS column_name, state AS value, count(*) AS count FROM clean WHERE state IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'category', category, count(*) FROM clean WHERE category IS NOT NULL GROUP BY ALL
UNION ALL SELECT * FROM (SELECT 'city', city, count(*) AS n FROM clean WHERE city IS NOT NULL GROUP BY ALL
                         ORDER BY n DESC, city LIMIT 10)"""
)

DISTINCT_VALUES_SQL = with_clean(
    """SELECT DISTINCT 'country' AS column_name, country AS value FROM clean WHERE country IS NOT NULL
UNION ALL SELECT DISTINCT 'city', city FROM clean WHERE city IS NOT NULL
UNION ALL SELECT DISTINCT 'state', state FROM clean WHERE state IS NOT NULL
UNION ALL SELECT DISTINCT 'postal_code', postal_code FROM clean WHERE postal_code IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region FROM clean WHERE region IS NOT NULL"""
)

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows
FROM order_lines"""

# Spark type names of the export's columns, in export order.
_SPARK_TYPES = {
    "row_id": "bigint", "order_id": "string", "order_date": "string", "ship_date": "string", "ship_mode": "string",
    "customer_id": "string", "customer_name": "string", "segment": "string", "country": "string", "city": "string",
    "state": "string", "postal_code": "string", "region": "string", "product_id": "string", "category": "string",
    "sub_category": "string", "product_name": "string", "sales": "decimal(18,4)", "received_at": "timestamp",
}

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count({c}) AS nulls, count({c}) AS non_nulls FROM order_lines"
    for c, t in _SPARK_TYPES.items()
)

IQR_OUTLIERS_SQL = with_clean(
    """, q AS (SELECT quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q75
           FROM clean WHERE sales IS NOT NULL)
, f AS (SELECT greatest(0.0, q25 - 1.5 * (q75 - q25)) AS lower_bound, q75 + 1.5 * (q75 - q25) AS upper_bound FROM q)
SELECT row_id, sales, lower_bound, upper_bound FROM clean, f
WHERE sales IS NOT NULL AND (CAST(sales AS DOUBLE) < lower_bound OR CAST(sales AS DOUBLE) > upper_bound)"""
)
