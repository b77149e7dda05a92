"""Warehouse jobs: cleaning steps, the eight tables, the load, constraints, export and SQL.

``load_warehouse`` writes every table as Parquet under an output folder,
replacing earlier contents, with ``orders`` partitioned by order year so
date-bounded reports prune whole years. It reports the rows written per table
from the stored files.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from shelfmark.functions.filters import SalesFilter
from shelfmark.operators import warehouse as W
from shelfmark.operators.reports import sales_reports
from shelfmark.plans.common import load_audit, load_clean, with_audit, with_clean
from shelfmark.session import job_folder
from shelfmark.sources.tables import read_order_lines, read_order_lines_csv
from shelfmark.sources.writers import read_csv, write_csv, write_parquet


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row_id of the export with its date texts and parsed dates."""
    return load_audit(spark, data_dir).select("row_id", "order_date_text", "order_date", "ship_date_text", "ship_date")


def drop_missing_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean(spark, data_dir).select("row_id", "order_id", "postal_code", "sales")


def dim_ship_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_ship_modes(load_clean(spark, data_dir, dedupe=False))


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_categories(load_clean(spark, data_dir, dedupe=False))


def dim_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_sub_categories(load_clean(spark, data_dir, dedupe=False))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_customers(load_clean(spark, data_dir, dedupe=False))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_locations(load_clean(spark, data_dir, dedupe=False))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_products(load_clean(spark, data_dir, dedupe=False))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.fact_orders(load_clean(spark, data_dir, dedupe=False))


def fact_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.fact_order_details(load_clean(spark, data_dir))


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return W.build_warehouse(load_clean(spark, data_dir, dedupe=False), load_clean(spark, data_dir))


def new_load_id() -> str:
    """A load id that sorts after every earlier one: UTC time to the microsecond, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def load_warehouse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean lines and the eight tables as a new load and report (table_name, rows_written) of the tables.

    The lines are cleaned once and stored first; the tables are built from that copy.
    Each run writes its tables under ``load=<id>`` inside the output folder
    and, last, a one-row manifest. Readers (:func:`read_warehouse`) take the
    newest load that has a manifest, so a finished load replaces the earlier
    contents for every reader, a failed one is never seen, and nothing
    earlier is deleted.
    """
    load_id = new_load_id()
    out = os.path.join(output_dir or job_folder(spark, "warehouse"), f"{LOAD_KEY}={load_id}")
    write_parquet(load_clean(spark, data_dir, whole=True), os.path.join(out, CLEAN_LINES))
    lines = spark.read.parquet(os.path.join(out, CLEAN_LINES))
    tables = W.build_warehouse(lines, lines)

    def write(name: str) -> None:
        path = os.path.join(out, name)
        if name == "orders":
            write_parquet(tables[name].withColumn("order_year", F.year("order_date")), path, ["order_year"])
        else:
            write_parquet(tables[name], path)

    # The eight writes are independent Spark jobs; submitting them together lets the small ones share
    # the cluster with the large ones instead of waiting in line.
    with ThreadPoolExecutor(max_workers=len(W.WAREHOUSE_TABLES)) as pool:
        for done in [pool.submit(write, name) for name in W.WAREHOUSE_TABLES]:
            done.result()
    counts = [
        spark.read.parquet(os.path.join(out, name)).agg(F.count(F.lit(1)).cast("long").alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        for name in W.WAREHOUSE_TABLES
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    write_parquet(
        spark.createDataFrame([(load_id, data_dir)], "load_id string, source string")
        .withColumn("finished_at", F.current_timestamp()),
        os.path.join(out, MANIFEST),
    )
    return report


LOAD_KEY = "load"
MANIFEST = "manifest"
CLEAN_LINES = "clean_lines"


def latest_load(spark: SparkSession, folder: str) -> str:
    """Path of the newest finished load under ``folder``."""
    manifests = spark.read.parquet(os.path.join(folder, f"{LOAD_KEY}=*", MANIFEST))
    newest = manifests.agg(F.max("load_id")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no finished warehouse load under {folder}")
    return os.path.join(folder, f"{LOAD_KEY}={newest}")


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest finished load written by :func:`load_warehouse` under ``folder``."""
    current = latest_load(spark, folder)
    tables = {name: spark.read.parquet(os.path.join(current, name)) for name in W.WAREHOUSE_TABLES}
    tables["orders"] = tables["orders"].drop("order_year")
    return tables


def warehouse_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None, flt: SalesFilter | None = None
) -> DataFrame:
    """All sales reports from the newest finished load of ``folder``; without a folder, a load is written first."""
    if folder is None:
        folder = job_folder(spark, "warehouse")
        load_warehouse(spark, data_dir, folder)
    return sales_reports(spark.read.parquet(os.path.join(latest_load(spark, folder), CLEAN_LINES)), flt)


WAREHOUSE_REPORTS_SQL = with_clean(
    """, r AS (
  SELECT 'total' AS report, 'all' AS item, NULL AS parent, * FROM clean
  UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), NULL, * FROM clean WHERE order_date IS NOT NULL
  UNION ALL SELECT 'category', category, NULL, * FROM clean
  UNION ALL SELECT 'segment', segment, NULL, * FROM clean
  UNION ALL SELECT 'customer', customer_id, NULL, * FROM clean
  UNION ALL SELECT 'sub_category', sub_category, category, * FROM clean
  UNION ALL SELECT 'state', state, region, * FROM clean
  UNION ALL SELECT 'city', city, state, * FROM clean)
SELECT report, item, parent, CAST(round(sum(sales), 0) AS DECIMAL(28,0)) AS revenue,
  CAST(floor((sum(sales) * 200 + count(sales)) / (2 * count(sales))) / 100 AS DECIMAL(28,2)) AS avg_line_sales,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM r GROUP BY ALL"""
)


def _stored(spark: SparkSession, data_dir: str, folder: str | None) -> dict[str, DataFrame]:
    """The tables of the newest finished load of ``folder``; without a folder, of a load written now."""
    if folder is None:
        folder = job_folder(spark, "warehouse")
        load_warehouse(spark, data_dir, folder)
    return read_warehouse(spark, folder)


def check_constraints(
    spark: SparkSession, data_dir: str, fail_on_violation: bool = False, warehouse_dir: str | None = None
) -> DataFrame:
    """Constraint report of a stored warehouse load; optionally fail on any violation."""
    report = W.check_constraints(_stored(spark, data_dir, warehouse_dir))
    if fail_on_violation:
        W.enforce(report)
    return report


ORDER_DETAILS_SCHEMA = StructType(
    [
        StructField("order_detail_id", LongType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("sales", DecimalType(18, 4)),
    ]
)


def export_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all tables of a stored warehouse load as CSV folders with headers; return the order details read
    back with their declared schema."""
    out = output_dir or job_folder(spark, "csv_export")
    for name, table in _stored(spark, data_dir, warehouse_dir).items():
        write_csv(table, os.path.join(out, name))
    return read_csv(spark, os.path.join(out, "order_details"), ORDER_DETAILS_SCHEMA)


def csv_order_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw export as CSV with a header and read it back with the typed CSV reader.

    Every row and value survives the trip, including product names with
    commas, doubled quotes and non-breaking spaces, and null postal codes.
    """
    out = output_dir or job_folder(spark, "csv_order_lines")
    write_csv(read_order_lines(spark, data_dir), out)
    return read_order_lines_csv(spark, out)


# Revenue and orders per segment between two dates, over the warehouse views.
SEGMENT_REVENUE_BETWEEN = """
SELECT c.segment, count(DISTINCT o.order_id) AS orders, sum(d.sales) AS revenue
FROM order_details d
JOIN (SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id
      FROM orders GROUP BY order_id) o ON o.order_id = d.order_id
JOIN (SELECT customer_id, min(segment) AS segment FROM customers GROUP BY customer_id) c
  ON c.customer_id = o.customer_id
WHERE o.order_date BETWEEN :start_date AND :end_date
GROUP BY c.segment
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sales_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = SEGMENT_REVENUE_BETWEEN,
    args: dict[str, object] | None = None,
) -> DataFrame:
    """Run a statement with named parameters over the warehouse tables as views.

    Values are bound as parameters, never pasted into the text.
    """
    register_views(warehouse_tables(spark, data_dir))
    bound = args if args is not None else {"start_date": "2014-01-01", "end_date": "2017-12-31"}
    params = {
        k: dt.date.fromisoformat(v) if k.endswith("_date") and isinstance(v, str) else v for k, v in bound.items()
    }
    return spark.sql(sql, args=params)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

PARSE_DATES_SQL = with_audit("SELECT row_id, order_date_text, order_date, ship_date_text, ship_date FROM audit")

DROP_MISSING_POSTAL_SQL = with_clean("SELECT row_id, order_id, postal_code, sales FROM clean")

DIM_SHIP_MODES_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY f) AS INT) AS ship_mode_id, ship_mode AS ship_mode_name
FROM (SELECT ship_mode, min(row_id) AS f FROM clean WHERE ship_mode IS NOT NULL GROUP BY ALL)"""
)

DIM_CATEGORIES_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY f) AS INT) AS category_id, category AS category_name
FROM (SELECT category, min(row_id) AS f FROM clean WHERE category IS NOT NULL GROUP BY ALL)"""
)

_SUBS_CTE = """
, cats AS (SELECT CAST(row_number() OVER (ORDER BY f) AS INT) AS category_id, category AS category_name
           FROM (SELECT category, min(row_id) AS f FROM clean WHERE category IS NOT NULL GROUP BY ALL))
, subs AS (SELECT CAST(row_number() OVER (ORDER BY f) AS INT) AS sub_category_id, category_id,
                  sub_category AS sub_category_name
           FROM (SELECT category, sub_category, min(row_id) AS f FROM clean WHERE sub_category IS NOT NULL GROUP BY ALL) p
           LEFT JOIN cats ON p.category = cats.category_name)"""

DIM_SUB_CATEGORIES_SQL = with_clean(f"{_SUBS_CTE}\nSELECT sub_category_id, category_id, sub_category_name FROM subs")

DIM_CUSTOMERS_SQL = with_clean("SELECT DISTINCT customer_id, customer_name, segment FROM clean")

DIM_LOCATIONS_SQL = with_clean("SELECT DISTINCT postal_code, city, state, country, region FROM clean")

DIM_PRODUCTS_SQL = with_clean(
    f"""{_SUBS_CTE}
SELECT DISTINCT product_id, product_name, sub_category_id
FROM (SELECT DISTINCT product_id, product_name, sub_category FROM clean) p
LEFT JOIN subs ON p.sub_category = subs.sub_category_name"""
)

_MODES_CTE = """
, modes AS (SELECT CAST(row_number() OVER (ORDER BY f) AS INT) AS ship_mode_id, ship_mode AS ship_mode_name
            FROM (SELECT ship_mode, min(row_id) AS f FROM clean WHERE ship_mode IS NOT NULL GROUP BY ALL))"""

FACT_ORDERS_SQL = with_clean(
    f"""{_MODES_CTE}
SELECT order_id, order_date, ship_date, ship_mode_id, customer_id, postal_code
FROM (SELECT DISTINCT order_id, order_date, ship_date, ship_mode, customer_id, postal_code FROM clean) h
LEFT JOIN modes ON h.ship_mode = modes.ship_mode_name"""
)

FACT_ORDER_DETAILS_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS order_detail_id, order_id, product_id, sales
FROM clean"""
)

EXPORT_TABLES_SQL = FACT_ORDER_DETAILS_SQL

# The raw export, unchanged by the CSV round trip.
CSV_ORDER_LINES_SQL = "SELECT * FROM order_lines"

LOAD_WAREHOUSE_SQL = with_clean(
    f"""{_SUBS_CTE}{_MODES_CTE}
SELECT 'ship_modes' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM modes
UNION ALL SELECT 'categories', count(*) FROM cats
UNION ALL SELECT 'sub_categories', count(*) FROM subs
UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment FROM clean)
UNION ALL SELECT 'locations', count(*) FROM (SELECT DISTINCT postal_code, city, state, country, region FROM clean)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT product_id, product_name, sub_category_id
   FROM (SELECT DISTINCT product_id, product_name, sub_category FROM clean) p
   LEFT JOIN subs ON p.sub_category = subs.sub_category_name)
UNION ALL SELECT 'orders', count(*) FROM (SELECT DISTINCT order_id, order_date, ship_date, ship_mode, customer_id,
   postal_code FROM clean)
UNION ALL SELECT 'order_details', count(*) FROM clean"""
)
