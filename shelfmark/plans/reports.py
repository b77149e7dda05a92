"""Feature, sales-report and supply-chain jobs over the order lines.

Jobs that only count distinct orders or customers, or take minima and maxima,
read clean lines without removing resent copies; jobs that sum or count
lines remove them first.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.filters import SalesFilter, apply_filter
from shelfmark.operators import features as FE
from shelfmark.operators import reports as R
from shelfmark.operators import supply as S
from shelfmark.operators.changes import DIMENSIONS, change_stories, revenue_changes
from shelfmark.operators.delays import delay_causes as find_delay_causes
from shelfmark.operators.routing import route_orders as assign_warehouses
from shelfmark.operators.signups import winning_signups
from shelfmark.plans.common import load_clean, sql_div_half_up, with_clean
from shelfmark.session import job_folder
from shelfmark.sources.tables import (
    read_signups,
    read_carriers,
    read_inventory,
    read_order_lines,
    read_state_codes,
    read_warehouses,
)
from shelfmark.sources.writers import write_parquet


def _clean(spark, data_dir, dedupe=True):
    return load_clean(spark, data_dir, dedupe=dedupe)


# ----------------------------------------------------------------- features


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_value(_clean(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_lifetime(_clean(spark, data_dir, False))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.purchase_frequency(_clean(spark, data_dir, False))


def customer_quartile_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_quartile_tier(_clean(spark, data_dir))


def shipping_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.shipping_features(_clean(spark, data_dir, False))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.calendar_features(_clean(spark, data_dir, False))


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.line_features(_clean(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.product_features(_clean(spark, data_dir))


def customer_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_profile_table(_clean(spark, data_dir))


def customer_subcategory_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.customer_subcategory_stats(_clean(spark, data_dir))


# ------------------------------------------------------------------ reports


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_domains(_clean(spark, data_dir, False))


def kpis(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.kpis(_clean(spark, data_dir), flt)


def monthly_revenue(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.monthly_revenue(_clean(spark, data_dir), flt)


def revenue_by_category(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.revenue_by_category(_clean(spark, data_dir), flt)


def revenue_by_segment(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.revenue_by_segment(_clean(spark, data_dir), flt)


def top_sub_categories(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.top_sub_categories(_clean(spark, data_dir), flt)


def clv_by_segment(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.clv_by_segment(_clean(spark, data_dir), flt)


def sales_by_state(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.sales_by_state(_clean(spark, data_dir), read_state_codes(spark, data_dir), flt)


def top_states(
    spark: SparkSession, data_dir: str, metric: str = "revenue", flt: SalesFilter | None = None
) -> DataFrame:
    return R.top_states(_clean(spark, data_dir), read_state_codes(spark, data_dir), metric, flt)


def top_cities(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    return R.top_cities(_clean(spark, data_dir), flt)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers(_clean(spark, data_dir))


def item_buyers(
    spark: SparkSession,
    data_dir: str,
    level: str = "sub_category",
    value: str = "Chairs",
    flt: SalesFilter | None = None,
) -> DataFrame:
    return R.item_buyers(_clean(spark, data_dir, False), level, value, flt)


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products_by_sales(_clean(spark, data_dir))


def customer_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_product_stats(_clean(spark, data_dir))


def ship_mode_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ship_mode_usage(_clean(spark, data_dir, False))


def top_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sales_lines(_clean(spark, data_dir))


# ------------------------------------------------------------------- supply


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.warehouse_status(read_warehouses(spark, data_dir))


def carrier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.carrier_status(read_carriers(spark, data_dir))


def inventory_levels(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    return S.inventory_levels(
        read_inventory(spark, data_dir), read_warehouses(spark, data_dir), read_order_lines(spark, data_dir), regions
    )


def delay_diagnosis(spark: SparkSession, data_dir: str, flt: SalesFilter | None = None) -> DataFrame:
    """Delays beside each warehouse; a filter's dates bound the orders, its regions orders and warehouses."""
    warehouses = _in_regions(read_warehouses(spark, data_dir), flt.regions if flt else ())
    return S.delay_diagnosis(apply_filter(_clean(spark, data_dir, False), flt), warehouses)


def warehouse_routing(spark: SparkSession, data_dir: str, regions: tuple[str, ...] = ()) -> DataFrame:
    return S.warehouse_routing(_clean(spark, data_dir, False), _in_regions(read_warehouses(spark, data_dir), regions))


def _in_regions(df: DataFrame, regions: tuple[str, ...]) -> DataFrame:
    return df.where(F.col("region").isin(list(regions))) if regions else df


def delay_causes(
    spark: SparkSession, data_dir: str, period: tuple[dt.date, dt.date] | None = None, regions: list[str] | None = None
) -> DataFrame:
    """States and ship modes with their delay now and before, and why it may have grown."""
    return find_delay_causes(
        _clean(spark, data_dir), read_warehouses(spark, data_dir), read_inventory(spark, data_dir), period, regions
    )


def route_orders(
    spark: SparkSession, data_dir: str, regions: tuple[str, ...] = (), output_dir: str | None = None
) -> DataFrame:
    """Give the first orders of new sign-ups a warehouse; those that none can serve are also written to a table of their own."""
    out = output_dir or job_folder(spark, "order_routes")
    modes = read_order_lines(spark, data_dir).select("ship_mode").distinct()
    orders = winning_signups(read_signups(spark, data_dir)).where(F.col("product_id").isNotNull()).join(modes, "ship_mode", "left_semi")
    routed = assign_warehouses(_in_regions(orders, regions), read_inventory(spark, data_dir), read_warehouses(spark, data_dir))
    write_parquet(routed, os.path.join(out, "routes"))
    stored = spark.read.parquet(os.path.join(out, "routes"))
    write_parquet(stored.where(F.col("nearness") == "none"), os.path.join(out, "unserved"))
    return stored


def explain_revenue_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every month's revenue change by item, and one readable story per month; return the changes."""
    out = output_dir or job_folder(spark, "revenue_changes")
    write_parquet(revenue_changes(_clean(spark, data_dir)), os.path.join(out, "changes"))
    changes = spark.read.parquet(os.path.join(out, "changes"))
    write_parquet(change_stories(changes), os.path.join(out, "stories"))
    return changes


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stock_coverage(read_inventory(spark, data_dir), _clean(spark, data_dir, False))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

_REV = "CAST(round(sum(sales), 0) AS DECIMAL(28,0))"

CUSTOMER_VALUE_SQL = with_clean(
    f"""SELECT customer_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_spent, count(DISTINCT order_id) AS order_count,
  {sql_div_half_up('sum(sales)', 4, 'count(DISTINCT order_id)', 2)} AS avg_order_value
FROM clean GROUP BY customer_id"""
)

CUSTOMER_LIFETIME_SQL = with_clean(
    """SELECT customer_id, min(order_date) AS first_purchase, max(order_date) AS last_purchase,
  CAST(date_diff('day', min(order_date), max(order_date)) AS INT) AS lifetime_days
FROM clean GROUP BY customer_id"""
)

PURCHASE_FREQUENCY_SQL = with_clean(
    f"""SELECT customer_id, count(DISTINCT order_id) AS order_count,
  CASE WHEN span > 0 THEN {sql_div_half_up('count(DISTINCT order_id) * 36525', 0, 'span * 100', 2)} END
    AS purchase_frequency
FROM clean, (SELECT date_diff('day', min(order_date), max(order_date)) AS span FROM clean) s
GROUP BY customer_id, span"""
)

CUSTOMER_QUARTILE_TIER_SQL = with_clean(
    """, t AS (SELECT customer_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_spent FROM clean
           GROUP BY customer_id HAVING sum(sales) IS NOT NULL)
, q AS (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.25) AS q25,
               quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS q50,
               quantile_cont(CAST(total_spent AS DOUBLE), 0.75) AS q75 FROM t)
SELECT customer_id, total_spent,
  CASE WHEN CAST(total_spent AS DOUBLE) <= q25 THEN 'Bronze' WHEN CAST(total_spent AS DOUBLE) <= q50 THEN 'Silver'
       WHEN CAST(total_spent AS DOUBLE) <= q75 THEN 'Gold' ELSE 'Platinum' END AS spend_tier
FROM t, q"""
)

SHIPPING_FEATURES_SQL = with_clean(
    """SELECT order_id, CAST(d AS INT) AS delay_days,
  CASE WHEN d <= 2 THEN 'Fast' WHEN d <= 5 THEN 'Normal' ELSE 'Slow' END AS speed, d > 5 AS is_delayed
FROM (SELECT order_id, date_diff('day', min(order_date), min(ship_date)) AS d FROM clean
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY order_id)"""
)

CALENDAR_FEATURES_SQL = with_clean(
    """SELECT order_id, CAST(year(d) AS INT) AS order_year, CAST(month(d) AS INT) AS order_month,
  strftime(d, '%B') AS month_name, 'Q' || quarter(d) AS quarter
FROM (SELECT order_id, min(order_date) AS d FROM clean WHERE order_date IS NOT NULL GROUP BY order_id)"""
)

LINE_FEATURES_SQL = with_clean(
    """SELECT row_id, sales, CASE WHEN sales < 100 THEN 'Low' WHEN sales < 500 THEN 'Medium' ELSE 'High' END AS sale_size,
  CASE WHEN sales >= 500 THEN 'Yes' ELSE 'No' END AS high_value
FROM clean WHERE sales IS NOT NULL"""
)

PRODUCT_FEATURES_SQL = with_clean(
    """SELECT product_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales, count(DISTINCT order_id) AS order_count,
  count(*) AS line_count
FROM clean GROUP BY product_id"""
)

_AFFINITY_CTE = """
, cat_spend AS (SELECT customer_id, category, sum(sales) AS s FROM clean WHERE category IS NOT NULL
                GROUP BY ALL HAVING sum(sales) IS NOT NULL)
, affinity AS (SELECT customer_id, arg_min(category, (-s, category)) AS category_affinity FROM cat_spend GROUP BY ALL)"""

CUSTOMER_PROFILE_TABLE_SQL = with_clean(
    f"""{_AFFINITY_CTE}
, base AS (SELECT customer_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_spent, count(DISTINCT order_id) AS order_count,
             CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM clean)) AS INT) AS days_since_last
           FROM clean GROUP BY customer_id)
SELECT customer_id, total_spent, order_count, days_since_last,
  CASE WHEN total_spent IS NULL THEN NULL WHEN total_spent < 2000 THEN 'Bronze' WHEN total_spent < 5000 THEN 'Silver'
       ELSE 'Gold' END AS clv_tier,
  CASE WHEN days_since_last IS NULL THEN NULL WHEN days_since_last < 90 THEN 'Active'
       WHEN days_since_last < 180 THEN 'Warm' ELSE 'Cold' END AS recency_tier,
  CASE WHEN order_count < 3 THEN 'Low' WHEN order_count < 6 THEN 'Medium' ELSE 'High' END AS frequency_tier,
  coalesce(category_affinity, 'Unknown') AS category_affinity
FROM base LEFT JOIN affinity USING (customer_id)"""
)

CUSTOMER_SUBCATEGORY_STATS_SQL = with_clean(
    """SELECT customer_id, sub_category, count(*) AS lines, CAST(sum(sales) AS DECIMAL(28,4)) AS spend,
  CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM clean)) AS INT) AS days_since
FROM clean GROUP BY customer_id, sub_category"""
)

FILTER_DOMAINS_SQL = with_clean(
    """SELECT DISTINCT 'segment' AS domain, segment AS value FROM clean WHERE segment IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region FROM clean WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'customer_id', customer_id FROM clean WHERE customer_id IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM clean WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM clean WHERE sub_category IS NOT NULL
UNION ALL SELECT 'min_date', strftime(min(order_date), '%Y-%m-%d') FROM clean
UNION ALL SELECT 'max_date', strftime(max(order_date), '%Y-%m-%d') FROM clean"""
)

KPIS_SQL = with_clean(
    f"""SELECT orders, revenue, {sql_div_half_up('revenue', 0, 'orders', 2)} AS revenue_per_order, customers,
  {sql_div_half_up('revenue', 0, 'customers', 2)} AS revenue_per_customer
FROM (SELECT count(DISTINCT order_id) AS orders, {_REV} AS revenue, count(DISTINCT customer_id) AS customers FROM clean)"""
)

MONTHLY_REVENUE_SQL = with_clean(
    f"""SELECT strftime(order_date, '%Y-%m') AS year_month, {_REV} AS revenue FROM clean
WHERE order_date IS NOT NULL GROUP BY ALL"""
)

REVENUE_BY_CATEGORY_SQL = with_clean(f"SELECT category, {_REV} AS revenue FROM clean GROUP BY ALL")

REVENUE_BY_SEGMENT_SQL = with_clean(
    f"SELECT segment, {_REV} AS revenue, count(DISTINCT order_id) AS orders FROM clean GROUP BY ALL"
)

TOP_SUB_CATEGORIES_SQL = with_clean(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, sub_category, category) AS INT) AS rank,
  sub_category, category, revenue
FROM (SELECT sub_category, category, {_REV} AS revenue FROM clean GROUP BY ALL)
QUALIFY rank <= 10"""
)

CLV_BY_SEGMENT_SQL = with_clean(
    f"""SELECT segment, customers, revenue, {sql_div_half_up('revenue', 0, 'customers', 0)} AS revenue_per_customer
FROM (SELECT segment, count(DISTINCT customer_id) AS customers, {_REV} AS revenue FROM clean GROUP BY ALL)"""
)

_BY_STATE = f"""
, by_state AS (SELECT state, region, {_REV} AS revenue, count(DISTINCT order_id) AS orders,
                 count(DISTINCT customer_id) AS customers,
                 {sql_div_half_up('sum(sales)', 4, 'count(sales)', 2)} AS avg_line_sales
               FROM clean GROUP BY state, region)"""

SALES_BY_STATE_SQL = with_clean(
    f"""{_BY_STATE}
SELECT b.state, region, revenue, orders, customers, avg_line_sales, abbreviation
FROM by_state b LEFT JOIN state_codes s ON s.state = b.state"""
)

TOP_STATES_SQL = with_clean(
    f"""{_BY_STATE}
SELECT CAST(row_number() OVER (ORDER BY CAST(revenue AS DOUBLE) DESC NULLS LAST, state, region) AS INT) AS rank,
  state, region, CAST(revenue AS DOUBLE) AS metric_value
FROM by_state QUALIFY rank <= 10"""
)

TOP_CITIES_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY s DESC, city, state) AS INT) AS rank, city, state,
  CAST(round(s, 0) AS DECIMAL(28,0)) AS revenue
FROM (SELECT city, state, sum(sales) AS s FROM clean GROUP BY ALL HAVING sum(sales) > 1000)
QUALIFY rank <= 20"""
)

TOP_CUSTOMERS_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, customer_id) AS INT) AS rank, customer_id, customer_name,
  CAST(round(s, 0) AS DECIMAL(28,0)) AS revenue
FROM (SELECT customer_id, sum(sales) AS s, arg_max_null(customer_name, row_id) AS customer_name FROM clean GROUP BY ALL)
QUALIFY rank <= 100"""
)

ITEM_BUYERS_SQL = with_clean(
    """SELECT customer_id, arg_max_null(customer_name, row_id) AS customer_name FROM clean
WHERE customer_id IN (SELECT customer_id FROM clean WHERE sub_category = 'Chairs')
GROUP BY customer_id"""
)

TOP_PRODUCTS_BY_SALES_SQL = with_clean(
    f"""SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS INT) AS rank,
  product_id, product_name, total_sales, {sql_div_half_up('total_sales', 4, 'n', 2)} AS avg_price,
  CASE WHEN n = 0 THEN NULL WHEN CAST(total_sales AS DOUBLE) / n < 50 THEN 'Budget'
       WHEN CAST(total_sales AS DOUBLE) / n < 200 THEN 'Mid' ELSE 'Premium' END AS price_tier
FROM (SELECT product_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales, count(sales) AS n,
        min(product_name) AS product_name FROM clean GROUP BY ALL)
QUALIFY rank <= 200"""
)

CUSTOMER_PRODUCT_STATS_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id, product_id) AS INT) AS rank,
  customer_id, product_id, spend
FROM (SELECT customer_id, product_id, CAST(sum(sales) AS DECIMAL(28,4)) AS spend FROM clean GROUP BY ALL
      HAVING sum(sales) > 500)
QUALIFY rank <= 500"""
)

SHIP_MODE_USAGE_SQL = with_clean(
    "SELECT ship_mode, count(DISTINCT order_id) AS orders FROM clean GROUP BY ALL"
)

TOP_SALES_LINES_SQL = with_clean(
    """SELECT CAST(row_number() OVER (ORDER BY sales DESC, row_id) AS INT) AS rank, row_id, order_id, product_id, sales
FROM clean WHERE sales IS NOT NULL QUALIFY rank <= 20"""
)

_LOAD_PCT = sql_div_half_up("current_load * 100", 0, "capacity", 1)

WAREHOUSE_STATUS_SQL = f"""
SELECT warehouse_id, warehouse_name, region, {_LOAD_PCT} AS load_pct,
  CASE WHEN {_LOAD_PCT} < 80 THEN 'Available' WHEN {_LOAD_PCT} < 95 THEN 'Near capacity' ELSE 'At capacity' END AS status,
  CAST(capacity - current_load AS INT) AS free_capacity,
  {sql_div_half_up('loading_queue', 0, 'staff_on_shift', 2)} AS queue_per_staff
FROM warehouses"""

CARRIER_STATUS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_delay_days DESC, carrier_id) AS INT) AS rank, carrier_id, carrier_name,
  active_trucks, avg_delay_days
FROM carriers"""

INVENTORY_LEVELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock DESC, inventory_id) AS INT) AS rank, inventory_id, warehouse_name, region,
  i.product_id, product_name, stock, reserved, incoming, CAST(stock - reserved AS INT) AS available
FROM inventory i JOIN warehouses w USING (warehouse_id)
LEFT JOIN (SELECT product_id, min(product_name) AS product_name FROM order_lines GROUP BY ALL) p USING (product_id)
QUALIFY rank <= 200"""

DELAY_DIAGNOSIS_SQL = with_clean(
    f"""
, per_order AS (SELECT region, order_id, date_diff('day', min(order_date), min(ship_date)) AS d FROM clean
                WHERE region IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL)
, per_region AS (SELECT region, {sql_div_half_up('sum(d)', 0, 'count(*)', 2)} AS avg_delay_days, count(*) AS orders
                 FROM per_order GROUP BY ALL)
SELECT warehouse_id, w.region, avg_delay_days, CAST(coalesce(orders, 0) AS BIGINT) AS orders, current_load,
  staff_on_shift, loading_queue
FROM warehouses w LEFT JOIN per_region r ON r.region = w.region"""
)

WAREHOUSE_ROUTING_SQL = with_clean(
    f"""
, ws AS (SELECT warehouse_id, region, {_LOAD_PCT} AS load_pct, CAST(capacity - current_load AS INT) AS free_capacity,
           CASE WHEN {_LOAD_PCT} < 80 THEN 'Available' WHEN {_LOAD_PCT} < 95 THEN 'Near capacity'
                ELSE 'At capacity' END AS status FROM warehouses)
, best AS (SELECT * FROM ws QUALIFY row_number() OVER (PARTITION BY region ORDER BY load_pct NULLS LAST, warehouse_id) = 1)
SELECT s.state, s.region, warehouse_id, load_pct, free_capacity, status
FROM (SELECT DISTINCT state, region FROM clean WHERE region IS NOT NULL) s JOIN best ON best.region = s.region"""
)

STOCK_COVERAGE_SQL = with_clean(
    """
, st AS (SELECT product_id, sum(stock) AS stock, sum(stock - reserved) AS available, sum(incoming) AS incoming,
           count(DISTINCT warehouse_id) AS warehouses FROM inventory GROUP BY ALL)
, so AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM clean GROUP BY ALL)
SELECT coalesce(st.product_id, so.product_id) AS product_id, CAST(coalesce(stock, 0) AS BIGINT) AS stock,
  CAST(coalesce(available, 0) AS BIGINT) AS available, CAST(coalesce(incoming, 0) AS BIGINT) AS incoming,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(warehouses, 0) AS BIGINT) AS warehouses
FROM st FULL JOIN so ON st.product_id = so.product_id"""
)

_ITEMS = "\nUNION ALL ".join(
    f"SELECT date_trunc('month', order_date) AS m, '{d}' AS dimension, {d} AS item, sales FROM clean WHERE order_date IS NOT NULL" for d in DIMENSIONS
)

EXPLAIN_REVENUE_CHANGES_SQL = with_clean(
    f""", i AS ({_ITEMS})
, s AS (SELECT m, dimension, item, coalesce(sum(sales), 0) AS rev FROM i GROUP BY ALL)
, b AS (SELECT m, dimension, item, 0 AS prev, rev FROM s UNION ALL SELECT m + INTERVAL 1 MONTH, dimension, item, rev, 0 FROM s)
, c AS (SELECT m, dimension, item, sum(prev) AS prev, sum(rev) AS rev FROM b
        WHERE m > (SELECT min(m) FROM i) AND m <= (SELECT max(m) FROM i) GROUP BY ALL)
, t AS (SELECT *, sum(rev - prev) OVER (PARTITION BY m, dimension) < 0 AS fell FROM c)
SELECT strftime(m, '%Y-%m') AS month, dimension, item, CAST(prev AS DECIMAL(28,4)) AS previous_revenue,
  CAST(rev AS DECIMAL(28,4)) AS revenue, CAST(rev - prev AS DECIMAL(28,4)) AS change,
  CAST(row_number() OVER (PARTITION BY m, dimension
    ORDER BY CASE WHEN fell THEN rev - prev ELSE prev - rev END, item NULLS LAST) AS INT) AS driver_rank
FROM t"""
)

DELAY_CAUSES_SQL = with_clean(
    """, l AS (SELECT * FROM clean WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND state IS NOT NULL
       AND region IS NOT NULL AND ship_mode IS NOT NULL)
, e AS (SELECT max(order_date) AS last FROM l)
, stocked AS (SELECT DISTINCT region, product_id FROM (
    SELECT warehouse_id, product_id FROM inventory GROUP BY ALL HAVING sum(stock - reserved) > 0) JOIN warehouses USING (warehouse_id))
, o AS (SELECT state, region, ship_mode, order_id, min(order_date) AS d, date_diff('day', min(order_date), min(ship_date)) AS delay,
          count(*) AS n, count(*) FILTER ((region, product_id) NOT IN (SELECT (region, product_id) FROM stocked)) AS missing
        FROM l GROUP BY ALL)
, g AS (SELECT state, region, ship_mode, count(*) FILTER (d > last - 90) AS orders, avg(delay) FILTER (d > last - 90) AS now,
          avg(delay) FILTER (d <= last - 90) AS earlier,
          100.0::DOUBLE * sum(missing) FILTER (d > last - 90) / sum(n) FILTER (d > last - 90) AS missing
        FROM o, e GROUP BY ALL HAVING count(*) FILTER (d > last - 90) > 0)
, w AS (SELECT region, 100.0::DOUBLE * sum(current_load) / nullif(sum(capacity), 0) AS load,
          sum(loading_queue)::DOUBLE / nullif(sum(staff_on_shift), 0) AS queue FROM warehouses GROUP BY region)
SELECT state, g.region, ship_mode, orders, now AS avg_delay_days, earlier AS earlier_avg_delay_days, load AS load_pct,
  queue AS queue_per_staff, missing AS missing_stock_pct,
  CASE WHEN now IS NULL OR earlier IS NULL OR now <= earlier THEN NULL WHEN w.region IS NULL THEN 'no_warehouse'
    WHEN load >= 80 THEN 'warehouse_load' WHEN queue >= 3 THEN 'staff' WHEN missing >= 50 THEN 'stock' ELSE 'unknown' END AS cause
FROM g LEFT JOIN w ON w.region = g.region"""
)
