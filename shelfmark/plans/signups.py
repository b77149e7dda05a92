"""Sign-up jobs: check a batch of sign-ups, merge it into the warehouse, refresh the segments.

``append_customers`` writes what a batch adds to the warehouse - new locations, orders and order details, and
the rejected orders - and the merged customer table. Nothing already stored is rewritten. The
warehouse is a stored load where the caller names its folder, else it is built from the order lines.
``refresh_segments`` recomputes the customer features over the warehouse with its additions and refits,
saves and returns the K-means segments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import segments as SG
from shelfmark.operators import signups as S
from shelfmark.operators.same_customer import suggest_merges
from shelfmark.plans.common import load_clean, with_clean
from shelfmark.plans.segments import fit_segments, save_segmentation
from shelfmark.plans.warehouse import CLEAN_LINES, latest_load, read_warehouse, warehouse_tables
from shelfmark.session import job_folder
from shelfmark.sources.tables import read_order_lines, read_signups
from shelfmark.sources.writers import write_parquet, write_tables


def _warehouse(spark: SparkSession, data_dir: str, folder: str | None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The warehouse tables and the clean lines behind them."""
    if folder is None:
        return warehouse_tables(spark, data_dir), load_clean(spark, data_dir, dedupe=False)
    return read_warehouse(spark, folder), spark.read.parquet(os.path.join(latest_load(spark, folder), CLEAN_LINES))


def signup_additions(tables: dict[str, DataFrame], lines: DataFrame, signups: DataFrame) -> dict[str, DataFrame]:
    """The merged ``customers``, the new rows of ``locations``, ``orders`` and ``order_details``, and ``rejected_orders``."""
    winners = S.winning_signups(signups)
    accepted, rejected = S.first_orders(winners, tables["ship_modes"])
    return {
        "customers": S.merge_customers(S.customers_from_lines(lines), winners),
        "locations": S.new_locations(tables["locations"], signups),
        "orders": accepted.select(*tables["orders"].columns),
        "order_details": S.new_order_lines(tables["order_details"], accepted),
        "rejected_orders": rejected,
    }


def append_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Write what the sign-ups add to the warehouse; return the merged customers (id, name, segment, source)."""
    out = output_dir or job_folder(spark, "signups")
    tables, lines = _warehouse(spark, data_dir, warehouse_dir)
    write_tables(signup_additions(tables, lines, read_signups(spark, data_dir)), out)
    return spark.read.parquet(os.path.join(out, "customers"))


def merged_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines of the warehouse at the grain the customer features need."""
    orders = orders.groupBy("order_id").agg(F.min(F.struct("order_date", "customer_id")).alias("_o")).select(
        "order_id", "_o.order_date", "_o.customer_id"
    )
    return details.join(orders, "order_id").select(
        F.col("order_detail_id").alias("row_id"), "order_id", "order_date", "customer_id", "sales"
    )


def refresh_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the sign-ups, refit segments on the warehouse with its additions, save model, centers and metrics.

    Every merged customer is segmented; one without orders has null features, which count as 0.
    """
    out = output_dir or job_folder(spark, "refresh")
    tables, lines = _warehouse(spark, data_dir, warehouse_dir)
    write_tables(signup_additions(tables, lines, read_signups(spark, data_dir)), os.path.join(out, "warehouse"))
    new = {name: spark.read.parquet(os.path.join(out, "warehouse", name)) for name in ("customers", "orders", "order_details")}
    customers = new["customers"]
    merged = merged_lines(*(tables[name].unionByName(new[name]) for name in ("orders", "order_details")))
    seg = fit_segments(merged, customers=customers.select("customer_id"))
    save_segmentation(seg, os.path.join(out, "segments"))
    return (
        seg.assigned.join(seg.names, "cluster")
        .join(customers, "customer_id", "left")
        .select("customer_id", "customer_name", "segment", "source", *SG.FEATURES, "cluster", "cluster_name")
    )


def validate_signups(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write accepted sign-ups, mended and ready to merge, to one table and rejected ones with their issues to another; return both."""
    out = output_dir or job_folder(spark, "checked_signups")
    checked = S.validate_signups(read_signups(spark, data_dir), read_order_lines(spark, data_dir))
    write_parquet(checked.withColumn("accepted", F.col("status") != "rejected"), os.path.join(out, "checked"), ["accepted"])
    return spark.read.parquet(os.path.join(out, "checked")).select(
        "signup_id", "customer_id", "customer_name", "city", "state", "postal_code", "status", "issues", "options"
    )


def suggest_customer_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of likely the same customer, and which of them to keep; for a person to decide on."""
    return suggest_merges(read_order_lines(spark, data_dir), read_signups(spark, data_dir))


# Merged customers: the latest line per id, overridden by the last sign-up record of the id (name tidied).
APPEND_CUSTOMERS_SQL = with_clean(
    r""", base AS (
  SELECT customer_id, arg_max_null(customer_name, row_id) AS customer_name, arg_max_null(segment, row_id) AS segment
  FROM clean GROUP BY customer_id),
w AS (
  SELECT customer_id,
         regexp_replace(regexp_replace(arg_max_null(customer_name, signup_id), '^\s+|\s+$', '', 'g'), ' {2,}', ' ', 'g')
           AS customer_name,
         arg_max_null(segment, signup_id) AS segment
  FROM customer_signups GROUP BY customer_id)
SELECT coalesce(w.customer_id, base.customer_id) AS customer_id,
       CASE WHEN w.customer_id IS NOT NULL THEN w.customer_name ELSE base.customer_name END AS customer_name,
       CASE WHEN w.customer_id IS NOT NULL THEN w.segment ELSE base.segment END AS segment,
       CASE WHEN w.customer_id IS NOT NULL THEN 'signup' ELSE 'lines' END AS source
FROM base FULL JOIN w ON base.customer_id = w.customer_id"""
)

VALIDATE_SIGNUPS_SQL = r"""
WITH places AS (SELECT DISTINCT city, state, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS code
                FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL)
, states AS (SELECT city, list_sort(list(DISTINCT state)) AS states FROM places GROUP BY city)
, codes AS (SELECT city, state, min(code) AS code FROM places GROUP BY ALL HAVING count(DISTINCT code) = 1)
, m AS (SELECT s.*, upper(customer_id) AS id, trim(regexp_replace(customer_name, '[\s\x{A0}]+', ' ', 'g')) AS name, states,
          coalesce(state, CASE WHEN len(states) = 1 THEN states[1] END) AS st,
          CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS pc
        FROM customer_signups s LEFT JOIN states USING (city))
, f AS (SELECT m.*, coalesce(pc, code) AS full_code FROM m LEFT JOIN codes ON codes.city = m.city AND codes.state = m.st)
, i AS (SELECT *, list_filter([
    CASE WHEN st IS NULL AND len(states) > 1 THEN 'ambiguous_city' END,
    CASE WHEN full_code IS NULL THEN 'missing_postal' END,
    CASE WHEN st IS NULL AND coalesce(len(states), 0) < 2 THEN 'missing_state' END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM order_lines) THEN 'unknown_product' END,
    CASE WHEN ship_mode IS NOT NULL AND ship_mode NOT IN (SELECT ship_mode FROM order_lines WHERE ship_mode IS NOT NULL)
      THEN 'unknown_ship_mode' END], lambda x: x IS NOT NULL) AS issues FROM f)
SELECT signup_id, id AS customer_id, name AS customer_name, city, st AS state, full_code AS postal_code,
  CASE WHEN len(issues) > 0 THEN 'rejected'
       WHEN (id, name, st, full_code) IS DISTINCT FROM (customer_id, customer_name, state, postal_code) THEN 'corrected'
       ELSE 'clean' END AS status,
  issues, CASE WHEN st IS NULL AND len(states) > 1 THEN states ELSE [] END AS options
FROM i"""

# All pairs of records that match, then the best one of each.
SUGGEST_CUSTOMER_MERGES_SQL = r"""
WITH seen AS (SELECT customer_id, customer_name, postal_code FROM order_lines
              UNION SELECT customer_id, customer_name, postal_code FROM customer_signups)
, n AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM order_lines GROUP BY ALL)
, r AS (SELECT DISTINCT customer_id, coalesce(orders, 0) AS orders FROM seen LEFT JOIN n USING (customer_id))
, w AS (SELECT DISTINCT customer_id, list_filter(regexp_split_to_array(lower(replace(customer_name, '.', '')), '[\s\x{A0}]+'), lambda x: x <> '') AS w
        FROM seen WHERE customer_name IS NOT NULL)
, names AS (SELECT DISTINCT customer_id, w[1] AS f, w[-1] AS l FROM w WHERE len(w) > 0)
, codes AS (SELECT DISTINCT customer_id, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END AS code
            FROM seen WHERE postal_code IS NOT NULL)
, same AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
           FROM names a JOIN names b ON a.l = b.l AND (a.f = b.f OR a.f = left(b.f, 1) OR b.f = left(a.f, 1))
           JOIN codes ca ON ca.customer_id = a.customer_id JOIN codes cb ON cb.customer_id = b.customer_id AND ca.code = cb.code
           UNION SELECT a.customer_id, b.customer_id FROM r a JOIN r b ON lower(a.customer_id) = lower(b.customer_id))
SELECT a AS customer_id, b AS keep_id, CASE WHEN lower(a) = lower(b) THEN 'id' ELSE 'name' END AS matched_by
FROM same JOIN r ra ON ra.customer_id = a JOIN r rb ON rb.customer_id = b
WHERE rb.orders > ra.orders OR (rb.orders = ra.orders AND b < a)
QUALIFY row_number() OVER (PARTITION BY a ORDER BY rb.orders DESC, b) = 1"""
