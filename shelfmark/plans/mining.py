"""Rule-mining jobs: the fifteen affinity miners, the rule catalog and its views.

Each miner job reads the order lines from ``data_dir``, cleans them and runs
one miner with its default thresholds. Miners that only count distinct orders
skip the copy-removal shuffle, since a repeated identical line cannot change a
distinct count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from shelfmark.operators import affinity as A
from shelfmark.operators.attribute_rules import mine_attributes
from shelfmark.plans.common import load_clean, with_clean
from shelfmark.session import job_folder
from shelfmark.sources.tables import read_order_lines
from shelfmark.sources.writers import read_csv, write_csv, write_parquet


def _lines(spark: SparkSession, data_dir: str, dedupe: bool) -> DataFrame:
    return load_clean(spark, data_dir, dedupe=dedupe)


def segment_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_subcategory(_lines(spark, data_dir, False))


def region_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.region_subcategory(_lines(spark, data_dir, False))


def clv_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clv_subcategory(_lines(spark, data_dir, True))


def pricetier_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pricetier_subcategory(_lines(spark, data_dir, True))


def segment_region_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_region_subcategory(_lines(spark, data_dir, False))


def category_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.category_subcategory(_lines(spark, data_dir, False))


def seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.seasonal(_lines(spark, data_dir, False))


def recency_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recency_subcategory(_lines(spark, data_dir, False))


def combo_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.combo_product(_lines(spark, data_dir, True))


def segment_pricetier(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.segment_pricetier(_lines(spark, data_dir, True))


def subcategory_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subcategory_product(_lines(spark, data_dir, True))


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.product_cooccurrence(_lines(spark, data_dir, False))


def customer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_similarity(_lines(spark, data_dir, False), read_order_lines(spark, data_dir))


def subcategory_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subcategory_complement(_lines(spark, data_dir, False))


def subcat_cross_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.subcat_cross_recommend(_lines(spark, data_dir, False))


def affinity_metrics(
    spark: SparkSession,
    data_dir: str,
    antecedent_cols: tuple[str, ...] = ("segment",),
    consequent_col: str = "sub_category",
) -> DataFrame:
    return A.affinity_metrics(_lines(spark, data_dir, False), antecedent_cols, consequent_col)


def build_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All miners' rules as one catalog, from clean lines that are stored once. Miners of order attributes share one pass."""
    stored = os.path.join(job_folder(spark, "mining"), "clean_lines")
    write_parquet(load_clean(spark, data_dir, whole=True).drop("product_name", "customer_name", "order_date_text", "ship_date_text"), stored)
    clean = spark.read.parquet(stored)
    return A.rule_catalog(
        {
            **mine_attributes(clean),
            "product_cooccurrence": A.product_cooccurrence(clean),
            "subcategory_product": A.subcategory_product(clean),
            "customer_similarity": A.customer_similarity(clean, read_order_lines(spark, data_dir)),
            "subcategory_complement": A.subcategory_complement(clean),
            "subcat_cross_recommend": A.subcat_cross_recommend(clean),
        }
    )


def mine_rule_catalog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mine, deduplicate and number all rules; write the catalog as Parquet and CSV.

    Returns the catalog read back from the written Parquet table, so later
    steps start from stored rules rather than re-running fifteen miners.
    """
    out = output_dir or job_folder(spark, "rule_catalog")
    catalog = build_rule_catalog(spark, data_dir)
    table_dir = os.path.join(out, "rule_catalog")
    write_parquet(catalog, table_dir)
    stored = spark.read.parquet(table_dir)
    write_csv(stored, os.path.join(out, "rule_catalog_csv"))
    return stored


READABLE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("rule_id", "type", "antecedent", "antecedent_product", "consequent", "consequent_product")]
    + [StructField(c, DoubleType()) for c in ("support", "confidence", "lift")]
    + [StructField(c, LongType()) for c in ("co_occurrence", "antecedent_orders")]
    + [StructField("explanation", StringType())]
)


def readable_rule_catalog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The rule catalog with product names and an explanation, written as CSV with a header and read back with its types."""
    names = _lines(spark, data_dir, False).groupBy("product_id").agg(F.min("product_name").alias("name"))
    readable = A.readable_rules(build_rule_catalog(spark, data_dir), names).select(READABLE_SCHEMA.fieldNames())
    path = os.path.join(output_dir or job_folder(spark, "readable_rules"), "rules_csv")
    write_csv(readable, path)
    return read_csv(spark, path, READABLE_SCHEMA, multi_line=True)  # product names may hold line breaks


def rule_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rule_type_counts(build_rule_catalog(spark, data_dir))


def browse_rules(
    spark: SparkSession,
    data_dir: str,
    types: list[str] | None = None,
    min_lift: float = 0.0,
    min_support: float = 0.0,
) -> DataFrame:
    return A.browse_rules(build_rule_catalog(spark, data_dir), types, min_lift, min_support)


def campaign_rules(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    return A.campaign_rules(build_rule_catalog(spark, data_dir), top_n)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) for the miners, over views of the input tables.
# ---------------------------------------------------------------------------


def _round4(num: str, den: str) -> str:
    """Exact half-up rounding of num/den to 4 places; NULL for a zero divisor."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(((2 * CAST({num} AS HUGEINT) * 10000 + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT))) AS DOUBLE) / 10000.0 END"
    )


def _lift_raw(n_ab="n_ab", n_total="n_total", n_a="n_a", n_b="n_b") -> str:
    return (
        f"CASE WHEN CAST({n_a} AS DOUBLE) * CAST({n_b} AS DOUBLE) <> 0 THEN "
        f"CAST({n_ab} AS DOUBLE) * CAST({n_total} AS DOUBLE) / (CAST({n_a} AS DOUBLE) * CAST({n_b} AS DOUBLE)) ELSE 0 END"
    )


def _rule_select(extra_where: str = "TRUE") -> str:
    return f"""
SELECT antecedent, consequent,
  coalesce({_round4('n_ab', 'n_total')}, 0.0) AS support,
  coalesce({_round4('n_ab', 'n_a')}, 0.0) AS confidence,
  coalesce({_round4('CAST(n_ab AS HUGEINT) * n_total', 'CAST(n_a AS HUGEINT) * n_b')}, 0.0) AS lift,
  CAST(n_ab AS BIGINT) AS co_occurrence, CAST(n_a AS BIGINT) AS antecedent_orders
FROM counts
WHERE {extra_where}"""


def _attribute_rules_sql(
    ante: str,
    cons: str,
    min_count: int,
    min_lift: float,
    source: str = "clean",
    extra_ctes: str = "",
    own_pairs_only: bool = False,
) -> str:
    own = ""
    own_join = ""
    if own_pairs_only:
        own = f", own AS (SELECT DISTINCT {ante} AS antecedent, {cons} AS consequent FROM {source})"
        own_join = " SEMI JOIN own USING (antecedent, consequent)"
    body = f"""{extra_ctes}
, src AS (SELECT order_id, {ante} AS antecedent, {cons} AS consequent FROM {source})
, oa AS (SELECT DISTINCT order_id, antecedent FROM src WHERE antecedent IS NOT NULL)
, ob AS (SELECT DISTINCT order_id, consequent FROM src WHERE consequent IS NOT NULL)
, tot AS (SELECT count(DISTINCT order_id) AS n_total FROM {source}){own}
, joint AS (SELECT antecedent, consequent, count(*) AS n_ab FROM oa JOIN ob USING (order_id) GROUP BY ALL)
, na AS (SELECT antecedent, count(*) AS n_a FROM oa GROUP BY ALL)
, nb AS (SELECT consequent, count(*) AS n_b FROM ob GROUP BY ALL)
, counts AS (SELECT * FROM (SELECT * FROM joint{own_join}) j JOIN na USING (antecedent) JOIN nb USING (consequent), tot)
{_rule_select(f"n_ab >= {min_count} AND {_lift_raw()} >= {min_lift}")}"""
    return with_clean(body)


_CLV_CTE = """
, cust_total AS (SELECT customer_id, sum(sales) AS total FROM clean GROUP BY ALL)
, cust_tier AS (SELECT customer_id, CASE WHEN total IS NULL THEN NULL WHEN total < 2000 THEN 'Bronze'
                 WHEN total < 5000 THEN 'Silver' ELSE 'Gold' END AS clv_tier FROM cust_total)
, tiered AS (SELECT clean.*, clv_tier FROM clean LEFT JOIN cust_tier USING (customer_id))"""

_PRICE_CTE = """
, cust_mean AS (SELECT customer_id, avg(sales) AS m FROM clean GROUP BY ALL)
, cust_tier AS (SELECT customer_id, CASE WHEN m IS NULL THEN NULL WHEN m < 50 THEN 'Budget'
                 WHEN m < 200 THEN 'Mid' ELSE 'Premium' END AS price_tier FROM cust_mean)
, tiered AS (SELECT clean.*, price_tier FROM clean LEFT JOIN cust_tier USING (customer_id))"""

_RECENCY_CTE = """
, as_of AS (SELECT max(order_date) AS d FROM clean)
, cust_last AS (SELECT customer_id, max(order_date) AS last_d FROM clean GROUP BY ALL)
, cust_tier AS (SELECT customer_id, CASE WHEN last_d IS NULL THEN NULL
                 WHEN date_diff('day', last_d, d) < 90 THEN 'Active'
                 WHEN date_diff('day', last_d, d) < 270 THEN 'Warm' ELSE 'Cold' END AS recency_tier
                 FROM cust_last, as_of)
, tiered AS (SELECT clean.*, recency_tier FROM clean LEFT JOIN cust_tier USING (customer_id))"""

SEGMENT_SUBCATEGORY_SQL = _attribute_rules_sql("'Segment:' || segment", "'SubCategory:' || sub_category", 5, 0.99)
REGION_SUBCATEGORY_SQL = _attribute_rules_sql("'Region:' || region", "'SubCategory:' || sub_category", 5, 0.99)
CLV_SUBCATEGORY_SQL = _attribute_rules_sql(
    "'CLV_Tier:' || clv_tier", "'SubCategory:' || sub_category", 5, 0.99, "tiered", _CLV_CTE
)
SEGMENT_REGION_SUBCATEGORY_SQL = _attribute_rules_sql(
    "'Segment:' || segment || '+Region:' || region", "'SubCategory:' || sub_category", 5, 0.99
)
CATEGORY_SUBCATEGORY_SQL = _attribute_rules_sql(
    "'Category:' || category", "'SubCategory:' || sub_category", 10, 1.02, own_pairs_only=True
)
SEASONAL_SQL = _attribute_rules_sql(
    "'Month:' || strftime(order_date, '%B')",
    "'SubCategory:' || sub_category",
    10,
    1.05,
    "dated",
    ", dated AS (SELECT * FROM clean WHERE order_date IS NOT NULL)",
)
RECENCY_SUBCATEGORY_SQL = _attribute_rules_sql(
    "'Recency:' || recency_tier", "'SubCategory:' || sub_category", 5, 0.99, "tiered", _RECENCY_CTE
)
COMBO_PRODUCT_SQL = _attribute_rules_sql(
    "segment || '+' || region || '+' || clv_tier", "'Product:' || product_id", 3, 1.5, "tiered", _CLV_CTE
)
SEGMENT_PRICETIER_SQL = _attribute_rules_sql(
    "'Segment:' || segment", "'PriceTier:' || price_tier", 10, 1.05, "tiered", _PRICE_CTE
)

PRICETIER_SUBCATEGORY_SQL = with_clean(
    f"""
, prod_tier AS (SELECT product_id, CASE WHEN avg(sales) IS NULL THEN NULL WHEN avg(sales) < 50 THEN 'Budget'
                 WHEN avg(sales) < 200 THEN 'Mid' ELSE 'Premium' END AS tier FROM clean GROUP BY ALL)
, tiered AS (SELECT order_id, product_id, sub_category, 'PriceTier:' || tier AS antecedent
             FROM clean LEFT JOIN prod_tier USING (product_id))
, joint AS (SELECT antecedent, 'SubCategory:' || sub_category AS consequent, sum(o) AS n_ab FROM (
              SELECT antecedent, product_id, sub_category, count(DISTINCT order_id) AS o FROM tiered
              WHERE antecedent IS NOT NULL AND sub_category IS NOT NULL GROUP BY ALL) GROUP BY ALL)
, na AS (SELECT antecedent, count(DISTINCT order_id) AS n_a FROM tiered WHERE antecedent IS NOT NULL GROUP BY ALL)
, nb AS (SELECT 'SubCategory:' || sub_category AS consequent, count(DISTINCT order_id) AS n_b FROM clean
         WHERE sub_category IS NOT NULL GROUP BY ALL)
, tot AS (SELECT count(DISTINCT order_id) AS n_total FROM clean)
, counts AS (SELECT * FROM joint JOIN na USING (antecedent) JOIN nb USING (consequent), tot)
{_rule_select(f"n_ab >= 5 AND {_lift_raw()} >= 1.0")}"""
)

SUBCATEGORY_PRODUCT_SQL = with_clean(
    f"""
, ranked AS (SELECT sub_category, product_id, row_number() OVER (PARTITION BY sub_category
               ORDER BY s DESC NULLS LAST, product_id) AS r
             FROM (SELECT sub_category, product_id, sum(sales) AS s FROM clean
                   WHERE sub_category IS NOT NULL GROUP BY ALL))
, po AS (SELECT product_id, count(DISTINCT order_id) AS n_ab FROM clean GROUP BY ALL)
, tot AS (SELECT count(DISTINCT order_id) AS n_total FROM clean)
SELECT 'SubCategory:' || sub_category AS antecedent, 'Product:' || product_id AS consequent,
  {_round4('n_ab', 'n_total')} AS support, {_round4('n_ab', 'n_total')} AS confidence,
  1.0 AS lift, CAST(n_ab AS BIGINT) AS co_occurrence, CAST(n_total AS BIGINT) AS antecedent_orders
FROM ranked JOIN po USING (product_id), tot WHERE r <= 20"""
)


def _pair_rules_sql(
    basket: str,
    item: str,
    prefix_a: str,
    prefix_b: str,
    where: str,
    total_sql: str,
    multi_only: bool = False,
) -> str:
    multi = ""
    source = "bi"
    if multi_only:
        multi = ", multi AS (SELECT * FROM bi WHERE basket IN (SELECT basket FROM bi GROUP BY basket HAVING count(*) >= 2))"
        source = "multi"
    return with_clean(
        f"""
, bi AS (SELECT DISTINCT {basket} AS basket, {item} AS item FROM clean WHERE {basket} IS NOT NULL AND {item} IS NOT NULL){multi}
, n AS (SELECT item, count(*) AS n FROM {source} GROUP BY ALL)
, pairs AS (SELECT x.item AS a, y.item AS b, count(*) AS n_ab FROM {source} x JOIN {source} y
            ON x.basket = y.basket AND x.item <> y.item GROUP BY ALL)
, cats AS (SELECT product_id, min(category) AS category FROM clean GROUP BY ALL)
, tot AS ({total_sql})
, counts AS (SELECT '{prefix_a}' || a AS antecedent, '{prefix_b}' || b AS consequent, n_ab, na.n AS n_a, nb.n AS n_b,
             n_total, ca.category AS cat_a, cb.category AS cat_b
             FROM pairs JOIN n na ON na.item = a JOIN n nb ON nb.item = b
             LEFT JOIN cats ca ON ca.product_id = a LEFT JOIN cats cb ON cb.product_id = b, tot)
{_rule_select(where)}"""
    )


PRODUCT_COOCCURRENCE_SQL = _pair_rules_sql(
    "order_id",
    "product_id",
    "Product:",
    "Product:",
    f"n_ab >= 3 AND CAST(n_ab AS DOUBLE) / n_a >= 0.08 AND {_lift_raw()} >= 1.3"
    f" AND NOT ({_lift_raw()} > 10 AND n_ab < 5)"
    f" AND NOT (cat_a IS DISTINCT FROM cat_b AND {_lift_raw()} < 2 AND n_ab < 5)",
    "SELECT count(DISTINCT order_id) AS n_total FROM clean",
)

CUSTOMER_SIMILARITY_SQL = _pair_rules_sql(
    "customer_id",
    "product_id",
    "Bought:",
    "Product:",
    f"n_a >= 3 AND n_b >= 3 AND n_ab >= 3 AND CAST(n_ab AS DOUBLE) / n_a >= 0.05 AND {_lift_raw()} >= 1.3"
    f" AND NOT ({_lift_raw()} > 10 AND n_ab < 3)"
    f" AND NOT (cat_a IS DISTINCT FROM cat_b AND {_lift_raw()} < 2 AND n_ab < 5)",
    "SELECT count(DISTINCT customer_id) AS n_total FROM order_lines",
)

SUBCATEGORY_COMPLEMENT_SQL = _pair_rules_sql(
    "order_id",
    "sub_category",
    "SubCategory:",
    "SubCategory:",
    f"n_ab >= 15 AND CAST(n_ab AS DOUBLE) / n_a >= 0.12 AND {_lift_raw()} >= 1.02",
    "SELECT count(DISTINCT basket) AS n_total FROM multi",
    multi_only=True,
)

SUBCAT_CROSS_RECOMMEND_SQL = with_clean(
    f"""
, bi AS (SELECT DISTINCT order_id AS basket, sub_category AS item FROM clean WHERE sub_category IS NOT NULL)
, pairs AS (SELECT x.item AS a, y.item AS b, count(*) AS n_ab FROM bi x JOIN bi y
            ON x.basket = y.basket AND x.item <> y.item GROUP BY ALL HAVING count(*) >= 15)
, sa AS (SELECT a, sum(n_ab) AS s_a FROM pairs GROUP BY ALL)
, sb AS (SELECT b, sum(n_ab) AS s_b FROM pairs GROUP BY ALL)
, t AS (SELECT sum(n_ab) AS t FROM pairs)
, c AS (SELECT * FROM pairs JOIN sa USING (a) JOIN sb USING (b), t)
SELECT 'SubCategory:' || a AS antecedent, 'SubCategory:' || b AS consequent,
  {_round4('n_ab', 't')} AS support, {_round4('n_ab', 's_a')} AS confidence,
  CASE WHEN CAST(s_b AS DOUBLE) / CAST(t AS DOUBLE) >= 0.001
       THEN {_round4('CAST(n_ab AS HUGEINT) * t', 'CAST(s_a AS HUGEINT) * s_b')}
       ELSE {_round4('n_ab * 1000', 's_a')} END AS lift,
  CAST(n_ab AS BIGINT) AS co_occurrence, CAST(s_a AS BIGINT) AS antecedent_orders
FROM c
WHERE (CAST(n_ab AS DOUBLE) / CAST(s_a AS DOUBLE)) / greatest(CAST(s_b AS DOUBLE) / CAST(t AS DOUBLE), 0.001) >= 1.03"""
)
