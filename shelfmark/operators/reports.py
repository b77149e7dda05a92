"""Sales and customer reports over clean lines, under an optional :class:`SalesFilter`.

Revenue is the sum of non-null sales as decimal, rounded half-up to whole
dollars; ratios use the rounded revenue and exact integer rounding. Top-k
reports order by the measure and a unique tie-breaker, so the cut is
deterministic, and Spark executes them as a partial top-k per task followed
by a small final sort; the rank is numbered over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import iso_date_text, year_month
from shelfmark.functions.filters import SalesFilter, apply_filter
from shelfmark.functions.rounding import decimal_div_half_up, decimal_ratio_half_up, money_half_up
from shelfmark.functions.tiers import PRICE_TIERS, Bands, assign_tier


def _revenue(col: str = "sales") -> Column:
    return money_half_up(F.sum(col), 0)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (which must end in a unique key), ranked 1..k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def kpis(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Distinct orders, revenue, revenue per order, distinct customers, revenue per customer."""
    f = apply_filter(lines, flt)
    agg = f.agg(
        F.countDistinct("order_id").alias("orders"),
        _revenue().alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )
    return agg.select(
        "orders",
        "revenue",
        decimal_div_half_up("revenue", 0, "orders", 2).alias("revenue_per_order"),
        "customers",
        decimal_div_half_up("revenue", 0, "customers", 2).alias("revenue_per_customer"),
    )


def sales_reports(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Every sales report in one pass: report, item, parent, revenue, avg_line_sales, orders, customers.

    Reports are total, month, category, segment, customer, sub_category (within its category), state (within its region)
    and city (within its state). Each line counts under its own values, nulls included; only undated lines have no month.
    """
    none = F.lit(None).cast("string")
    kinds = {
        "total": (F.lit("all"), none),
        "month": (year_month("order_date"), none),
        "category": (F.col("category"), none),
        "segment": (F.col("segment"), none),
        "customer": (F.col("customer_id"), none),
        "sub_category": (F.col("sub_category"), F.col("category")),
        "state": (F.col("state"), F.col("region")),
        "city": (F.col("city"), F.col("state")),
    }
    places = F.array(
        *(F.struct(F.lit(k).alias("report"), item.alias("item"), parent.alias("parent")) for k, (item, parent) in kinds.items())
    )
    rows = apply_filter(lines, flt).select("order_id", "order_date", F.col("customer_id").alias("buyer"), "sales", F.inline(places))
    return (
        rows.where((F.col("report") != "month") | F.col("order_date").isNotNull())
        .groupBy("report", "item", "parent")
        .agg(
            _revenue().alias("revenue"),
            decimal_ratio_half_up(F.sum("sales"), F.count("sales"), 2).cast("decimal(28,2)").alias("avg_line_sales"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("buyer").alias("customers"),
        )
    )


def monthly_revenue(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    f = apply_filter(lines, flt).where(F.col("order_date").isNotNull())
    return f.groupBy(year_month("order_date").alias("year_month")).agg(_revenue().alias("revenue"))


def revenue_by_category(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Revenue per category; each line counts once whatever names its product carries."""
    return apply_filter(lines, flt).groupBy("category").agg(_revenue().alias("revenue"))


def revenue_by_segment(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    return (
        apply_filter(lines, flt)
        .groupBy("segment")
        .agg(_revenue().alias("revenue"), F.countDistinct("order_id").alias("orders"))
    )


def top_sub_categories(lines: DataFrame, flt: SalesFilter | None = None, k: int = 10) -> DataFrame:
    agg = apply_filter(lines, flt).groupBy("sub_category", "category").agg(_revenue().alias("revenue"))
    ranked = top_k(agg, [F.desc_nulls_last("revenue"), F.asc("sub_category"), F.asc("category")], k)
    return ranked.select("rank", "sub_category", "category", "revenue")


def clv_by_segment(lines: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    agg = (
        apply_filter(lines, flt)
        .groupBy("segment")
        .agg(F.countDistinct("customer_id").alias("customers"), _revenue().alias("revenue"))
    )
    return agg.select(
        "segment",
        "customers",
        "revenue",
        decimal_div_half_up("revenue", 0, "customers", 0).alias("revenue_per_customer"),
    )


def sales_by_state(lines: DataFrame, state_codes: DataFrame, flt: SalesFilter | None = None) -> DataFrame:
    """Revenue, orders, customers and mean line sales per (state, region), with abbreviation."""
    agg = (
        apply_filter(lines, flt)
        .groupBy("state", "region")
        .agg(
            _revenue().alias("revenue"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("sales").alias("_sum"),
            F.count("sales").alias("_n"),
        )
    )
    codes = state_codes.select("state", "abbreviation")
    return agg.join(codes, "state", "left").select(
        "state",
        "region",
        "revenue",
        "orders",
        "customers",
        decimal_div_half_up("_sum", 4, "_n", 2).alias("avg_line_sales"),
        "abbreviation",
    )


STATE_METRICS = ("revenue", "orders", "customers", "avg_line_sales")


def top_states(
    lines: DataFrame, state_codes: DataFrame, metric: str = "revenue", flt: SalesFilter | None = None, k: int = 10
) -> DataFrame:
    if metric not in STATE_METRICS:
        raise ValueError(f"metric must be one of {STATE_METRICS}")
    by_state = sales_by_state(lines, state_codes, flt).select(
        "state", "region", F.col(metric).cast("double").alias("metric_value")
    )
    ranked = top_k(by_state, [F.desc_nulls_last("metric_value"), F.asc("state"), F.asc("region")], k)
    return ranked.select("rank", "state", "region", "metric_value")


def top_cities(lines: DataFrame, flt: SalesFilter | None = None, k: int = 20, min_sales: float = 1000) -> DataFrame:
    """Cities grouped with their state (equal names in two states stay apart)."""
    agg = (
        apply_filter(lines, flt)
        .groupBy("city", "state")
        .agg(F.sum("sales").alias("_sum"))
        .where(F.col("_sum") > F.lit(min_sales))
    )
    ranked = top_k(agg, [F.desc("_sum"), F.asc("city"), F.asc("state")], k)
    return ranked.select("rank", "city", "state", money_half_up("_sum", 0).alias("revenue"))


def latest_customer_names(lines: DataFrame) -> DataFrame:
    """customer_id with the name on its line of highest row_id."""
    return lines.groupBy("customer_id").agg(F.max_by("customer_name", "row_id").alias("customer_name"))


def top_customers(lines: DataFrame, k: int = 100) -> DataFrame:
    """Highest total spend, unfiltered; ties by customer_id."""
    agg = lines.groupBy("customer_id").agg(
        F.sum("sales").alias("_sum"), F.max_by("customer_name", "row_id").alias("customer_name")
    )
    ranked = top_k(agg, [F.desc_nulls_last("_sum"), F.asc("customer_id")], k)
    return ranked.select("rank", "customer_id", "customer_name", money_half_up("_sum", 0).alias("revenue"))


ITEM_LEVELS = ("category", "sub_category", "product_id")


def item_buyers(lines: DataFrame, level: str, value: str, flt: SalesFilter | None = None) -> DataFrame:
    """Distinct customers with a filtered line at ``level`` = ``value``, with their latest name."""
    if level not in ITEM_LEVELS:
        raise ValueError(f"level must be one of {ITEM_LEVELS}")
    buyers = apply_filter(lines, flt).where(F.col(level) == F.lit(value)).select("customer_id").distinct()
    return latest_customer_names(lines).join(buyers, "customer_id", "left_semi")


def filter_domains(lines: DataFrame) -> DataFrame:
    """(domain, value) for each filterable column, plus the date bounds."""
    parts = [
        lines.where(F.col(c).isNotNull()).select(F.lit(c).alias("domain"), F.col(c).cast("string").alias("value")).distinct()
        for c in ("segment", "region", "customer_id", "category", "sub_category")
    ]
    bounds = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    dates = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("min_date").alias("domain"), iso_date_text("lo").alias("value")),
                F.struct(F.lit("max_date").alias("domain"), iso_date_text("hi").alias("value")),
            )
        ).alias("d")
    ).select("d.*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(dates)


def top_products_by_sales(lines: DataFrame, k: int = 200, price: Bands = PRICE_TIERS) -> DataFrame:
    agg = lines.groupBy("product_id").agg(
        F.sum("sales").cast("decimal(28,4)").alias("total_sales"),
        F.count("sales").alias("_n"),
        F.min("product_name").alias("product_name"),
    )
    ranked = top_k(agg, [F.desc_nulls_last("total_sales"), F.asc("product_id")], k)
    mean = F.col("total_sales").cast("double") / F.col("_n").cast("double")
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "total_sales",
        decimal_div_half_up("total_sales", 4, "_n", 2).alias("avg_price"),
        assign_tier(F.when(F.col("_n") > 0, mean), price).alias("price_tier"),
    )


def customer_product_stats(lines: DataFrame, k: int = 500, min_spend: float = 500) -> DataFrame:
    agg = (
        lines.groupBy("customer_id", "product_id")
        .agg(F.sum("sales").cast("decimal(28,4)").alias("spend"))
        .where(F.col("spend") > F.lit(min_spend))
    )
    ranked = top_k(agg, [F.desc("spend"), F.asc("customer_id"), F.asc("product_id")], k)
    return ranked.select("rank", "customer_id", "product_id", "spend")


def ship_mode_usage(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ship_mode").agg(F.countDistinct("order_id").alias("orders"))


def top_sales_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(lines.where(F.col("sales").isNotNull()), [F.desc("sales"), F.asc("row_id")], k)
    return ranked.select("rank", "row_id", "order_id", "product_id", "sales")
