"""Per-customer, per-order, per-line and per-product features.

All inputs are clean lines. Aggregations key on the entity (customer,
order, product) and rely on map-side partial aggregation, which keeps a
customer holding a tenth of all lines from landing whole in one task.
Data-wide scalars (the date span, the latest order date) are one-row results
attached as scalar subqueries instead of values collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import full_month_name, quarter_label
from shelfmark.functions.rounding import decimal_div_half_up, ratio_half_up
from shelfmark.functions.tiers import (
    CLV_TIERS,
    FREQUENCY_TIERS,
    RECENCY_TIERS,
    SALE_SIZE,
    SHIPPING_SPEED,
    Bands,
    assign_tier,
)
from shelfmark.operators.stats import exact_percentiles
from shelfmark.functions.scalars import with_row

DAYS_PER_YEAR_X100 = 36525  # 365.25 days per year, times 100


def customer_value(lines: DataFrame) -> DataFrame:
    """total_spent, order_count and avg_order_value (2 dp) per customer of the lines."""
    agg = lines.groupBy("customer_id").agg(
        F.sum("sales").cast("decimal(28,4)").alias("total_spent"),
        F.countDistinct("order_id").alias("order_count"),
    )
    return agg.select(
        "customer_id",
        "total_spent",
        "order_count",
        decimal_div_half_up("total_spent", 4, "order_count", 2).alias("avg_order_value"),
    )


def customer_lifetime(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase"), F.max("order_date").alias("last_purchase")
    )
    return agg.withColumn("lifetime_days", F.datediff("last_purchase", "first_purchase").cast("int"))


def date_span(lines: DataFrame) -> DataFrame:
    """One row: span_days between the earliest and latest order date of all lines."""
    return lines.agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("span_days"))


def orders_per_year() -> Column:
    """``order_count`` per year of ``span_days``, 2 dp; null when the span is 0."""
    per_year = ratio_half_up(F.col("order_count") * F.lit(DAYS_PER_YEAR_X100), F.col("span_days") * F.lit(100), 2)
    return F.when(F.col("span_days") > 0, per_year)


def purchase_frequency(lines: DataFrame) -> DataFrame:
    """Distinct orders per year of the whole data span, 2 dp; null when the span is 0."""
    orders = lines.groupBy("customer_id").agg(F.countDistinct("order_id").alias("order_count"))
    return orders.transform(with_row(date_span(lines))).select(
        "customer_id", "order_count", orders_per_year().alias("purchase_frequency")
    )


def customer_quartile_tier(lines: DataFrame) -> DataFrame:
    """Bronze/Silver/Gold/Platinum by the quartile edges of customer totals (closed on the right)."""
    totals = customer_value(lines).where(F.col("total_spent").isNotNull()).select("customer_id", "total_spent")
    edges = exact_percentiles(totals, "total_spent", [0.25, 0.5, 0.75])
    t = F.col("total_spent").cast("double")
    tier = (
        F.when(t <= F.col("p25"), "Bronze")
        .when(t <= F.col("p50"), "Silver")
        .when(t <= F.col("p75"), "Gold")
        .otherwise("Platinum")
    )
    return totals.transform(with_row(edges)).select("customer_id", "total_spent", tier.alias("spend_tier"))


def order_dates(lines: DataFrame) -> DataFrame:
    """order_id with its smallest order and ship date, over lines where both are known."""
    return (
        lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), F.min("ship_date").alias("ship_date"))
    )


def shipping_features(lines: DataFrame, speed: Bands = SHIPPING_SPEED, delayed_after: int = 5) -> DataFrame:
    """delay_days, speed tier and delayed flag per order; negative delays count as fast."""
    delay = F.datediff("ship_date", "order_date")
    return order_dates(lines).select(
        "order_id",
        delay.cast("int").alias("delay_days"),
        assign_tier(delay, speed).alias("speed"),
        (delay > F.lit(delayed_after)).alias("is_delayed"),
    )


def calendar_features(lines: DataFrame) -> DataFrame:
    """Year, month, English month name and quarter label per order (smallest order date)."""
    first = lines.where(F.col("order_date").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("d"))
    return first.select(
        "order_id",
        F.year("d").alias("order_year"),
        F.month("d").alias("order_month"),
        full_month_name("d").alias("month_name"),
        quarter_label("d").alias("quarter"),
    )


def line_features(lines: DataFrame, size: Bands = SALE_SIZE, high_value_at: float = 500) -> DataFrame:
    return lines.where(F.col("sales").isNotNull()).select(
        "row_id",
        "sales",
        assign_tier("sales", size).alias("sale_size"),
        F.when(F.col("sales") >= F.lit(high_value_at), "Yes").otherwise("No").alias("high_value"),
    )


def product_features(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.sum("sales").cast("decimal(28,4)").alias("total_sales"),
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def latest_order_date(lines: DataFrame) -> DataFrame:
    """One row ``as_of``: the latest order date of the lines."""
    return lines.agg(F.max("order_date").alias("as_of"))


def category_affinity(lines: DataFrame) -> DataFrame:
    """customer_id, category_affinity: the category with the largest spend, ties by name.

    The arg-max is a ``min`` over (negated spend, name) structs, an ordinary
    partial aggregation rather than a sort per customer.
    """
    spend = (
        lines.where(F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("sales").alias("_spend"))
        .where(F.col("_spend").isNotNull())
    )
    return spend.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("_spend")).alias("k"), F.col("category").alias("c")))["c"].alias("category_affinity")
    )


def customer_profile_table(
    lines: DataFrame,
    as_of: DataFrame | None = None,
    clv: Bands = CLV_TIERS,
    recency: Bands = RECENCY_TIERS,
    frequency: Bands = FREQUENCY_TIERS,
) -> DataFrame:
    """Spend, orders, recency and the three tiers plus category affinity per customer."""
    as_of_df = as_of if as_of is not None else latest_order_date(lines)
    base = lines.groupBy("customer_id").agg(
        F.sum("sales").cast("decimal(28,4)").alias("total_spent"),
        F.countDistinct("order_id").alias("order_count"),
        F.max("order_date").alias("_last"),
    )
    prof = base.transform(with_row(as_of_df)).withColumn(
        "days_since_last", F.datediff("as_of", "_last").cast("int")
    )
    aff = category_affinity(lines)
    return prof.join(aff, "customer_id", "left").select(
        "customer_id",
        "total_spent",
        "order_count",
        "days_since_last",
        assign_tier("total_spent", clv).alias("clv_tier"),
        assign_tier("days_since_last", recency).alias("recency_tier"),
        assign_tier("order_count", frequency).alias("frequency_tier"),
        F.coalesce(F.col("category_affinity"), F.lit("Unknown")).alias("category_affinity"),
    )


def customer_subcategory_stats(lines: DataFrame, as_of: DataFrame | None = None) -> DataFrame:
    """Lines, spend and days since the last purchase per (customer, sub-category)."""
    as_of_df = as_of if as_of is not None else latest_order_date(lines)
    agg = lines.groupBy("customer_id", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast("decimal(28,4)").alias("spend"),
        F.max("order_date").alias("_last"),
    )
    return agg.transform(with_row(as_of_df)).select(
        "customer_id",
        "sub_category",
        "lines",
        "spend",
        F.datediff("as_of", "_last").cast("int").alias("days_since"),
    )


def segment_features(lines: DataFrame) -> DataFrame:
    """The four K-means features per customer: total_spent, order_count,
    avg_order_value (2 dp) and purchase_frequency (2 dp)."""
    frequency = F.when(F.col("customer_id").isNotNull(), orders_per_year())
    return customer_value(lines).transform(with_row(date_span(lines))).select(
        "customer_id", "total_spent", "order_count", "avg_order_value", frequency.alias("purchase_frequency")
    )
