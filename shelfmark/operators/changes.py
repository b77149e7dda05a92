"""Where a month's revenue change came from.

Each month is set beside the one before it, for every item of several dimensions
(category, customer, state and so on). Lines are summed once per month, dimension and item; a sum then
counts as revenue of its own month and as previous revenue of the next, so no month is joined with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.scalars import with_row
from shelfmark.operators.numbering import number_rows

DIMENSIONS = ("category", "sub_category", "segment", "region", "state", "customer_id", "product_id")


def revenue_changes(lines: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """month, dimension, item, previous_revenue, revenue, change, driver_rank for items with a line in either month.

    ``driver_rank`` orders the items of a month and dimension by how much they moved the month's total in the
    direction it went. Ranks come from one numbering of all rows, so a month with very many customers is spread
    over the cluster like any other.
    """
    items = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("item")) for d in dimensions])
    sums = (
        lines.where(F.col("order_date").isNotNull())
        .select(F.trunc("order_date", "month").alias("month"), "sales", F.explode(items).alias("_i"))
        .groupBy("month", "_i.dimension", "_i.item")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("sum"))
    )
    none = F.lit(0).cast("decimal(28,4)")
    both = F.array(
        F.struct("month", none.alias("previous"), F.col("sum").alias("own")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("sum").alias("previous"), none.alias("own")),
    )
    span = lines.agg(F.trunc(F.min("order_date"), "month").alias("_first"), F.trunc(F.max("order_date"), "month").alias("_last"))
    compared = (
        sums.select("dimension", "item", F.explode(both).alias("_m"))
        .groupBy("_m.month", "dimension", "item")
        .agg(F.sum("_m.previous").cast("decimal(28,4)").alias("previous_revenue"), F.sum("_m.own").cast("decimal(28,4)").alias("revenue"))
        .transform(with_row(span))
        .where((F.col("month") > F.col("_first")) & (F.col("month") <= F.col("_last")))
        .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(28,4)"))
        .drop("_first", "_last")
    )
    total = compared.where(F.col("dimension") == dimensions[0]).groupBy("month").agg((F.sum("change") < 0).alias("_fell"))
    ordered = compared.join(total, "month").withColumns(
        {"_by": F.when(F.col("_fell"), F.col("change")).otherwise(-F.col("change")), "_unnamed": F.col("item").isNull()}
    )
    numbered = number_rows(ordered, ["month", "dimension", "_by", "_unnamed", "item"], "_n")
    firsts = numbered.groupBy("month", "dimension").agg(F.min("_n").alias("_start"))
    return numbered.join(firsts, ["month", "dimension"]).select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "dimension",
        "item",
        "previous_revenue",
        "revenue",
        "change",
        (F.col("_n") - F.col("_start") + 1).cast("int").alias("driver_rank"),
    )


def change_stories(changes: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """month, story: one sentence per month with its total change and the largest driver in each dimension."""
    first = F.col("driver_rank") == 1
    place = F.array_position(F.array(*map(F.lit, dimensions)), F.col("dimension"))
    amount = lambda c: F.format_number(c.cast("double"), 2)
    driver = F.concat(
        F.translate("dimension", "_", " "), F.lit(" "), F.coalesce("item", F.lit("(none)")), F.lit(" ("), amount(F.col("change")), F.lit(")")
    )
    in_total = F.col("dimension") == dimensions[0]
    months = changes.groupBy("month").agg(
        F.sum(F.when(in_total, F.col("previous_revenue"))).alias("_before"),
        F.sum(F.when(in_total, F.col("revenue"))).alias("_now"),
        F.array_sort(F.collect_list(F.when(first, F.struct(place.alias("place"), driver.alias("driver"))))).alias("_d"),
    )
    went = F.when(F.col("_now") < F.col("_before"), "fell").when(F.col("_now") > F.col("_before"), "rose").otherwise("stayed")
    return months.select(
        "month",
        F.concat(
            F.lit("Revenue "), went, F.lit(" from "), amount(F.col("_before")), F.lit(" to "), amount(F.col("_now")),
            F.lit(". Largest drivers: "), F.array_join(F.col("_d.driver"), ", "), F.lit("."),
        ).alias("story"),
    )
