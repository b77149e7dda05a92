"""Where shipping has become slower, and what in the region's warehouses may explain it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.scalars import with_row

PERIOD_DAYS = 90
GROUP = ["state", "region", "ship_mode"]
# From these values on, a figure counts as the cause.
HIGH_LOAD_PCT, LONG_QUEUE_PER_STAFF, MUCH_MISSING_PCT = 80, 3, 50


def stocked_products(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """region, product_id of products that a warehouse of the region has in stock above what is reserved."""
    free = (
        inventory.groupBy("warehouse_id", "product_id")
        .agg(F.sum(F.col("stock") - F.col("reserved")).alias("_free"))
        .where(F.col("_free") > 0)
    )
    return free.join(warehouses.select("warehouse_id", "region"), "warehouse_id").select("region", "product_id").distinct()


def delay_causes(
    lines: DataFrame,
    warehouses: DataFrame,
    inventory: DataFrame,
    period: tuple[dt.date, dt.date] | None = None,
    regions: list[str] | None = None,
) -> DataFrame:
    """Mean delay of each state, region and ship mode in a period and before it, warehouse figures and the likely cause.

    The period defaults to the latest order date and the 89 days before it. Lines without both dates, state, region and ship
    mode are left out. ``cause`` is null where the delay has not grown.
    """
    known = lines.dropna(subset=["order_date", "ship_date", *GROUP])
    if period:
        bounds = lines.sparkSession.createDataFrame([period], "_start date, _end date")
    else:
        bounds = known.agg(F.date_sub(F.max("order_date"), PERIOD_DAYS - 1).alias("_start"), F.max("order_date").alias("_end"))
    if regions:
        known = known.where(F.col("region").isin(list(regions)))
    stocked = stocked_products(inventory, warehouses).withColumn("_stocked", F.lit(True))
    orders = (
        known.join(stocked, ["region", "product_id"], "left")
        .groupBy(*GROUP, "order_id")
        .agg(
            F.min("order_date").alias("_ordered"),
            F.datediff(F.min("ship_date"), F.min("order_date")).alias("_delay"),
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(F.col("_stocked").isNull()).alias("_missing"),
        )
        .transform(with_row(bounds))
    )
    now, earlier = F.col("_ordered").between(F.col("_start"), F.col("_end")), F.col("_ordered") < F.col("_start")
    groups = (
        orders.groupBy(*GROUP)
        .agg(
            F.count_if(now).alias("orders"),
            F.avg(F.when(now, F.col("_delay"))).alias("avg_delay_days"),
            F.avg(F.when(earlier, F.col("_delay"))).alias("earlier_avg_delay_days"),
            F.sum(F.when(now, F.col("_lines"))).alias("_lines"),
            F.sum(F.when(now, F.col("_missing"))).alias("_missing"),
        )
        .where(F.col("orders") > 0)
    )
    total = lambda c: F.sum(c).cast("double")
    loads = warehouses.groupBy("region").agg(
        F.try_divide(total("current_load") * 100, total("capacity")).alias("load_pct"),
        F.try_divide(total("loading_queue"), total("staff_on_shift")).alias("queue_per_staff"),
        F.lit(True).alias("_served"),
    )
    cause = (
        F.when(F.col("_served").isNull(), "no_warehouse")
        .when(F.col("load_pct") >= HIGH_LOAD_PCT, "warehouse_load")
        .when(F.col("queue_per_staff") >= LONG_QUEUE_PER_STAFF, "staff")
        .when(F.col("missing_stock_pct") >= MUCH_MISSING_PCT, "stock")
        .otherwise("unknown")
    )
    return (
        groups.join(loads, "region", "left")
        .withColumn("missing_stock_pct", F.col("_missing") * F.lit(100.0) / F.col("_lines"))
        .select(
            *GROUP,
            "orders",
            "avg_delay_days",
            "earlier_avg_delay_days",
            "load_pct",
            "queue_per_staff",
            "missing_stock_pct",
            F.when(F.col("avg_delay_days") > F.col("earlier_avg_delay_days"), cause).alias("cause"),
        )
    )
