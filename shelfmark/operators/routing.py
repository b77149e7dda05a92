"""Giving each new order a warehouse that still has its product.

An order's choice depends on the earlier orders of the same product, so each product's orders are read in sequence.
They stream through a sorted partition: a task holds one product's remaining units per warehouse, never its orders.
Only as many orders as there are free units take part; the others are told apart by their number and get nothing. Different products are
independent and run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.numbering import number_rows

NEARNESS = ("state", "region", "other")


def free_units(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """product_id and ``places``: the warehouses with free units, the least loaded first."""
    units = inventory.groupBy("product_id", "warehouse_id").agg(F.sum(F.col("stock") - F.col("reserved")).cast("long").alias("units"))
    load = F.try_divide(F.col("current_load").cast("double"), F.col("capacity").cast("double"))
    place = F.struct(load.isNull().alias("unknown"), load.alias("load"), "warehouse_id", "state", "region", "units")
    return (
        units.where(F.col("units") > 0)
        .join(warehouses, "warehouse_id")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list(place)).alias("places"))
    )


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    product, left = None, {}
    for batch in batches:
        served = []
        for order in batch.itertuples(index=False):
            if order.product_id != product:
                product = order.product_id
                left = {p["warehouse_id"]: p["units"] for p in order.places} if order.places is not None else {}
            best = None
            for p in order.places if left else ():
                if p["warehouse_id"] in left:
                    near = 0 if order.state is not None and p["state"] == order.state else 1
                    if near and (order.region is None or p["region"] != order.region):
                        near = 2
                    if best is None or near < best[0]:  # places come in order of load
                        best = near, p["warehouse_id"]
            if best is None:
                served.append(("none", None, None))
                continue
            units = left.pop(best[1]) - 1
            if units:
                left[best[1]] = units
            served.append((NEARNESS[best[0]], best[1], units))
        out = pd.DataFrame(served, columns=["nearness", "warehouse_id", "units_left"], dtype=object)
        for c in ("warehouse_id", "units_left"):
            out[c] = out[c].astype("Int64")
        yield pd.concat([batch[["signup_id", "customer_id", "product_id"]].reset_index(drop=True), out], axis=1)


def route_orders(orders: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row per order (signup_id, customer_id, product_id, state, region): nearness, warehouse_id, units_left.

    Orders are served by signup_id, each with one unit from a warehouse of its state, else of its
    region, else any other; among those the least loaded, then the smallest id. ``nearness`` is 'none' where no unit is left.
    """
    wanted = number_rows(orders.select("signup_id", "customer_id", "product_id", "state", "region"), ["product_id", "signup_id"], "row")
    stock = free_units(inventory, warehouses).withColumn("units", F.aggregate("places", F.lit(0).cast("long"), lambda n, place: n + place["units"]))
    first = wanted.groupBy("product_id").agg(F.min("row").alias("first")).join(stock, "product_id")
    placed = wanted.join(first, "product_id", "left").withColumn("in_time", F.coalesce(F.col("row") - F.col("first") < F.col("units"), F.lit(False)))
    # Every order takes a unit while there is any, so those after the last unit need no turn.
    late = placed.where("NOT in_time").selectExpr(
        "signup_id", "customer_id", "product_id", "'none' AS nearness", "CAST(NULL AS BIGINT) AS warehouse_id", "CAST(NULL AS BIGINT) AS units_left"
    )
    queued = placed.where("in_time").drop("row", "first", "units", "in_time").repartition("product_id").sortWithinPartitions("product_id", "signup_id")
    return queued.mapInPandas(
        _serve, "signup_id long, customer_id string, product_id string, nearness string, warehouse_id long, units_left long"
    ).unionByName(late)
