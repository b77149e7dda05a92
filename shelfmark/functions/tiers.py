"""Labelling numeric values by bands.

A band set is a list of cut points and one more label than cuts. By default
bands are half-open on the right (``value < cut`` falls below the cut); the
outer bands are open-ended, so negative values land in the first band. Null
values stay null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    cuts: tuple[float, ...]
    labels: tuple[str, ...]
    # True: a value equal to a cut belongs to the lower band (value <= cut).
    closed_right: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("a band set needs exactly one more label than cut points")
        if list(self.cuts) != sorted(self.cuts):
            raise ValueError("cut points must be ascending")

    def with_cuts(self, *cuts: float) -> Bands:
        return Bands(tuple(cuts), self.labels, self.closed_right)


# Customer lifetime value on total sales: Bronze < 2000 <= Silver < 5000 <= Gold.
CLV_TIERS = Bands((2000, 5000), ("Bronze", "Silver", "Gold"))
# Days since the last order, graph scale: Active < 90 <= Warm < 180 <= Cold.
RECENCY_TIERS = Bands((90, 180), ("Active", "Warm", "Cold"))
# Days since the last order, rule-miner scale: Active < 90 <= Warm < 270 <= Cold.
MINER_RECENCY_TIERS = Bands((90, 270), ("Active", "Warm", "Cold"))
# Distinct orders: Low < 3 <= Medium < 6 <= High.
FREQUENCY_TIERS = Bands((3, 6), ("Low", "Medium", "High"))
# Mean line sales: Budget < 50 <= Mid < 200 <= Premium.
PRICE_TIERS = Bands((50, 200), ("Budget", "Mid", "Premium"))
# Shipping delay in days: Fast <= 2 < Normal <= 5 < Slow.
SHIPPING_SPEED = Bands((2, 5), ("Fast", "Normal", "Slow"), closed_right=True)
# Line sales: Low < 100 <= Medium < 500 <= High.
SALE_SIZE = Bands((100, 500), ("Low", "Medium", "High"))
# Warehouse load percentage: Available < 80 <= Near capacity < 95 <= At capacity.
WAREHOUSE_STATUS = Bands((80, 95), ("Available", "Near capacity", "At capacity"))


def assign_tier(value: Column | str, bands: Bands) -> Column:
    """The band label of ``value``; null for null."""
    col = F.col(value) if isinstance(value, str) else value
    expr = None
    for cut, label in zip(bands.cuts, bands.labels):
        cond = col <= F.lit(cut) if bands.closed_right else col < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(bands.labels[-1])
    if expr is None:
        return F.when(col.isNotNull(), last)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(last))


def tier_labels(bands: Bands) -> Sequence[str]:
    return list(bands.labels)
