"""Affinity rule mining over clean order lines.

Every miner turns lines into rules ``antecedent -> consequent`` with

* ``n_a``, ``n_b``, ``n_ab``: distinct baskets (orders, or customers for
  :func:`customer_similarity`) holding the antecedent, the consequent and both,
* ``support = n_ab/N``, ``confidence = n_ab/n_a``, ``lift = n_ab*N/(n_a*n_b)``
  (0 when a marginal is 0).

Thresholds are inclusive and compare the unrounded values; the reported
ratios are rounded half-up to four places on exact integers. An order's
antecedent and consequent values are the sets of values on its lines, so
``n_ab`` counts orders that carry both, on the same line or not. For the catalog, ``attribute_rules`` runs the
miners of order attributes together.

Plans avoid the obvious single-machine shapes: marginals and joint counts are
distinct-count aggregations with map-side partial aggregation, the order
count ``N`` is a one-row result attached as a scalar subquery, and pair miners drop
items that cannot reach the pair threshold before forming pairs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.rounding import product_ratio_half_up, ratio_half_up
from shelfmark.functions.tiers import CLV_TIERS, MINER_RECENCY_TIERS, PRICE_TIERS, Bands, assign_tier
from shelfmark.operators.history_pairs import MASKED_ITEMS, history_pair_counts
from shelfmark.operators.numbering import number_rows
from shelfmark.functions.scalars import with_row
from shelfmark.session import job_folder
from shelfmark.sources.writers import write_parquet

RULE_COLUMNS = [
    "antecedent",
    "consequent",
    "support",
    "confidence",
    "lift",
    "co_occurrence",
    "antecedent_orders",
]

CATALOG_COLUMNS = ["rule_id", "type", *RULE_COLUMNS]


@dataclass(frozen=True)
class Thresholds:
    min_count: int = 5
    min_lift: float = 0.99
    min_confidence: float = 0.0


# Default thresholds of the miners that relate attributes of an order.
THRESHOLDS = {
    "segment_subcategory": Thresholds(5, 0.99),
    "region_subcategory": Thresholds(5, 0.99),
    "clv_subcategory": Thresholds(5, 0.99),
    "pricetier_subcategory": Thresholds(5, 1.0),
    "segment_region_subcategory": Thresholds(5, 0.99),
    "category_subcategory": Thresholds(10, 1.02),
    "seasonal": Thresholds(10, 1.05),
    "recency_subcategory": Thresholds(5, 0.99),
    "combo_product": Thresholds(3, 1.5),
    "segment_pricetier": Thresholds(10, 1.05),
}


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------------------
# Kernel
# ---------------------------------------------------------------------------


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to a new table and read back, so that steps which read them several times don't compute them anew."""
    path = os.path.join(job_folder(rows.sparkSession, "mining"), "rows")
    write_parquet(rows, path)
    return rows.sparkSession.read.parquet(path)


def basket_total(lines: DataFrame, basket: str = "order_id") -> DataFrame:
    """One-row table ``n_total``: distinct non-null baskets."""
    return lines.where(F.col(basket).isNotNull()).agg(F.countDistinct(basket).alias("n_total"))


def affinity_counts(
    antecedents: DataFrame, consequents: DataFrame, basket: str = "order_id"
) -> DataFrame:
    """Joint and marginal distinct-basket counts.

    ``antecedents`` has columns (basket, antecedent) and ``consequents``
    (basket, consequent); nulls are not values. Returns antecedent,
    consequent, n_ab, n_a, n_b.
    """
    oa = antecedents.where(F.col("antecedent").isNotNull()).distinct()
    ob = consequents.where(F.col("consequent").isNotNull()).distinct()
    joint = oa.join(ob, basket).groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("n_ab"))
    n_a = oa.groupBy("antecedent").agg(F.count(F.lit(1)).alias("n_a"))
    n_b = ob.groupBy("consequent").agg(F.count(F.lit(1)).alias("n_b"))
    return joint.join(n_a, "antecedent").join(n_b, "consequent")


def raw_lift() -> Column:
    den = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return F.when(den != 0, F.col("n_ab").cast("double") * F.col("n_total").cast("double") / den).otherwise(
        F.lit(0.0)
    )


def raw_confidence() -> Column:
    return F.when(F.col("n_a") != 0, F.col("n_ab").cast("double") / F.col("n_a").cast("double")).otherwise(
        F.lit(0.0)
    )


def with_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the one-row ``n_total`` table to every row (as a scalar subquery)."""
    return counts.transform(with_row(totals))


def unrounded_metrics(counts: DataFrame, totals: DataFrame) -> DataFrame:
    df = with_totals(counts, totals)
    return df.withColumns(
        {
            "support": F.when(F.col("n_total") != 0, F.col("n_ab") / F.col("n_total")).otherwise(F.lit(0.0)),
            "confidence": raw_confidence(),
            "lift": raw_lift(),
        }
    )


def score_rules(counts: DataFrame, totals: DataFrame, th: Thresholds, extra: Column | None = None) -> DataFrame:
    """Threshold on unrounded metrics, then report rounded rule rows."""
    df = with_totals(counts, totals)
    keep = (F.col("n_ab") >= th.min_count) & (raw_lift() >= F.lit(th.min_lift))
    if th.min_confidence > 0:
        keep = keep & (raw_confidence() >= F.lit(th.min_confidence))
    if extra is not None:
        keep = keep & extra
    return df.where(keep).select(*rounded_rule_columns())


def rounded_rule_columns() -> list[Column]:
    return [
        F.col("antecedent"),
        F.col("consequent"),
        F.coalesce(ratio_half_up("n_ab", "n_total", 4), F.lit(0.0)).alias("support"),
        F.coalesce(ratio_half_up("n_ab", "n_a", 4), F.lit(0.0)).alias("confidence"),
        F.coalesce(product_ratio_half_up("n_ab", "n_total", "n_a", "n_b", 4), F.lit(0.0)).alias("lift"),
        F.col("n_ab").cast("long").alias("co_occurrence"),
        F.col("n_a").cast("long").alias("antecedent_orders"),
    ]


def affinity_metrics(
    lines: DataFrame,
    antecedent_cols: list[str] | tuple[str, ...] = ("segment",),
    consequent_col: str = "sub_category",
    basket: str = "order_id",
) -> DataFrame:
    """Unrounded support, confidence and lift of any line columns against another.

    The antecedent text is the values joined with '+'; a line with a null in
    any antecedent column has no antecedent.
    """
    parts: list[Column] = []
    for i, c in enumerate(antecedent_cols):
        if i:
            parts.append(F.lit("+"))
        parts.append(F.col(c).cast("string"))
    ante = lines.select(basket, F.concat(*parts).alias("antecedent"))
    cons = lines.select(basket, F.col(consequent_col).cast("string").alias("consequent"))
    counts = affinity_counts(ante, cons, basket)
    return unrounded_metrics(counts, basket_total(lines, basket)).select(
        "antecedent",
        "consequent",
        F.col("n_ab").cast("long"),
        F.col("n_a").cast("long"),
        F.col("n_b").cast("long"),
        "support",
        "confidence",
        "lift",
    )


def _attribute_miner(
    lines: DataFrame, antecedent: Column, consequent: Column, th: Thresholds, extra: Column | None = None
) -> DataFrame:
    ante = lines.select("order_id", antecedent.alias("antecedent"))
    cons = lines.select("order_id", consequent.alias("consequent"))
    return score_rules(affinity_counts(ante, cons), basket_total(lines), th, extra)


def _subcat() -> Column:
    return F.concat(F.lit("SubCategory:"), F.col("sub_category"))


def _product() -> Column:
    return F.concat(F.lit("Product:"), F.col("product_id"))


# ---------------------------------------------------------------------------
# Customer-level attributes
# ---------------------------------------------------------------------------


def customer_clv_tier(lines: DataFrame, bands: Bands = CLV_TIERS) -> DataFrame:
    """customer_id, clv_tier from total non-null sales (null total, null tier)."""
    return (
        lines.groupBy("customer_id")
        .agg(F.sum("sales").alias("_total"))
        .select("customer_id", assign_tier("_total", bands).alias("clv_tier"))
    )


def customer_price_tier(lines: DataFrame, bands: Bands = PRICE_TIERS) -> DataFrame:
    """customer_id, price_tier from the mean of the customer's non-null line sales."""
    return (
        lines.groupBy("customer_id")
        .agg(F.avg("sales").alias("_mean"))
        .select("customer_id", assign_tier("_mean", bands).alias("price_tier"))
    )


def customer_recency_tier(lines: DataFrame, bands: Bands = MINER_RECENCY_TIERS) -> DataFrame:
    """customer_id, recency_tier: days from the customer's last order to the data's last order."""
    latest = lines.agg(F.max("order_date").alias("_as_of"))
    per_customer = lines.groupBy("customer_id").agg(F.max("order_date").alias("_last"))
    return per_customer.transform(with_row(latest)).select(
        "customer_id", assign_tier(F.datediff("_as_of", "_last"), bands).alias("recency_tier")
    )


# ---------------------------------------------------------------------------
# The fifteen miners
# ---------------------------------------------------------------------------


def segment_subcategory(lines: DataFrame, th: Thresholds = THRESHOLDS["segment_subcategory"]) -> DataFrame:
    """Segment -> sub-category."""
    return _attribute_miner(lines, F.concat(F.lit("Segment:"), F.col("segment")), _subcat(), th)


def region_subcategory(lines: DataFrame, th: Thresholds = THRESHOLDS["region_subcategory"]) -> DataFrame:
    """The order's region -> sub-category."""
    return _attribute_miner(lines, F.concat(F.lit("Region:"), F.col("region")), _subcat(), th)


def clv_subcategory(
    lines: DataFrame, th: Thresholds = THRESHOLDS["clv_subcategory"], bands: Bands = CLV_TIERS
) -> DataFrame:
    """The order's customer value tier -> sub-category."""
    tiered = lines.join(customer_clv_tier(lines, bands), "customer_id", "left")
    return _attribute_miner(tiered, F.concat(F.lit("CLV_Tier:"), F.col("clv_tier")), _subcat(), th)


def pricetier_subcategory(
    lines: DataFrame, th: Thresholds = THRESHOLDS["pricetier_subcategory"], bands: Bands = PRICE_TIERS
) -> DataFrame:
    """Product price tier -> sub-category.

    The joint count is the sum over products of one tier and sub-category of
    their distinct order counts, so an order holding two such products counts
    twice; the marginals are distinct orders.
    """
    product_tier = (
        lines.groupBy("product_id")
        .agg(F.avg("sales").alias("_mean"))
        .select("product_id", F.concat(F.lit("PriceTier:"), assign_tier("_mean", bands)).alias("antecedent"))
    )
    tiered = lines.select("order_id", "product_id", "sub_category").join(product_tier, "product_id", "left")
    joint = (
        tiered.where(F.col("antecedent").isNotNull() & F.col("sub_category").isNotNull())
        .groupBy("antecedent", "product_id", "sub_category")
        .agg(F.countDistinct("order_id").alias("_orders"))
        .groupBy("antecedent", _subcat().alias("consequent"))
        .agg(F.sum("_orders").alias("n_ab"))
    )
    n_a = (
        tiered.where(F.col("antecedent").isNotNull())
        .groupBy("antecedent")
        .agg(F.countDistinct("order_id").alias("n_a"))
    )
    n_b = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy(_subcat().alias("consequent"))
        .agg(F.countDistinct("order_id").alias("n_b"))
    )
    counts = joint.join(n_a, "antecedent").join(n_b, "consequent")
    return score_rules(counts, basket_total(lines), th)


def segment_region_subcategory(lines: DataFrame, th: Thresholds = THRESHOLDS["segment_region_subcategory"]) -> DataFrame:
    """(segment, region) of a line -> sub-category."""
    ante = F.concat(F.lit("Segment:"), F.col("segment"), F.lit("+Region:"), F.col("region"))
    return _attribute_miner(lines, ante, _subcat(), th)


def category_subcategory(lines: DataFrame, th: Thresholds = THRESHOLDS["category_subcategory"]) -> DataFrame:
    """Category -> its own sub-categories (pairs seen together on a line)."""
    cat = F.concat(F.lit("Category:"), F.col("category"))
    own = lines.select(cat.alias("antecedent"), _subcat().alias("consequent")).distinct()
    ante = lines.select("order_id", cat.alias("antecedent"))
    cons = lines.select("order_id", _subcat().alias("consequent"))
    counts = affinity_counts(ante, cons).join(own, ["antecedent", "consequent"], "left_semi")
    return score_rules(counts, basket_total(lines), th)


def seasonal(lines: DataFrame, th: Thresholds = THRESHOLDS["seasonal"]) -> DataFrame:
    """Calendar month (years pooled) -> sub-category; undated lines do not count."""
    dated = lines.where(F.col("order_date").isNotNull())
    return _attribute_miner(dated, F.concat(F.lit("Month:"), F.date_format("order_date", "MMMM")), _subcat(), th)


def recency_subcategory(
    lines: DataFrame, th: Thresholds = THRESHOLDS["recency_subcategory"], bands: Bands = MINER_RECENCY_TIERS
) -> DataFrame:
    """The customer's recency tier -> sub-category, over all of the customer's orders."""
    tiered = lines.join(customer_recency_tier(lines, bands), "customer_id", "left")
    return _attribute_miner(tiered, F.concat(F.lit("Recency:"), F.col("recency_tier")), _subcat(), th)


def combo_product(
    lines: DataFrame, th: Thresholds = THRESHOLDS["combo_product"], bands: Bands = CLV_TIERS
) -> DataFrame:
    """(segment, region, customer value tier) -> product."""
    tiered = lines.join(customer_clv_tier(lines, bands), "customer_id", "left")
    ante = F.concat(F.col("segment"), F.lit("+"), F.col("region"), F.lit("+"), F.col("clv_tier"))
    return _attribute_miner(tiered, ante, _product(), th)


def segment_pricetier(
    lines: DataFrame, th: Thresholds = THRESHOLDS["segment_pricetier"], bands: Bands = PRICE_TIERS
) -> DataFrame:
    """Segment -> price tier of the order's customer (mean line sales)."""
    tiered = lines.join(customer_price_tier(lines, bands), "customer_id", "left")
    return _attribute_miner(
        tiered,
        F.concat(F.lit("Segment:"), F.col("segment")),
        F.concat(F.lit("PriceTier:"), F.col("price_tier")),
        th,
    )


def subcategory_product(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Top products by sales per sub-category, as rules with lift 1.

    support = confidence = (orders with the product) / N and the antecedent
    count is N. The per-sub-category top-n is a window limit, which Spark
    applies partially before the shuffle.
    """
    ranked = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy("sub_category", "product_id")
        .agg(F.sum("sales").alias("_sales"))
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("sub_category").orderBy(F.desc_nulls_last("_sales"), F.asc("product_id"))
            ),
        )
        .where(F.col("_rank") <= top_n)
    )
    product_orders = lines.groupBy("product_id").agg(F.countDistinct("order_id").alias("n_ab"))
    df = with_totals(ranked.join(product_orders, "product_id"), basket_total(lines))
    return df.select(
        F.concat(F.lit("SubCategory:"), F.col("sub_category")).alias("antecedent"),
        _product().alias("consequent"),
        F.coalesce(ratio_half_up("n_ab", "n_total", 4), F.lit(0.0)).alias("support"),
        F.coalesce(ratio_half_up("n_ab", "n_total", 4), F.lit(0.0)).alias("confidence"),
        F.lit(1.0).alias("lift"),
        F.col("n_ab").cast("long").alias("co_occurrence"),
        F.col("n_total").cast("long").alias("antecedent_orders"),
    )


# ---------------------------------------------------------------------------
# Pair miners
# ---------------------------------------------------------------------------


PAIR_BLOCK = 256
LARGE_BASKET_ITEMS = 256  # more make a basket large
LARGEST_BASKETS = 63  # as many as a long has bits beside its sign


def _basket_pairs(basket_items: DataFrame, block_items: int = PAIR_BLOCK) -> DataFrame:
    """All pairs a < b of distinct items of each basket: basket, a, b.

    A large basket is cut into blocks of about ``block_items`` items, and each pair of blocks is a join key
    of its own, so the pairs of one huge basket spread over many tasks.
    """
    items = F.count(F.lit(1)).over(Window.partitionBy("basket"))
    placed = basket_items.withColumn("blocks", F.ceil(items / block_items).cast("int")).select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    left = placed.select("basket", F.col("item").alias("a"), F.col("own").alias("row"), F.col("other").alias("column"))
    right = placed.select("basket", F.col("item").alias("b"), F.col("other").alias("row"), F.col("own").alias("column"))
    return left.join(right, ["basket", "row", "column"]).where("a < b").select("basket", "a", "b")


def _largest_baskets(basket_items: DataFrame, more_than: int) -> list:
    """The baskets of more than ``more_than`` items, at most 63 of them, from small to large."""
    sizes = basket_items.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)
    return [r.basket for r in reversed(sizes.orderBy(F.desc("n"), "basket").limit(LARGEST_BASKETS).collect())]


def _only_in_largest(masks: DataFrame, min_pair_count: int) -> DataFrame:
    """Pairs a < b of items that at least ``min_pair_count`` of the largest baskets hold both.

    Items in the same of these baskets share a mask and are compared as one. Two masks that have m bits in common also have one in
    common beside the m - 1 highest of each, so the largest baskets are never joined on.
    """
    bits = F.filter(F.sequence(F.lit(0), F.lit(LARGEST_BASKETS - 1)), lambda i: F.getbit("mask", i) == 1)
    distinct = masks.select("mask").distinct().where(F.bit_count("mask") >= min_pair_count)
    keyed = distinct.select("mask", F.explode(F.slice(bits, F.lit(1), F.bit_count("mask") - (min_pair_count - 1))).alias("bit"))
    alike = (
        keyed.select("bit", F.col("mask").alias("m1"))
        .join(keyed.select("bit", F.col("mask").alias("m2")), "bit")
        .where((F.col("m1") <= F.col("m2")) & (F.bit_count(F.col("m1").bitwiseAND(F.col("m2"))) >= min_pair_count))
        .select("m1", "m2")
        .distinct()
    )
    one = masks.select(F.col("mask").alias("m1"), F.col("item").alias("x"))
    two = masks.select(F.col("mask").alias("m2"), F.col("item").alias("y"))
    return alike.join(one, "m1").join(two, "m2").where((F.col("x") < F.col("y")) | ((F.col("m1") < F.col("m2")) & (F.col("x") > F.col("y")))).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )


def _pair_counts(basket_items: DataFrame, min_pair_count: int, large_items: int) -> DataFrame:
    """a < b, n_ab for the pairs of items that at least ``min_pair_count`` baskets hold both.

    The largest baskets form no pairs of their own, since those would grow with the square of their items. Each item keeps a mask of the
    largest baskets that hold it, and two masks tell how many hold both. Pairs are formed from the other baskets;
    what only the largest share is found by comparing masks.
    """
    largest = _largest_baskets(basket_items, large_items)
    if not largest:
        return _basket_pairs(basket_items).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_ab")).where(F.col("n_ab") >= min_pair_count)
    spark = basket_items.sparkSession
    bits = spark.createDataFrame([(b, i) for i, b in enumerate(largest)], f"basket {basket_items.schema['basket'].dataType.simpleString()}, bit int")
    placed = basket_items.join(F.broadcast(bits), "basket", "left")
    masks = placed.where(F.col("bit").isNotNull()).groupBy("item").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    formed = (
        _basket_pairs(placed.where(F.col("bit").isNull()).select("basket", "item"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pair_count - len(largest))
    )
    found = formed.unionByName(_only_in_largest(masks, min_pair_count).withColumn("n", F.lit(0).cast("long"))).groupBy("a", "b").agg(F.sum("n").alias("n"))
    mask_of = lambda side: masks.select(F.col("item").alias(side), F.col("mask").alias(f"mask_{side}"))
    in_largest = F.coalesce(F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))), F.lit(0))
    counted = found.join(mask_of("a"), "a", "left").join(mask_of("b"), "b", "left").select("a", "b", (F.col("n") + in_largest).alias("n_ab"))
    return counted.where(F.col("n_ab") >= min_pair_count)


def item_pair_counts(
    basket_items: DataFrame, min_item_count: int, min_pair_count: int, large_items: int = LARGE_BASKET_ITEMS
) -> tuple[DataFrame, DataFrame]:
    """Distinct-basket counts of items and of ordered item pairs.

    ``basket_items`` has columns (basket, item). Items held by fewer than
    ``min_item_count`` baskets cannot reach ``min_pair_count`` and are dropped
    before pairing. The distinct rows are stored once, since counts and pairs read them many times. Each unordered pair is formed once (a < b) and mirrored after counting. The largest
    baskets, if they hold more than ``large_items`` items, are counted without forming their pairs.
    Returns (item counts: item, n; pair counts: a, b, n_ab).
    """
    bi = _stored(basket_items.where(F.col("basket").isNotNull() & F.col("item").isNotNull()).distinct())
    item_n = bi.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    keep = item_n.where(F.col("n") >= max(min_item_count, min_pair_count)).select("item")
    pairs = _pair_counts(bi.join(keep, "item", "left_semi"), min_pair_count, large_items)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_ab"))
    return item_n, both


def _pair_rules(
    pairs: DataFrame,
    item_n: DataFrame,
    totals: DataFrame,
    prefix_a: str,
    prefix_b: str,
) -> DataFrame:
    na = item_n.select(F.col("item").alias("a"), F.col("n").alias("n_a"))
    nb = item_n.select(F.col("item").alias("b"), F.col("n").alias("n_b"))
    counts = pairs.join(na, "a").join(nb, "b")
    return with_totals(counts, totals).withColumns(
        {
            "antecedent": F.concat(F.lit(prefix_a), F.col("a")),
            "consequent": F.concat(F.lit(prefix_b), F.col("b")),
        }
    )


def _product_categories(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.min("category").alias("category"))


def _noise_guard(big_lift: float, min_solid: int, cross_lift: float) -> Column:
    """False for pairs that are likely noise: a huge lift on few orders, or a
    weak cross-category pair on few orders."""
    return ~((raw_lift() > F.lit(big_lift)) & (F.col("n_ab") < F.lit(min_solid))) & ~(
        (~F.col("cat_a").eqNullSafe(F.col("cat_b")))
        & (raw_lift() < F.lit(cross_lift))
        & (F.col("n_ab") < F.lit(min_solid))
    )


def _with_pair_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    ca = categories.select(F.col("product_id").alias("a"), F.col("category").alias("cat_a"))
    cb = categories.select(F.col("product_id").alias("b"), F.col("category").alias("cat_b"))
    return df.join(ca, "a", "left").join(cb, "b", "left")


def product_cooccurrence(
    lines: DataFrame,
    min_orders: int = 3,
    min_confidence: float = 0.08,
    min_lift: float = 1.3,
    noise_lift: float = 10.0,
    noise_min_orders: int = 5,
    cross_category_lift: float = 2.0,
) -> DataFrame:
    """Ordered pairs of different products in one order."""
    bi = lines.select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
    item_n, pairs = item_pair_counts(bi, min_orders, min_orders)
    df = _with_pair_categories(_pair_rules(pairs, item_n, basket_total(lines), "Product:", "Product:"), _product_categories(lines))
    keep = (
        (F.col("n_ab") >= min_orders)
        & (raw_confidence() >= F.lit(min_confidence))
        & (raw_lift() >= F.lit(min_lift))
        & _noise_guard(noise_lift, noise_min_orders, cross_category_lift)
    )
    return df.where(keep).select(*rounded_rule_columns())


def customer_similarity(
    lines: DataFrame,
    all_lines: DataFrame,
    min_co_occurrence: int = 3,
    min_confidence: float = 0.05,
    min_lift: float = 1.3,
    noise_lift: float = 10.0,
    cross_category_lift: float = 2.0,
    cross_category_min: int = 5,
    masked_items: int = MASKED_ITEMS,
) -> DataFrame:
    """Ordered pairs of different products bought by one customer at any time.

    Counts are distinct customers; N is every distinct customer of
    ``all_lines`` (the raw export), including customers whose lines were all
    dropped in cleaning.
    """
    bought = lines.select(F.col("customer_id").alias("basket"), F.col("product_id").alias("item")).dropna().distinct()
    totals = basket_total(all_lines, "customer_id")
    items, pairs, masked = history_pair_counts(bought, totals.first().n_total, min_co_occurrence, min_lift, min_confidence, masked_items)
    if masked >= min_co_occurrence:
        # What only the largest histories share. Pairs that others hold too are found above with their higher, full count.
        masks = items.select(F.col("no").alias("item"), "mask")
        mask_of = lambda s: masks.select(F.col("item").alias(s), F.col("mask").alias(f"mask_{s}"))
        shared = _only_in_largest(masks, min_co_occurrence).join(mask_of("a"), "a").join(mask_of("b"), "b")
        shared = shared.select("a", "b", F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b"))).cast("long").alias("n_ab"))
        both = F.explode(F.array(F.struct("a", "b", "n_ab"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n_ab"))).alias("p")
        pairs = pairs.unionByName(shared.select(both).select("p.*")).groupBy("a", "b").agg(F.max("n_ab").alias("n_ab"))
    item = items.join(_product_categories(lines).withColumnRenamed("product_id", "item"), "item", "left")
    side = lambda s: F.broadcast(item.select(F.col("no").alias(s), F.col("item").alias(f"item_{s}"), F.col("n").alias(f"n_{s}"), F.col("category").alias(f"cat_{s}")))
    df = with_totals(pairs.join(side("a"), "a").join(side("b"), "b"), totals).withColumns(
        {"antecedent": F.concat(F.lit("Bought:"), F.col("item_a")), "consequent": F.concat(F.lit("Product:"), F.col("item_b"))}
    )
    keep = (
        (F.col("n_ab") >= min_co_occurrence)
        & (raw_confidence() >= F.lit(min_confidence))
        & (raw_lift() >= F.lit(min_lift))
        & ~((raw_lift() > F.lit(noise_lift)) & (F.col("n_ab") < F.lit(min_co_occurrence)))
        & ~(
            (~F.col("cat_a").eqNullSafe(F.col("cat_b")))
            & (raw_lift() < F.lit(cross_category_lift))
            & (F.col("n_ab") < F.lit(cross_category_min))
        )
    )
    return df.where(keep).select(*rounded_rule_columns())


def _order_subcategories(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("order_id").alias("basket"), F.col("sub_category").alias("item")).where(
        F.col("item").isNotNull() & F.col("basket").isNotNull()
    ).distinct()


def subcategory_complement(
    lines: DataFrame, min_orders: int = 15, min_confidence: float = 0.12, min_lift: float = 1.02
) -> DataFrame:
    """Sub-category pairs over baskets holding two or more sub-categories.

    N is the number of such baskets and the marginals count only them.
    """
    bi = _order_subcategories(lines)
    multi = bi.groupBy("basket").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("basket")
    multi_items = bi.join(multi, "basket", "left_semi")
    item_n, pairs = item_pair_counts(multi_items, min_orders, min_orders)
    totals = multi.agg(F.count(F.lit(1)).alias("n_total"))
    df = _pair_rules(pairs, item_n, totals, "SubCategory:", "SubCategory:")
    keep = (
        (F.col("n_ab") >= min_orders)
        & (raw_confidence() >= F.lit(min_confidence))
        & (raw_lift() >= F.lit(min_lift))
    )
    return df.where(keep).select(*rounded_rule_columns())


def subcat_cross_recommend(
    lines: DataFrame, min_orders: int = 15, min_lift: float = 1.03, floor: float = 0.001
) -> DataFrame:
    """Cross-sell sub-category pairs scored by a pair-count ratio.

    The marginals are sums of the kept pair counts (s_a over pairs with
    antecedent a, s_b over pairs with consequent b, T over all), so this
    "lift" - confidence over max(s_b/T, floor) - is a ratio of pair counts,
    not a true lift.
    """
    pairs = _stored(item_pair_counts(_order_subcategories(lines), min_orders, min_orders)[1])  # read four times below
    s_a = pairs.groupBy("a").agg(F.sum("n_ab").alias("s_a"))
    s_b = pairs.groupBy("b").agg(F.sum("n_ab").alias("s_b"))
    total = pairs.agg(F.sum("n_ab").alias("t"))
    df = pairs.join(s_a, "a").join(s_b, "b").transform(with_row(total))
    p_b = F.col("s_b").cast("double") / F.col("t").cast("double")
    conf = F.col("n_ab").cast("double") / F.col("s_a").cast("double")
    lift = conf / F.greatest(p_b, F.lit(floor))
    floor_inv = int(round(1 / floor))
    rounded_lift = F.when(
        p_b >= F.lit(floor), product_ratio_half_up("n_ab", "t", "s_a", "s_b", 4)
    ).otherwise(ratio_half_up(F.col("n_ab") * F.lit(floor_inv), "s_a", 4))
    return df.where(lift >= F.lit(min_lift)).select(
        F.concat(F.lit("SubCategory:"), F.col("a")).alias("antecedent"),
        F.concat(F.lit("SubCategory:"), F.col("b")).alias("consequent"),
        ratio_half_up("n_ab", "t", 4).alias("support"),
        ratio_half_up("n_ab", "s_a", 4).alias("confidence"),
        rounded_lift.alias("lift"),
        F.col("n_ab").cast("long").alias("co_occurrence"),
        F.col("s_a").cast("long").alias("antecedent_orders"),
    )


# ---------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------

# Miner names in strategy order; an (antecedent, consequent) pair found by
# several miners is kept from the earliest.
STRATEGY_ORDER = (
    "product_cooccurrence",
    "subcategory_product",
    "segment_subcategory",
    "region_subcategory",
    "clv_subcategory",
    "pricetier_subcategory",
    "segment_region_subcategory",
    "customer_similarity",
    "subcategory_complement",
    "category_subcategory",
    "seasonal",
    "recency_subcategory",
    "combo_product",
    "subcat_cross_recommend",
    "segment_pricetier",
)

# Campaign of each miner type; types not listed belong to no campaign.
CAMPAIGNS = {
    "subcategory_product": "Upsell",
    "segment_subcategory": "Upsell",
    "segment_pricetier": "Upsell",
    "region_subcategory": "Regional campaign",
    "segment_region_subcategory": "Regional campaign",
    "clv_subcategory": "VIP retention",
    "customer_similarity": "VIP retention",
    "recency_subcategory": "VIP retention",
    "subcategory_complement": "Cross-sell",
    "combo_product": "Cross-sell",
    "subcat_cross_recommend": "Cross-sell",
    "seasonal": "Seasonal",
}

CAMPAIGN_ACTIONS = {
    "Upsell": "Offer the higher-value follow-on item",
    "Regional campaign": "Target the region's buyers with the sub-category",
    "VIP retention": "Reward high-value customers with a tailored offer",
    "Cross-sell": "Bundle the complementary item at checkout",
    "Seasonal": "Promote the sub-category ahead of its strong month",
}


def _earliest(rules: DataFrame) -> DataFrame:
    """One row per antecedent and consequent: that of the earliest strategy."""
    payload = [c for c in rules.columns if c not in ("antecedent", "consequent")]
    return rules.groupBy("antecedent", "consequent").agg(F.min(F.struct(*payload)).alias("_r")).select("antecedent", "consequent", "_r.*")


def rule_catalog(mined: dict[str, DataFrame]) -> DataFrame:
    """Union the miners, keep the earliest strategy per rule key and number the rules.

    Rule ids are 'R0001', 'R0002', ... by strategy order, then antecedent,
    then consequent. The rules of ``customer_similarity`` can outnumber all others. No two of them are alike, so they are not
    shuffled to find equal ones but compared with the few rules of other miners that begin as they do.
    """
    parts = {
        name: mined[name].select(F.lit(idx).alias("strategy"), F.lit(name).alias("type"), *RULE_COLUMNS)
        for idx, name in enumerate(STRATEGY_ORDER)
        if name in mined
    }
    similar = parts.pop("customer_similarity", None)
    kept = _stored(_earliest(reduce(DataFrame.unionByName, parts.values()))) if parts else None
    if similar is not None:
        similar = _stored(similar)
        if kept is None:
            kept = similar
        else:
            key = ["antecedent", "consequent"]
            begins_alike = F.col("antecedent").startswith("Bought:")
            others = kept.where(begins_alike)
            found_twice = F.broadcast(others.select(*key))
            alike = _earliest(others.unionByName(similar.join(found_twice, key, "left_semi")))
            kept = kept.where(~begins_alike).unionByName(alike).unionByName(similar.join(found_twice, key, "left_anti"))
    numbered = number_rows(kept, ["strategy", "antecedent", "consequent"], "_n")
    return numbered.select(
        F.format_string("R%04d", F.col("_n")).alias("rule_id"),
        "type",
        *RULE_COLUMNS,
    )


def readable_rules(catalog: DataFrame, product_names: DataFrame) -> DataFrame:
    """Catalog rules with ``antecedent_product``, ``consequent_product`` and ``explanation``.

    ``product_names`` has product_id and name. A side that is no product has a null name; a product without a name keeps its id.
    Rules outnumber products by far, so the names are sent to the rules.
    """
    out = catalog
    for side in ("antecedent", "consequent"):
        names = F.broadcast(product_names.select(F.col("product_id").alias("_id"), F.col("name").alias("_name")))
        product = F.regexp_extract(side, "(?s)^(?:Product|Bought):(.*)$", 1)
        is_product = F.col(side).rlike("^(Product|Bought):")
        out = out.withColumn("_id", F.when(is_product, product)).join(names, "_id", "left")
        out = out.withColumn(f"{side}_product", F.coalesce("_name", "_id")).drop("_id", "_name")
    label = lambda side: F.coalesce(F.substring(f"{side}_product", 1, 80), F.regexp_replace(side, "^[A-Za-z]+:", ""))
    return out.withColumn(
        "explanation",
        F.format_string("Buyers in '%s' choose '%s' %s times as often as buyers overall", label("antecedent"), label("consequent"), "lift"),
    )


def rule_type_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("type").agg(F.count(F.lit(1)).alias("rules")).orderBy(F.desc("rules"), "type")


def browse_rules(
    catalog: DataFrame,
    types: list[str] | None = None,
    min_lift: float = 0.0,
    min_support: float = 0.0,
) -> DataFrame:
    """Catalog rules passing the filters, ranked by lift descending then rule id."""
    df = catalog.where((F.col("lift") >= F.lit(min_lift)) & (F.col("support") >= F.lit(min_support)))
    if types:
        df = df.where(F.col("type").isin(list(types)))
    ranked = number_rows(df.withColumn("_neg_lift", -F.col("lift")), ["_neg_lift", "rule_id"], "_rank")
    return ranked.select(
        F.col("_rank").cast("int").alias("rank"),
        "rule_id",
        "type",
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "lift",
    )


def campaign_rules(catalog: DataFrame, top_n: int = 20) -> DataFrame:
    """Top rules by lift for each campaign, with an action label."""
    spark = catalog.sparkSession
    lookup = spark.createDataFrame(
        [(t, c, CAMPAIGN_ACTIONS[c]) for t, c in CAMPAIGNS.items()],
        "type string, campaign string, action_label string",
    )
    w = Window.partitionBy("campaign").orderBy(F.desc("lift"), F.asc("rule_id"))
    return (
        catalog.join(F.broadcast(lookup), "type")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(
            "campaign",
            F.col("rank").cast("int"),
            "rule_id",
            "type",
            "antecedent",
            "consequent",
            "lift",
            "action_label",
        )
    )
