"""Market-basket mining over sub-category baskets.

A basket is the sorted set of distinct sub-categories of one order. Frequent
itemsets of up to three items are counted by expanding each basket - after
dropping items that are not frequent on their own - into its item
combinations with array functions inside the task, then counting
combinations with partial aggregation. A sub-category basket is bounded by
the vocabulary, so the expansion per basket is bounded too. Longer itemsets
use MLlib's FP-growth.

Association rules take **every** split of each frequent itemset into a
non-empty antecedent and consequent, including multi-item consequents, which
MLlib's rule generator does not produce.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from shelfmark.functions.scalars import with_row


def baskets(lines: DataFrame, item_col: str = "sub_category") -> DataFrame:
    """order_id, items: sorted distinct non-null items of the order's lines."""
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set(item_col)).alias("items"))


def _pairs(items: Column) -> Column:
    n = F.size(items)
    return F.flatten(
        F.transform(items, lambda a, i: F.transform(F.slice(items, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda b: F.array(a, b)))
    )


def _triples(items: Column) -> Column:
    n = F.size(items)

    def after_b(a, i):
        rest = F.slice(items, i + 2, F.greatest(n - i - 1, F.lit(0)))
        return F.flatten(
            F.transform(
                rest,
                lambda b, j: F.transform(
                    F.slice(items, i + j + 3, F.greatest(n - i - j - 2, F.lit(0))), lambda c: F.array(a, b, c)
                ),
            )
        )

    return F.flatten(F.transform(items, after_b))


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.01, max_k: int = 3) -> DataFrame:
    """items (sorted array), count, support for itemsets held by at least min_support of baskets."""
    total = basket_df.agg(F.count(F.lit(1)).alias("_b"))
    if max_k > 3:
        return _fpgrowth_itemsets(basket_df, total, min_support, max_k)
    floor = total.select((F.lit(min_support) * F.col("_b")).alias("_floor"))
    singles = (
        basket_df.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("count"))
        .transform(with_row(floor))
        .where(F.col("count") >= F.col("_floor"))
    )
    out = singles.select(F.array("item").alias("items"), "count")
    if max_k >= 2:
        # Only items frequent on their own can be part of a frequent set (downward closure).
        frequent = singles.select("item")
        kept = (
            basket_df.select("order_id", F.explode("items").alias("item"))
            .join(frequent, "item", "left_semi")
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
        )
        combos = [_pairs(F.col("items"))]
        if max_k >= 3:
            combos.append(_triples(F.col("items")))
        for expr in combos:
            counted = (
                kept.select(F.explode(expr).alias("items"))
                .groupBy("items")
                .agg(F.count(F.lit(1)).alias("count"))
                .transform(with_row(floor))
                .where(F.col("count") >= F.col("_floor"))
                .select("items", "count")
            )
            out = out.unionByName(counted)
    return out.transform(with_row(total)).select(
        "items", F.col("count").cast("long"), (F.col("count") / F.col("_b")).alias("support")
    )


def _fpgrowth_itemsets(basket_df: DataFrame, total: DataFrame, min_support: float, max_k: int) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    # FP-growth sees the filled baskets only, while support is a share of all, so its floor is scaled to them.
    baskets, filled = basket_df.agg(F.count(F.lit(1)), F.count_if(F.size("items") > 0)).first()
    share = min(1.0, min_support * baskets / max(filled, 1) * (1 - 1e-9))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(basket_df.where(F.size("items") > 0))
    sets = model.freqItemsets.where((F.size("items") <= max_k) & (F.col("freq") >= min_support * baskets))
    return sets.transform(with_row(total)).select(
        F.sort_array("items").alias("items"), F.col("freq").cast("long").alias("count"),
        (F.col("freq") / F.col("_b")).alias("support"),
    )


def association_rules(
    itemsets: DataFrame,
    basket_count: DataFrame,
    min_confidence: float = 0.2,
    min_lift: float = 1.0,
) -> DataFrame:
    """Every split of every frequent itemset of two or more items.

    support = supp(A+B), confidence = supp(A+B)/supp(A), lift =
    confidence/supp(B), conviction = (1 - supp(B))/(1 - confidence), +inf at
    confidence 1. ``basket_count`` is a one-row table ``_b``.
    """
    multi = itemsets.where(F.size("items") >= 2)
    masks = multi.select(
        "items",
        F.col("count").alias("c_ab"),
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("_mask"),
    )

    def bit(i: Column) -> Column:
        return F.pmod(F.floor(F.col("_mask") / F.pow(F.lit(2), i)), F.lit(2))

    split = masks.select(
        "c_ab",
        F.filter("items", lambda x, i: bit(i) == 1).alias("antecedent"),
        F.filter("items", lambda x, i: bit(i) == 0).alias("consequent"),
    )
    ca = itemsets.select(F.col("items").alias("antecedent"), F.col("count").alias("c_a"))
    cb = itemsets.select(F.col("items").alias("consequent"), F.col("count").alias("c_b"))
    df = split.join(ca, "antecedent").join(cb, "consequent").transform(with_row(basket_count))
    conf = F.col("c_ab") / F.col("c_a")
    lift = F.col("c_ab").cast("double") * F.col("_b").cast("double") / (F.col("c_a").cast("double") * F.col("c_b").cast("double"))
    supp_b = F.col("c_b") / F.col("_b")
    conviction = F.when(conf >= F.lit(1.0), F.lit(math.inf)).otherwise((F.lit(1.0) - supp_b) / (F.lit(1.0) - conf))
    return df.where((conf >= F.lit(min_confidence)) & (lift >= F.lit(min_lift))).select(
        "antecedent",
        "consequent",
        (F.col("c_ab") / F.col("_b")).alias("support"),
        conf.alias("confidence"),
        lift.alias("lift"),
        conviction.alias("conviction"),
    )


def basket_count(basket_df: DataFrame) -> DataFrame:
    return basket_df.agg(F.count(F.lit(1)).alias("_b"))


def mine_rules(
    basket_df: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    min_lift: float = 1.0,
    max_k: int = 3,
) -> DataFrame:
    sets = frequent_itemsets(basket_df, min_support, max_k)
    return association_rules(sets, basket_count(basket_df), min_confidence, min_lift)


def itemset_support(basket_df: DataFrame, itemset: list[str]) -> DataFrame:
    """Baskets holding every item of ``itemset`` and their share (0 without baskets)."""
    wanted = F.array(*[F.lit(x) for x in itemset]).cast("array<string>")
    contains = F.size(F.array_except(wanted, F.col("items"))) == 0
    agg = basket_df.agg(F.count_if(contains).alias("count"), F.count(F.lit(1)).alias("_b"))
    return agg.select(
        F.col("count").cast("long"),
        F.when(F.col("_b") > 0, F.col("count") / F.col("_b")).otherwise(F.lit(0.0)).alias("support"),
    )


def basket_stats(basket_df: DataFrame) -> DataFrame:
    """Basket count, number of distinct items and the sorted item list (a vocabulary)."""
    items = basket_df.select(F.explode("items").alias("item")).distinct()
    listed = items.agg(F.sort_array(F.collect_list("item")).alias("items"))
    return basket_count(basket_df).transform(with_row(listed)).select(
        F.col("_b").cast("long").alias("baskets"), F.size("items").cast("long").alias("distinct_items"), "items"
    )


def top_association_rules(rules: DataFrame, k: int = 15) -> DataFrame:
    labelled = rules.select(
        F.array_join("antecedent", ", ").alias("antecedent_label"),
        F.array_join("consequent", ", ").alias("consequent_label"),
        "support",
        "confidence",
        "lift",
    )
    order = [F.desc("lift"), F.desc("confidence"), F.asc("antecedent_label"), F.asc("consequent_label")]
    top = labelled.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "antecedent_label", "consequent_label", "support", "confidence", "lift"
    )
