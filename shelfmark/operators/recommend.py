"""Rule-based recommendations for every customer in one job.

Customer facts are one row per customer. Written rules are tested in a projection over them
(:mod:`shelfmark.operators.rules`). Mined basket rules, at most ``max_rules``, reach each customer as one array. Neither
needs a shuffle, and no rule passes through the driver.

Scores combine the evidence of all rules proposing one action with a
noisy-OR, ``1 - prod(1 - p)``, folded in a fixed rule order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.tiers import CLV_TIERS, FREQUENCY_TIERS, RECENCY_TIERS, Bands, assign_tier
from shelfmark.operators.features import category_affinity, customer_value, latest_order_date
from shelfmark.functions.scalars import with_row
from shelfmark.operators.rules import PLAYBOOK, Rule, holds, match_rules

# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------


def customer_facts(
    lines: DataFrame,
    as_of: DataFrame | None = None,
    focus_subcategory: str = "Chairs",
    clv: Bands = CLV_TIERS,
    recency: Bands = RECENCY_TIERS,
    frequency: Bands = FREQUENCY_TIERS,
) -> DataFrame:
    """One fact row per customer with orders.

    ``as_of`` is a one-row table (default: the latest order date). The
    per-sub-category facts come from a (customer, sub-category) aggregate, so
    the sets and maps built per customer are bounded by the sub-category
    vocabulary.
    """
    as_of_df = as_of if as_of is not None else latest_order_date(lines)
    base = lines.groupBy("customer_id").agg(
        F.max_by("segment", "row_id").alias("segment"),
        F.sum("sales").alias("_total"),
        F.countDistinct("order_id").alias("_orders"),
        F.max("order_date").alias("_last"),
    )
    per_sub = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy("customer_id", "sub_category")
        .agg(F.max("order_date").alias("_sub_last"))
        .transform(with_row(as_of_df))
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list("sub_category")).alias("bought_subcategories"),
            F.map_from_entries(
                F.collect_list(F.struct("sub_category", F.datediff("as_of", "_sub_last").cast("int")))
            ).alias("days_since_subcat"),
        )
    )
    focus = (
        lines.where(F.col("sub_category") == F.lit(focus_subcategory))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("sales").alias("_spend"))
        .where(F.col("_spend").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct((-F.col("_spend")).alias("k"), F.col("product_id").alias("p")))["p"].alias("_focus"))
    )
    days = F.datediff("as_of", "_last").cast("int")
    return (
        base.transform(with_row(as_of_df))
        .join(category_affinity(lines), "customer_id", "left")
        .join(per_sub, "customer_id", "left")
        .join(focus, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            assign_tier("_total", clv).alias("clv_tier"),
            assign_tier(days, recency).alias("recency_tier"),
            assign_tier("_orders", frequency).alias("frequency_tier"),
            F.coalesce(F.col("category_affinity"), F.lit("Unknown")).alias("category_affinity"),
            days.alias("days_since_last"),
            F.month("as_of").alias("month"),
            F.coalesce(F.col("bought_subcategories"), F.array().cast("array<string>")).alias("bought_subcategories"),
            F.coalesce(F.col("days_since_subcat"), F.create_map().cast("map<string,int>")).alias("days_since_subcat"),
            F.coalesce(F.col("_focus"), F.lit("")).alias("chairs_product"),
        )
    )


def with_spending(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Facts with total_spent, order_count and ``subcat_spend``, a map from sub-category to spending, for rules on amounts."""
    spent = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy("customer_id", "sub_category")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,4)").alias("spent"))
        .groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("sub_category", "spent"))).alias("subcat_spend"))
    )
    value = customer_value(lines).select("customer_id", "total_spent", "order_count")
    return facts.join(value, "customer_id", "left").join(spent, "customer_id", "left")


def select_audience(facts: DataFrame, conditions: Sequence[tuple]) -> DataFrame:
    """Customers whose facts satisfy every condition; no conditions selects everyone."""
    return facts.where(holds(conditions)).select("customer_id")


def playbook_matches(facts: DataFrame, rules: Sequence[Rule] = PLAYBOOK) -> DataFrame:
    """One row per customer, firing rule and action, with the rule's strength."""
    return match_rules(facts, rules).select("customer_id", "rule", "action_type", "target", F.col("p").alias("strength"))


# ---------------------------------------------------------------------------
# Mined basket rules
# ---------------------------------------------------------------------------


def top_mined_rules(rules: DataFrame, max_rules: int = 50) -> DataFrame:
    """The strongest rules by lift then confidence (ties by the item arrays), then
    only those with a single consequent item."""
    order = [F.desc("lift"), F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(max_rules)
    ranked = top.withColumn("mined_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.size("consequent") == 1).select(
        "mined_rank",
        "antecedent",
        F.col("consequent")[0].alias("target_item"),
        F.round("confidence", 3).alias("strength"),
        "lift",
    )


def mined_rule_matches(facts: DataFrame, top_rules: DataFrame) -> DataFrame:
    """One row per customer and mined rule whose items they bought, but not its target.

    The rules, a bounded number, come to each customer as one array; evidence
    is min(1, strength * ln(1 + lift)).
    """
    evidence = F.least(F.lit(1.0), F.col("strength") * F.log1p("lift"))
    rule = F.struct("mined_rank", "antecedent", "target_item", "strength", "lift", evidence.alias("evidence"))
    bought = F.col("bought_subcategories")
    fires = lambda r: (F.size(F.array_except(r["antecedent"], bought)) == 0) & ~F.array_contains(bought, r["target_item"])
    return (
        facts.select("customer_id", "bought_subcategories")
        .transform(with_row(top_rules.agg(F.collect_list(rule).alias("mined"))))
        .select("customer_id", F.inline(F.filter("mined", fires)))
        .select(
            "customer_id", "antecedent", F.concat(F.lit("subcategory:"), "target_item").alias("target"), "strength", "lift",
            "evidence", "mined_rank",
        )
    )


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------


def recommend(evidence: DataFrame, top_n: int = 5) -> DataFrame:
    """Noisy-OR per (customer, action): rank the top_n actions per customer.

    ``evidence`` has the columns of :func:`match_rules`. The product is folded over the rules sorted by rule order, so the
    score does not depend on partitioning; the reason is that of the strongest
    rule, earlier rules winning ties.
    """
    grouped = evidence.groupBy("customer_id", "action_type", "target").agg(
        F.sort_array(F.collect_list(F.struct("rule_order", "rule", "p"))).alias("_ev"),
        F.min_by("reason", F.struct(-F.col("p"), F.col("rule_order"))).alias("reason"),
        F.min(F.struct("rule_order", "action_order")).alias("_first"),
        F.count(F.lit(1)).alias("n_rules"),
    )
    keep = F.aggregate("_ev", F.lit(1.0), lambda acc, x: acc * (F.lit(1.0) - x["p"]))
    score = F.round(F.lit(1.0) - keep, 4)
    scored = grouped.select(
        "customer_id",
        "action_type",
        "target",
        score.alias("score"),
        "n_rules",
        F.transform("_ev", lambda x: x["rule"]).alias("rules"),
        "reason",
        "_first",
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("_first"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("customer_id", "rank", "action_type", "target", "score", "n_rules", "rules", "reason")
    )


def all_evidence(facts: DataFrame, playbook: Sequence[Rule], top_rules: DataFrame) -> DataFrame:
    """Playbook matches first (rule order 1..), then mined matches in their rank order."""
    items = F.array_join("antecedent", "+")
    mined = mined_rule_matches(facts, top_rules).select(
        "customer_id",
        F.concat(F.lit("M:"), items).alias("rule"),
        (F.col("mined_rank") + len(playbook)).cast("int").alias("rule_order"),
        F.lit(1).alias("action_order"),
        F.lit("recommend").alias("action_type"),
        "target",
        F.col("evidence").alias("p"),
        F.concat(F.lit("Often bought with "), items).alias("reason"),
    )
    return match_rules(facts, playbook).unionByName(mined)
