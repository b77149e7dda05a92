"""Rules that users write as data, matched against one row of facts per customer.

A condition is a tuple (fact, operator, value) or (fact, operator, value, key); a key looks the fact up in a map.
Each operator names a view, which turns the fact and the value into two comparable columns, and a comparison
of the two. All rules are tested in one projection, without a shuffle or a join.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PURCHASES = "bought_subcategories"


class Rule(NamedTuple):
    """Conditions that must all hold, and the (type, target) actions they speak for with a probability ``strength``."""

    name: str
    description: str
    conditions: Sequence[tuple]
    actions: Sequence[tuple[str, str]]
    strength: float
    reason: str = ""


def _purchases(fact: Column, value: Any) -> tuple[Column, Column]:
    return F.col(PURCHASES), F.lit(value)


def _texts(fact: Column, value: Any) -> tuple[Column, Column]:
    """The value may be a list; both sides in lower case, a missing fact as 'none'."""
    values = value if isinstance(value, (list, tuple, set)) else [value]
    return F.array(*(F.lit(str(v).lower()) for v in values)), F.lower(F.coalesce(fact.cast("string"), F.lit("none")))


def _numbers(fact: Column, value: Any) -> tuple[Column, Column]:
    """Null where a side is no number, so that no comparison holds."""
    number = lambda c: F.nanvl(c.cast("string").try_cast("double"), F.lit(None).cast("double"))
    return number(fact), number(F.lit(str(value)))


def _lacks(items: Column, item: Column) -> Column:
    return ~F.coalesce(F.array_contains(items, item), F.lit(False))


OPERATORS = {
    "has_bought": (_purchases, F.array_contains),
    "not_bought": (_purchases, _lacks),
    "eq": (_texts, F.array_contains),
    "neq": (_texts, _lacks),
    "in": (_texts, F.array_contains),
    "gt": (_numbers, operator.gt),
    "lt": (_numbers, operator.lt),
    "gte": (_numbers, operator.ge),
    "lte": (_numbers, operator.le),
}


def holds(conditions: Sequence[tuple], rule: str = "audience") -> Column:
    """Whether all conditions hold; true without conditions and never null. ``rule`` names the culprit of an error."""
    result = F.lit(True)
    for fact, test, value, *key in conditions:
        if test not in OPERATORS:
            raise ValueError(f"rule {rule!r}: unknown operator {test!r}; expected one of {', '.join(OPERATORS)}")
        view, compare = OPERATORS[test]
        found = F.try_element_at(F.col(fact), F.lit(key[0])) if key and key[0] is not None else F.col(fact)
        result = result & F.coalesce(compare(*view(found, value)), F.lit(False))
    return result


def reason_pieces(rule: Rule, facts: Sequence[str]) -> list[str]:
    """The reason as texts and names of facts in turns; the description if there is no reason or it names an unknown fact."""
    pieces = re.split(r"\{([^{}]*)\}", rule.reason)
    return pieces if rule.reason and set(pieces[1::2]) <= set(facts) else [rule.description or rule.name]


def reason_text(rule: Rule, facts: Sequence[str]) -> Column:
    """The reason with each {fact} filled in."""
    pieces = reason_pieces(rule, facts)
    return F.concat(
        *(F.coalesce(F.col(p).cast("string"), F.lit("none")) if i % 2 else F.lit(p) for i, p in enumerate(pieces))
    )


MATCH_SCHEMA = "customer_id string, rule string, rule_order int, action_order int, action_type string, target string, p double, reason string"


def match_rules(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per customer, firing rule and action: customer_id, rule, rule_order, action_order, action_type, target, p, reason."""
    fired = [
        F.when(
            holds(rule.conditions, rule.name),
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(place).alias("rule_order"),
                F.lit(nth).alias("action_order"),
                F.lit(kind).alias("action_type"),
                F.lit(target).alias("target"),
                F.lit(float(rule.strength)).alias("p"),
                reason_text(rule, facts.columns).alias("reason"),
            ),
        )
        for place, rule in enumerate(rules, start=1)
        for nth, (kind, target) in enumerate(rule.actions, start=1)
    ]
    if not fired:
        return facts.sparkSession.createDataFrame([], MATCH_SCHEMA)
    return facts.select("customer_id", F.inline(F.array_compact(F.array(*fired))))


# The hand-written playbook, in rule order.
PLAYBOOK = (
    Rule("P1", "Chair buyers with a furniture focus need a desk",
         [("category_affinity", "eq", "Furniture"), (PURCHASES, "has_bought", "Chairs"), (PURCHASES, "not_bought", "Desks")],
         [("recommend", "subcategory:Desks")], 0.90, "Bought chairs ({chairs_product}) but no desk"),
    Rule("P2", "Binder buyers need paper",
         [(PURCHASES, "has_bought", "Binders"), (PURCHASES, "not_bought", "Paper")],
         [("recommend", "subcategory:Paper")], 0.85),
    Rule("P3", "Phone buyers need headsets",
         [(PURCHASES, "has_bought", "Phones"), (PURCHASES, "not_bought", "Headsets")],
         [("recommend", "subcategory:Headsets")], 0.75),
    Rule("P4", "Frequent corporate chair buyers can move to premium chairs",
         [("segment", "eq", "Corporate"), ("frequency_tier", "eq", "High"), (PURCHASES, "has_bought", "Chairs")],
         [("recommend", "upsell:Chairs")], 0.70),
    Rule("P5", "Valuable technology buyers can move to premium technology",
         [("category_affinity", "eq", "Technology"), ("clv_tier", "in", ["Silver", "Gold"])],
         [("recommend", "upsell:Technology")], 0.65),
    Rule("P6", "Paper is consumed; restock after 90 days",
         [(PURCHASES, "has_bought", "Paper"), ("days_since_subcat", "gt", 90, "Paper")],
         [("recommend", "subcategory:Paper")], 0.95),
    Rule("P7", "Binders are replaced after half a year",
         [(PURCHASES, "has_bought", "Binders"), ("days_since_subcat", "gt", 180, "Binders")],
         [("recommend", "subcategory:Binders")], 0.90),
    Rule("P8", "Corporate year-end budgets",
         [("segment", "eq", "Corporate"), ("month", "in", [10, 11, 12])], [("campaign", "year_end")], 0.80),
    Rule("P9", "Home-office spring refresh",
         [("segment", "eq", "Home Office"), ("month", "in", [3, 4, 5])], [("campaign", "spring")], 0.70),
    Rule("P10", "Win back a lapsed high-value customer",
         [("clv_tier", "eq", "Gold"), ("days_since_last", "gt", 180)],
         [("campaign", "win_back")], 0.90, "Last order {days_since_last} days ago"),
    Rule("P11", "Early access for active high-value customers",
         [("clv_tier", "eq", "Gold"), ("recency_tier", "eq", "Active")], [("campaign", "early_access")], 0.70),
    Rule("P12", "Corporate technology buyers need accessories",
         [("segment", "eq", "Corporate"), ("category_affinity", "eq", "Technology")],
         [("recommend", "subcategory:Accessories")], 0.75),
    Rule("P13", "Office-supply consumers may furnish the office",
         [("segment", "eq", "Consumer"), ("category_affinity", "eq", "Office Supplies")],
         [("recommend", "category:Furniture")], 0.60),
)
