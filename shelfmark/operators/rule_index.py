"""Thousands of written rules at once, found through an index of their conditions.

Rules often share conditions. Each distinct condition is tested once for a customer, by a lookup of the customer's facts in a table
of conditions. A rule is tried only for customers who meet its least shared condition. So the work grows with the rules
that may fire, and the plan stays the same however many rules there are. The tables of conditions and
rules are as large as the list of rules that the caller holds, and are broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.rules import OPERATORS, PURCHASES, Rule, holds, reason_pieces

ALWAYS = 0  # the condition that every customer meets, for rules that only rule customers out
TEXT_TESTS = {"eq", "in", "neq"}
NEGATED = {"neq", "not_bought"}


class _Conditions:
    """Numbers the distinct conditions and the facts that they look at."""

    def __init__(self) -> None:
        self.facts: dict[tuple, int] = {("always",): 0}
        self.numbers: dict[tuple, int] = {("always",): ALWAYS}
        self.rows: list[tuple] = [(0, "", None, None, ALWAYS)]

    def number(self, fact: str, test: str, value: Any, key: Any = None) -> int:
        """The condition's number; a negated condition has that of its opposite."""
        if test in TEXT_TESTS:
            source, test = ("text", fact, key), "is"
            values = sorted({str(v).lower() for v in (value if isinstance(value, (list, tuple, set)) else [value])})
            entries = [(v, None, None) for v in values]
        elif test in ("has_bought", "not_bought"):
            source, test, values = ("items",), "is", [value]
            entries = [(value, None, None)]
        else:
            source, values = ("number", fact, key), [str(value)]
            entries = [("", test, str(value))]
        place = self.facts.setdefault(source, len(self.facts))
        name = (place, test, *values)
        if name not in self.numbers:
            self.numbers[name] = len(self.numbers)
            self.rows += [(place, *entry, self.numbers[name]) for entry in entries]
        return self.numbers[name]

    def traits(self) -> Column:
        """What the conditions look at, of one customer, as an array of place, text and number."""
        trait = lambda place, text, number: F.struct(F.lit(place).alias("place"), text.alias("text"), number.cast("double").alias("number"))
        no_number = F.lit(None)
        single, bought = [], []
        for (kind, *source), place in self.facts.items():
            if kind == "items":
                items = F.coalesce(F.col(PURCHASES), F.array().cast("array<string>"))
                bought.append(F.transform(items, lambda item: trait(self.facts[("items",)], item, no_number)))
                continue
            if kind == "always":
                single.append(trait(place, F.lit(""), no_number))
                continue
            fact, key = source
            found = (F.col(fact) if key is None else F.try_element_at(F.col(fact), F.lit(key))).cast("string")
            single.append(trait(place, F.lower(F.coalesce(found, F.lit("none"))), no_number) if kind == "text" else trait(place, F.lit(""), found.try_cast("double")))
        return F.concat(F.array(*single), *bought)


def match_many_rules(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The same rows as :func:`shelfmark.operators.rules.match_rules`, for any number of rules.

    ``facts`` has one row per customer. Without rules or customers the result is empty.
    """
    spark, conditions, sorted_rules = facts.sparkSession, _Conditions(), []
    for rule in rules:
        for test in {c[1] for c in rule.conditions} - set(OPERATORS):
            holds([("", test, None)], rule.name)  # raises the error for unknown operators
        numbered = [(c[1] in NEGATED, conditions.number(*c)) for c in rule.conditions]
        sorted_rules.append((sorted({n for out, n in numbered if not out}) or [ALWAYS], sorted({n for out, n in numbered if out})))
    shared = Counter(n for needs, _ in sorted_rules for n in needs)
    pieces = [reason_pieces(rule, facts.columns) for rule in rules]
    table = spark.createDataFrame(
        [
            (min(needs, key=lambda n: (shared[n], n)), needs, bans, rule.name, place, [(i, *a) for i, a in enumerate(rule.actions, start=1)], float(rule.strength), text)
            for place, (rule, (needs, bans), text) in enumerate(zip(rules, sorted_rules, pieces, strict=True), start=1)
        ],
        "lead int, needs array<int>, bans array<int>, rule string, rule_order int, "
        "actions array<struct<action_order: int, action_type: string, target: string>>, p double, pieces array<string>",
    )
    tests = spark.createDataFrame(conditions.rows, "place int, text string, test string, value string, condition int")
    tests = tests.withColumn("value", F.nanvl(F.col("value").try_cast("double"), F.lit(None).cast("double")))
    names = sorted({name for text in pieces for name in text[1::2]})
    named = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(F.col(n).cast("string") for n in names))) if names else F.lit(None).cast("map<string,string>")
    number = F.nanvl("number", F.lit(None).cast("double"))
    compared = F.col("test").isNull()
    for test in ("gt", "lt", "gte", "lte"):
        compared |= (F.col("test") == test) & OPERATORS[test][1](number, F.col("value"))
    met = (
        facts.select("customer_id", F.inline(conditions.traits()))
        .join(F.broadcast(tests), ["place", "text"])
        .where(compared)
        .groupBy("customer_id")
        .agg(F.collect_set("condition").alias("met"))
    )
    fired = (
        met.select("customer_id", "met", F.explode("met").alias("lead"))
        .join(F.broadcast(table), "lead")
        .where((F.size(F.array_except("needs", "met")) == 0) & ~F.arrays_overlap("bans", "met"))
        .select("customer_id", "rule", "rule_order", F.inline("actions"), "p", "pieces")
    )
    filled = F.transform("pieces", lambda piece, i: F.when(i % 2 == 0, piece).otherwise(F.coalesce(F.try_element_at("named", piece), F.lit("none"))))
    customers = facts.select(F.col("customer_id").alias("_id"), named.alias("named"))
    return fired.join(customers, F.col("customer_id").eqNullSafe(F.col("_id"))).select(
        "customer_id", "rule", "rule_order", "action_order", "action_type", "target", "p", F.array_join(filled, "").alias("reason")
    )
