"""Rules found through the index of conditions are the same as those tested one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfmark.operators.rule_index import match_many_rules
from shelfmark.operators.rules import Rule, match_rules

ITEMS = ["Chairs", "Desks", "Paper", "Binders", "Phones"]


def _rules(rng: random.Random, n: int) -> list[Rule]:
    make = [
        lambda: ("segment", rng.choice(["eq", "neq"]), rng.choice(["Corporate", "consumer", None, 7])),
        lambda: ("clv_tier", "in", rng.sample(["Gold", "Silver", "Bronze", "none"], 2)),
        lambda: ("bought_subcategories", rng.choice(["has_bought", "not_bought"]), rng.choice(ITEMS)),
        lambda: ("days_since_last", rng.choice(["gt", "lt", "gte", "lte"]), rng.choice([0, 30, 90.5, "100", "many", "NaN"])),
        lambda: ("days_since_subcat", rng.choice(["gt", "lte"]), rng.randrange(300), rng.choice(ITEMS[:4])),
    ]
    reasons = ["", "{segment} since {days_since_last} days", "no such {thing}"]
    actions = [("recommend", "a"), ("campaign", "b")]
    return [Rule(f"R{i}", f"rule {i}", [rng.choice(make)() for _ in range(rng.randrange(4))], actions[: rng.randrange(3)], 0.5, rng.choice(reasons)) for i in range(n)]


def _customers(spark, rng: random.Random, n: int):
    rows = [(None, None, None, None, None, None), ("odd", "NONE", "", float("nan"), [], {})]
    for i in range(n):
        bought = rng.sample(ITEMS, rng.randrange(5))
        days = {item: rng.randrange(400) for item in bought}
        rows.append((f"c{i}", rng.choice(["Corporate", "Consumer", None]), rng.choice(["Gold", "Silver", None]), float(rng.choice([0, 30, 100, 200])), bought, days))
    schema = "customer_id string, segment string, clv_tier string, days_since_last double, bought_subcategories array<string>, days_since_subcat map<string,int>"
    return spark.createDataFrame(rows, schema)


def test_index_finds_the_rules_that_fire_one_by_one(spark):
    rng = random.Random(3)
    facts, rules = _customers(spark, rng, 40), _rules(rng, 120)
    expected, got = match_rules(facts, rules), match_many_rules(facts, rules)
    assert got.columns == expected.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert match_many_rules(facts, []).count() == match_many_rules(facts.limit(0), rules).count() == 0
    with pytest.raises(ValueError, match="unknown operator"):
        match_many_rules(facts, [Rule("bad", "", [("segment", "like", "x")], [], 1.0)])


def test_five_thousand_rules(spark):
    rng = random.Random(4)
    facts, rules = _customers(spark, rng, 30), _rules(rng, 5000)
    got = match_many_rules(facts, rules)
    some = sorted(rng.sample(range(5000), 60))
    expected = match_rules(facts, [rules[i] for i in some]).select("customer_id", "rule", "target", "reason")
    names = {rules[i].name for i in some}
    rows = got.select("customer_id", "rule", "target", "reason").collect()
    assert Counter(tuple(r) for r in rows if r.rule in names) == Counter(map(tuple, expected.collect()))
