import itertools
import math

import pytest

from shelfmark.operators import baskets as B
from shelfmark.operators import recommend as RC
from shelfmark.operators.rules import PLAYBOOK, Rule, match_rules
from shelfmark.plans.common import load_clean

TEN_BASKETS = (
    [["Chairs", "Desks"]] * 3
    + [["Binders", "Paper"]] * 2
    + [["Chairs", "Paper"], ["Headsets", "Phones"], ["Chairs"], ["Desks"], ["Paper"]]
)


def _basket_df(spark, baskets):
    rows = [(f"O{i}", sorted(set(b))) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "order_id string, items array<string>")


def test_ten_baskets_itemsets_and_rules(spark):
    df = _basket_df(spark, TEN_BASKETS)
    sets = {tuple(r["items"]): r["count"] for r in B.frequent_itemsets(df, 0.1, 3).collect()}
    assert sets == {
        ("Chairs",): 5, ("Desks",): 4, ("Paper",): 4, ("Binders",): 2, ("Headsets",): 1, ("Phones",): 1,
        ("Chairs", "Desks"): 3, ("Binders", "Paper"): 2, ("Chairs", "Paper"): 1, ("Headsets", "Phones"): 1,
    }
    rules = {
        (tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence, r.lift, r.conviction)
        for r in B.mine_rules(df, 0.1, 0.3, 1.0).collect()
    }
    expected = {
        (("Headsets",), ("Phones",)): (0.1, 1.0, 10.0, math.inf),
        (("Phones",), ("Headsets",)): (0.1, 1.0, 10.0, math.inf),
        (("Binders",), ("Paper",)): (0.2, 1.0, 2.5, math.inf),
        (("Paper",), ("Binders",)): (0.2, 0.5, 2.5, 1.6),
        (("Desks",), ("Chairs",)): (0.3, 0.75, 1.5, 2.0),
        (("Chairs",), ("Desks",)): (0.3, 0.6, 1.5, 1.5),
    }
    assert rules.keys() == expected.keys()
    for k, v in expected.items():
        for got, want in zip(rules[k], v):
            assert got == pytest.approx(want)


def test_multi_item_consequents_are_generated(spark):
    df = _basket_df(spark, [["A", "B", "C"]] * 3 + [["A"], ["D"]])
    rules = {(tuple(r.antecedent), tuple(r.consequent)) for r in B.mine_rules(df, 0.1, 0.0, 0.0).collect()}
    assert (("A",), ("B", "C")) in rules and (("B", "C"), ("A",)) in rules


def test_playbook_and_mined_scores_for_one_customer(spark):
    mined_df = B.mine_rules(_basket_df(spark, TEN_BASKETS), 0.1, 0.3, 1.0)
    mined = RC.top_mined_rules(mined_df, 50)
    facts = spark.createDataFrame(
        [("C1", "Corporate", "Gold", "Active", "High", "Furniture", 15, 11, ["Chairs", "Paper"],
          {"Paper": 120, "Binders": 999}, "FUR-CH-1")],
        "customer_id string, segment string, clv_tier string, recency_tier string, frequency_tier string, "
        "category_affinity string, days_since_last int, month int, bought_subcategories array<string>, "
        "days_since_subcat map<string,int>, chairs_product string",
    )
    ranked = RC.recommend(RC.all_evidence(facts, PLAYBOOK, mined), top_n=10).orderBy("rank").collect()
    got = [(r.action_type, r.target, r.score) for r in ranked]
    assert got == [
        ("recommend", "subcategory:Desks", 0.955),
        ("recommend", "subcategory:Paper", 0.95),
        ("campaign", "year_end", 0.8),
        ("recommend", "upsell:Chairs", 0.7),
        ("campaign", "early_access", 0.7),
        ("recommend", "subcategory:Binders", 0.6264),
    ]
    assert ranked[0].rules == ["P1", "M:Chairs"] and ranked[0].n_rules == 2


def test_condition_semantics(spark):
    facts = spark.createDataFrame(
        [("A", "Gold", None, ["Paper"], {"Paper": 100}), ("B", "silver", 3, [], {})],
        "customer_id string, clv_tier string, n int, bought_subcategories array<string>, days_since_subcat map<string,int>",
    )

    def ids(*conds):
        return sorted(r.customer_id for r in RC.select_audience(facts, conds).collect())

    assert ids() == ["A", "B"]
    assert ids(("clv_tier", "eq", "GOLD")) == ["A"]
    assert ids(("n", "neq", 3)) == ["A"]
    assert ids(("n", "eq", "none")) == ["A"]
    assert ids(("n", "gt", 1)) == ["B"]
    assert ids(("clv_tier", "gt", 1)) == []
    assert ids(("bought_subcategories", "has_bought", "paper")) == []
    assert ids(("days_since_subcat", "gte", 100, "Paper")) == ["A"]
    assert ids(("days_since_subcat", "eq", "none", "Binders")) == ["A", "B"]
    assert ids(("n", "lte", "3")) == ["B"] and ids(("n", "lt", "x")) == ids(("n", "lt", float("nan"))) == []
    assert ids(("bought_subcategories", "not_bought", "Paper")) == ["B"]
    assert ids(("clv_tier", "in", ["SILVER", "bronze"])) == ["B"]
    with pytest.raises(ValueError, match="mine.*between"):
        match_rules(facts, [Rule("mine", "", [("n", "between", 1)], [("a", "b")], 0.5)])


_FACTS = (
    "customer_id string, segment string, clv_tier string, recency_tier string, frequency_tier string, category_affinity string, "
    "days_since_last int, month int, bought_subcategories array<string>, days_since_subcat map<string,int>, chairs_product string"
)
_PLAIN = ("Consumer", "Bronze", "Lapsed", "Low", "Unknown", 100, 7, [], {}, "")
# For each playbook rule: facts by column position that make it fire, and one change after which it does not.
_FIRING = {
    "P1": ({4: "Furniture", 7: ["Chairs"]}, {7: ["Chairs", "Desks"]}),
    "P2": ({7: ["Binders"]}, {7: ["Binders", "Paper"]}),
    "P3": ({7: ["Phones"]}, {7: ["phones"]}),
    "P4": ({0: "Corporate", 3: "High", 7: ["Chairs"]}, {3: "Medium"}),
    "P5": ({4: "Technology", 1: "Silver"}, {1: "Bronze"}),
    "P6": ({7: ["Paper"], 8: {"Paper": 91}}, {8: {"Paper": 90}}),
    "P7": ({7: ["Binders"], 8: {"Binders": 181}}, {8: {"Binders": 180}}),
    "P8": ({0: "Corporate", 6: 10}, {6: 9}),
    "P9": ({0: "Home Office", 6: 5}, {6: 6}),
    "P10": ({1: "Gold", 5: 181}, {5: 180}),
    "P11": ({1: "Gold", 2: "Active"}, {2: "Lapsed"}),
    "P12": ({0: "Corporate", 4: "Technology"}, {0: "Consumer"}),
    "P13": ({4: "Office Supplies"}, {0: "Corporate"}),
}


def test_each_playbook_rule_fires_on_its_facts_only(spark):
    row = lambda name, *changes: (name, *({**dict(enumerate(_PLAIN)), **{k: v for c in changes for k, v in c.items()}}.values()))
    rows = [r for p, (on, off) in _FIRING.items() for r in (row(p, on), row(f"not {p}", on, off))]
    fired = {(r.customer_id, r.rule) for r in RC.playbook_matches(spark.createDataFrame(rows, _FACTS)).collect()}
    for p in _FIRING:
        assert (p, p) in fired and (f"not {p}", p) not in fired


def test_reason_falls_back_to_the_description(spark):
    facts = spark.createDataFrame([("A", *_PLAIN)], _FACTS)
    rules = [Rule(str(i), "plain words", [], [("a", str(i))], 0.5, r) for i, r in enumerate(["{segment} {month}", "{weeks} weeks", ""])]
    assert [r.reason for r in match_rules(facts, rules).orderBy("rule").collect()] == ["Consumer 7", "plain words", "plain words"]


def test_mined_rules_that_share_an_antecedent_keep_their_own_values(spark):
    rules = [(1, ["A"], "X", 0.5, 3.0), (2, ["A"], "Y", 0.4, 2.0), (3, ["A", "B"], "X", 0.9, 9.0), (4, ["A"], "B", 0.3, 1.5)]
    top = spark.createDataFrame(rules, "mined_rank int, antecedent array<string>, target_item string, strength double, lift double")
    bought = {"c1": {"A"}, "c2": {"A", "B"}, "c3": {"X"}, "c4": {"A", "X"}}
    facts = spark.createDataFrame([(c, sorted(b)) for c, b in bought.items()], "customer_id string, bought_subcategories array<string>")
    want = {
        (c, tuple(a), f"subcategory:{t}", s, lift, min(1.0, s * math.log1p(lift)))
        for c, b in bought.items() for _, a, t, s, lift in rules if set(a) <= b and t not in b
    }
    got = RC.mined_rule_matches(facts, top).drop("mined_rank").collect()
    assert {(r.customer_id, tuple(r.antecedent), *r[2:]) for r in got} == want and len(got) == len(want)
    assert RC.mined_rule_matches(facts, top.limit(0)).count() == 0


def test_noisy_or_bounds_and_monotone(spark):
    rows = [("C", i, 1, f"R{i}", "recommend", "x", p, "") for i, p in enumerate([0.3, 1.0, 0.2], start=1)]
    ev = spark.createDataFrame(rows, "customer_id string, rule_order int, action_order int, rule string, action_type string, target string, p double, reason string")
    assert RC.recommend(ev).first().score == 1.0
    part = RC.recommend(ev.where("rule_order = 1")).first().score
    both = RC.recommend(ev.where("rule_order != 2")).first().score
    assert 0 <= part <= both <= 1
