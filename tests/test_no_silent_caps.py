"""Results stay whole where there are more rows than a screen would show, and thresholds do not change with parameters."""

from __future__ import annotations

import itertools
import random

from shelfmark.operators import affinity as A
from shelfmark.operators import baskets as B
from shelfmark.operators import graph as G
from shelfmark.operators import segments as SG
from shelfmark.operators.quality import short_postal_codes
from shelfmark.plans import mining


def test_graph_lookups_return_every_hit(spark):
    vertices = spark.createDataFrame(
        [(f"prod:{i:04d}", "product", f"Chair {i}", {"price": str(i)}) for i in range(700)],
        "id string, type string, name string, attrs map<string,string>",
    )
    edges = spark.createDataFrame(
        [("prod:0000", f"prod:{i:04d}", "near", 1, None, None) for i in range(1, 700)],
        "src string, dst string, label string, count long, total double, days_since int",
    )
    assert G.search_entities(vertices, "chair").count() == 700
    assert G.search_entities(vertices, "chair", limit=5).count() == 5
    assert G.neighbors(vertices, edges, ["prod:0000"]).count() == 699
    assert G.entities_of_type(vertices, "product").count() == 700


def test_itemset_floor_is_the_same_for_every_size(spark):
    rng = random.Random(8)
    baskets = [sorted(rng.sample("ABCDEF", rng.randrange(0, 6))) for _ in range(200)] + [[]] * 100
    df = spark.createDataFrame(list(enumerate(baskets)), "order_id int, items array<string>")
    for max_k in (3, 4):
        want = {
            (s, n) for k in range(1, max_k + 1) for s in itertools.combinations("ABCDEF", k)
            if (n := sum(set(s) <= set(b) for b in baskets)) >= 0.1 * len(baskets)
        }
        assert {(tuple(r["items"]), r["count"]) for r in B.frequent_itemsets(df, 0.1, max_k).collect()} == want


def test_pairs_of_a_large_basket_come_from_many_keys(spark):
    rows = [("big", f"i{i:03d}") for i in range(60)] + [("small", "i001"), ("small", "i000"), ("one", "i000")]
    pairs = A._basket_pairs(spark.createDataFrame(rows, "basket string, item string"), block_items=10)
    want = {("big", *p) for p in itertools.combinations([f"i{i:03d}" for i in range(60)], 2)} | {("small", "i000", "i001")}
    got = [tuple(r) for r in pairs.collect()]
    assert set(got) == want and len(got) == len(want)


def test_clusters_outside_the_sample_are_counted(spark):
    rows = [(f"C{i}", int(i == 0), float(i), 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id string, cluster int, z_a double, z_b double")
    assert SG.silhouette(df, 2, ("a", "b"), sample_size=3).first().n_clusters == 2


def test_short_postal_codes_of_any_length(spark):
    rows = [("o1", "0" * 60 + "123"), ("o2", "1" * 60), ("o3", "01234"), ("o4", "12345"), ("o5", "12a")]
    got = short_postal_codes(spark.createDataFrame(rows, "order_id string, postal_code string"))
    assert {(r.postal_code, r.padded) for r in got.collect()} == {("0" * 60 + "123", "0" * 60 + "123"), ("01234", "01234")}


def test_catalog_keeps_the_first_strategy_of_each_rule(spark, sf001):
    catalog = mining.build_rule_catalog(spark, sf001).persist()
    rows = catalog.collect()
    assert len({(r.antecedent, r.consequent) for r in rows}) == len(rows) > 0
    assert sorted(r.rule_id for r in rows) == [f"R{i:04d}" for i in range(1, len(rows) + 1)]
    place = {name: i for i, name in enumerate(A.STRATEGY_ORDER)}
    by_id = sorted(rows, key=lambda r: r.rule_id)
    assert [(place[r.type], r.antecedent, r.consequent) for r in by_id] == sorted((place[r.type], r.antecedent, r.consequent) for r in rows)

    counts = {r.type: r.rules for r in A.rule_type_counts(catalog).collect()}
    assert counts == {t: sum(r.type == t for r in rows) for t in {r.type for r in rows}}

    browsed = A.browse_rules(catalog, ["seasonal"], min_lift=1.1).orderBy("rank").collect()
    want = sorted((r for r in rows if r.type == "seasonal" and r.lift >= 1.1), key=lambda r: (-r.lift, r.rule_id))
    assert [(r.rank, r.rule_id) for r in browsed] == [(i, r.rule_id) for i, r in enumerate(want, start=1)]

    campaigns = A.campaign_rules(catalog, 3).collect()
    for campaign in {r.campaign for r in campaigns}:
        of_campaign = [r for r in rows if A.CAMPAIGNS.get(r.type) == campaign]
        want = sorted(of_campaign, key=lambda r: (-r.lift, r.rule_id))[:3]
        got = sorted((r for r in campaigns if r.campaign == campaign), key=lambda r: r.rank)
        assert [r.rule_id for r in got] == [r.rule_id for r in want]
