"""The rule catalog and its views against the miners' SQL; rankings and estimates against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import affinity
from shelfmark.operators.numbering import number_rows
from shelfmark.plans import mining, quality
from tests.oracle import duck


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return mining.mine_rule_catalog(spark, sf001)


@pytest.fixture(scope="module")
def expected(sf001):
    """Rules by id: the earliest miner's rule of each pair, numbered by miner, antecedent and consequent."""
    con, kept = duck(sf001), {}
    for place, name in enumerate(affinity.STRATEGY_ORDER):
        for row in con.execute(getattr(mining, f"{name.upper()}_SQL")).fetchall():
            kept.setdefault(row[:2], (place, *row))
    rules = sorted(kept.values(), key=lambda r: (r[0], r[1].encode(), r[2].encode()))
    return {f"R{n:04d}": (affinity.STRATEGY_ORDER[r[0]], *r[1:]) for n, r in enumerate(rules, 1)}


def test_catalog_holds_each_pair_once_from_its_earliest_miner(catalog, expected):
    assert {r.rule_id: tuple(r)[1:] for r in catalog.collect()} == expected


def test_rule_type_counts(catalog, expected):
    assert dict(map(tuple, affinity.rule_type_counts(catalog).collect())) == Counter(r[0] for r in expected.values())


def test_browsing_filters_and_ranks_by_lift(catalog, expected):
    types = ["segment_subcategory", "region_subcategory"]
    got = [r.rule_id for r in affinity.browse_rules(catalog, types, 1.01, 0.01).orderBy("rank").collect()]
    fits = [i for i, r in expected.items() if r[0] in types and r[5] >= 1.01 and r[3] >= 0.01]
    assert got == sorted(fits, key=lambda i: (-expected[i][5], i)) and got


def test_campaigns_take_their_top_rules(catalog, expected):
    by_campaign = defaultdict(list)
    for i, r in expected.items():
        if r[0] in affinity.CAMPAIGNS:
            by_campaign[affinity.CAMPAIGNS[r[0]]].append(i)
    want = {(c, n, i) for c, ids in by_campaign.items() for n, i in enumerate(sorted(ids, key=lambda i: (-expected[i][5], i))[:4], 1)}
    assert {(r.campaign, r["rank"], r.rule_id) for r in affinity.campaign_rules(catalog, 4).collect()} == want


def test_estimates_stay_within_their_error(spark, sf001):
    lines = quality.load_clean(spark, sf001)
    exact = {r[0]: r[1] for r in lines.where("order_date IS NOT NULL").selectExpr("date_format(order_date, 'yyyy-MM') m", "customer_id").distinct().groupBy("m").count().collect()}
    got = {r.year_month: r.approx_customers for r in quality.approx_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[m] - n) <= max(1, 0.05 * n) for m, n in exact.items())
    sales = lines.where("sales IS NOT NULL").select("category", "sales").toPandas().groupby("category").sales
    for row in quality.approx_sales_percentiles(spark, sf001).collect():
        values = sorted(map(float, sales.get_group(row.category)))
        for p, estimate in zip((0.5, 0.9, 0.99), [v for v in tuple(row) if isinstance(v, float)], strict=True):
            assert abs(values[min(len(values) - 1, int(p * len(values)))] - estimate) <= 0.02 * estimate + 1


def test_rules_that_begin_like_those_of_similar_products_are_kept_once(spark):
    """Made-up rules: a segment named 'Bought:x' makes a combination read like a rule of similar products."""
    frame = lambda *rows: spark.createDataFrame([(a, b, 0.1, 0.2, lift, 3, 9) for a, b, lift in rows], "antecedent string, consequent string, support double, confidence double, lift double, co_occurrence long, antecedent_orders long")
    got = affinity.rule_catalog(
        {
            "product_cooccurrence": frame(("Product:p", "Product:q", 2.0)),
            "customer_similarity": frame(("Bought:x+E+Gold", "Product:q", 3.0), ("Bought:p", "Product:q", 4.0)),
            "combo_product": frame(("Bought:x+E+Gold", "Product:q", 5.0), ("Bought:x+W+Gold", "Product:q", 6.0)),
        }
    ).orderBy("rule_id")
    assert [(r.rule_id, r.type, r.antecedent, r.lift) for r in got.collect()] == [
        ("R0001", "product_cooccurrence", "Product:p", 2.0),
        ("R0002", "customer_similarity", "Bought:p", 4.0),
        ("R0003", "customer_similarity", "Bought:x+E+Gold", 3.0),
        ("R0004", "combo_product", "Bought:x+W+Gold", 6.0),
    ]


def test_rules_are_not_shuffled_for_their_names(spark):
    rules = spark.range(9).selectExpr("concat('Bought:', id) antecedent", "concat('Product:', id + 1) consequent", "2.0D lift")
    names = spark.range(9).groupBy(F.col("id").cast("string").alias("product_id")).agg(F.max(F.lit("Pen")).alias("name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = affinity.readable_rules(rules, names)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.where("antecedent = 'Bought:8'").select("antecedent_product", "consequent_product").first()[:] == ("Pen", "9")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_steps_after_numbering_read_only_their_columns(spark):
    rows = spark.range(1000).select("id", F.concat(F.lit("text "), F.col("id") % 50).alias("text"), (F.col("id") * 2).alias("twice"))
    got = number_rows(rows, ["text", "id"], "n")
    assert got.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()[:] == (1, 1000, 1000)
    plan = got.groupBy("twice").agg(F.max("n"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<twice:bigint,_mid:bigint>" in plan
