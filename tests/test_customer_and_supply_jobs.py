"""Revenue changes, delay causes, product recommendations, order routing, sign-up checks, merge suggestions and segment export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import routing
from shelfmark.operators.quality import short_postal_codes
from shelfmark.operators.routing import route_orders
from shelfmark.operators.same_customer import suggest_merges
from shelfmark.plans import reports, segments, signups
from shelfmark.plans.warehouse import load_warehouse, read_warehouse
from tests.oracle import assert_same, duck


def test_each_month_has_a_story_with_its_largest_drivers(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "changes")
    changes = reports.explain_revenue_changes(spark, sf001, out)
    stories = {r.month: r.story for r in spark.read.parquet(os.path.join(out, "stories")).collect()}
    assert set(stories) == {r.month for r in changes.select("month").distinct().collect()}
    for r in changes.where("driver_rank = 1 AND item IS NOT NULL").collect():
        assert f"{r.dimension.replace('_', ' ')} {r.item} (" in stories[r.month]


def _route(orders, stock, warehouses):
    """One order after the other, as a person would do it."""
    left, out = dict(stock), {}
    for signup, product, state, region in sorted(orders):
        choices = []
        for w, (s, r, load, capacity) in warehouses.items():
            if left.get((product, w), 0) > 0:
                near = 0 if state is not None and s == state else 1 if region is not None and r == region else 2
                choices.append((near, capacity == 0, load / capacity if capacity else 0, w))
        if not choices:
            out[signup] = ("none", None, None)
            continue
        near, _, _, w = min(choices)
        left[product, w] -= 1
        out[signup] = (("state", "region", "other")[near], w, left[product, w])
    return out


def test_orders_take_the_nearest_least_loaded_stock_in_turn(spark):
    places = [("Ohio", "East"), ("Iowa", "Central"), ("Utah", "West"), (None, "East"), ("Ohio", None), (None, None)]
    orders = [(i, f"p{i * 7 % 5}" if i % 3 else "p0", *places[i * 5 % 6]) for i in range(1, 400)]
    warehouses = {1: ("Ohio", "East", 50, 100), 2: ("Ohio", "East", 5, 10), 3: ("Maine", "East", 1, 0), 4: ("Utah", "West", 9, 10), 5: ("Iowa", "Central", 3, 10)}
    stock = {(f"p{p}", w): (p * 13 + w * 17) % 40 for p in range(4) for w in [*warehouses, 9]}
    got = route_orders(
        spark.createDataFrame([(i, "c", *rest) for i, *rest in orders], "signup_id long, customer_id string, product_id string, state string, region string"),
        spark.createDataFrame([(p, w, n + 2, 2) for (p, w), n in stock.items()], "product_id string, warehouse_id long, stock int, reserved int"),
        spark.createDataFrame([(w, *v) for w, v in warehouses.items()], "warehouse_id long, state string, region string, current_load int, capacity int"),
    ).collect()
    known = {k: n for k, n in stock.items() if k[1] in warehouses}
    assert {r.signup_id: (r.nearness, r.warehouse_id, r.units_left) for r in got} == _route(orders, known, warehouses)
    assert {r.nearness for r in got} == {"state", "region", "other", "none"}


def test_only_orders_that_may_get_a_unit_are_read_in_sequence(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    serve = routing._serve

    def counted(batches):
        yield from serve(seen.add(len(b)) or b for b in batches)

    monkeypatch.setattr(routing, "_serve", counted)
    orders = [(i, "c", "hot" if i % 3 == 0 else f"p{i}", "Ohio", "East") for i in range(3000)]
    got = route_orders(
        spark.createDataFrame(orders, "signup_id long, customer_id string, product_id string, state string, region string"),
        spark.createDataFrame([("hot", 1, 9, 2), ("hot", 2, 5, 0)], "product_id string, warehouse_id long, stock int, reserved int"),
        spark.createDataFrame([(1, "Ohio", "East", 1, 9), (2, "Utah", "West", 1, 9)], "warehouse_id long, state string, region string, current_load int, capacity int"),
    ).collect()
    assert {r.signup_id: r.warehouse_id for r in got if r.warehouse_id} == {3 * i: 1 if i < 7 else 2 for i in range(12)}
    assert len(got) == 3000 and seen.value == 12


def test_short_postal_codes_are_all_digits(spark):
    codes = ["1234", "1234\n", "01234", "12345", "00012", "12a", "", None]
    lines = spark.createDataFrame([(c, "o") for c in codes], "postal_code string, order_id string")
    assert {r.postal_code: r.padded for r in short_postal_codes(lines).collect()} == {"1234": "01234", "01234": "01234", "00012": "00012"}


def test_orders_without_stock_are_listed(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "routes")
    routed = reports.route_orders(spark, sf001, output_dir=out)
    assert routed.count() == routed.select("signup_id").distinct().count() > 0
    assert spark.read.parquet(os.path.join(out, "unserved")).count() == routed.where("nearness = 'none'").count()


def test_merge_suggestions_follow_the_names(spark):
    # Made-up customers.
    lines = [("A1", "Orla B. Finch", "1234", n) for n in "abc"] + [
        ("A2", "O. Finch", "01234", "d"), ("a2", None, None, "e"), ("A3", "orla  finch ", "01234", "f"), ("A4", "Olga Finch", "01234", "g"),
        ("A5", "Orla Finch", "99999", "h"), ("A6", " . ", "01234", "i"), ("A7", "Orla Finch", None, "j"),
    ]
    seen = spark.createDataFrame(lines, "customer_id string, customer_name string, postal_code string, order_id string")
    got = {(r.customer_id, r.keep_id, r.matched_by) for r in suggest_merges(seen, seen.drop("order_id").limit(0)).collect()}
    # The initial fits both Orla and Olga, who do not fit each other.
    assert got == {("A2", "A1", "name"), ("a2", "A2", "id"), ("A3", "A1", "name"), ("A4", "A2", "name")}


def test_appended_rows_extend_a_stored_warehouse_and_leave_its_files_alone(spark, sf001, tmp_folder):
    stored, out = os.path.join(tmp_folder, "stored"), os.path.join(tmp_folder, "appended")
    load_warehouse(spark, sf001, stored)
    files = {(f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(stored) for f in names}
    merged = signups.append_customers(spark, sf001, out, stored)
    assert_same(merged, duck(sf001), signups.APPEND_CUSTOMERS_SQL)
    assert files == {(f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(stored) for f in names}
    before, new = read_warehouse(spark, stored), lambda name: spark.read.parquet(os.path.join(out, name))
    details = new("order_details").agg(F.min("order_detail_id"), F.max("order_detail_id"), F.count("*")).first()
    n = before["order_details"].count()
    assert (details[0], details[1]) == (n + 1, n + details[2]) and new("orders").count() == details[2] > 0
    assert new("locations").join(before["locations"], "postal_code", "left_semi").count() == 0
    assert new("rejected_orders").where("reason <> 'unknown ship mode'").count() == 0


def test_segment_export_keeps_all_columns_without_a_score(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "segments-export")
    full = segments.export_segments(spark, sf001, out)
    assert full.where("silhouette_score IS NOT NULL").count() == full.select("customer_id").distinct().count() > 0
    bad = os.path.join(tmp_folder, "bad-record.json")
    with open(bad, "w") as f:
        f.write("{not json")  # deliberately broken for the test
    order = lambda df: sorted(df.drop("silhouette_score").collect())
    for path in (bad, os.path.join(tmp_folder, "no-such-record")):
        got = segments.export_segments(spark, sf001, os.path.join(out, os.path.basename(path)), path)
        assert got.where("silhouette_score IS NOT NULL").count() == 0 and order(got) == order(full)
