"""Results stay exact when one key holds a third of all rows."""

from __future__ import annotations

import decimal
import itertools
import random
from collections import Counter, defaultdict

import pytest

from shelfmark.operators import affinity
from shelfmark.operators.affinity import item_pair_counts
from shelfmark.operators.features import customer_value


def _skewed_lines(n=6000, seed=3):
    """Made-up lines: customer HOT holds a third of them, spread over many orders and items."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        customer = "HOT" if i % 3 == 0 else f"C{rng.randrange(400):03d}"
        order = f"{customer}-{rng.randrange(60 if customer == 'HOT' else 4)}"
        item = f"P{rng.randrange(40):02d}"
        rows.append((i, customer, order, item, decimal.Decimal(rng.randrange(1, 100000)) / 100))
    return rows


def test_customer_value_with_a_hot_customer(spark):
    rows = _skewed_lines()
    df = spark.createDataFrame(rows, "row_id long, customer_id string, order_id string, product_id string, "
                                     "sales decimal(18,4)")
    got = {r.customer_id: (r.total_spent, r.order_count) for r in customer_value(df).collect()}
    spend, orders = defaultdict(decimal.Decimal), defaultdict(set)
    for _, c, o, _, s in rows:
        spend[c] += s
        orders[c].add(o)
    assert got == {c: (spend[c], len(orders[c])) for c in spend}
    assert got["HOT"][1] == 60


@pytest.mark.parametrize("large_items", [12, 30, 256])  # most baskets count as large, one does, none does
def test_pair_counts_with_a_hot_basket(spark, large_items):
    rows = _skewed_lines()
    baskets = spark.createDataFrame([(c, p) for _, c, _, p, _ in rows], "basket string, item string")
    item_n, pairs = item_pair_counts(baskets, 3, 3, large_items)
    got = {(r.a, r.b): r.n_ab for r in pairs.collect()}
    sets = defaultdict(set)
    for _, c, _, p, _ in rows:
        sets[c].add(p)
    counts = Counter()
    for items in sets.values():
        for a, b in itertools.permutations(sorted(items), 2):
            counts[(a, b)] += 1
    item_counts = Counter(p for items in sets.values() for p in items)
    frequent = {p for p, n in item_counts.items() if n >= 3}
    want = {k: v for k, v in counts.items() if v >= 3 and k[0] in frequent and k[1] in frequent}
    assert got == want
    assert {r.item: r.n for r in item_n.collect()} == dict(item_counts)


def _pairs_formed(spark, monkeypatch, hot_items: int) -> int:
    """Pairs that are formed when one basket holds all items, and others two each."""
    formed, form = [], affinity._basket_pairs
    monkeypatch.setattr(affinity, "_basket_pairs", lambda items: formed.append(form(items)) or formed[-1])
    rows = [("HOT", i) for i in range(hot_items)] + [(f"C{i}-{n}", i - i % 2 + n % 2) for i in range(hot_items) for n in range(4)]
    rows += [(f"C{i}-{n}", i - i % 2 + 1 - n % 2) for i in range(hot_items) for n in range(4)]
    _, pairs = item_pair_counts(spark.createDataFrame(rows, "basket string, item int"), 3, 3)
    assert pairs.count() == hot_items
    return formed[-1].count()


def test_pairs_of_a_hot_basket_do_not_grow_with_its_square(spark, monkeypatch):
    assert _pairs_formed(spark, monkeypatch, 1200) <= 3 * _pairs_formed(spark, monkeypatch, 400)
