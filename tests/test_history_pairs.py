"""Products that the same customers bought, counted from whole histories. All lines are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmark.operators import affinity as A


def _lines(spark):
    rng = random.Random(11)
    rows = [(c, f"P{min(rng.randrange(60), rng.randrange(60)):02d}") for c in [f"C{i:02d}" for i in range(90)] for _ in range(rng.choice((1, 3, 12, 40)))]
    rows += [(f"BIG{k}", f"P{i:02d}") for k in range(4) for i in range(k, 70)] + [(None, "P01"), ("C01", None)]
    return rows, spark.createDataFrame([(c, p, f"K{int(p[1:]) % 3}" if p else None) for c, p in rows], "customer_id string, product_id string, category string")


@pytest.mark.parametrize("masked_items", [10, 45, 4096])  # most large histories are masks, four are, none is
def test_similar_products_match_a_count_of_all_pairs(spark, masked_items):
    rows, lines = _lines(spark)
    got = {(r.antecedent, r.consequent): (r.co_occurrence, r.antecedent_orders) for r in A.customer_similarity(lines, lines, min_lift=1.05, masked_items=masked_items).collect()}
    sets = defaultdict(set)
    for c, p in rows:
        if c and p:
            sets[c].add(p)
    n = Counter(p for s in sets.values() for p in s)
    both = Counter(pair for s in sets.values() for pair in itertools.permutations(sorted(s), 2))
    want = {}
    for (a, b), k in both.items():
        lift = k * len(sets) / (n[a] * n[b])
        if k >= 3 and k / n[a] >= 0.05 and lift >= 1.05 and not (int(a[1:]) % 3 != int(b[1:]) % 3 and lift < 2 and k < 5):
            want[(f"Bought:{a}", f"Product:{b}")] = (k, n[a])
    assert got == want and want


def test_pairs_of_histories_are_not_shuffled(spark):
    plan = A.customer_similarity(_lines(spark)[1], _lines(spark)[1])._jdf.queryExecution().toString()
    assert not re.search(r"hashpartitioning\(a#\d+, b#\d+", plan)
