"""DBSCAN on the grid against a brute-force version over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfmark.operators import components
from shelfmark.operators.dbscan import dbscan


def brute_force(ids, x, eps, min_samples):
    """All-pairs DBSCAN with the same rules: cores, components, border to the smallest label."""
    n = len(ids)
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    adj = d2 <= eps * eps
    core = adj.sum(axis=1) >= min_samples
    label = {}
    for i in sorted(range(n), key=lambda i: ids[i]):
        if not core[i] or i in label:
            continue
        stack, members = [i], []
        label[i] = None
        while stack:
            j = stack.pop()
            members.append(j)
            for k in np.nonzero(adj[j] & core)[0]:
                if k not in label:
                    label[k] = None
                    stack.append(k)
        first = min(ids[m] for m in members)
        for m in members:
            label[m] = first
    for i in range(n):
        if not core[i]:
            near = [label[k] for k in np.nonzero(adj[i] & core)[0]]
            if near:
                label[i] = min(near)
    firsts = {}
    for i, lab in label.items():
        firsts[lab] = min(firsts.get(lab, ids[i]), ids[i])
    order = {lab: n for n, lab in enumerate(sorted(firsts, key=lambda lab: firsts[lab]))}
    return {ids[i]: (order[label[i]] if i in label else -1, bool(core[i])) for i in range(n)}


def _points(seed):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 0.35, size=(m, 3)) for c, m in (((0, 0, 0), 120), ((3, 3, 0), 40), ((0, 4, 4), 9))]
    noise = rng.uniform(-3, 7, size=(40, 3))
    # repeated points and a chain of points exactly eps apart
    repeated = np.repeat(np.array([[6.0, -2.0, 1.0]]), 7, axis=0)
    chain = np.array([[-4.0 - i, -4.0, -4.0] for i in range(8)])
    x = np.vstack(blobs + [noise, repeated, chain])
    order = rng.permutation(len(x))
    ids = [f"C{n:04d}" for n in order]
    return ids, x


@pytest.mark.parametrize("seed,eps,min_samples", [(1, 1.0, 7), (2, 0.8, 5), (3, 1.5, 3)])
def test_matches_brute_force(spark, seed, eps, min_samples):
    ids, x = _points(seed)
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in zip(ids, x)], "id string, a double, b double, c double")
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, "id", ["a", "b", "c"], eps, min_samples).collect()}
    want = brute_force(ids, x, eps, min_samples)
    assert got == want
    assert len({c for c, _ in got.values()}) > 2


def test_all_noise_and_single_point(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 5.0, 5.0)], "id string, x double, y double")
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, "id", ["x", "y"], 1.0, 2).collect()}
    assert got == {"a": (-1, False), "b": (-1, False)}


def test_customer_clusters_match_brute_force(spark, sf001):
    from shelfmark.operators import segments as SG
    from shelfmark.plans import segments as P
    from shelfmark.plans.common import load_clean

    features = SG.feature_table(load_clean(spark, sf001))
    scaled = SG.apply_scaler(features, SG.fit_scaler(features, P.DBSCAN_FEATURES), P.DBSCAN_FEATURES)
    cols = [f"z_{c}" for c in P.DBSCAN_FEATURES]
    rows = scaled.select("customer_id", *cols).collect()
    want = brute_force([r[0] for r in rows], np.array([[r[c] for c in cols] for r in rows]), 1.0, 7)
    got = {r.customer_id: (r.cluster, r.is_core) for r in P.dbscan_segments(spark, sf001).collect()}
    assert got == want


def test_long_chain_of_cells_is_one_cluster_after_few_rounds(spark, monkeypatch):
    rounds, tie = [], components._tie_larger
    monkeypatch.setattr(components, "_tie_larger", lambda links: rounds.append(1) or tie(links))
    n = 5000
    places = list(range(n))
    random.Random(1).shuffle(places)
    df = spark.createDataFrame([(f"P{i:04d}", 0.9 * x + (x >= n // 2)) for i, x in enumerate(places)], "id string, x double")
    got = dbscan(df, "id", ["x"], 1.0, 2).groupBy("cluster").count().collect()
    assert {r.cluster: r["count"] for r in got} == {0: n // 2, 1: n // 2}
    assert len(rounds) < 30
