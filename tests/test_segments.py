import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.operators import segments as SG
from shelfmark.plans import segments as SP
from shelfmark.plans import signups
from shelfmark.plans.common import load_clean


def _kmeanspp_cost(x, k, seed, iters=100):
    rng = np.random.default_rng(seed)
    centers = [x[rng.integers(len(x))]]
    for _ in range(k - 1):
        d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(2), axis=1)
        centers.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centers)
    for _ in range(iters):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(2), axis=1)
        c = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
    return ((x - c[lab]) ** 2).sum()


def test_kmeans_segments_are_valid(spark, sf01):
    seg = SP.fit_segments(load_clean(spark, sf01))
    rows = seg.assigned.select("cluster", *[f"z_{c}" for c in SG.FEATURES]).toPandas()
    x = rows[[f"z_{c}" for c in SG.FEATURES]].to_numpy()
    lab = rows["cluster"].to_numpy()
    centers = np.array(seg.model.clusterCenters())
    assert sorted(set(lab)) == [0, 1, 2, 3]
    nearest = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(2), axis=1)
    assert (nearest == lab).all()
    cost = ((x - centers[lab]) ** 2).sum()
    reference = min(_kmeanspp_cost(x, 4, s) for s in range(3))
    assert cost <= 1.05 * reference
    names = {r.cluster: r.cluster_name for r in seg.names.collect()}
    means = rows.assign(t=seg.assigned.select("x_total_spent").toPandas()["x_total_spent"]).groupby("cluster")["t"].mean()
    ordered = [names[c] for c in means.sort_values().index]
    assert ordered == ["Occasional", "Medium Value", "Regular", "VIP"]


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(f"C{i}", float(v)) for i, v in enumerate([1, 2, 3, 4])], "customer_id string, x_total_spent double")
    scaler = SG.fit_scaler(df, ("total_spent",)).first()
    assert scaler.std_total_spent == pytest.approx(np.std([1, 2, 3, 4]))


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(f"C{i}", 5.0) for i in range(3)], "customer_id string, x_total_spent double")
    out = SG.apply_scaler(df, SG.fit_scaler(df, ("total_spent",)), ("total_spent",)).collect()
    assert all(r.z_total_spent == 0.0 for r in out)


def test_silhouette_matches_numpy(spark):
    rng = np.random.default_rng(1)
    blobs = np.concatenate([rng.normal(c, 0.3, size=(40, 2)) for c in ((0, 0), (4, 0), (0, 4))])
    lab = np.repeat([0, 1, 2], 40)
    rows = [(f"C{i:03d}", int(lab[i]), float(p[0]), float(p[1])) for i, p in enumerate(blobs)]
    df = spark.createDataFrame(rows, "customer_id string, cluster int, z_a double, z_b double")
    got = SG.silhouette(df, 3, ("a", "b")).first()
    d = np.sqrt(((blobs[:, None] - blobs[None]) ** 2).sum(2))
    s = []
    for i in range(len(blobs)):
        same = lab == lab[i]
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == u].mean() for u in set(lab) if u != lab[i])
        s.append((b - a) / max(a, b))
    assert got.silhouette_score == pytest.approx(round(float(np.mean(s)), 4))
    assert got.n_clusters == 3


def test_pca_matches_numpy(spark, sf001):
    features = SG.feature_table(load_clean(spark, sf001))
    scaled = SG.apply_scaler(features, SG.fit_scaler(features))
    got = SG.pca_projection(scaled).orderBy("customer_id").toPandas()
    z = scaled.orderBy("customer_id").select(*[f"z_{c}" for c in SG.FEATURES]).toPandas().to_numpy()
    cov = np.cov(z - z.mean(0), rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        w = top[:, j]
        if w[np.argmax(np.abs(w))] < 0:
            w = -w
        assert np.allclose(got[f"pca{j + 1}"].to_numpy(), z @ w, atol=1e-6)


def test_segment_customers_saves_artifacts(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "seg")
    df = SP.segment_customers(spark, sf001, out)
    assert df.select("cluster").distinct().count() == 4
    for part in ("scaler", "kmeans_model", "centers", "metrics"):
        assert os.path.exists(os.path.join(out, part))
    metrics = spark.read.json(os.path.join(out, "metrics")).first()
    assert -1 <= metrics.silhouette_score <= 1 and metrics.n_clusters == 4
    from pyspark.ml.clustering import KMeansModel

    reloaded = KMeansModel.load(os.path.join(out, "kmeans_model"))
    assert len(reloaded.clusterCenters()) == 4


def test_views_over_segments(spark, sf001):
    assert SP.segment_sizes(spark, sf001).agg(F.sum("customers")).first()[0] > 0
    assert SP.clv_by_profile(spark, sf001).count() == 4
    ranking = SP.customer_ranking(spark, sf001).orderBy("rank").limit(2).collect()
    assert ranking[0].total_spent >= ranking[1].total_spent
    mix = SP.buyer_profile_mix(spark, sf001).collect()
    assert {r.grain for r in mix} == {"cluster", "cluster_segment"}
    assert SP.segment_crosstab(spark, sf001).count() == 4


def test_saved_model_scores_like_the_fitted_one(spark, sf001, tmp_folder):
    import os

    from shelfmark.plans import segments as P

    out = os.path.join(tmp_folder, "saved-segments")
    fitted = {r.customer_id: (r.cluster, r.cluster_name) for r in P.segment_customers(spark, sf001, out).collect()}
    scored = {r.customer_id: (r.cluster, r.cluster_name) for r in P.score_saved_segments(spark, sf001, out).collect()}
    assert scored == fitted and len(fitted) > 0


def test_density_clusters_are_scored_with_their_noise(spark, sf001):
    got = SP.dbscan_quality(spark, sf001).first()
    clusters = {r.customer_id: r.cluster for r in SP.dbscan_segments(spark, sf001).collect()}
    features = SG.feature_table(load_clean(spark, sf001))
    cols = SP.DBSCAN_FEATURES
    rows = SG.apply_scaler(features, SG.fit_scaler(features, cols), cols).select("customer_id", *[f"z_{c}" for c in cols]).collect()
    x, labels = np.array([r[1:] for r in rows], dtype=float), np.array([clusters[r[0]] for r in rows])
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    scores = []
    for i, own in enumerate(labels):
        same = (labels == own).sum()
        a = apart[i, labels == own].sum() / max(same - 1, 1)
        b = min(apart[i, labels == u].mean() for u in set(labels) if u != own)
        scores.append((b - a) / max(a, b) if same > 1 else 0)
    assert got.silhouette_score == pytest.approx(np.mean(scores), abs=1e-4)
    assert (got.n_clusters, got.noise) == (len(set(labels) - {-1}), (labels == -1).sum())


def test_centers_are_the_means_of_their_customers_and_saved_as_csv(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "centers")
    members = SP.segment_customers(spark, sf001, out).toPandas().astype({"total_spent": float}).groupby("cluster")
    stored = spark.read.csv(os.path.join(out, "centers_csv"), header=True, inferSchema=True).collect()
    assert len(stored) == members.ngroups
    for row in stored:
        rows = members.get_group(row.cluster)
        assert row.customers == len(rows) and row.cluster_name == rows.cluster_name.iloc[0]
        # K-means stops when centers hardly move, so they may lie a little beside the final means.
        assert row.center_total_spent == pytest.approx(rows.total_spent.mean(), rel=0.05)
        assert row.mean_order_count == pytest.approx(rows.order_count.mean())


def test_refreshed_segments_cover_merged_customers(spark, sf001, tmp_folder):
    out = os.path.join(tmp_folder, "refresh")
    rows = signups.refresh_segments(spark, sf001, out).collect()
    merged = {r.customer_id: r.source for r in signups.append_customers(spark, sf001).collect()}
    assert {r.customer_id: r.source for r in rows} == merged and len(rows) == len(merged)
    # Each order, old or brought by a sign-up, counts for one customer.
    old = load_clean(spark, sf001).select("order_id").distinct().count()
    new = spark.read.parquet(os.path.join(out, "warehouse", "orders")).count()
    assert sum(r.order_count or 0 for r in rows) == old + new and new > 0
    assert len({r.cluster_name for r in rows}) == 4
    assert all(os.path.exists(os.path.join(out, "segments", part)) for part in ("kmeans_model", "centers", "metrics"))
