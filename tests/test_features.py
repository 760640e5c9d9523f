"""Scaling, PCA and k-means invariants on the model-ready rows."""

import os

import numpy as np
import pytest

from shockcast.operators import features as feat
from shockcast.plans import panel_jobs


@pytest.fixture(scope="module")
def scaled(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return panel_jobs.scaled_rows(spark, data_dir)


def test_standardized_columns(scaled):
    pdf = scaled.select("series_id", *panel_jobs.Z_COLUMNS).toPandas()
    for _, g in pdf.groupby("series_id"):
        for c in panel_jobs.Z_COLUMNS:
            x = g[c].to_numpy()
            if np.allclose(x, 0):
                continue
            assert abs(x.mean()) < 1e-9
            assert abs(x.std() - 1) < 1e-9


def test_pca_matches_numpy(scaled):
    pca = panel_jobs.fit_pca(scaled)
    z = scaled.select(*panel_jobs.Z_COLUMNS).toPandas().to_numpy()
    cov = np.cov(z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    shares = vals / vals.sum()
    cum = np.cumsum(shares)
    k = int(np.argmax(cum > 0.9)) + 1
    assert pca.k == k
    assert np.allclose(pca.shares, shares, atol=1e-9)
    for j in range(k):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(pca.loadings[:, j], v, atol=1e-6)
    scores = panel_jobs.feat.long_scores(scaled, pca).where("component = 1").orderBy("series_id", "date")
    z_sorted = scaled.orderBy("series_id", "date").select(*panel_jobs.Z_COLUMNS).toPandas().to_numpy()
    got = np.array([r.score for r in scores.collect()])
    assert np.allclose(got, z_sorted @ pca.loadings[:, 0], atol=1e-9)


def test_kmeans_is_a_fixed_point(scaled):
    out, pca, regimes = panel_jobs.with_regimes(scaled)
    pcs = [f"pc_{j}" for j in range(1, pca.k + 1)]
    pdf = out.select(*pcs, "cluster").toPandas()
    x = pdf[pcs].to_numpy()
    centers = regimes.centers
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (pdf["cluster"].to_numpy() == d.argmin(axis=1)).all()
    for j in range(3):
        members = x[pdf["cluster"].to_numpy() == j]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), centers[j], atol=1e-9)
    assert list(centers[:, 0]) == sorted(centers[:, 0])


def test_kmeans_steps_on_border_points_end_at_a_fixed_point(spark):
    """Many passes, as only some points come along in each; one point holds a third of all rows."""
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(4000, 2)), np.tile([[0.3, 0.1]], (2000, 1))])
    points = spark.createDataFrame(x.tolist(), "a double, b double").repartition(4).persist()
    starts = [x[:3] + 0.01 * np.arange(6).reshape(3, 2), np.array([[0.0, 0], [0.1, 0], [90, 90]])]  # the last centre has no points
    fits = feat.fixed_points(points, starts, x[:1000], len(x), border_points=300)
    assert len(fits) == 2
    for centers, cost in fits:
        own, far = feat.nearest(x, centers)
        assert np.allclose(centers, [x[own == j].mean(0) for j in range(3)], atol=1e-9)
        assert cost == pytest.approx(far.sum())
    points.unpersist()


def test_nearest_centre_and_ties():
    points, centers = np.array([[0.0, 0], [1, 0], [3, 4], [2, 0]]), np.array([[0.0, 0], [2, 0], [2, 0]])
    assert feat.squared_distances(points, centers).tolist() == [[0, 1, 25, 4], [4, 1, 17, 0], [4, 1, 17, 0]]
    own, far = feat.nearest(points, centers)
    assert own.tolist() == [0, 0, 1, 1] and far.tolist() == [0, 1, 17, 0]
