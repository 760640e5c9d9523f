import numpy as np
import pytest

from shockcast.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<double>, label int, n string"


def frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(x)], SCHEMA)


@pytest.mark.parametrize("scales", [np.linspace(1, 2, 12), 2.0 ** -np.arange(12), np.r_[3, 3, 1, np.zeros(9)]])
def test_equals_the_eigenvectors_of_the_covariance(spark, scales):
    x = np.random.default_rng(0).normal(size=(500, 12)) * scales + 5
    whole = np.floor(1024 * x) + 100_000
    apart = whole - whole.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    k = min(8, np.count_nonzero(scales))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    out = whitened(frame(spark, x).repartition(3)).orderBy("vec_id", "component").toPandas()
    got, expected = out.whitened.to_numpy().reshape(500, k), apart @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose(out.explained[:k], values / (apart ** 2).sum() * len(x), rtol=1e-9)
    exact = [sum((500 * int(a) - int(s)) ** 2 for a, s in zip(row, whole.sum(0))) for row in whole]
    assert out.deviation[::k].tolist() == exact and set(out.n) == {500} and out.identity_error.max() < 1e-9


def test_equal_variances_are_told_apart(spark):
    x = np.vstack([np.eye(6), -np.eye(6)])
    out = whitened(frame(spark, x)).orderBy("vec_id", "component").toPandas()
    y = out.whitened.to_numpy().reshape(12, 6)
    assert np.allclose(y.T @ y / 12, np.eye(6), atol=1e-9) and np.allclose(out.explained, 1 / 6)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [3.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [])]
    out = whitened(spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 6)) for r in out) == [(0, 1, 3, 1.414214), (1, 1, 3, 0.707107), (1, 1, 3, 0.707107)]
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(3)], SCHEMA)
    assert whitened(same).count() == whitened(same.limit(0)).count() == 0
