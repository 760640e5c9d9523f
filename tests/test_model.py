"""The boosted-tree classifier finds a planted signal; search and importances behave."""

import numpy as np
import pytest

from shockcast.operators import boosting, metrics
from shockcast.operators import model as mdl

FEATURES = [f"f{i}" for i in range(20)]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(size=(2000, 20))
    y = (x[:, 0] + rng.uniform(size=2000) > 1.2).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(2000)]
    schema = "row long, target int, " + ", ".join(f"{f} double" for f in FEATURES)
    df = spark.createDataFrame(rows, schema)
    return df.where("row < 1600"), df.where("row >= 1600")


def test_planted_signal(spark, planted):
    train, test = planted
    params = dict(trial=1, trees=10, depth=4, rate=0.1, row_share=1.0, col_share=1.0)
    model = mdl.train(train, FEATURES, params)
    scored = mdl.predict_proba(model, test, FEATURES)
    probs = [r.probability for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = metrics.roc_auc(scored.selectExpr("'m' AS model_id", "target AS label", "probability AS score"),
                          ["model_id"]).first().auc
    assert auc > 0.7
    imp = mdl.feature_importance(model, FEATURES, spark)
    rows = imp.collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert min(r.importance for r in rows) >= 0
    top = mdl.top_features(imp, 5).collect()
    assert top[0].feature == "f0" and [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_first_split_is_the_best_over_all_rows(spark, planted, monkeypatch):
    """Rows lie in several blocks, yet the first split is the one that all of them together ask for."""
    monkeypatch.setattr(boosting, "FEWEST_ROWS", 300)
    train, _ = planted
    train = train.repartition(8)
    held, edges = boosting.blocks(train, FEATURES, "target")
    assert held.getNumPartitions() > 2 and held.map(lambda b: len(b[1])).sum() == 1600
    model = mdl.train(train, FEATURES, dict(trees=1, depth=1, rate=1.0, row_share=1.0, col_share=1.0))
    rows = np.array(train.select("target", *FEATURES).collect(), dtype=float)
    y, weight = rows[:, 0], np.where(rows[:, 0] == 1, (rows[:, 0] == 0).sum() / rows[:, 0].sum(), 1.0)

    def score(part):
        return (weight * (0.5 - y))[part].sum() ** 2 / (weight[part].sum() / 4 + 1)

    gains = {(f, cut): score(rows[:, f + 1] <= end) + score(rows[:, f + 1] > end) for f in range(20) for cut, end in enumerate(edges[f])}
    tree = model.trees[0]
    assert max(gains, key=gains.get) == (tree.feature[0], tree.cut[0])
    right = rows[:, tree.feature[0] + 1] > edges[tree.feature[0]][tree.cut[0]]
    assert tree.leaf[1] == pytest.approx(-(weight * (0.5 - y))[right].sum() / (weight[right].sum() / 4 + 1))


def test_grid_search_marks_the_best(planted):
    train, test = planted
    grid = mdl.param_grid(trees=(3,), depth=(2, 3), rate=(0.1,), row_share=(1.0,), col_share=(1.0,))
    results, model = mdl.grid_search(train, test, FEATURES, grid)
    rows = results.orderBy("trial").collect()
    assert [r.trial for r in rows] == [1, 2] and sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.auc, -r.trial))
    assert best.best and best.depth == grid[best.trial - 1]["depth"] and model.getNumTrees == 3


def test_trials_share_a_fit(planted):
    """A trial's AUC is the same whether its trees are the first of a longer fit or fitted alone."""
    train, test = planted
    axes = dict(depth=(3,), rate=(0.1,), row_share=(0.8,), col_share=(0.7,))
    together, _ = mdl.grid_search(train, test, FEATURES, mdl.param_grid(trees=(2, 5), **axes))
    alone, _ = mdl.grid_search(train, test, FEATURES, mdl.param_grid(trees=(2,), **axes))
    assert together.where("trial = 1").first().auc == alone.first().auc
    assert together.where("trial = 2").first().auc != alone.first().auc


def test_full_grid_shape():
    grid = mdl.param_grid()
    assert len(grid) == 243
    assert grid[0] == dict(trial=1, trees=200, depth=4, rate=0.01, row_share=0.7, col_share=0.7)
    assert grid[-1]["trees"] == 800 and grid[-1]["col_share"] == 0.9


def test_single_class_training_is_refused(spark):
    df = spark.createDataFrame([(0, 1.0)] * 5, "target int, f0 double")
    with pytest.raises(ValueError):
        mdl.positive_weight(df)
