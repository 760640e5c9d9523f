"""Boosted-tree shock classifier: parameter grid, weighted training, scoring,
chronological grid search and gain importances.

Each trial is one distributed fit over the cached training rows (``boosting``);
trials are submitted from a small thread pool so several fits share the
cluster.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shockcast.operators import boosting, metrics
from shockcast.operators.boosting import BoostedTrees

# Search axes of the original job, nested in this order (trial 1 is the first of each).
GRID_AXES = {
    "trees": (200, 500, 800),
    "depth": (4, 6, 8),
    "rate": (0.01, 0.03, 0.05),
    "row_share": (0.7, 0.8, 0.9),
    "col_share": (0.7, 0.8, 0.9),
}


def param_grid(**axes) -> list[dict]:
    """Every combination of the axes, numbered from 1 in nested order."""
    spec = {**GRID_AXES, **axes}
    names = list(GRID_AXES)
    combos = itertools.product(*[spec[n] for n in names])
    return [dict(trial=i, **dict(zip(names, values))) for i, values in enumerate(combos, start=1)]


def grid_frame(spark: SparkSession, grid: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(g["trial"], g["trees"], g["depth"], float(g["rate"]), float(g["row_share"]), float(g["col_share"]))
         for g in grid],
        "trial int, trees int, depth int, rate double, row_share double, col_share double")


def positive_weight(train: DataFrame, label: str = "target") -> float:
    """Negatives divided by positives among the training rows."""
    row = train.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    if not row["pos"] or not row["neg"]:
        raise ValueError("the training rows hold a single class; a shock classifier needs both")
    return row["neg"] / row["pos"]


def train(train_rows: DataFrame, features: Sequence[str], params: dict, label: str = "target",
          seed: int = 42) -> BoostedTrees:
    """Fit one boosted-tree model with positives weighted by the class ratio."""
    return boosting.fit(train_rows, features, label, positive_weight(train_rows, label), int(params["trees"]), int(params["depth"]),
                        float(params["rate"]), float(params["row_share"]), float(params["col_share"]), seed)


def predict_proba(model: BoostedTrees, rows: DataFrame, features: Sequence[str], out: str = "probability") -> DataFrame:
    """Rows with the predicted chance of a shock (class 1 probability)."""
    return rows.withColumn(out, model.probability(features))


def grid_search(train_rows: DataFrame, test_rows: DataFrame, features: Sequence[str], grid: Sequence[dict],
                label: str = "target", seed: int = 42, parallelism: int = 2):
    """Score every trial's exact holdout AUC after fitting it on the training rows.

    Trials that differ only in their number of trees share the longest fit. Returns ``(results, model)``:
    ``results`` has ``trial, auc, best`` and the settings of each trial (best: the highest AUC, the earliest trial
    among equals), and ``model`` is the best trial's; no other model is kept.
    """
    spark = train_rows.sparkSession
    train_prep = train_rows.select(*features, label).cache()
    test_prep = test_rows.cache()
    shared: dict[tuple, list[dict]] = {}
    for params in grid:
        shared.setdefault(tuple(v for k, v in params.items() if k not in ("trial", "trees")), []).append(params)

    def run(trials: list[dict]) -> list[tuple]:
        longest = max(trials, key=lambda t: t["trees"])
        whole = train(train_prep, features, longest, label, seed)
        out = []
        for params in trials:
            model = whole.first(params["trees"])
            scored = predict_proba(model, test_prep, features).select(
                F.lit(params["trial"]).alias("trial"), F.col(label).alias("label"), F.col("probability").alias("score"))
            out.append((params["trial"], metrics.roc_auc(scored, ["trial"]).first()["auc"], model))
        return out

    aucs, best = {}, None
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for outcome in pool.map(run, shared.values()):
                for trial, auc, model in outcome:
                    aucs[trial] = auc
                    if auc is not None and (best is None or (auc, -trial) > (best[1], -best[0])):
                        best = trial, auc, model
    finally:
        train_prep.unpersist()
        test_prep.unpersist()
    scores = spark.createDataFrame([(t, a, best is not None and t == best[0]) for t, a in sorted(aucs.items())],
                                   "trial int, auc double, best boolean")
    return scores.join(grid_frame(spark, grid), "trial"), best and best[2]


def feature_importance(model: BoostedTrees, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """Gain importance per feature, normalised to sum to one."""
    imp = model.importances()
    return spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(features)],
                                 "feature string, importance double")


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest importances, ties by feature name; rank from 1."""
    top = importances.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).alias("rank"), "feature", "importance")
