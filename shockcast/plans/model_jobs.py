"""Modelling jobs: the boosted-tree shock classifier, its grid search, importances
and the whole train-and-evaluate job over the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.operators import features as feat
from shockcast.operators import indicators as ind
from shockcast.operators import macro as mac
from shockcast.operators import metrics
from shockcast.operators import model as mdl
from shockcast.operators import profiling as prof
from shockcast.operators import reshape
from shockcast.plans import panel_jobs
from shockcast.plans.news_jobs import feature_rows
from shockcast.schemas_panel import PANEL_KEYS
from shockcast.session import materialize
from shockcast.sources.schemas import PANEL

CLASSIFIER_FEATURES = ["close", "log_return", "log_return_10", "vol_30", "sma_7", "sma_21",
                       "boll_upper", "boll_lower", "rsi_14", "sentiment"]

def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = materialize(prof.pooled_split(feature_rows(spark, data_dir)))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fitted_trial_one(spark: SparkSession, data_dir: str):
    train, test = split_rows(spark, data_dir)
    params = mdl.param_grid()[0]
    return mdl.train(train, CLASSIFIER_FEATURES, params), train, test


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shock probability of each test row from the trial-1 boosted-tree model."""
    model, _, test = fitted_trial_one(spark, data_dir)
    scored = mdl.predict_proba(model, test, CLASSIFIER_FEATURES)
    return scored.select("series_id", "date", F.col("target").cast("int").alias("label"), "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain importance of each input feature of the trial-1 model."""
    model, _, _ = fitted_trial_one(spark, data_dir)
    return mdl.feature_importance(model, CLASSIFIER_FEATURES, spark)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features of the trial-1 model."""
    return mdl.top_features(feature_importance(spark, data_dir), 5)


def grid_search(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Holdout AUC of every grid trial and the best one (earliest among equals).

    The whole grid has 243 trials of up to 800 trees; pass a ``grid`` to search fewer.
    """
    train, test = split_rows(spark, data_dir)
    results, _ = mdl.grid_search(train, test, CLASSIFIER_FEATURES, grid or mdl.param_grid())
    return results.select("trial", "auc", "best")


def modelling_features(k: int) -> list[str]:
    pcs = [f"pc_{j}" for j in range(1, min(k, 5) + 1)]
    return (["close", "log_return", "vol_30", "log_return_10", "sma_7", "sma_21", "boll_upper", "boll_lower",
             "rsi_14", "sentiment", "cluster"] + pcs + mac.MACRO_COLUMNS)


def train_and_evaluate(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """The whole modelling job over the stored panel, ending in one report row.

    Builds and stores the panel, reads it back, pivots it to wide rows,
    imputes each series' exact medians, splits by one pooled cut-off date,
    searches the grid and reports the winning trial's holdout metrics.
    """
    panel_jobs.build_feature_panel(spark, data_dir)
    panel = panel_jobs.stored_panel(spark).read().dropna(how="all")
    k = panel.where(F.col("indicator").startswith("pc_")).select("indicator").distinct().count()
    feats = modelling_features(k)
    indicators = ind.PRICE_FEATURE_COLUMNS + ["sentiment", "cluster"] + [f"pc_{j}" for j in range(1, k + 1)] \
        + mac.MACRO_COLUMNS
    wide = reshape.to_wide(panel, PANEL_KEYS, indicators, int_columns=("target",))
    wide = prof.impute_median(wide, [c for c in feats], ("series_id",))
    rows = materialize(prof.pooled_split(wide.where(F.col("target").isNotNull())))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    results, model = mdl.grid_search(train, test, feats, grid or mdl.param_grid())
    best = results.where("best").first()
    scored = mdl.predict_proba(model, test, feats).select(
        F.lit("best").alias("model"), F.col("target").alias("label"), F.col("probability").alias("score"))
    report = metrics.evaluation_report(scored, ["model"])
    counts = rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows")).first()
    return report.select(F.lit(best["trial"]).cast("int").alias("trial"),
                         F.lit(counts["train_rows"]).cast("long").alias("train_rows"),
                         F.lit(counts["test_rows"]).cast("long").alias("test_rows"),
                         "auc", "gini", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1",
                         "accuracy")
