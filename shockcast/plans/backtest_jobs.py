"""Modelling jobs without hindsight: features, settings and forecasts that use only what was known at the time.

A shock label looks ten price rows ahead, so each row carries its outcome date. A row may teach a model only once
that date has passed, and what is learned from data (scaling, components, regimes, medians) comes from training rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.operators import features as feat
from shockcast.operators import indicators as ind
from shockcast.operators import macro as mac
from shockcast.operators import metrics
from shockcast.operators import model as mdl
from shockcast.operators import profiling as prof
from shockcast.plans import macro_jobs, panel_jobs
from shockcast.plans.model_jobs import CLASSIFIER_FEATURES, modelling_features
from shockcast.plans.news_jobs import feature_rows
from shockcast.session import materialize
from shockcast.sources.tables import Inputs

SHOWN_COMPONENTS = 5
PARALLEL_FITS = 6


def period(date: str, train_end, validation_end) -> Column:
    """'train', 'validation' or 'test'; a missing end date leaves its period empty."""
    return (F.when(F.col(date) <= F.lit(train_end).cast("date"), "train")
            .when(F.col(date) <= F.lit(validation_end).cast("date"), "validation")
            .when(F.col(date).isNotNull(), "test"))


def settled_periods(rows: DataFrame) -> DataFrame:
    """Rows with their ``split``, without those whose label is settled in a later period or not yet.

    The newest fifth of all rows is the test period, the newest fifth of the others the validation period.
    """
    validation_end = prof.cut_off(rows)
    train_end = prof.cut_off(rows.where(F.col("date") <= F.lit(validation_end).cast("date")))
    split = rows.withColumn("split", period("date", train_end, validation_end))
    return split.where(F.col("split") == period("outcome_date", train_end, validation_end))


def scale_by_train(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``z_`` columns by each series' mean and deviation over its train rows; series without any are left out."""
    stats = rows.where("split = 'train'").groupBy("series_id").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.stddev_pop(c).alias(f"std_{c}") for c in columns])
    scaled = [((F.col(c) - F.col(f"mean_{c}")) / F.when(F.col(f"std_{c}") == 0, 1.0).otherwise(F.col(f"std_{c}"))).alias(f"z_{c}")
              for c in columns]
    return rows.join(stats, "series_id").select(*rows.columns, *scaled)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows in a train, validation and test period, with everything learned taken from train rows only.

    Macro values are those published by each date. Raises ValueError if the train rows have too few different
    points for three regimes.
    """
    rows = materialize(feature_rows(spark, data_dir, outcome_dates=True))
    scaled = materialize(scale_by_train(settled_periods(rows), feat.SCALED_INPUTS))
    train = scaled.where("split = 'train'")
    pca = panel_jobs.fit_pca(train)
    components = [f"pc_{j}" for j in range(1, pca.k + 1)]
    regimes = feat.Regimes.fit(pca.add_scores(train), components)
    shown = [(F.col(f"pc_{j}") if j <= pca.k else F.lit(None).cast("double")).alias(f"pc_{j}") for j in range(1, SHOWN_COMPONENTS + 1)]
    out = pca.add_scores(scaled).select("series_id", "date", "split", "target", *CLASSIFIER_FEATURES, *shown,
                                        regimes.assign().alias("cluster"))
    return mac.attach_on_date(out, macro_jobs.macro_as_published(spark, data_dir), Inputs(spark, data_dir).instruments)


def leak_free_evaluation(spark: SparkSession, data_dir: str, grid=None) -> DataFrame:
    """Choose settings and threshold on the validation period, then report once on the untouched test period.

    One row: the winning trial with its settings, the rows per period and the test metrics at the chosen threshold.
    The whole grid has 243 trials of up to 800 trees; pass a ``grid`` to search fewer.
    """
    rows = materialize(leak_free_features(spark, data_dir))
    inputs = [c for c in rows.columns if c not in ("series_id", "date", "split", "target")]
    filled, used = prof.fill_medians(rows, rows.where("split = 'train'"), inputs)
    filled = materialize(filled)
    train, validation, test = (filled.where(F.col("split") == p) for p in ("train", "validation", "test"))
    results, model = mdl.grid_search(train, validation, used, grid or mdl.param_grid())
    best = results.where("best").first()
    if best is None:
        raise ValueError("the validation rows hold a single class, so no trial can be chosen")

    def scores(part: DataFrame) -> DataFrame:
        return mdl.predict_proba(model, part, used).select(F.lit(best.trial).alias("trial"), F.col("target").alias("label"),
                                                           F.col("probability").alias("score"))

    threshold = metrics.youden(metrics.roc_points(scores(validation), ["trial"]), ["trial"]).first().threshold
    tested = metrics.apply_threshold(scores(test), F.lit(threshold))
    counts = tested.agg(*[F.count_if((F.col("label") == label) & (F.col("prediction") == guess)).alias(name)
                          for name, label, guess in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))])
    sizes = filled.agg(*[F.count_if(F.col("split") == p).alias(f"{p}_rows") for p in ("train", "validation", "test")]).first()
    ranked = metrics.roc_auc(tested, ["trial"]).first()
    return metrics.rates_from_counts(counts).select(
        F.lit(best.trial).alias("trial"), F.lit(best.trees).alias("trees"), F.lit(best.depth).alias("depth"),
        F.lit(best.rate).alias("learning_rate"), F.lit(best.row_share).alias("row_share"), F.lit(best.col_share).alias("column_share"),
        *[F.lit(sizes[n]).cast("long").alias(n) for n in ("train_rows", "validation_rows", "test_rows")],
        F.lit(best.auc).alias("validation_auc"), F.lit(threshold).alias("threshold"),
        *[F.lit(ranked and ranked[n]).cast("double").alias(n) for n in ("auc", "gini")],
        "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy")


def yearly_backtest(rows: DataFrame, features: list[str], params: dict) -> DataFrame:
    """Score each calendar year with a model fitted on the rows whose outcome was known before it began.

    ``rows`` need ``date``, ``outcome_date`` and ``target``; those with an open outcome don't count. Years that lack
    either label in their training or test rows have no AUC.
    """
    spark = rows.sparkSession
    settled = rows.where("outcome_date IS NOT NULL").withColumn("year", F.year("date")).withColumn("known", F.year("outcome_date") + 1)
    counts = settled.groupBy("year", "known").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("shocks")).collect()
    years = []
    for year in sorted({c.year for c in counts}):
        train, test = [c for c in counts if c.known <= year], [c for c in counts if c.year == year]
        years.append((year, *[sum(c[n] for c in part) for part in (train, test) for n in ("n", "shocks")]))

    def scored(year: int) -> DataFrame:
        model = mdl.train(settled.where(F.col("known") <= year), features, params)
        return mdl.predict_proba(model, settled.where(F.col("year") == year), features).select(
            "year", F.col("target").alias("label"), F.col("probability").alias("score"))

    both = [y for y, n, shocks, tested, test_shocks in years if 0 < shocks < n and 0 < test_shocks < tested]
    out = spark.createDataFrame([(y, n, tested, shocks) for y, n, _, tested, shocks in years],
                                "year int, train_rows long, test_rows long, shocks long")
    if not both:
        return out.select("*", *[F.lit(None).cast("double").alias(c) for c in ("auc", "gini")])
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(scored, both))
    return out.join(metrics.roc_auc(scores, ["year"]).select("year", "auc", "gini"), "year", "left")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the shock classifier would have ranked each year's days, fitted anew before every year."""
    rows = materialize(feature_rows(spark, data_dir, outcome_dates=True))
    return yearly_backtest(rows, CLASSIFIER_FEATURES, mdl.param_grid()[0])


def forecast_shocks(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Chance of a shock for each series' newest days, from a model fitted on all days with a known outcome.

    ``threshold`` is the absolute ten-row log return from which a move counts as a shock.
    """
    rows = materialize(feat.standardize(feature_rows(spark, data_dir, outcome_dates=True)))
    wide, columns = panel_jobs.wide_feature_table(spark, data_dir, rows)
    inputs = modelling_features(sum(c.startswith("pc_") for c in columns))
    full = materialize(rows.select("series_id", "date", "outcome_date").join(wide, ["series_id", "date"]))
    filled, used = prof.fill_medians(full, full, inputs)
    filled = materialize(filled)
    model = mdl.train(filled.where("outcome_date IS NOT NULL"), used, params or mdl.param_grid()[0])
    return mdl.predict_proba(model, filled.where("outcome_date IS NULL"), used).select(
        "series_id", "date", "close", (F.col("vol_30") * math.sqrt(ind.LABEL_HORIZON)).alias("threshold"), "probability")
