"""Ingest jobs: land raw loads into curated tables and quarantine unusable rows.

Every curated table keeps, per key, the valid row with the latest load or
release time. Rows that are not valid go to a quarantine table with their
raw values and a reason; valid rows superseded by a later valid load are
dropped silently. Reruns over the same input give the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockcast.functions.dates import local_time, parse_seen_date
from shockcast.functions.numeric import invert_rate, is_finite


def rate_reason(rate: Column, known_series: Column) -> Column:
    """Why a rate load is unusable, or null when it is valid."""
    return (F.when(rate.isNull(), "null_rate")
            .when(F.isnan(rate) | (rate == F.lit(float("inf"))) | (rate == F.lit(float("-inf"))),
                  "not_finite_rate")
            .when(rate <= 0, "non_positive_rate")
            .when(~known_series, "unknown_series"))


def classify_rates(rates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw loads with ``invert`` from their instrument and a ``reason`` (null if valid)."""
    inst = instruments.select("series_id", "invert", F.lit(True).alias("__known"))
    joined = rates.join(inst, "series_id", "left")
    return joined.withColumn("reason", rate_reason(F.col("rate"), F.coalesce(F.col("__known"), F.lit(False))))


def curate_rates(classified: DataFrame) -> DataFrame:
    """Latest valid load per (series_id, date) with its close."""
    valid = classified.where(F.col("reason").isNull()).repartition("series_id")
    latest = (valid.groupBy("series_id", "date")
              .agg(F.max_by(F.struct("rate", "invert"), "loaded_at").alias("v"),
                   F.max("loaded_at").alias("loaded_at")))
    return latest.select("series_id", "date", F.col("v.rate").alias("rate"),
                         invert_rate(F.col("v.rate"), F.col("v.invert")).alias("close"), "loaded_at")


def ingest_rates(rates: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine) for rate loads."""
    classified = classify_rates(rates, instruments)
    quarantine = classified.where(F.col("reason").isNotNull()).select(*rates.columns, "reason")
    return curate_rates(classified), quarantine


def merge_rates(existing: DataFrame, batch: DataFrame, instruments: DataFrame) -> DataFrame:
    """Merge a batch of loads into a curated price table; report each key's action.

    A stored row is replaced only by a later valid load; invalid loads never
    replace or delete anything. ``action`` is ``insert`` for a new key,
    ``update`` when the stored row had an earlier ``loaded_at`` and
    ``unchanged`` otherwise, so merging the same batch again is a no-op.
    """
    incoming = curate_rates(classify_rates(batch, instruments))
    cols = ["rate", "close", "loaded_at"]
    old = existing.select("series_id", "date", *[F.col(c).alias(f"old_{c}") for c in cols])
    new = incoming.select("series_id", "date", *[F.col(c).alias(f"new_{c}") for c in cols])
    both = old.join(new, ["series_id", "date"], "full")
    newer = F.col("new_loaded_at").isNotNull() & (
        F.col("old_loaded_at").isNull() | (F.col("new_loaded_at") > F.col("old_loaded_at")))
    action = (F.when(F.col("old_loaded_at").isNull(), "insert")
              .when(newer, "update").otherwise("unchanged"))
    return both.select("series_id", "date",
                       *[F.when(newer, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c) for c in cols],
                       action.alias("action"))


def classify_articles(articles: DataFrame) -> DataFrame:
    return articles.withColumn("date", parse_seen_date("seendate"))


def ingest_articles(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine): one row per article_id with a parsed date."""
    classified = classify_articles(articles)
    quarantine = classified.where(F.col("date").isNull()).drop("date").withColumn(
        "reason", F.when(F.col("seendate").isNull(), "null_seendate").otherwise("unparsable_seendate"))
    curated = (classified.where(F.col("date").isNotNull())
               .dropDuplicates(["article_id"])
               .select("article_id", "series_id", "date", "url", "title", "language", "domain",
                       "sourcecountry", "fetched_at"))
    return curated, quarantine


def macro_reason(obs_local: Column, value: Column) -> Column:
    return (F.when(obs_local.isNull(), "unparsable_obs_time")
            .when(~is_finite(value), "missing_value"))


def ingest_macro(macro: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine): latest valid release per (indicator, obs_time)."""
    classified = (macro.withColumn("obs_local", local_time("obs_time"))
                  .withColumn("reason", macro_reason(F.col("obs_local"), F.col("value"))))
    quarantine = classified.where(F.col("reason").isNotNull()).select(*macro.columns, "reason")
    valid = classified.where(F.col("reason").isNull())
    curated = (valid.groupBy("indicator", "obs_time")
               .agg(F.max_by(F.struct("value", "obs_local"), "released_at").alias("v"),
                    F.max("released_at").alias("released_at"))
               .select("indicator", "obs_time", F.col("v.obs_local").alias("obs_local"),
                       F.to_date(F.col("v.obs_local")).alias("date"), F.col("v.value").alias("value"),
                       "released_at"))
    return curated, quarantine
