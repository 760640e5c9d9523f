"""Incremental daily headline sentiment as fetched articles stream in.

State is two tables of changes:

* ``<table>_articles``: the counted article of every url (the smallest article_id among
  re-fetches; an article without url counts on its own) with its series, day and score, and
  the article that it replaced;
* ``<table>``: per (series_id, date) the exact decimal sum of scores and the article count.

A batch writes the articles that it changed, and from these the days. Both writes count only
once they have completed, so a batch that is stopped and replayed is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.functions.dates import parse_seen_date
from shockcast.operators.sentiment import prepare_lookups, score_headlines
from shockcast.session import checkpoint_dir
from shockcast.sources.store import ChangeTable, TableStore

SUM_TYPE = "decimal(38,4)"


class SentimentMaintainer:
    def __init__(self, spark: SparkSession, store: TableStore, lexicon: DataFrame, modifiers: DataFrame,
                 table: str = "daily_sentiment_live"):
        checkpoint_dir(spark)
        self.lexicon, self.modifiers = lexicon, modifiers
        self.articles = ChangeTable(store, f"{table}_articles", ["ukey"])
        self.days = ChangeTable(store, table, ["series_id", "date"])
        self._lookups = None

    def read(self) -> DataFrame:
        """Current daily result: ``series_id, date, sentiment, articles``."""
        return self.days.read().where("articles > 0").select(
            "series_id", "date", (F.col("total").cast("double") / F.col("articles")).alias("sentiment"), "articles")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.articles.has(batch_id):
            self.articles.write(self._changed_articles(batch, self.articles.read(before=batch_id)), batch_id)
        if not self.days.has(batch_id):
            self.days.write(self._changed_days(self.articles.batch(batch_id), self.days.read(before=batch_id)), batch_id)

    def _changed_articles(self, batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        # An article without url is its own group; NUL never occurs in a url.
        key = F.coalesce("url", F.concat(F.lit("\u0000"), F.col("article_id").cast("string")))
        found = (batch.withColumn("date", parse_seen_date("seendate")).where("date is not null").groupBy(key.alias("ukey"))
                 .agg(F.min_by(F.struct("article_id", "series_id", "date", "title"), "article_id").alias("r")).select("ukey", "r.*"))
        old = F.struct("article_id", "series_id", "date", "compound").alias("old")
        if stored is None:
            empty = F.lit(None).cast("struct<article_id: bigint, series_id: string, date: date, compound: double>")
            found = found.withColumn("old", empty)
        else:
            found = found.join(stored.select("ukey", old), "ukey", "left").where("old is null or article_id < old.article_id")
        if self._lookups is None:
            self._lookups = prepare_lookups(self.lexicon, self.modifiers)
        # The other columns go along as keys: the rows are found once, and their shuffle by ukey serves the scores too.
        return score_headlines(found, [c for c in found.columns if c != "title"], self.lexicon, self.modifiers, lookups=self._lookups)

    def _changed_days(self, changes: DataFrame, stored: DataFrame | None) -> DataFrame:
        """New totals of the days that gained or lost an article."""
        total = F.col("compound").cast(SUM_TYPE)
        gained = changes.select("series_id", "date", total.alias("total"), F.lit(1).cast("long").alias("articles"))
        lost = (changes.where("old is not null").select("old.*")
                .select("series_id", "date", (-total).alias("total"), F.lit(-1).cast("long").alias("articles")))
        parts = gained.unionByName(lost)
        if stored is not None:
            touched = parts.select("series_id", "date").distinct()
            parts = parts.unionByName(stored.join(touched, ["series_id", "date"], "left_semi"))
        return parts.groupBy("series_id", "date").agg(F.sum("total").cast(SUM_TYPE).alias("total"), F.sum("articles").alias("articles"))
