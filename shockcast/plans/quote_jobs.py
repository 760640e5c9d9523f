"""Intraday quote jobs: clean mid prices, range volatility, threshold crossings and reactions to headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.functions.dates import seen_time
from shockcast.operators import indicators as ind
from shockcast.operators import quotes as qt
from shockcast.operators.sentiment import score_headlines
from shockcast.plans.price_jobs import FEATURES_CTE, features, prices
from shockcast.session import warehouse_dir
from shockcast.sources.store import TableStore
from shockcast.sources.tables import Inputs

_QUOTES_CTES = """
sided AS (
  SELECT DISTINCT ON (series_id, quoted_at) *, (bid + ask) / 2 AS mid FROM fx_quotes
  WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0 AND bid <= ask
), held AS (
  SELECT *, median(mid) OVER (PARTITION BY series_id ORDER BY quoted_at ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS reference
  FROM sided
), mids AS (
  SELECT series_id, quoted_at, bid, ask, mid, reference FROM held
  WHERE reference IS NULL OR abs(mid - reference) <= 0.1 * reference
)"""

INGEST_QUOTES_SQL = f"WITH {_QUOTES_CTES} SELECT * FROM mids"

RANGE_VOLATILITY_SQL = FEATURES_CTE + f""", {_QUOTES_CTES}
, days AS (
  SELECT series_id, CAST(quoted_at AS DATE) AS date, count(*) AS quotes, arg_min(mid, quoted_at) AS open, max(mid) AS high, min(mid) AS low,
         arg_max(mid, quoted_at) AS close
  FROM mids GROUP BY ALL
)
SELECT d.*, CASE WHEN count(*) OVER w = 30 THEN sqrt(avg(ln(d.high / d.low) ^ 2) OVER w / (4 * ln(2))) END AS range_vol, f.vol_30
FROM days d LEFT JOIN features f USING (series_id, date)
WINDOW w AS (PARTITION BY d.series_id ORDER BY d.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

THRESHOLD_CROSSINGS_SQL = FEATURES_CTE + f""", {_QUOTES_CTES}
, labels AS (
  SELECT *, lead(date, 10) OVER (PARTITION BY series_id ORDER BY date) AS until FROM features
), looked AS (
  SELECT l.series_id, l.date, l.close, l.threshold, l.target, m.quoted_at, m.mid, abs(ln(m.mid / l.close)) >= l.threshold AS hit
  FROM labels l JOIN mids m ON l.series_id = m.series_id AND CAST(m.quoted_at AS DATE) > l.date AND CAST(m.quoted_at AS DATE) <= l.until
  WHERE l.vol_30 IS NOT NULL AND l.forward_10 IS NOT NULL
)
, first AS (
  SELECT series_id, date, close, threshold, target, count(*) AS quotes, min(quoted_at) FILTER (hit) AS crossed_at,
         arg_min(mid, quoted_at) FILTER (hit) AS crossing
  FROM looked GROUP BY series_id, date, close, threshold, target
)
SELECT * EXCLUDE (crossing), CAST(sign(crossing - close) AS INTEGER) AS direction FROM first
"""


def clean_mids(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.classify_quotes(Inputs(spark, data_dir).fx_quotes).where("reason is null")


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean intraday mid prices from raw quotes; unusable ones quarantined with a reason.

    Writes tables ``fx_mids`` and ``fx_quotes_quarantine`` (replacing their content) and returns the first as stored.
    """
    store = TableStore(spark, warehouse_dir(spark))
    classified = qt.classify_quotes(Inputs(spark, data_dir).fx_quotes).persist()
    try:
        store.write(classified.where("reason is null").select("series_id", "quoted_at", "bid", "ask", "mid", "reference"), "fx_mids")
        store.write(classified.where("reason is not null").select("series_id", "quoted_at", "bid", "ask", "reason"), "fx_quotes_quarantine")
    finally:
        classified.unpersist()
    return store.read("fx_mids")


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highs and lows with the volatility they show, beside that of the closes."""
    closes = features(spark, data_dir).select("series_id", "date", "vol_30")
    return qt.range_volatility(qt.daily_ranges(clean_mids(spark, data_dir))).join(closes, ["series_id", "date"], "left")


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the price first crossed each day's shock threshold within the next ten price rows.

    The shock label looks at the tenth row only, so it misses moves that turn back before.
    """
    rows = ind.price_features(prices(spark, data_dir), keep_forward=True)
    labels = rows.select("series_id", "date", F.lead("date", ind.LABEL_HORIZON).over(ind.series_window()).alias("until"), "close",
                         (F.col("vol_30") * F.lit(ind.LABEL_HORIZON ** 0.5)).alias("threshold"), "target", "forward_10")
    known = labels.where("threshold is not null and forward_10 is not null").drop("forward_10")
    return qt.first_crossings(known, clean_mids(spark, data_dir)).drop("until")


def headline_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the price moved in the day after each headline, with the headline's sentiment."""
    t = Inputs(spark, data_dir)
    articles = t.articles.select("article_id", "series_id", "title", seen_time("seendate").alias("seen_at")).distinct().where("seen_at is not null")
    scored = score_headlines(articles, ["article_id"], t.lexicon, t.modifiers)
    moved = qt.moves_after(articles.drop("title"), clean_mids(spark, data_dir))
    return moved.join(scored, "article_id").select("article_id", "series_id", "seen_at", "compound", "price_before", "price_after", "move")
