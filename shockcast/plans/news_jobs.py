"""News jobs: seen dates, keyword search, request chunks, capped search and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.functions.dates import parse_seen_date as seen_date
from shockcast.operators import indicators as ind
from shockcast.operators import news
from shockcast.operators import profiling as prof
from shockcast.operators import sentiment as sent
from shockcast.plans.price_jobs import PRICES_CTE, prices
from shockcast.sources.tables import Inputs

SEARCH_KEYWORD, SEARCH_LANGUAGE = "EUR/USD", "eng"
SEARCH_START, SEARCH_END = "2020-01-01", "2024-12-31"

_SEEN = """CASE WHEN regexp_matches(split_part(seendate, 'T', 1), '^[0-9]{8}$')
              THEN try_strptime(split_part(seendate, 'T', 1), '%Y%m%d')::DATE END"""

PARSE_SEEN_DATE_SQL = f"""
SELECT DISTINCT ON (article_id) article_id, seendate, {_SEEN} AS date FROM articles
"""

SEARCH_ARTICLES_SQL = f"""
SELECT DISTINCT ON (article_id) article_id, series_id, date, title, language
FROM (SELECT *, {_SEEN} AS date FROM articles)
WHERE contains(lower(title), 'eur/usd')
  AND lower(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) = 'eng'
  AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
"""

_BOUNDS = PRICES_CTE + """
, bounds AS (SELECT series_id, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY 1)"""

DATE_CHUNKS_SQL = _BOUNDS + """
SELECT series_id, CAST(k AS INTEGER) AS chunk, first_date + CAST(31 * k AS INTEGER) AS chunk_start,
       least(first_date + CAST(31 * k + 30 AS INTEGER), last_date) AS chunk_end
FROM bounds, LATERAL (SELECT unnest(range(0, CAST(floor((last_date - first_date) / 31) AS BIGINT) + 1)) AS k)
"""

CAPPED_ARTICLE_SEARCH_SQL = _BOUNDS + f"""
, plan AS (
  SELECT b.*, lower(i.keyword) AS kw, lower(regexp_replace(i.language, '^\\s+|\\s+$', '', 'g')) AS lang
  FROM bounds b JOIN instruments i ON b.series_id = i.series_id
), arts AS (
  SELECT DISTINCT ON (article_id) *, {_SEEN} AS d FROM articles
), found AS (
  SELECT p.series_id, a.article_id, a.url, a.d AS date, a.title,
         CAST(floor((a.d - p.first_date) / 31) AS INTEGER) AS chunk
  FROM arts a JOIN plan p
    ON contains(lower(a.title), p.kw)
   AND lower(regexp_replace(a.language, '^\\s+|\\s+$', '', 'g')) = p.lang
   AND a.d BETWEEN p.first_date AND p.last_date
), cand AS (
  SELECT * EXCLUDE (first_id) FROM (SELECT *, min(article_id) OVER (PARTITION BY series_id, url) AS first_id FROM found)
  WHERE url IS NULL OR article_id = first_id
)
SELECT series_id, chunk, article_id, date, title
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, chunk ORDER BY date DESC, article_id) AS rn FROM cand)
WHERE rn <= 250
"""

SENTIMENT_COVERAGE_SQL = CAPPED_ARTICLE_SEARCH_SQL.replace(
    "\nSELECT series_id, chunk, article_id, date, title\nFROM (SELECT *",
    "\n, kept AS (SELECT series_id, chunk, article_id, date, title\nFROM (SELECT *", 1).rstrip() + """)
, news_days AS (SELECT DISTINCT series_id, date FROM kept)
SELECT p.series_id, CAST(year(p.date) AS INTEGER) AS year, count(*) AS price_days,
       count(n.date) AS news_days, count(n.date) / count(*)::DOUBLE AS coverage
FROM prices p LEFT JOIN news_days n ON p.series_id = n.series_id AND p.date = n.date
GROUP BY 1, 2
"""


def _bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.date_bounds(prices(spark, data_dir))


def parse_seen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of each article's seen-date text, null where unusable."""
    # Rows sharing an article_id are exact copies, so a distinct on the
    # needed columns (a hash aggregate) is enough.
    arts = Inputs(spark, data_dir).articles.select("article_id", "seendate").distinct()
    return arts.select("article_id", "seendate", seen_date("seendate").alias("date"))


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR/USD headlines in English from 2020 to 2024."""
    return news.search_articles(Inputs(spark, data_dir).articles, SEARCH_KEYWORD, SEARCH_LANGUAGE,
                                SEARCH_START, SEARCH_END)


def date_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """31-day request chunks over each series' price history."""
    return news.date_chunks(_bounds(spark, data_dir))


def capped_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series keyword search over its chunks, at most 250 articles each."""
    t = Inputs(spark, data_dir)
    return news.capped_search(t.articles, _bounds(spark, data_dir), t.instruments)


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment of every article headline."""
    t = Inputs(spark, data_dir)
    arts = t.articles.select("article_id", "title").distinct()
    return sent.score_headlines(arts, ["article_id"], t.lexicon, t.modifiers)


def daily_sentiment_frame(spark: SparkSession, data_dir: str, price_rows: DataFrame | None = None) -> DataFrame:
    """Daily mean sentiment of each series' capped keyword search."""
    t = Inputs(spark, data_dir)
    px = price_rows if price_rows is not None else prices(spark, data_dir)
    plan = news.search_plan(prof.date_bounds(px), t.instruments)

    def scored(found: DataFrame) -> DataFrame:
        return sent.score_headlines(found, [c for c in found.columns if c != "title"], t.lexicon, t.modifiers)

    days = news.capped_candidates(news.keyword_hits(t.articles, plan), plan, describe=scored)
    # scores have four decimals, so whole numbers add them up exactly in any order
    total = F.aggregate("kept", F.lit(0).cast("long"), lambda so_far, article: so_far + F.round(article.compound * 10_000).cast("long"))
    return days.select("series_id", "date", (total / 10_000 / F.size("kept")).alias("sentiment"), F.size("kept").cast("long").alias("articles"))


def daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean headline sentiment and article count per series and day."""
    return daily_sentiment_frame(spark, data_dir)


def prices_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with their day's sentiment, 0 without news."""
    px = prices(spark, data_dir)
    daily = daily_sentiment_frame(spark, data_dir, px)
    return sent.attach_sentiment(px.select("series_id", "date", "close"), daily)


def feature_rows(spark: SparkSession, data_dir: str, outcome_dates: bool = False) -> DataFrame:
    """Model-ready rows: price features with sentiment and no missing feature.

    With ``outcome_dates`` each row also has ``outcome_date``, the date of the price that settles its label;
    it is null while that price is still to come.
    """
    px = prices(spark, data_dir)
    if outcome_dates:
        px = px.withColumn("outcome_date", F.lead("date", ind.LABEL_HORIZON).over(ind.series_window()))
    feats = ind.price_features(px, carry=["outcome_date"] if outcome_dates else [])
    daily = daily_sentiment_frame(spark, data_dir, px)
    rows = sent.attach_sentiment(feats, daily)
    return rows.dropna(how="any", subset=ind.PRICE_FEATURE_COLUMNS + ["sentiment"])


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each series' price days per year with at least one kept article.

    Days without a kept article get the neutral sentiment 0, so a low
    coverage means the sentiment feature is mostly that fill.
    """
    t = Inputs(spark, data_dir)
    px = prices(spark, data_dir).select("series_id", "date")
    kept = news.capped_search(t.articles, prof.date_bounds(px), t.instruments)
    days = kept.select("series_id", "date").distinct().withColumn("__news", F.lit(True))
    rows = px.join(days, ["series_id", "date"], "left")
    out = (rows.groupBy("series_id", F.year("date").alias("year"))
           .agg(F.count(F.lit(1)).alias("price_days"), F.count("__news").alias("news_days")))
    return out.withColumn("coverage", F.col("news_days") / F.col("price_days"))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price features with sentiment, keeping rows where no feature is missing."""
    return feature_rows(spark, data_dir).select("series_id", "date", *ind.PRICE_FEATURE_COLUMNS, "sentiment")
