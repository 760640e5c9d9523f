"""Landing jobs: curated tables plus quarantine, written to the table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.session import warehouse_dir
from shockcast.sources import ingest as ing
from shockcast.sources.schemas import PRICES
from shockcast.sources.store import TableStore
from shockcast.sources.tables import Inputs
from shockcast.sources.versions import VersionedTable, month_of

# Loads after this instant form the batch merged by ``upsert_rates``.
UPSERT_CUTOFF_EPOCH = 1640995200  # 2022-01-01 00:00:00 UTC

_VALID_RATES = """
WITH known AS (
  SELECT r.*, i.invert FROM fx_rates r JOIN instruments i ON r.series_id = i.series_id
  WHERE r.rate IS NOT NULL AND isfinite(r.rate) AND r.rate > 0
)"""

INGEST_RATES_SQL = _VALID_RATES + """
SELECT series_id, date, rate, CASE WHEN invert THEN 1.0 / rate ELSE rate END AS close, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC) AS rn FROM known)
WHERE rn = 1
"""

UPSERT_RATES_SQL = _VALID_RATES + """
, old AS (
  SELECT series_id, date, max(loaded_at) AS old_loaded_at FROM known
  WHERE loaded_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00' GROUP BY 1, 2
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC) AS rn FROM known)
  WHERE rn = 1
)
SELECT l.series_id, l.date, l.rate, CASE WHEN l.invert THEN 1.0 / l.rate ELSE l.rate END AS close, l.loaded_at,
       CASE WHEN o.old_loaded_at IS NULL THEN 'insert'
            WHEN l.loaded_at > o.old_loaded_at THEN 'update' ELSE 'unchanged' END AS action
FROM latest l LEFT JOIN old o ON l.series_id = o.series_id AND l.date = o.date
"""

INGEST_ARTICLES_SQL = """
SELECT DISTINCT ON (article_id) article_id, series_id, d AS date, url, title, language, domain, sourcecountry,
       fetched_at
FROM (SELECT *, CASE WHEN regexp_matches(split_part(seendate, 'T', 1), '^[0-9]{8}$')
                     THEN try_strptime(split_part(seendate, 'T', 1), '%Y%m%d')::DATE END AS d
      FROM articles)
WHERE d IS NOT NULL
"""

INGEST_MACRO_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN try_strptime(substr(obs_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS obs_local
  FROM macro_obs
)
SELECT indicator, obs_time, obs_local, CAST(obs_local AS DATE) AS date, value, released_at
FROM (SELECT *, row_number() OVER (PARTITION BY indicator, obs_time ORDER BY released_at DESC) AS rn
      FROM parsed WHERE obs_local IS NOT NULL AND isfinite(value))
WHERE rn = 1
"""


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated daily price table from raw rate loads; unusable loads quarantined.

    Writes tables ``fx_prices`` and ``fx_rates_quarantine`` (replacing their
    content) and returns the curated table as stored.
    """
    t = Inputs(spark, data_dir)
    curated, quarantine = ing.ingest_rates(t.fx_rates, t.instruments)
    store = _store(spark)
    store.write(curated, "fx_prices")
    store.write(quarantine, "fx_rates_quarantine")
    return store.read("fx_prices")


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loads after the cut-off into the price table built from earlier loads; report what each key did.

    Only months with a new load are read, merged and written again; the others keep their files. A merge that fails
    leaves the table as it was.
    """
    t = Inputs(spark, data_dir)
    cutoff = F.timestamp_seconds(F.lit(UPSERT_CUTOFF_EPOCH))
    table = VersionedTable(_store(spark), "fx_prices_upsert", PRICES)
    before, _ = ing.ingest_rates(t.fx_rates.where(F.col("loaded_at") <= cutoff), t.instruments)
    table.publish(before)
    batch = t.fx_rates.where(F.col("loaded_at") > cutoff)
    touched = {r[0] for r in batch.select(month_of("date")).distinct().collect()}
    merged = ing.merge_rates(table.read(months=touched), batch, t.instruments)
    others = table.read(months=table.index().keys() - touched).withColumn("action", F.lit("unchanged"))
    table.publish(merged, months=touched)
    return merged.unionByName(others)


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated article table with a parsed date, one row per article_id.

    Writes ``articles_curated`` and ``articles_quarantine``.
    """
    curated, quarantine = ing.ingest_articles(Inputs(spark, data_dir).articles)
    store = _store(spark)
    store.write(curated, "articles_curated")
    store.write(quarantine, "articles_quarantine")
    return store.read("articles_curated")


def ingest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated macro observations in local time, latest valid release each.

    Writes ``macro_curated`` and ``macro_quarantine``.
    """
    curated, quarantine = ing.ingest_macro(Inputs(spark, data_dir).macro_obs)
    store = _store(spark)
    store.write(curated, "macro_curated")
    store.write(quarantine, "macro_quarantine")
    return store.read("macro_curated")
