"""Macro jobs: local times, end-of-day rates, CPI growth, daily calendars, alignment
and the merge of macro inputs into each price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.functions.numeric import is_valid_rate
from shockcast.operators import indicators as ind
from shockcast.operators import macro as mac
from shockcast.plans.price_jobs import FEATURES_CTE, PRICES_CTE, features, prices
from shockcast.sources.tables import Inputs

# The four macro series aligned for EUR/USD and the column each becomes.
EURUSD_MACRO = {"CPI.EUR": "inflation_eur", "CPI.USD": "inflation_us",
                "POLICY.EUR": "interest_rate_eur", "POLICY.USD": "interest_rate_us"}
EURUSD = "EURUSD"

_OBS_CTE = """
WITH parsed AS (
  SELECT indicator, obs_time, value, released_at,
    CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN try_strptime(substr(obs_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS obs_local
  FROM macro_obs
), obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY indicator, obs_time ORDER BY released_at DESC) AS rn
                 FROM parsed WHERE obs_local IS NOT NULL AND isfinite(value))
  WHERE rn = 1
), eop AS (
  SELECT indicator, CAST(obs_local AS DATE) AS date, max(obs_local) AS obs_local, arg_max(value, obs_local) AS value
  FROM obs WHERE starts_with(indicator, 'POLICY.') GROUP BY 1, 2
), cpi AS (
  SELECT indicator, CAST(obs_local AS DATE) AS month, arg_max(value, obs_local) AS value
  FROM obs WHERE starts_with(indicator, 'CPI.') GROUP BY 1, 2
), growth AS (
  SELECT c.indicator, c.month, 100.0 * (c.value / p.value - 1.0) AS growth
  FROM cpi c JOIN cpi p ON c.indicator = p.indicator AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
), daily_obs AS (
  SELECT indicator, date, value FROM eop UNION ALL SELECT indicator, month, growth FROM growth
), spans AS (
  SELECT *, lead(date) OVER (PARTITION BY indicator ORDER BY date) AS nxt FROM daily_obs
), resampled AS (
  SELECT indicator, CAST(unnest(generate_series(date, coalesce(nxt - 1, date), INTERVAL 1 DAY)) AS DATE) AS date, value
  FROM spans
), aligned AS (
  SELECT date,
    max(value) FILTER (WHERE indicator = 'CPI.EUR') AS inflation_eur,
    max(value) FILTER (WHERE indicator = 'CPI.USD') AS inflation_us,
    max(value) FILTER (WHERE indicator = 'POLICY.EUR') AS interest_rate_eur,
    max(value) FILTER (WHERE indicator = 'POLICY.USD') AS interest_rate_us
  FROM resampled WHERE indicator IN ('CPI.EUR', 'CPI.USD', 'POLICY.EUR', 'POLICY.USD') GROUP BY date
)"""

STRIP_TIMEZONE_SQL = """
SELECT indicator, obs_time, obs_local, CAST(obs_local AS DATE) AS date FROM (
  SELECT DISTINCT indicator, obs_time,
    CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN try_strptime(substr(obs_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS obs_local
  FROM macro_obs)
"""

MACRO_END_OF_PERIOD_SQL = _OBS_CTE + "SELECT indicator, date, obs_local, value FROM eop"

MACRO_GROWTH_YOY_SQL = _OBS_CTE + "SELECT indicator, month, growth FROM growth"

MACRO_RESAMPLE_DAILY_SQL = _OBS_CTE + "SELECT indicator, date, value FROM resampled"

MACRO_ALIGN_SQL = _OBS_CTE + "SELECT * FROM aligned"

MACRO_BOUNDS_SQL = """
WITH p AS (
  SELECT indicator, value,
    CAST(CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN try_strptime(substr(obs_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS d
  FROM macro_obs)
SELECT indicator, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS days
FROM p WHERE d IS NOT NULL AND isfinite(value) GROUP BY indicator
"""

MACRO_DAILY_FEATURES_SQL = _OBS_CTE + """
, e AS (SELECT max(date) AS e FROM fx_rates WHERE rate IS NOT NULL AND isfinite(rate) AND rate > 0)
SELECT indicator, CAST(unnest(generate_series(date, coalesce(nxt - 1, greatest(date, e)), INTERVAL 1 DAY)) AS DATE) AS date,
       value
FROM spans, e
"""

MACRO_AS_PUBLISHED_SQL = """
WITH last AS (SELECT max(date) AS until FROM fx_rates WHERE rate IS NOT NULL AND isfinite(rate) AND rate > 0)
, obs AS (
  SELECT indicator, value, released_at, DATE '1970-01-01' + CAST(floor(epoch_us(released_at) / 86400000000) AS INT) AS released,
    CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN try_strptime(substr(obs_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS obs_local
  FROM macro_obs WHERE isfinite(value)
), days AS (
  SELECT indicator, CAST(unnest(generate_series(min(released), any_value(until), INTERVAL 1 DAY)) AS DATE) AS date
  FROM obs, last GROUP BY indicator
), rates AS (
  SELECT d.indicator, d.date, max(struct_pack(o := obs_local, r := released_at, v := value)) AS x
  FROM days d JOIN obs USING (indicator)
  WHERE released <= d.date AND obs_local IS NOT NULL AND starts_with(indicator, 'POLICY.') GROUP BY ALL
), cpi AS (
  SELECT d.indicator, d.date, obs_local, max(struct_pack(r := released_at, v := value)).v AS v
  FROM days d JOIN obs USING (indicator)
  WHERE released <= d.date AND obs_local IS NOT NULL AND starts_with(indicator, 'CPI.') GROUP BY ALL
), growth AS (
  SELECT a.indicator, a.date, max(struct_pack(o := a.obs_local, v := 100.0 * (a.v / b.v - 1.0))) AS x
  FROM cpi a JOIN cpi b ON a.indicator = b.indicator AND a.date = b.date AND a.obs_local = b.obs_local + INTERVAL 12 MONTH
  WHERE b.v <> 0 GROUP BY ALL
)
SELECT indicator, date, CAST(x.o AS DATE) AS observed, x.v AS value FROM rates
UNION ALL SELECT indicator, date, CAST(x.o AS DATE), x.v FROM growth
"""

EXTEND_MACRO_CALENDAR_SQL = _OBS_CTE.replace("WITH parsed AS (", "WITH " + PRICES_CTE.split("WITH ", 1)[1] + """,
parsed AS (""", 1) + """
, b AS (SELECT min(date) AS f, max(date) AS l FROM aligned)
, e AS (SELECT max(date) AS e FROM prices WHERE series_id = 'EURUSD')
, cal AS (SELECT CAST(unnest(generate_series(f, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b, e WHERE l < e)
, filled AS (
  SELECT c.date,
    last_value(a.inflation_eur IGNORE NULLS) OVER (ORDER BY c.date ROWS UNBOUNDED PRECEDING) AS inflation_eur,
    last_value(a.inflation_us IGNORE NULLS) OVER (ORDER BY c.date ROWS UNBOUNDED PRECEDING) AS inflation_us,
    last_value(a.interest_rate_eur IGNORE NULLS) OVER (ORDER BY c.date ROWS UNBOUNDED PRECEDING) AS interest_rate_eur,
    last_value(a.interest_rate_us IGNORE NULLS) OVER (ORDER BY c.date ROWS UNBOUNDED PRECEDING) AS interest_rate_us
  FROM cal c LEFT JOIN aligned a ON a.date = c.date
)
SELECT * FROM filled
UNION ALL
SELECT a.* FROM aligned a, b, e WHERE NOT (b.l < e.e)
"""

MERGE_AND_FILL_SQL = FEATURES_CTE.replace("WITH valid AS (", "WITH " + _OBS_CTE.split("WITH ", 1)[1] + """,
rates_valid AS (""", 1).replace("FROM valid v JOIN instruments", "FROM rates_valid v JOIN instruments") + """
, e AS (SELECT max(date) AS e FROM fx_rates WHERE rate IS NOT NULL AND isfinite(rate) AND rate > 0)
, macro_daily AS (
  SELECT indicator, CAST(unnest(generate_series(date, coalesce(nxt - 1, greatest(date, e)), INTERVAL 1 DAY)) AS DATE) AS date,
         value
  FROM spans, e
), wanted AS (
  SELECT series_id, 'CPI.' || base AS indicator, 'inflation_base' AS col FROM instruments
  UNION ALL SELECT series_id, 'CPI.' || quote, 'inflation_quote' FROM instruments
  UNION ALL SELECT series_id, 'POLICY.' || base, 'rate_base' FROM instruments
  UNION ALL SELECT series_id, 'POLICY.' || quote, 'rate_quote' FROM instruments
), starts AS (SELECT series_id, min(date) AS first FROM features GROUP BY 1)
, m AS (
  SELECT w.series_id, d.date,
    max(d.value) FILTER (WHERE w.col = 'inflation_base') AS inflation_base,
    max(d.value) FILTER (WHERE w.col = 'inflation_quote') AS inflation_quote,
    max(d.value) FILTER (WHERE w.col = 'rate_base') AS rate_base,
    max(d.value) FILTER (WHERE w.col = 'rate_quote') AS rate_quote
  FROM wanted w JOIN starts s ON w.series_id = s.series_id
  JOIN macro_daily d ON d.indicator = w.indicator AND d.date >= s.first
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(f.series_id, m.series_id) AS series_id, coalesce(f.date, m.date) AS date,
    f.close, f.log_return, f.log_return_10, f.vol_30, f.target, f.sma_7, f.sma_21, f.boll_upper, f.boll_lower,
    f.rsi_14, m.inflation_base, m.inflation_quote, m.rate_base, m.rate_quote
  FROM features f FULL OUTER JOIN m ON f.series_id = m.series_id AND f.date = m.date
)
SELECT series_id, date,
""" + ",\n".join(
    f"  last_value({c} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS {c}"
    for c in ind.PRICE_FEATURE_COLUMNS + mac.MACRO_COLUMNS) + "\nFROM j"


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mac.latest_valid(Inputs(spark, data_dir).macro_obs)


def last_valid_rate_date(spark: SparkSession, data_dir: str):
    """Latest date of any valid rate load (a single statistic)."""
    rates = Inputs(spark, data_dir).fx_rates
    return rates.where(is_valid_rate("rate")).agg(F.max("date")).first()[0]


def daily_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values per indicator, carried to the last valid rate date."""
    until = last_valid_rate_date(spark, data_dir)
    return mac.resample_daily(mac.daily_observations(_obs(spark, data_dir)), until)


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clock time and day of each distinct macro observation time."""
    return mac.strip_timezone(Inputs(spark, data_dir).macro_obs)


def macro_end_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last policy-rate observation of each local day."""
    return mac.end_of_period(_obs(spark, data_dir)).select("indicator", "date", "obs_local", "value")


def macro_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year CPI growth in percent."""
    return mac.growth_yoy(_obs(spark, data_dir))


def macro_resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every macro series on a daily calendar, each value carried to the next."""
    return mac.resample_daily(mac.daily_observations(_obs(spark, data_dir)))


def macro_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four EUR/USD macro series side by side on the union of their dates."""
    return mac.align(macro_resample_daily(spark, data_dir), EURUSD_MACRO)


def extend_macro_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned macro table extended day by day to the last EURUSD price date."""
    aligned = macro_align(spark, data_dir)
    end = prices(spark, data_dir).where(F.col("series_id") == EURUSD).agg(F.max("date")).first()[0]
    return mac.extend_calendar(aligned, end, list(EURUSD_MACRO.values()))


def macro_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observation day and observation days per indicator."""
    return mac.macro_bounds(Inputs(spark, data_dir).macro_obs)


def macro_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily macro values per indicator, carried forward to the last price date."""
    return daily_macro(spark, data_dir)


def macro_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily policy rates and CPI growth as they were known on each day, so that backtests don't look ahead."""
    return mac.as_published(Inputs(spark, data_dir).macro_obs, last_valid_rate_date(spark, data_dir))


def merge_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' price features with its currencies' daily macro values, forward filled."""
    feats = features(spark, data_dir)
    return mac.merge_macro(feats, daily_macro(spark, data_dir), Inputs(spark, data_dir).instruments,
                           ind.PRICE_FEATURE_COLUMNS)


def prices_with_latest_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price features on price dates only, each with its currencies' latest macro values."""
    observations = mac.daily_observations(_obs(spark, data_dir))
    return mac.attach_latest(features(spark, data_dir), observations, Inputs(spark, data_dir).instruments)
