"""Price feature jobs: each takes a session and the folder of input tables.

Every job derives the curated prices the same way (latest valid load per
series and date, instrument start date applied, inverted quotes flipped),
then adds window features on one ``series_id`` partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.operators import indicators as ind
from shockcast.operators import prices as px
from shockcast.operators import profiling as prof
from shockcast.sources.tables import Inputs

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs in this module. The tables are views
# named after the inputs. PRICES_CTE builds the curated prices and FEATURES_CTE
# every window feature, so each statement below only selects from them.
# ---------------------------------------------------------------------------

PRICES_CTE = """
WITH valid AS (
  SELECT series_id, date, rate, loaded_at,
         row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC) AS rn
  FROM fx_rates
  WHERE rate IS NOT NULL AND isfinite(rate) AND rate > 0
), prices AS (
  SELECT v.series_id, v.date, v.rate, v.loaded_at,
         CASE WHEN i.invert THEN 1.0 / v.rate ELSE v.rate END AS close
  FROM valid v JOIN instruments i ON v.series_id = i.series_id
  WHERE v.rn = 1 AND (i.start_date IS NULL OR v.date >= i.start_date)
)"""

FEATURES_CTE = PRICES_CTE + """
, step1 AS (
  SELECT series_id, date, close,
    ln(close / lag(close, 1) OVER (PARTITION BY series_id ORDER BY date)) AS log_return,
    ln(close / lag(close, 10) OVER (PARTITION BY series_id ORDER BY date)) AS log_return_10,
    ln(lead(close, 10) OVER (PARTITION BY series_id ORDER BY date) / close) AS forward_10,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN avg(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS sma_7,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) = 21
         THEN avg(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS sma_21,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m20,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s20,
    close - lag(close, 1) OVER (PARTITION BY series_id ORDER BY date) AS d
  FROM prices
), step2 AS (
  SELECT *,
    CASE WHEN count(log_return) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30
         THEN stddev_samp(log_return) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS vol_30,
    CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain,
    CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss
  FROM step1
), step3 AS (
  SELECT *,
    count(gain) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n14,
    avg(gain) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
    avg(loss) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
  FROM step2
), features AS (
  SELECT series_id, date, close, log_return, log_return_10, vol_30,
    coalesce(CAST(abs(forward_10) >= vol_30 * sqrt(10.0) AS INTEGER), 0) AS target,
    sma_7, sma_21, m20 + 2.0 * s20 AS boll_upper, m20 - 2.0 * s20 AS boll_lower,
    CASE WHEN n14 = 14 THEN
      CASE WHEN l14 = 0 THEN CASE WHEN g14 > 0 THEN 100.0 END
           ELSE 100.0 - 100.0 / (1.0 + g14 / l14) END END AS rsi_14,
    forward_10, vol_30 * sqrt(10.0) AS threshold, gain, loss
  FROM step3
)"""

SCAN_SERIES_SQL = """
WITH valid AS (
  SELECT series_id, date, rate,
         row_number() OVER (PARTITION BY series_id, date ORDER BY loaded_at DESC) AS rn
  FROM fx_rates
  WHERE series_id IN ('EURUSD') AND date >= DATE '2020-01-01'
    AND rate IS NOT NULL AND isfinite(rate) AND rate > 0
)
SELECT v.series_id, v.date, CASE WHEN i.invert THEN 1.0 / v.rate ELSE v.rate END AS close
FROM valid v LEFT JOIN instruments i ON v.series_id = i.series_id
WHERE v.rn = 1
"""

PRICE_FEATURES_SQL = FEATURES_CTE + """
SELECT series_id, date, close, log_return, log_return_10, vol_30, target, sma_7, sma_21,
       boll_upper, boll_lower, rsi_14 FROM features
"""

LOG_RETURNS_SQL = FEATURES_CTE + "SELECT series_id, date, close, log_return, log_return_10 FROM features"

FORWARD_RETURNS_SQL = FEATURES_CTE + "SELECT series_id, date, close, forward_10 FROM features"

ROLLING_VOLATILITY_SQL = FEATURES_CTE + "SELECT series_id, date, log_return, vol_30 FROM features"

SHOCK_LABELS_SQL = FEATURES_CTE + "SELECT series_id, date, vol_30, threshold, forward_10, target FROM features"

MOVING_AVERAGES_SQL = FEATURES_CTE + "SELECT series_id, date, sma_7, sma_21 FROM features"

BOLLINGER_BANDS_SQL = FEATURES_CTE + "SELECT series_id, date, boll_upper, boll_lower FROM features"

GAINS_LOSSES_SQL = FEATURES_CTE + "SELECT series_id, date, gain, loss FROM features"

RSI_SQL = FEATURES_CTE + "SELECT series_id, date, rsi_14 FROM features"

SHOCK_RATE_SQL = FEATURES_CTE + """
SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS shocks,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS shock_rate
FROM features GROUP BY series_id
"""

CLASS_COUNTS_SQL = FEATURES_CTE + "SELECT series_id, target, count(*) AS rows FROM features GROUP BY 1, 2"

CLASS_WEIGHT_SQL = FEATURES_CTE + """
, ranked AS (
  SELECT series_id, target,
         row_number() OVER (PARTITION BY series_id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM features
)
SELECT series_id,
       count(*) FILTER (WHERE rn <= floor(0.8 * n)) AS train_rows,
       count(*) FILTER (WHERE rn <= floor(0.8 * n) AND target = 0) AS negatives,
       count(*) FILTER (WHERE rn <= floor(0.8 * n) AND target = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE rn <= floor(0.8 * n) AND target = 1) > 0
            THEN (count(*) FILTER (WHERE rn <= floor(0.8 * n) AND target = 0))::DOUBLE
                 / count(*) FILTER (WHERE rn <= floor(0.8 * n) AND target = 1) END AS weight
FROM ranked GROUP BY series_id
"""

NULL_COUNTS_SQL = FEATURES_CTE + """
SELECT c AS "column", nulls, rows FROM (
  SELECT unnest(['close', 'log_return', 'log_return_10', 'vol_30', 'target', 'sma_7', 'sma_21',
                 'boll_upper', 'boll_lower', 'rsi_14']) AS c,
         unnest([count(*) - count(close), count(*) - count(log_return), count(*) - count(log_return_10),
                 count(*) - count(vol_30), count(*) - count(target), count(*) - count(sma_7),
                 count(*) - count(sma_21), count(*) - count(boll_upper), count(*) - count(boll_lower),
                 count(*) - count(rsi_14)]) AS nulls,
         count(*) AS rows
  FROM features)
"""

_LONG_DOUBLES = FEATURES_CTE + """
, long AS (
  SELECT series_id, 'close' AS "column", close AS x FROM features
  UNION ALL SELECT series_id, 'log_return' AS "column", log_return AS x FROM features
  UNION ALL SELECT series_id, 'log_return_10' AS "column", log_return_10 AS x FROM features
  UNION ALL SELECT series_id, 'vol_30' AS "column", vol_30 AS x FROM features
  UNION ALL SELECT series_id, 'sma_7' AS "column", sma_7 AS x FROM features
  UNION ALL SELECT series_id, 'sma_21' AS "column", sma_21 AS x FROM features
  UNION ALL SELECT series_id, 'boll_upper' AS "column", boll_upper AS x FROM features
  UNION ALL SELECT series_id, 'boll_lower' AS "column", boll_lower AS x FROM features
  UNION ALL SELECT series_id, 'rsi_14' AS "column", rsi_14 AS x FROM features
)"""

DESCRIBE_FEATURES_SQL = _LONG_DOUBLES + """
SELECT series_id, "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM long GROUP BY 1, 2
"""

COLUMN_MEDIANS_SQL = _LONG_DOUBLES + """
SELECT series_id, "column", median(x) AS median FROM long GROUP BY 1, 2
"""

IMPUTE_MEDIAN_SQL = FEATURES_CTE + """
SELECT series_id, date,
  coalesce(close, median(close) OVER s) AS close,
  coalesce(log_return, median(log_return) OVER s) AS log_return,
  coalesce(log_return_10, median(log_return_10) OVER s) AS log_return_10,
  coalesce(vol_30, median(vol_30) OVER s) AS vol_30,
  target,
  coalesce(sma_7, median(sma_7) OVER s) AS sma_7,
  coalesce(sma_21, median(sma_21) OVER s) AS sma_21,
  coalesce(boll_upper, median(boll_upper) OVER s) AS boll_upper,
  coalesce(boll_lower, median(boll_lower) OVER s) AS boll_lower,
  coalesce(rsi_14, median(rsi_14) OVER s) AS rsi_14
FROM features WINDOW s AS (PARTITION BY series_id)
"""

TABLE_SHAPE_SQL = FEATURES_CTE + "SELECT count(*) AS rows, 12 AS columns FROM features"

DATE_BOUNDS_SQL = PRICES_CTE + """
SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM prices GROUP BY series_id
"""

HEAD_TAIL_SQL = PRICES_CTE + """
, ranked AS (
  SELECT series_id, date, close,
         row_number() OVER (PARTITION BY series_id ORDER BY date) AS h,
         row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS t
  FROM prices
)
SELECT series_id, 'head' AS section, CAST(h AS INTEGER) AS position, date, close FROM ranked WHERE h <= 5
UNION ALL
SELECT series_id, 'tail' AS section, CAST(t AS INTEGER) AS position, date, close FROM ranked WHERE t <= 5
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated daily prices: ``series_id, date, rate, close, loaded_at``."""
    t = Inputs(spark, data_dir)
    return px.daily_prices(t.fx_rates, t.instruments)


def features(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return ind.price_features(prices(spark, data_dir), **kwargs)


def scan_series(spark: SparkSession, data_dir: str, ids=("EURUSD",), start: str = "2020-01-01") -> DataFrame:
    """Clean daily closes of the named series from a start date."""
    t = Inputs(spark, data_dir)
    return px.scan_series(t.fx_rates, t.instruments, ids, start)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, volatility, ten-row shock label, moving averages, Bollinger bands and RSI."""
    return features(spark, data_dir)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and ten-row trailing log returns."""
    df = ind.trailing_return(ind.log_return(prices(spark, data_dir).select("series_id", "date", "close")), 10)
    return df.select("series_id", "date", "close", "log_return", "log_return_10")


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row forward log return, the outcome the shock label looks at."""
    df = ind.forward_return(prices(spark, data_dir).select("series_id", "date", "close"), 10)
    return df.select("series_id", "date", "close", "forward_10")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row rolling deviation of daily log returns."""
    df = ind.rolling_volatility(ind.log_return(prices(spark, data_dir).select("series_id", "date", "close")), 30)
    return df.select("series_id", "date", "log_return", "vol_30")


def shock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row shock label with its volatility threshold and forward return."""
    df = ind.log_return(prices(spark, data_dir).select("series_id", "date", "close"))
    df = ind.rolling_volatility(df, 30)
    df = ind.forward_return(df, 10)
    df = ind.shock_label(df, 10, "vol_30", "forward_10")
    return df.select("series_id", "date", "vol_30",
                     (F.col("vol_30") * F.lit(10 ** 0.5)).alias("threshold"), "forward_10", "target")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven- and twenty-one-row simple moving averages of the close."""
    return ind.moving_average(prices(spark, data_dir).select("series_id", "date", "close")).select(
        "series_id", "date", "sma_7", "sma_21")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row bands two sample deviations around the moving mean."""
    return ind.bollinger_bands(prices(spark, data_dir).select("series_id", "date", "close")).select(
        "series_id", "date", "boll_upper", "boll_lower")


def gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and loss parts of each day's price change."""
    return ind.gains_losses(prices(spark, data_dir).select("series_id", "date", "close")).select(
        "series_id", "date", "gain", "loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row relative strength index from simple means."""
    return ind.rsi(prices(spark, data_dir).select("series_id", "date", "close")).select(
        "series_id", "date", "rsi_14")


def shock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, shocks and shock rate per series."""
    return prof.shock_rate(features(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per series and label value."""
    return prof.class_counts(features(spark, data_dir))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives among each series' training rows."""
    return prof.class_weight(features(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per feature column over all rows."""
    return prof.null_counts(features(spark, data_dir), ind.PRICE_FEATURE_COLUMNS)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles per series and feature."""
    return prof.describe_columns(features(spark, data_dir))


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per series and feature."""
    return prof.column_medians(features(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price features with nulls replaced by the series' exact medians."""
    return prof.impute_median(features(spark, data_dir)).select("series_id", "date", *ind.PRICE_FEATURE_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the price feature table."""
    return prof.table_shape(features(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last price date and row count per series."""
    return prof.date_bounds(prices(spark, data_dir))


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five and last five price rows of each series."""
    return prof.head_tail(prices(spark, data_dir))


def approx_return_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of daily log returns per series."""
    df = ind.log_return(prices(spark, data_dir).select("series_id", "date", "close"))
    return prof.approx_quartiles(df, "log_return")
