"""Window indicators over each series' price rows.

Offsets and frames count rows, not days. A rolling value is null until its
frame holds ``n`` non-null inputs, and deviations are sample deviations.
All windows share one partitioning (``series_id``) and one order (``date``),
so Spark evaluates the whole chain with a single sort per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockcast.operators.long_series import OWN, RANGE, RANGE_ROWS, over_ranges

KEY = "series_id"
ORDER = "date"
# Price rows that a shock label looks ahead.
LABEL_HORIZON = 10

PRICE_FEATURE_COLUMNS = ["close", "log_return", "log_return_10", "vol_30", "target",
                         "sma_7", "sma_21", "boll_upper", "boll_lower", "rsi_14"]
DOUBLE_FEATURE_COLUMNS = [c for c in PRICE_FEATURE_COLUMNS if c != "target"]


def series_window(key: str | Sequence[str] = KEY, order: str = ORDER) -> Window:
    return Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(order)


def trailing(n: int, key: str | Sequence[str] = KEY, order: str = ORDER) -> Window:
    """Frame of the current row and the ``n - 1`` rows before it."""
    return series_window(key, order).rowsBetween(-(n - 1), 0)


def full_frame(value: Column, agg: Column, n: int, key: str | Sequence[str] = KEY, order: str = ORDER) -> Column:
    """``agg`` over a trailing frame, null until the frame holds ``n`` non-null values."""
    return F.when(F.count(value).over(trailing(n, key, order)) == n, agg)


def log_return(df: DataFrame, col: str = "close", out: str = "log_return", lag: int = 1) -> DataFrame:
    """``ln(c[t] / c[t-lag])`` in row order."""
    c = F.col(col)
    return df.withColumn(out, F.log(c / F.lag(c, lag).over(series_window())))


def trailing_return(df: DataFrame, n: int = 10, col: str = "close") -> DataFrame:
    return log_return(df, col, f"log_return_{n}", lag=n)


def forward_return(df: DataFrame, horizon: int = 10, col: str = "close",
                   out: str | None = None) -> DataFrame:
    """``ln(c[t+h] / c[t])``; null on a series' last ``h`` rows."""
    c = F.col(col)
    return df.withColumn(out or f"forward_{horizon}",
                         F.log(F.lead(c, horizon).over(series_window()) / c))


def rolling_volatility(df: DataFrame, n: int = 30, col: str = "log_return",
                       out: str | None = None) -> DataFrame:
    """Sample deviation of the last ``n`` values of ``col``, not annualised."""
    r = F.col(col)
    return df.withColumn(out or f"vol_{n}", full_frame(r, F.stddev_samp(r).over(trailing(n)), n))


def shock_label(df: DataFrame, horizon: int = 10, vol_col: str = "vol_30",
                forward_col: str | None = None, k: float = 1.0,
                unknown: str = "zero") -> DataFrame:
    """1 when ``|forward| >= k * vol * sqrt(horizon)``, up or down.

    With ``unknown="zero"`` rows whose outcome or volatility is missing are
    labelled 0, as the original job does; ``unknown="null"`` leaves them
    unlabelled.
    """
    fwd = F.col(forward_col or f"forward_{horizon}")
    hit = (F.abs(fwd) >= F.col(vol_col) * F.lit(k * math.sqrt(horizon))).cast("int")
    if unknown == "zero":
        hit = F.coalesce(hit, F.lit(0))
    return df.withColumn("target", hit)


def moving_average(df: DataFrame, windows=(7, 21), col: str = "close") -> DataFrame:
    """Trailing simple means, current row included."""
    c = F.col(col)
    for n in windows:
        df = df.withColumn(f"sma_{n}", full_frame(c, F.avg(c).over(trailing(n)), n))
    return df


def bollinger_bands(df: DataFrame, n: int = 20, k: float = 2.0, col: str = "close") -> DataFrame:
    """Rolling mean plus and minus ``k`` sample deviations."""
    c = F.col(col)
    m = F.avg(c).over(trailing(n))
    s = F.stddev_samp(c).over(trailing(n))
    return (df.withColumn("boll_upper", full_frame(c, m + F.lit(k) * s, n))
              .withColumn("boll_lower", full_frame(c, m - F.lit(k) * s, n)))


def gains_losses(df: DataFrame, col: str = "close") -> DataFrame:
    """Positive and negative parts of the first difference; both 0 on row 1."""
    d = F.col(col) - F.lag(F.col(col)).over(series_window())
    return (df.withColumn("gain", F.greatest(d, F.lit(0.0)))
              .withColumn("loss", F.greatest(-d, F.lit(0.0))))


def rsi_expr(n: int = 14, key: str | Sequence[str] = KEY) -> Column:
    """``100 - 100 / (1 + G/L)`` from simple means of gains and losses."""
    g = F.avg("gain").over(trailing(n, key))
    lo = F.avg("loss").over(trailing(n, key))
    value = (F.when(lo == 0, F.when(g > 0, F.lit(100.0)))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)))
    return full_frame(F.col("gain"), value, n, key)


def rsi(df: DataFrame, n: int = 14, col: str = "close", keep_parts: bool = False) -> DataFrame:
    out = gains_losses(df, col).withColumn(f"rsi_{n}", rsi_expr(n))
    return out if keep_parts else out.drop("gain", "loss")


def price_features(prices: DataFrame, *, horizon: int = LABEL_HORIZON, vol_window: int = 30,
                   unknown: str = "zero", keep_forward: bool = False, carry=(),
                   key: str | Sequence[str] = KEY) -> DataFrame:
    """Returns, volatility, shock label and chart indicators of each series.

    Input: ``series_id, date, close``; columns named in ``carry`` pass
    through, others are dropped. Output columns follow ``PRICE_FEATURE_COLUMNS``.

    The expressions are built in two selects (those over the close, then
    those over returns and gains), so the plan stays small and every window
    shares one partitioning and one sort.
    """
    w = series_window(key)
    c = F.col("close")
    prev = F.lag(c).over(w)
    first = prices.select(
        KEY, ORDER, "close", *carry,
        F.log(c / prev).alias("log_return"),
        F.log(c / F.lag(c, 10).over(w)).alias("log_return_10"),
        F.log(F.lead(c, horizon).over(w) / c).alias(f"forward_{horizon}"),
        full_frame(c, F.avg(c).over(trailing(7, key)), 7, key).alias("sma_7"),
        full_frame(c, F.avg(c).over(trailing(21, key)), 21, key).alias("sma_21"),
        full_frame(c, F.avg(c).over(trailing(20, key)) + F.lit(2.0) * F.stddev_samp(c).over(trailing(20, key)), 20, key)
        .alias("boll_upper"),
        full_frame(c, F.avg(c).over(trailing(20, key)) - F.lit(2.0) * F.stddev_samp(c).over(trailing(20, key)), 20, key)
        .alias("boll_lower"),
        F.greatest(c - prev, F.lit(0.0)).alias("gain"),
        F.greatest(prev - c, F.lit(0.0)).alias("loss"))
    r = F.col("log_return")
    vol = full_frame(r, F.stddev_samp(r).over(trailing(vol_window, key)), vol_window, key)
    fwd = F.col(f"forward_{horizon}")
    hit = (F.abs(fwd) >= vol * F.lit(math.sqrt(horizon))).cast("int")
    if unknown == "zero":
        hit = F.coalesce(hit, F.lit(0))
    second = first.select("*", vol.alias(f"vol_{vol_window}"), hit.alias("target"), rsi_expr(14, key).alias("rsi_14"))
    cols = [KEY, ORDER, "close", "log_return", "log_return_10", f"vol_{vol_window}", "target", "sma_7", "sma_21",
            "boll_upper", "boll_lower", "rsi_14"]
    if keep_forward:
        cols.append(f"forward_{horizon}")
    return second.select(*cols, *carry)


def long_price_features(prices: DataFrame, rows: int = RANGE_ROWS, **options) -> DataFrame:
    """:func:`price_features` for series too long for one task each: the same rows, from ranges of ``rows`` prices."""
    compute = lambda df, keys: price_features(df, key=keys, carry=(RANGE, OWN), **options)
    back = max(options.get("vol_window", 30), 21)
    return over_ranges(prices, [KEY], [ORDER], F.year(ORDER), compute, back=back, ahead=options.get("horizon", LABEL_HORIZON), rows=rows)
