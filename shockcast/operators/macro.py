"""Macro series: local observation times, end-of-day policy rates, CPI growth,
daily calendars and alignment with price series.

Macro deliveries are small and fixed in size (tens of indicators, one value
per day at most after reduction); the work that grows with the data is the
join of the daily macro table to every price series, done in ``merge_macro``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockcast.functions.dates import local_time
from shockcast.functions.numeric import is_finite
from shockcast.operators.long_series import fill_forward
from shockcast.operators.sentiment import bounded_broadcast
from shockcast.operators.timeseries import carry_daily, forward_fill

POLICY_PREFIX = "POLICY."
CPI_PREFIX = "CPI."
MACRO_COLUMNS = ["inflation_base", "inflation_quote", "rate_base", "rate_quote"]
DAILY_MACRO_MAX_ROWS = 20_000_000


def with_local_time(macro: DataFrame) -> DataFrame:
    return macro.withColumn("obs_local", local_time("obs_time")).withColumn("date", F.to_date("obs_local"))


def strip_timezone(macro: DataFrame) -> DataFrame:
    """One row per distinct (indicator, obs_time) with its local time and day."""
    return with_local_time(macro.select("indicator", "obs_time").distinct()).select(
        "indicator", "obs_time", "obs_local", "date")


def latest_valid(macro: DataFrame) -> DataFrame:
    """Per (indicator, obs_time) the valid row (finite value, parsable time) released last."""
    valid = with_local_time(macro).where(F.col("obs_local").isNotNull() & is_finite("value"))
    return (valid.groupBy("indicator", "obs_time")
            .agg(F.max_by("value", "released_at").alias("value"),
                 F.first("obs_local").alias("obs_local"), F.first("date").alias("date")))


def end_of_period(obs: DataFrame, prefix: str = POLICY_PREFIX) -> DataFrame:
    """Last observation of each local day: ``indicator, date, obs_local, value``."""
    return (obs.where(F.col("indicator").startswith(prefix))
            .groupBy("indicator", "date")
            .agg(F.max("obs_local").alias("obs_local"), F.max_by("value", "obs_local").alias("value")))


def growth_yoy(obs: DataFrame, prefix: str = CPI_PREFIX) -> DataFrame:
    """``100 * (v / v_12_months_earlier - 1)`` per indicator and month.

    Months without a value exactly twelve months earlier have no row.
    """
    monthly = end_of_period(obs, prefix).select("indicator", F.col("date").alias("month"), "value")
    prev = monthly.select("indicator", F.add_months("month", 12).alias("month"), F.col("value").alias("prev"))
    return (monthly.join(prev, ["indicator", "month"])
            .select("indicator", "month", (F.lit(100.0) * (F.col("value") / F.col("prev") - F.lit(1.0))).alias("growth")))


def daily_observations(obs: DataFrame) -> DataFrame:
    """Policy rates at end of day and CPI growth on the month's first day: ``indicator, date, value``."""
    policy = end_of_period(obs).select("indicator", "date", "value")
    cpi = growth_yoy(obs).select("indicator", F.col("month").alias("date"), F.col("growth").alias("value"))
    return policy.unionByName(cpi)


def resample_daily(daily_obs: DataFrame, until=None) -> DataFrame:
    """Each value holds from its day to the day before the indicator's next one."""
    until_col = F.lit(until).cast("date") if until is not None else None
    return carry_daily(daily_obs, ("indicator",), "date", until_col).select("indicator", "date", "value")


def macro_bounds(macro: DataFrame) -> DataFrame:
    """First and last observation day and distinct observation days per indicator."""
    valid = with_local_time(macro).where(F.col("date").isNotNull() & is_finite("value"))
    return (valid.groupBy("indicator")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                 F.count_distinct("date").alias("days")))


def known_versions(macro: DataFrame, until) -> DataFrame:
    """What was known of each observation and when: ``indicator, obs_local, value`` from day ``start`` to before ``end``.

    A day knows the rows released by its end in UTC, the latest one first and the larger value among equals.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("released_at") / 86_400_000_000).cast("int"))
    by_day = (with_local_time(macro).withColumn("start", utc_day)
              .where(F.col("obs_local").isNotNull() & is_finite("value") & (F.col("start") <= F.lit(until)))
              .groupBy("indicator", "obs_local", "start")
              .agg(F.max(F.struct("released_at", "value"))["value"].alias("value")))
    later = F.lead("start").over(Window.partitionBy("indicator", "obs_local").orderBy("start"))
    return by_day.withColumn("end", F.coalesce(later, F.date_add(F.lit(until), 1)))


def growth_versions(versions: DataFrame) -> DataFrame:
    """Year-on-year growth in percent for as long as both of its observations keep their values."""
    earlier = versions.select("indicator", (F.col("obs_local") + F.expr("INTERVAL 12 MONTHS")).alias("obs_local"),
                              F.col("value").alias("base"), F.col("start").alias("base_start"), F.col("end").alias("base_end"))
    return (versions.join(earlier.where("base <> 0"), ["indicator", "obs_local"])
            .select("indicator", "obs_local", (100.0 * (F.col("value") / F.col("base") - 1.0)).alias("value"),
                    F.greatest("start", "base_start").alias("start"), F.least("end", "base_end").alias("end"))
            .where("start < end"))


def as_published(macro: DataFrame, until) -> DataFrame:
    """Policy rates and CPI growth as known on each day up to ``until``: ``indicator, date, observed, value``.

    The latest observation known on a day counts. One that a later observation has replaced for good ends there,
    so a series is spread over its days about once, not once for each observation.
    """
    versions = known_versions(macro, until)
    values = (versions.where(F.col("indicator").startswith(POLICY_PREFIX))
              .unionByName(growth_versions(versions.where(F.col("indicator").startswith(CPI_PREFIX)))))
    lasting = F.when(F.col("end") > F.lit(until), F.col("start"))
    per_observation = values.groupBy("indicator", "obs_local").agg(F.min(lasting).alias("lasting"))
    newer = Window.partitionBy("indicator").orderBy(F.col("obs_local").desc()).rowsBetween(Window.unboundedPreceding, -1)
    replaced = per_observation.select("indicator", "obs_local", F.min("lasting").over(newer).alias("replaced"))
    days = (values.join(replaced, ["indicator", "obs_local"])
            .withColumn("end", F.least("end", "replaced")).where("start < end")
            .withColumn("date", F.explode(F.sequence("start", F.date_sub("end", 1)))))
    return (days.groupBy("indicator", "date").agg(F.max(F.struct("obs_local", "value")).alias("newest"))
            .select("indicator", "date", F.to_date("newest.obs_local").alias("observed"), F.col("newest.value").alias("value")))


def align(daily: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Side-by-side columns for the named indicators on the union of their dates."""
    names = list(columns)
    wide = (daily.where(F.col("indicator").isin(names))
            .groupBy("date").pivot("indicator", names).agg(F.first("value")))
    return wide.select("date", *[F.col(f"`{k}`").alias(v) for k, v in columns.items()])


def extend_calendar(aligned: DataFrame, end, cols: Sequence[str]) -> DataFrame:
    """Extend a daily table to ``end`` with forward fill, only when it stops before ``end``.

    ``aligned`` holds one row per date, so the fill over the whole table is
    bounded by the calendar.
    """
    if end is None:
        return aligned
    bounds = aligned.agg(F.min("date").alias("f"), F.max("date").alias("l")).first()
    if bounds["l"] is None or bounds["l"] >= end:
        return aligned
    calendar = aligned.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(bounds["f"]), F.lit(end))).alias("date"))
    full = calendar.join(aligned, "date", "left")
    return forward_fill(full, cols, None).select("date", *cols)


def series_currencies(instruments: DataFrame) -> DataFrame:
    """Four macro inputs per series: its base and quote currencies' CPI and policy rate."""
    pairs = F.array(
        F.struct(F.concat(F.lit(CPI_PREFIX), "base").alias("indicator"), F.lit("inflation_base").alias("column")),
        F.struct(F.concat(F.lit(CPI_PREFIX), "quote").alias("indicator"), F.lit("inflation_quote").alias("column")),
        F.struct(F.concat(F.lit(POLICY_PREFIX), "base").alias("indicator"), F.lit("rate_base").alias("column")),
        F.struct(F.concat(F.lit(POLICY_PREFIX), "quote").alias("indicator"), F.lit("rate_quote").alias("column")))
    return instruments.select("series_id", F.inline(pairs))


def attach_on_date(rows: DataFrame, daily_macro: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each row with its two currencies' CPI growth and policy rate of that very date, null where there is none."""
    known = daily_macro.withColumn("currency", F.substring_index("indicator", ".", -1))
    per_currency = known.groupBy("currency", "date").agg(
        F.max(F.when(F.col("indicator").startswith(CPI_PREFIX), F.col("value"))).alias("inflation"),
        F.max(F.when(F.col("indicator").startswith(POLICY_PREFIX), F.col("value"))).alias("rate"))
    out = rows.join(instruments.select("series_id", "base", "quote"), "series_id", "left")
    for side in ("base", "quote"):
        values = per_currency.select(F.col("currency").alias(side), "date", F.col("inflation").alias(f"inflation_{side}"),
                                     F.col("rate").alias(f"rate_{side}"))
        out = out.join(values, [side, "date"], "left")
    return out.select(*rows.columns, *MACRO_COLUMNS)


def attach_latest(rows: DataFrame, observations: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each row with the latest CPI growth and policy rate of its two currencies at or before its date.

    ``observations`` (indicator, date, value) are joined as they are, without a row for every calendar day. The result
    has the dates of ``rows`` only, so no features or labels are copied to days without a price.
    """
    values = series_currencies(instruments).join(observations, "indicator").select(
        "series_id", "date", *[F.when(F.col("column") == c, F.col("value")).alias(c) for c in MACRO_COLUMNS])
    mine = [c for c in rows.columns if c not in ("series_id", "date")]
    # on equal dates observations come first
    both = (rows.select("series_id", "date", F.struct(F.lit(True).alias("row"), *mine).alias("__row"))
            .unionByName(values, allowMissingColumns=True).withColumn("__turn", F.col("__row").isNotNull()))
    filled = fill_forward(both, MACRO_COLUMNS, ["series_id"], ["date", "__turn"], F.year("date"))
    return filled.where("__turn").select("series_id", "date", *[F.col(f"__row.{c}").alias(c) for c in mine], *MACRO_COLUMNS)


def merge_macro(rows: DataFrame, daily_macro: DataFrame, instruments: DataFrame,
                value_cols: Sequence[str], fill_cols: Sequence[str] | None = None) -> DataFrame:
    """Union of each series' row dates and its macro dates from its first row, then forward fill.

    ``rows`` holds ``series_id, date`` and ``value_cols``. The daily macro
    table is small and fixed (indicators times calendar days), so it is
    broadcast after a size check and each series picks up its four inputs
    without a shuffle on the (few, skewed) indicator keys. Rows and macro
    values then meet in one aggregate on the series partitioning, which the
    forward-fill window reuses.
    """
    value_cols = list(value_cols)
    starts = rows.groupBy("series_id").agg(F.min("date").alias("__first"))
    wanted = series_currencies(instruments).join(starts, "series_id")
    macro = bounded_broadcast(daily_macro.select("indicator", F.col("date").alias("__mdate"), "value"),
                              DAILY_MACRO_MAX_ROWS)
    picked = (wanted.join(macro, "indicator")
              .where(F.col("__mdate") >= F.col("__first"))
              .select("series_id", F.col("__mdate").alias("date"), "column", "value"))
    empty_values = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in value_cols]
    macro_rows = picked.select("series_id", "date", *empty_values,
                               *[F.when(F.col("column") == c, F.col("value")).alias(c) for c in MACRO_COLUMNS])
    price_rows = rows.select("series_id", "date", *value_cols,
                             *[F.lit(None).cast("double").alias(c) for c in MACRO_COLUMNS])
    both = price_rows.unionByName(macro_rows).repartition("series_id")
    merged = both.groupBy("series_id", "date").agg(*[F.max(c).alias(c) for c in value_cols + MACRO_COLUMNS])
    fill = list(fill_cols) if fill_cols is not None else value_cols + MACRO_COLUMNS
    return forward_fill(merged, fill, ["series_id"]).select("series_id", "date", *value_cols, *MACRO_COLUMNS)
