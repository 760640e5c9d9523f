"""Curated daily prices from raw rate loads.

A rate load may be missing, NaN, zero, repeated, revised later or loaded
weeks late. The price of a (series, date) is the valid load with the latest
``loaded_at``. All later window operators partition by ``series_id``, so the
loads are hash-partitioned on ``series_id`` once and every step after that
(dedup, instrument join, windows) reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.functions.numeric import invert_rate, is_valid_rate


def latest_valid_loads(rates: DataFrame, *, colocate: bool = True) -> DataFrame:
    """One row per (series_id, date): the valid load with the latest ``loaded_at``.

    Valid means a rate that is a finite number above zero. Exact repeated
    loads collapse. With ``colocate`` the loads are partitioned by
    ``series_id`` before the dedup, so the windows downstream need no
    further shuffle.
    """
    valid = rates.where(is_valid_rate("rate"))
    if colocate:
        valid = valid.repartition("series_id")
    return (valid.groupBy("series_id", "date")
            .agg(F.max_by("rate", "loaded_at").alias("rate"),
                 F.max("loaded_at").alias("loaded_at")))


def attach_instrument(loads: DataFrame, instruments: DataFrame, *,
                      apply_start: bool = True) -> DataFrame:
    """Join each load to its instrument, derive ``close`` and apply the start date.

    Loads of unknown series are dropped. ``close = 1 / rate`` for inverted
    quotes. With ``apply_start`` dates before the instrument's ``start_date``
    are dropped (a null start keeps all).
    """
    inst = instruments.select("series_id", "invert", "start_date")
    out = loads.join(inst, "series_id")
    if apply_start:
        out = out.where(F.col("start_date").isNull() | (F.col("date") >= F.col("start_date")))
    return out.withColumn("close", invert_rate("rate", "invert")).drop("invert", "start_date")


def daily_prices(rates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Clean daily closes: ``series_id, date, rate, close, loaded_at``."""
    return attach_instrument(latest_valid_loads(rates), instruments)


def scan_series(rates: DataFrame, instruments: DataFrame, ids: Iterable[str],
                start: str = "2020-01-01") -> DataFrame:
    """Read named series from a start date: ``series_id, date, close``.

    The id and date filters are applied to the raw loads so they reach the
    Parquet scan as pushed filters. A series without an instrument is quoted as its price.
    """
    ids = list(ids)
    picked = rates.where(F.col("series_id").isin(ids) & (F.col("date") >= F.lit(start).cast("date")))
    loads = latest_valid_loads(picked)
    quotes = instruments.where(F.col("series_id").isin(ids)).select("series_id", "invert")
    return (loads.join(quotes, "series_id", "left")
            .select("series_id", "date", invert_rate("rate", F.coalesce("invert", F.lit(False))).alias("close")))
