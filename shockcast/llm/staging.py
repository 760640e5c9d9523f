"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockcast.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read the rows instead of computing them again, and a lost
    executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, rows: int, *by: str | Column) -> DataFrame:
    """At most ``rows`` rows of ``df``, the first by a hash of ``by``.

    Only hashes in a range that should hold twice as many are sorted, so all tasks together send about that number
    instead of ``rows`` each.
    """
    share = 2 * (rows + 100) / max(df.count(), 1)
    at, steps = F.xxhash64(*by), 1 << 40
    return df.where(F.pmod(at, F.lit(steps)) < min(steps, int(share * steps))).orderBy(at, *by).limit(rows)
