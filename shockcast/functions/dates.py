"""Date and time column expressions for the news and macro feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoned ISO time as the macro deliveries write it: local clock plus Z or +-hh:mm.
ZONED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_seen_date(c) -> Column:
    """Calendar date of a news seen-date text, null when unusable.

    The text before the first ``T`` (all of it when there is none) must be
    exactly eight ASCII digits forming a valid ``yyyyMMdd`` date.
    """
    x = F.col(c) if isinstance(c, str) else c
    head = F.substring_index(x, "T", 1)
    return F.when(head.rlike(r"^[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd"))


def seen_time(c) -> Column:
    """Moment of a news seen-date text that has a time, ``yyyyMMddTHHmmss`` in UTC; null for any other text."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(r"^[0-9]{8}T[0-9]{6}(Z|\+0000)\z"), F.try_to_timestamp(x, F.lit("yyyyMMdd'T'HHmmssXX")))


def local_time(c) -> Column:
    """Local clock time written in a zoned ISO text, the zone removed and not applied.

    Returns ``timestamp_ntz``, so the result does not depend on the session
    time zone. Text of another form or an impossible date gives null.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ZONED_TIME_PATTERN),
                  F.substring(x, 1, 19).try_cast("timestamp_ntz"))


def chunk_index(date, first_date, chunk_days: int = 31) -> Column:
    """0-based number of the request chunk holding ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    f = F.col(first_date) if isinstance(first_date, str) else first_date
    return F.floor(F.datediff(d, f) / F.lit(chunk_days)).cast("int")


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone is."""
    x = F.col(c) if isinstance(c, str) else c
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(x) / 86_400_000_000).cast("int"))
