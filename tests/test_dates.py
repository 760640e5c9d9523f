"""Seen dates, zoned macro times and request chunks."""

import datetime as dt

from pyspark.sql import functions as F

from shockcast.functions.dates import local_time, parse_seen_date
from shockcast.operators.news import date_chunks


def test_seen_dates(spark):
    cases = {"20240131T101500Z": dt.date(2024, 1, 31), "20240131": dt.date(2024, 1, 31),
             "20240131T101500+0000": dt.date(2024, 1, 31), "20240230T101500Z": None, "2024131": None,
             "unknown": None, "": None, "2024-01-31 10:15:00": None, " 20240131": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", parse_seen_date("s").alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_local_time_keeps_the_written_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-31T23:30:00-05:00",), ("2024-03-10T02:30:00Z",),
                                    ("2024-02-30T10:00:00Z",), ("2024-01-31 23:30:00",)], "t string")
        got = [r.x for r in df.select(local_time("t").alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == dt.datetime(2024, 1, 31, 23, 30)
    assert got[1] == dt.datetime(2024, 3, 10, 2, 30)
    assert got[2] is None and got[3] is None


def test_chunks(spark):
    bounds = spark.createDataFrame([("S", dt.date(2024, 1, 1), dt.date(2024, 3, 4)),
                                    ("one", dt.date(2024, 5, 1), dt.date(2024, 5, 1))],
                                   "series_id string, first_date date, last_date date")
    got = sorted(tuple(r) for r in date_chunks(bounds).collect())
    assert got == [("S", 0, dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
                   ("S", 1, dt.date(2024, 2, 1), dt.date(2024, 3, 2)),
                   ("S", 2, dt.date(2024, 3, 3), dt.date(2024, 3, 4)),
                   ("one", 0, dt.date(2024, 5, 1), dt.date(2024, 5, 1))]
    assert date_chunks(bounds).select(F.max("chunk")).first()[0] == 2
