"""Merging macro series into price rows, and forward fill."""

import datetime as dt
import os

import pytest

from shockcast.operators import macro as mac
from shockcast.operators.macro import as_published, merge_macro
from shockcast.operators.timeseries import carry_daily
from shockcast.plans import macro_jobs, price_jobs

FRI, SAT, MON = dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 8)


def test_weekend_macro_row_copies_friday(spark):
    rows = spark.createDataFrame([("S", FRI, 1.10, 1), ("S", MON, 1.12, 0)],
                                 "series_id string, date date, close double, target int")
    macro = spark.createDataFrame([("CPI.EUR", SAT, 2.0)], "indicator string, date date, value double")
    inst = spark.createDataFrame([("S", "EUR", "USD")], "series_id string, base string, quote string")
    out = merge_macro(rows, macro, inst, ["close", "target"]).orderBy("date").collect()
    assert [(r.date, r.close, r.target, r.inflation_base) for r in out] == [
        (FRI, 1.10, 1, None), (SAT, 1.10, 1, 2.0), (MON, 1.12, 0, 2.0)]


def test_macro_before_first_price_is_dropped(spark):
    rows = spark.createDataFrame([("S", MON, 1.12, 0)], "series_id string, date date, close double, target int")
    macro = spark.createDataFrame([("POLICY.USD", FRI, 5.0)], "indicator string, date date, value double")
    inst = spark.createDataFrame([("S", "EUR", "USD")], "series_id string, base string, quote string")
    out = merge_macro(rows, macro, inst, ["close", "target"]).collect()
    assert [(r.date, r.rate_quote) for r in out] == [(MON, None)]


def test_carry_daily(spark):
    obs = spark.createDataFrame([("X", FRI, 1.0), ("X", MON, 2.0)], "indicator string, date date, value double")
    got = [(r.date, r.value) for r in carry_daily(obs).orderBy("date").collect()]
    assert got == [(FRI, 1.0), (SAT, 1.0), (dt.date(2024, 1, 7), 1.0), (MON, 2.0)]


def test_a_day_knows_only_what_was_published(spark):
    day = lambda d: dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)
    rows = [("CPI.EUR", "2022-12-01T00:00:00Z", 100.0, day(1)), ("CPI.EUR", "2023-12-01T00:00:00Z", 110.0, day(2)),
            ("CPI.EUR", "2022-11-01T00:00:00Z", 100.0, day(1)), ("CPI.EUR", "2023-11-01T00:00:00Z", 105.0, day(1)),
            ("CPI.EUR", "2022-12-01T00:00:00Z", 0.0, day(4)),  # the revision leaves December without a growth
            ("POLICY.EUR", "2024-01-03T09:00:00Z", 3.0, day(3)), ("POLICY.EUR", "2024-01-01T09:00:00Z", 2.0, day(4)),
            ("POLICY.EUR", "2024-01-03T09:00:00Z", 3.5, day(5)), ("POLICY.EUR", "2024-01-04T09:00:00Z", 9.0, day(6))]
    macro = spark.createDataFrame(rows, "indicator string, obs_time string, value double, released_at timestamp")
    got = as_published(macro, dt.date(2024, 1, 5)).orderBy("indicator", "date").collect()
    assert [(r.indicator[:3], r.date.day, r.observed.month, round(r.value, 6)) for r in got] == [
        ("CPI", 1, 11, 5.0), ("CPI", 2, 12, 10.0), ("CPI", 3, 12, 10.0), ("CPI", 4, 11, 5.0), ("CPI", 5, 11, 5.0),
        ("POL", 3, 1, 3.0), ("POL", 4, 1, 3.0), ("POL", 5, 1, 3.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_macro_equals_the_filled_calendar_on_price_dates(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = macro_jobs.prices_with_latest_macro(spark, folder)
    keys = price_jobs.prices(spark, folder).select("series_id", "date")
    filled = macro_jobs.merge_and_fill(spark, folder).join(keys, ["series_id", "date"]).select("series_id", "date", *mac.MACRO_COLUMNS)
    expected, got = ({tuple(r) for r in df.collect()} for df in (filled, rows.select(filled.columns)))
    assert got == expected and rows.count() == keys.count()
