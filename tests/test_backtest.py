"""Backtests and forecasts learn only from what was known at the time."""

from datetime import date, timedelta

import pytest

from shockcast.operators import macro as mac
from shockcast.operators import model as mdl
from shockcast.operators import profiling as prof
from shockcast.plans import backtest_jobs as jobs

DAY = date(2020, 1, 1)
FEW_TREES = dict(trial=1, trees=5, depth=3, rate=0.1, row_share=1.0, col_share=1.0)


def days(spark, later_factor=1.0):
    """Series a has 100 days, b only the first 40 and c only the last 15; values after day 60 can be scaled."""
    rows = [(s, DAY + timedelta(i), DAY + timedelta(i + 10) if i < 90 else None, i * i % 17 * (later_factor if i > 60 else 1.0), 3.0)
            for s, span in (("a", range(100)), ("b", range(40)), ("c", range(85, 100))) for i in span]
    return spark.createDataFrame(rows, "series_id string, date date, outcome_date date, x double, flat double")


def test_periods_hold_only_settled_labels(spark):
    rows = days(spark)
    got = jobs.settled_periods(rows).collect()
    counts = sorted(r.date for r in rows.collect())

    def last_day(dates, share):
        return max(d for d in dates if sum(x <= d for x in dates) <= int(share * len(dates)))

    second = last_day(counts, 0.8)
    first = last_day([d for d in counts if d <= second], 0.8)

    def name(d):
        return "train" if d <= first else "validation" if d <= second else "test"

    expected = {(r.series_id, r.date, name(r.date)) for r in rows.collect() if r.outcome_date and name(r.outcome_date) == name(r.date)}
    assert {(r.series_id, r.date, r.split) for r in got} == expected
    assert {r.split for r in got} == {"train", "validation", "test"}


def test_later_values_do_not_change_train_rows(spark):
    def train(factor):
        scaled = jobs.scale_by_train(jobs.settled_periods(days(spark, factor)), ["x", "flat"])
        assert {r.series_id for r in scaled.select("series_id").distinct().collect()} == {"a", "b"}
        return sorted((r.series_id, r.date, round(r.z_x, 9), r.z_flat) for r in scaled.where("split = 'train'").collect())

    once = train(1.0)
    assert once == train(50.0)
    assert sum(z for s, _, z, _ in once if s == "a") == pytest.approx(0, abs=1e-6) and {r[3] for r in once} == {0.0}


def test_medians_come_from_known_rows(spark):
    known = spark.createDataFrame([("a", 1.0, None, None), ("a", 3.0, None, None), ("b", None, 7.0, None)],
                                  "series_id string, x double, y double, z double")
    rows = spark.createDataFrame([("a", None, None, 1.0), ("b", 9.0, None, None), ("c", None, 2.0, None)], known.schema)
    filled, used = prof.fill_medians(rows, known, ["x", "y", "z"])
    assert used == ["x", "y"]
    assert sorted(map(tuple, filled.collect())) == [("a", 2.0, 7.0), ("b", 9.0, 7.0), ("c", 1.0, 2.0)]


def test_macro_values_of_the_day(spark):
    rows = spark.createDataFrame([("a", DAY), ("a", DAY + timedelta(1)), ("b", DAY)], "series_id string, date date")
    daily = spark.createDataFrame([("CPI.EUR", DAY, 2.0), ("POLICY.USD", DAY, 5.0), ("POLICY.EUR", DAY + timedelta(1), 1.0)],
                                  "indicator string, date date, value double")
    pairs = spark.createDataFrame([("a", "EUR", "USD")], "series_id string, base string, quote string")
    assert sorted(map(tuple, mac.attach_on_date(rows, daily, pairs).collect()), key=lambda r: r[:2]) == [
        ("a", DAY, 2.0, None, None, 5.0), ("a", DAY + timedelta(1), None, None, 1.0, None), ("b", DAY, None, None, None, None)]


def test_each_year_is_scored_by_what_was_known_before(spark):
    """The label follows x, but in the last days of 2020 it is turned round; their outcomes come too late to be learned."""
    start = date(2020, 7, 1)
    rows = []
    for i in range(700):
        day, x = start + timedelta(i), i * 7 % 10
        late = day.year == 2020 and (day + timedelta(10)).year == 2021
        rows.append((day, day + timedelta(10) if i < 690 else None, int((x >= 5) != late), float(x)))
    frame = spark.createDataFrame(rows, "date date, outcome_date date, target int, x double")
    got = jobs.yearly_backtest(frame, ["x"], FEW_TREES).orderBy("year").collect()
    assert [r.year for r in got] == [2020, 2021, 2022]
    for r in got:
        known = [x for x in rows if x[1]]
        assert r.train_rows == sum(x[1].year < r.year for x in known)
        assert r.test_rows == sum(x[0].year == r.year for x in known)
        assert r.shocks == sum(x[2] for x in known if x[0].year == r.year)
    assert got[0].auc is None and got[0].gini is None
    assert got[1].auc == 1.0 and got[1].gini == 1.0


def test_evaluation_without_hindsight(spark, sf001):
    grid = mdl.param_grid(trees=(3,), depth=(2, 3), rate=(0.1,), row_share=(1.0,), col_share=(1.0,))
    row = jobs.leak_free_evaluation(spark, sf001, grid).collect()
    assert len(row) == 1
    r = row[0]
    assert r.depth == grid[r.trial - 1]["depth"] and r.trees == 3
    assert r.tn + r.fp + r.fn + r.tp == r.test_rows and min(r.train_rows, r.validation_rows, r.test_rows) > 0
    assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows) and r.gini == pytest.approx(2 * r.auc - 1)


def test_forecast_covers_the_open_days(spark, sf001):
    got = jobs.forecast_shocks(spark, sf001, FEW_TREES).toPandas()
    rows = jobs.feature_rows(spark, sf001, outcome_dates=True).select("series_id", "date", "outcome_date").toPandas()
    still_open = rows[rows.outcome_date.isna()]
    assert set(zip(got.series_id, got.date)) == set(zip(still_open.series_id, still_open.date))
    assert got.groupby("series_id").size().max() <= 10 and got.probability.between(0, 1).all()
