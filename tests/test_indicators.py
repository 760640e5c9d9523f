"""Window indicators on a worked eight-row series (three-row windows, horizon 2)."""

import datetime as dt
import math

import pytest

from shockcast.operators import indicators as ind

CLOSES = [1, 2, 4, 3, 3, 3, 3, 6]
# row: log_return, sma, boll_upper, boll_lower, vol, rsi, forward, target
EXPECTED = [
    (None, None, None, None, None, None, 1.386294, 0),
    (0.693147, None, None, None, None, None, 0.405465, 0),
    (0.693147, 2.333333, 5.388384, -0.721717, None, 100.0, -0.287682, 0),
    (-0.287682, 3.0, 5.0, 1.0, 0.566282, 75.0, 0.0, 0),
    (0.0, 3.333333, 4.488034, 2.178633, 0.504189, 66.666667, 0.0, 0),
    (0.0, 3.0, 3.0, 3.0, 0.166093, 0.0, 0.693147, 1),
    (0.0, 3.0, 3.0, 3.0, 0.0, None, None, 0),
    (0.693147, 4.0, 7.464102, 0.535898, 0.400189, 100.0, None, 0),
]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(CLOSES)]
    df = spark.createDataFrame(rows, "series_id string, date date, close double")
    df = ind.log_return(df)
    df = ind.rolling_volatility(df, 3, out="vol")
    df = ind.forward_return(df, 2, out="fwd")
    df = ind.shock_label(df, 2, "vol", "fwd")
    df = ind.moving_average(df, (3,))
    df = ind.bollinger_bands(df, 3, 2.0)
    df = ind.rsi(df, 3)
    return [r.asDict() for r in df.orderBy("date").collect()]


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, abs_tol=1e-6)


def test_worked_series(worked):
    for got, exp in zip(worked, EXPECTED):
        lr, sma, up, lo, vol, rsi, fwd, target = exp
        assert _close(got["log_return"], lr)
        assert _close(got["sma_3"], sma)
        assert _close(got["boll_upper"], up) and _close(got["boll_lower"], lo)
        assert _close(got["vol"], vol)
        assert _close(got["rsi_3"], rsi)
        assert _close(got["fwd"], fwd)
        assert got["target"] == target


def test_unknown_outcome_can_stay_null(spark):
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(CLOSES)]
    df = spark.createDataFrame(rows, "series_id string, date date, close double")
    df = ind.forward_return(ind.rolling_volatility(ind.log_return(df), 3, out="vol"), 2, out="fwd")
    out = ind.shock_label(df, 2, "vol", "fwd", unknown="null").orderBy("date").collect()
    assert [r.target for r in out][-2:] == [None, None]
    assert out[5].target == 1


def test_series_do_not_affect_each_other(spark):
    base = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0 + (i % 5) * 0.01) for i in range(60)]
    other = [("B", dt.date(2024, 1, 1) + dt.timedelta(days=i), 2.0 + (i % 7) * 0.03) for i in range(45)]
    schema = "series_id string, date date, close double"
    alone = ind.price_features(spark.createDataFrame(base, schema)).orderBy("date").collect()
    mixed = (ind.price_features(spark.createDataFrame(base + other, schema).repartition(7))
             .where("series_id = 'A'").orderBy("date").collect())
    assert alone == mixed


def test_future_price_changes_only_earlier_labels(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0 + ((i * 37) % 11) * 0.01) for i in range(80)]
    schema = "series_id string, date date, close double"
    before = ind.price_features(spark.createDataFrame(rows, schema)).orderBy("date").collect()
    changed = list(rows)
    changed[70] = ("A", changed[70][1], 5.0)
    after = ind.price_features(spark.createDataFrame(changed, schema)).orderBy("date").collect()
    for i in range(60):
        a, b = before[i].asDict(), after[i].asDict()
        a.pop("target"), b.pop("target")
        assert a == b
