"""Long and wide forms of the panel undo each other."""

import datetime as dt

from shockcast.operators import reshape

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_round_trip(spark):
    wide = spark.createDataFrame([("S", D1, 1.5, None, 1), ("S", D2, None, None, 0), ("T", D1, 2.0, 3.0, None)],
                                 "series_id string, date date, close double, vol double, target int")
    long = reshape.to_long(wide, ["series_id", "date"], ["close", "vol", "target"])
    assert long.where("value IS NULL").count() == 0
    assert long.count() == 5
    back = reshape.to_wide(long, ["series_id", "date"], ["close", "vol", "target"], int_columns=("target",))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))
    assert dict(back.dtypes)["target"] == "int"


def test_storage_order_is_case_sensitive(spark):
    long = spark.createDataFrame([("S", D1, "b", 1.0), ("S", D1, "B", 2.0), ("S", D1, "a", 3.0)],
                                 "series_id string, date date, indicator string, value double")
    assert [r.indicator for r in reshape.sort_panel(long).collect()] == ["B", "a", "b"]
