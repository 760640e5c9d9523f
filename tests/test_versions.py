"""Versioned tables: partial rewriting, reading back, and writes that fail half way."""

import datetime
import glob
import os
import uuid

import pytest

from shockcast.plans import panel_jobs
from shockcast.sources.schemas import PANEL
from tests.compare import duckdb_frame


def panel(spark, cells):
    return spark.createDataFrame([("A", datetime.date(2020, *day) if day else None, "close", v) for day, v in cells], PANEL)


def content(df):
    return sorted((r.date.month if r.date else 0, r.value) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_history(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.version, r.month): tuple(r)[2:] for r in panel_jobs.panel_versions(spark, folder).collect()}
    last, expected = {}, {}
    years = duckdb_frame(folder, "SELECT DISTINCT year(loaded_at) AS y FROM fx_rates ORDER BY y").y
    for year in map(int, years):
        sql = panel_jobs.PRICE_PANEL_LONG_SQL.replace("FROM fx_rates", f"FROM (SELECT * FROM fx_rates WHERE year(loaded_at) <= {year})")
        cells = {(r.series_id, r.date, r.indicator): r.value for r in duckdb_frame(folder, sql).itertuples()}
        for key in cells.keys() | last.keys():
            new, old = cells.get(key), last.get(key)
            tally = expected.setdefault((year, key[1].date().replace(day=1)), [0] * 4)
            for i, case in enumerate((new is not None, old is None, new is None, None not in (old, new) and abs(new - old) > 1e-9 * max(abs(new), abs(old)))):
                tally[i] += case
        last = cells
    assert got == {k: tuple(v) for k, v in expected.items()}
