"""Windows, forward fill and as-of join over ranges of a series equal those over the whole series."""

import bisect
import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from shockcast.operators import indicators as ind
from shockcast.operators.long_series import fill_forward, latest_before
from shockcast.operators.quotes import classify_quotes
from shockcast.operators.timeseries import forward_fill
from shockcast.plans import price_jobs, quote_jobs
from shockcast.sources.tables import Inputs
from tests.compare import duckdb_frame


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.mark.parametrize("rows", [1, 100, 10_000])
def test_price_features_over_ranges(spark, sf001, rows):
    prices = price_jobs.prices(spark, sf001)
    assert same(ind.long_price_features(prices, rows), ind.price_features(prices))


def test_quotes_over_ranges(spark, sf001):
    quotes = Inputs(spark, sf001).fx_quotes
    usable = [{tuple(r) for r in classify_quotes(quotes, rows).where("reason is null or reason = 'mistyped'").collect()} for rows in (1_000, 10**9)]
    assert usable[0] == usable[1] and len(usable[0]) > 10_000


def test_fill_across_empty_chunks(spark):
    rng = random.Random(1)
    rows = [(k, i, rng.choice([None] * 9 + [i]), rng.choice([None] * 30 + [1.5])) for k in "ab" for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v int, w double")
    filled = fill_forward(df, ["v", "w"], ["k"], ["t"], F.floor(F.col("t") / 7))
    assert same(filled, forward_fill(df, ["v", "w"], ["k"], "t"))


def test_latest_before_equals_a_search(spark):
    rng = random.Random(2)
    values = {k: sorted(rng.sample(range(100, 1000), 40)) for k in "abc"}
    asked = [(rng.choice("abcd"), rng.randrange(1000), n) for n in range(500)]
    frame = spark.createDataFrame([(k, t, t * 10, None) for k, ts in values.items() for t in ts], "k string, t int, v int, nothing int")
    rows = spark.createDataFrame(asked, "k string, t int, n int")
    got = {r.n: (r.k, r.t, r.v, r.nothing) for r in latest_before(rows, frame, ["k"], "t", ["v", "nothing"], lambda t: F.floor(F.col(t) / 50)).collect()}
    for k, t, n in asked:
        at = bisect.bisect_right(values.get(k, []), t)
        assert got[n] == (k, t, values[k][at - 1] * 10 if at else None, None)
    assert len(got) == 500


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_headline_reactions(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = quote_jobs.INGEST_QUOTES_SQL.replace("SELECT * FROM mids", r"""
      , a AS (SELECT DISTINCT article_id, series_id, try_strptime(left(seendate, 15), '%Y%m%dT%H%M%S') AS seen_at FROM articles
              WHERE regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}(Z|\+0000)')),
      q AS (SELECT series_id, quoted_at::TIMESTAMP AS at, mid FROM mids)
      SELECT a.article_id, a.seen_at, b.mid AS low, CASE WHEN c.at > a.seen_at THEN c.mid END AS high
      FROM (SELECT *, seen_at + INTERVAL 24 HOUR AS later FROM a WHERE seen_at IS NOT NULL) a
      ASOF JOIN q b ON a.series_id = b.series_id AND a.seen_at >= b.at ASOF JOIN q c ON a.series_id = c.series_id AND a.later >= c.at""")
    expected = {r.article_id: (r.seen_at.to_pydatetime(), r.low, None if r.high != r.high else r.high) for r in duckdb_frame(folder, sql).itertuples()}
    rows = quote_jobs.headline_reactions(spark, folder).withColumn("seen_at", F.date_format("seen_at", "yyyy-MM-dd HH:mm:ss")).collect()
    assert len(rows) == len(expected) > 0
    assert {r.article_id: (datetime.datetime.fromisoformat(r.seen_at), r.price_before, r.price_after) for r in rows} == expected
    assert all((r.move is None) == (r.price_after is None) and -1 <= r.compound <= 1 for r in rows)
