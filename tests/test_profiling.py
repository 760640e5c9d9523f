"""Splits, drift and correlations on small tables, checked against NumPy; sentiment jobs by their laws."""

import datetime as dt
import random

import numpy as np
import pytest

from shockcast.operators import news, prices
from shockcast.operators import profiling as prof
from shockcast.plans import news_jobs, panel_jobs, price_jobs


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    data = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(rng.normal()), float(rng.normal()), 1.1, i % 2)
            for s, n in (("A", 40), ("B", 10), ("C", 1)) for i in range(n)]
    return spark.createDataFrame(data, "series_id string, date date, x double, y double, flat double, target int")


def test_drift_and_correlation(rows):
    columns = prof.numeric_columns(rows)
    assert columns == ["x", "y", "flat"]
    table = rows.toPandas()
    split = prof.pooled_split(rows)
    marks = {(r.series_id, r.date): r.split for r in split.collect()}
    train = np.array([marks[k] == "train" for k in zip(table.series_id, table.date)])
    assert max(table.date[train]) < min(table.date[~train]) and train.sum() <= 0.8 * len(table)
    for r in prof.drift(split, columns).collect():
        own = (table.series_id == r.series_id).to_numpy()
        for part, n, mean, std in ((own & train, r.train_rows, r.train_mean, r.train_std), (own & ~train, r.test_rows, r.test_mean, r.test_std)):
            values = table[r.feature][part].to_numpy()
            assert n == len(values) and (mean is None) == (n == 0) and (std is None) == (n < 2)
            assert n == 0 or mean == pytest.approx(values.mean())
            assert n < 2 or std == pytest.approx(values.std(ddof=1), abs=1e-12)
    for r in prof.correlations(rows, columns).collect():
        own = table[table.series_id == r.series_id]
        assert r.feature_a < r.feature_b and r.rows == len(own)
        if "flat" in (r.feature_a, r.feature_b) or len(own) < 2:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(own[r.feature_a], own[r.feature_b])[0, 1])


def test_sentiment_joins_keep_every_price(spark, sf001):
    daily = {(r.series_id, r.date): r for r in news_jobs.daily_news_sentiment(spark, sf001).collect()}
    assert daily and all(r.articles >= 1 and -1 <= r.sentiment <= 1 for r in daily.values())
    joined = news_jobs.prices_with_sentiment(spark, sf001).collect()
    assert len(joined) == len({(r.series_id, r.date) for r in joined}) == news_jobs.prices(spark, sf001).count()
    assert all(r.sentiment == (daily[k].sentiment if (k := (r.series_id, r.date)) in daily else 0.0) for r in joined)
    complete = news_jobs.complete_feature_rows(spark, sf001)
    assert complete.count() and complete.dropna().count() == complete.count()


def test_regimes_cover_every_complete_row(spark, sf001):
    rates = panel_jobs.regime_shock_rates(spark, sf001).collect()
    assert sum(r.rows for r in rates) == news_jobs.complete_feature_rows(spark, sf001).count()
    assert {r.cluster for r in rates} == {0, 1, 2} and all(r.shock_rate == r.shocks / r.rows for r in rates)


def test_cap_before_series(spark):
    """Many series share a keyword: each meets only articles that it may keep. Urls fetched again count once."""
    day = lambda n: f"2024{1 + n // 28:02d}{1 + n % 28:02d}T000000Z"
    made_up = [(i, f"u{i}", "EUR/USD news", day(i % 20), "eng") for i in range(2000)]
    made_up += [(5000, "u3", "EUR/USD news", day(30), "eng"), (1, None, "other", day(3), "eng"), (6000, None, "eur/usd again", day(31), " ENG ")]
    articles = spark.createDataFrame(made_up, "article_id long, url string, title string, seendate string, language string")
    series = [f"S{i}" for i in range(30)]
    bounds = spark.createDataFrame([(s, dt.date(2024, 1, 1), dt.date(2024, 6, 1)) for s in series], "series_id string, first_date date, last_date date")
    instruments = spark.createDataFrame([(s, "EUR/USD", "eng") for s in series], "series_id string, keyword string, language string")
    plan = news.search_plan(bounds, instruments)
    assert news.capped_candidates(news.keyword_hits(articles, plan), plan, 50).count() <= 30 * (2 * 100 + 3)
    kept = news.capped_search(articles, bounds, instruments, 50).where("series_id = 'S7'").collect()
    assert {r.article_id for r in kept if r.chunk == 0} == {i for i in range(19, 2000, 20)} - {i for i in range(19, 2000, 20) if i > 19 + 20 * 49}
    assert [r.article_id for r in kept if r.chunk == 1] == [6000]


def test_series_meet_days_not_articles(spark):
    """Made-up articles, some urls on several days: a series gets one row per day, with the articles that a plain search keeps."""
    rng, first = random.Random(3), dt.date(2024, 1, 1)
    day = [rng.randrange(70) for _ in range(900)]
    url = [None if i % 9 == 0 else f"u{rng.randrange(600)}" for i in range(900)]
    articles = spark.createDataFrame([(i, url[i], f"EUR/USD {i}", f"{first + dt.timedelta(day[i]):%Y%m%d}", "eng") for i in range(900)],
                                     "article_id long, url string, title string, seendate string, language string")
    windows = {f"S{i}": (i, 70 - 2 * i) for i in range(12)}
    plan = spark.createDataFrame([(s, "eur/usd", "eng", first + dt.timedelta(a), first + dt.timedelta(b)) for s, (a, b) in windows.items()],
                                 "series_id string, kw string, lang string, first_date date, last_date date")
    got = {}
    rows = news.capped_candidates(news.keyword_hits(articles, plan), plan, 40).collect()
    for r in rows:
        got.setdefault((r.series_id, r.chunk), []).extend((r.date, a.article_id, a.title) for a in r.kept)
    assert len(rows) == len({(r.series_id, r.date) for r in rows})
    expected = {}
    for s, (a, b) in windows.items():
        inside, seen = [i for i in range(900) if a <= day[i] <= b], set()
        for i in inside:
            if url[i] is None or url[i] not in seen:
                seen.add(url[i])
                expected.setdefault((s, (day[i] - a) // 31), []).append((first + dt.timedelta(day[i]), i, f"EUR/USD {i}"))
    latest = lambda found: sorted(found, key=lambda r: (-r[0].toordinal(), r[1]))
    assert {k: latest(v) for k, v in got.items()} == {k: latest(v)[:40] for k, v in expected.items()}


def test_scan_of_an_unlisted_series(spark):
    rates = spark.createDataFrame([("X", dt.date(2024, 1, 1), 2.0, dt.datetime(2024, 1, 2))], "series_id string, date date, rate double, loaded_at timestamp")
    none = spark.createDataFrame([], "series_id string, invert boolean, start_date date")
    assert [r.close for r in prices.scan_series(rates, none, ["X"]).collect()] == [2.0]


def test_approximate_quartiles_are_close(spark):
    """On few rows the sketch is exact: each quartile is a value at that rank."""
    values = spark.createDataFrame([("A", float(i)) for i in range(1, 101)] + [("A", None), ("B", 5.0)], "series_id string, log_return double")
    got = {r.series_id: tuple(r)[1:] for r in prof.approx_quartiles(values).collect()}
    assert got == {"A": (100, 25.0, 50.0, 75.0), "B": (1, 5.0, 5.0, 5.0)}


def test_component_summary_stops_past_nine_tenths(spark, sf001):
    shares = panel_jobs.pca_summary(spark, sf001).toPandas().to_numpy()[:, -2:].astype(float)
    assert np.allclose(np.cumsum(shares[:, 0]), shares[:, 1]) and (np.diff(shares[:, 0]) <= 1e-12).all()
    assert shares[-1, 1] > 0.9 and (len(shares) == 1 or shares[-2, 1] <= 0.9)


def test_column_statistics_shuffle_once(spark, sf001):
    """Statistics follow the price features on the partitioning that these have."""
    features = price_jobs.features(spark, sf001)
    count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert count(prof.describe_columns(features)) == count(prof.column_medians(features)) == count(features)


def test_wide_export_has_one_filled_row_per_date(spark, sf001):
    """The exported files read back with every column, and no value is missing once a series has had one."""
    table = panel_jobs.export_wide_csv(spark, sf001).toPandas().sort_values(["series_id", "date"])
    assert len(table) and not table.duplicated(["series_id", "date"]).any()
    assert {"close", "target", "sentiment", "cluster", "pc_1", "inflation_base", "rate_quote"} <= set(table.columns)
    for _, own in table.groupby("series_id"):
        assert own.close.notna().all() and (own.isna().astype(int).diff().iloc[1:] <= 0).all(axis=None)
