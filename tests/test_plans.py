"""Plan checks: filters and column pruning reach the scan, no Python UDF runs,
and window operators are partitioned."""

import contextlib
import io
import os

import pytest

from shockcast.plans import eval_jobs, news_jobs, price_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scan_series_pushes_filters(spark, data_dir):
    plan = _plan(price_jobs.scan_series(spark, data_dir))
    assert "EqualTo(series_id,EURUSD)" in plan or "In(series_id" in plan
    assert "GreaterThanOrEqual(date,2020-01-01)" in plan
    assert "ReadSchema: struct<series_id:string,date:date,rate:double,loaded_at:timestamp>" in plan


def test_projection_prunes_columns(spark, data_dir):
    plan = _plan(news_jobs.parse_seen_date(spark, data_dir))
    assert "ReadSchema: struct<article_id:bigint,seendate:string>" in plan


@pytest.mark.parametrize("job", [price_jobs.price_features, news_jobs.headline_sentiment,
                                 news_jobs.daily_news_sentiment, eval_jobs.evaluation_report])
def test_no_python_udf(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_price_windows_share_one_partitioning(spark, data_dir):
    text = _plan(price_jobs.price_features(spark, data_dir))
    assert "Window" in text
    assert "SinglePartition" not in text
    # one shuffle of the loads by series feeds the dedup and every window
    assert text.count("Arguments: hashpartitioning(") == 1
    assert text.count("Sort (") == 1
