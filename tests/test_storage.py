"""Tables written by the jobs: replace on rerun, read back exactly, merge idempotently."""

import os

from pyspark.sql import functions as F

from shockcast.operators import indicators as ind
from shockcast.plans import ingest_jobs, panel_jobs, price_jobs
from shockcast.sources import ingest
from shockcast.sources.tables import Inputs


def _dir(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_store_panel_reruns_leave_one_copy(spark):
    first = panel_jobs.store_panel(spark, _dir()).count()
    second = panel_jobs.store_panel(spark, _dir()).count()
    assert first == second == panel_jobs.price_panel_long(spark, _dir()).count()


def test_load_panel_gives_back_price_features(spark):
    back = panel_jobs.load_panel(spark, _dir())
    feats = price_jobs.price_features(spark, _dir())
    assert back.exceptAll(feats).count() == 0 and feats.exceptAll(back).count() == 0


def test_merge_same_batch_twice_changes_nothing(spark):
    t = Inputs(spark, _dir())
    cutoff = F.timestamp_seconds(F.lit(ingest_jobs.UPSERT_CUTOFF_EPOCH))
    before, _ = ingest.ingest_rates(t.fx_rates.where(F.col("loaded_at") <= cutoff), t.instruments)
    batch = t.fx_rates.where(F.col("loaded_at") > cutoff)
    once = ingest.merge_rates(before, batch, t.instruments).cache()
    twice = ingest.merge_rates(once.drop("action"), batch, t.instruments)
    assert twice.where("action <> 'unchanged'").count() == 0
    assert twice.drop("action").exceptAll(once.drop("action")).count() == 0
    full, _ = ingest.ingest_rates(t.fx_rates, t.instruments)
    assert once.drop("action").exceptAll(full).count() == 0 and full.exceptAll(once.drop("action")).count() == 0


def test_price_features_ignore_input_order(spark):
    t = Inputs(spark, _dir("odd"))
    shuffled = t.fx_rates.repartition(13).orderBy(F.rand(3))
    from shockcast.operators.prices import daily_prices
    a = ind.price_features(daily_prices(shuffled, t.instruments))
    b = price_jobs.price_features(spark, _dir("odd"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_whole_panel_is_delivered_in_storage_order(spark, sf001):
    """The delivered rows are the stored ones, and the sort takes wide rows instead of one row for every indicator."""
    out = panel_jobs.build_feature_panel(spark, sf001)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Expand") < plan.index("Sort")
    rows = [tuple(r) for r in out.collect()]
    assert rows == sorted(tuple(r) for r in panel_jobs.stored_panel(spark).read().collect())
