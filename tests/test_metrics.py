"""Holdout metrics on worked scores, without any model."""

import pytest

from shockcast.operators import metrics as m

WORKED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.4), (0, 0.3), (1, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("a", i, lab, s) for i, (lab, s) in enumerate(WORKED)]
    rows += [("one_class", 100 + i, 1, 0.1 * i) for i in range(5)]
    # the same scores reversed, for the 1 - auc law
    rows += [("reversed", 200 + i, lab, 1.0 - s) for i, (lab, s) in enumerate(WORKED)]
    # repeated rows, a missing label and a NaN score are ignored
    rows += [("a", 0, 1, 0.9), ("a", 300, None, 0.5), ("a", 301, 1, float("nan"))]
    return spark.createDataFrame(rows, "model_id string, row_id long, label int, score double")


def test_worked_report(scored):
    report = {r.model_id: r for r in m.evaluation_report(m.scored_rows(scored)).collect()}
    a = report["a"]
    assert (a.positives, a.negatives) == (4, 4)
    assert a.auc == pytest.approx(0.75) and a.gini == pytest.approx(0.5)
    assert a.threshold == pytest.approx(0.6)
    assert (a.tn, a.fp, a.fn, a.tp) == (3, 1, 1, 3)
    for v in (a.precision, a.recall, a.f1, a.accuracy):
        assert v == pytest.approx(0.75)
    one = report["one_class"]
    assert one.positives == 5 and one.negatives == 0
    assert one.auc is None and one.threshold is None and one.tp is None and one.precision is None
    assert report["reversed"].auc == pytest.approx(1 - 0.75)


def test_roc_curve_points(scored):
    pts = m.roc_points(m.scored_rows(scored))
    curve = sorted((r.point, r.threshold, r.fpr, r.tpr) for r in m.roc_curve(pts).where("model_id = 'a'").collect())
    assert curve[0] == (0, float("inf"), 0.0, 0.0)
    assert curve[-1][2:] == (1.0, 1.0)
    thresholds = [c[1] for c in curve]
    assert thresholds == sorted(thresholds, reverse=True)
    assert [c[0] for c in curve] == list(range(len(curve)))


def test_bucket_count_does_not_change_the_curve(scored):
    rows = m.scored_rows(scored)
    fine = sorted(tuple(r) for r in m.roc_curve(m.roc_points(rows)).collect())
    coarse = sorted(tuple(r) for r in m.roc_curve(m.roc_points(rows, buckets=2)).collect())
    assert fine == coarse


def test_threshold_is_infinite_without_signal(spark):
    rows = [("flat", i, i % 2, 0.5) for i in range(6)]
    df = spark.createDataFrame(rows, "model_id string, row_id long, label int, score double")
    y = m.confusion_at_youden(m.roc_points(m.scored_rows(df))).first()
    assert y.threshold == float("inf") and y.tp == 0 and y.fp == 0
