import os

import numpy as np

from shockcast.llm.jobs import document_quality
from shockcast.llm.quality_model import FEATURES, fit, fit_quality_model, keep_good, score_documents, text_features


def test_interactions_are_learned():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.5)).astype(float)  # neither feature tells anything alone
    model = fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 40 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, docs):
    rows = [(1, None), (2, ""), (3, "word " * 100_000), (4, "Fine text here."), (4, "Fine text here."), (None, "x")]
    labels = spark.createDataFrame([(1, 0), (2, None), (4, 1), (99, 1), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs(rows), labels)
    out = score_documents(docs(rows), model).collect()
    assert len(out) == 6 and all(0 <= r.score <= 1 for r in out)
    assert set(keep_good(docs(rows), model).columns) == set(docs(rows).columns)
    untaught = fit_quality_model(docs([]), labels)
    assert score_documents(docs(rows), untaught).first().score == 0.5
    assert score_documents(docs([]), model).count() == 0


def test_features_of_single_texts():
    import pyarrow as pa
    together = text_features(pa.array(["One one TWO!", None, "a | b\n1", "", "é é é é é"]))
    alone = [text_features(pa.array([t], pa.string()))[0] for t in ("One one TWO!", None, "a | b\n1", "", "é é é é é")]
    assert np.allclose(together, alone)
    row = dict(zip(FEATURES, together[0]))
    assert np.isclose(row["same_as_last"], 1 / 3) and np.isclose(row["distinct_words"], 2 / 3) and np.isclose(row["capitals"], 4 / 12)
