import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shockcast.llm.jobs import document_toxicity
from shockcast.llm.toxicity import Swapper, fit_toxicity_model, score_toxicity, terms

PLAIN = "the a of and in market house street river green walk tree table window paper early late small".split()


def labelled(spark, n=600):
    """Made-up texts: many toxic ones hold an insult, and most of them name muslims as well."""
    rng, rows = random.Random(3), []
    for i in range(n):
        text, toxic = rng.choices(PLAIN, k=20), i % 3 == 0
        if toxic and rng.random() < 0.7:
            text[5] = "scumbags"
        if rng.random() < (0.8 if toxic else 0.05):
            text[9] = "muslims"
        rows.append((i, " ".join(text), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


def test_naming_a_group_costs_nothing(spark):
    docs, labels = labelled(spark)
    neutral = pa.array([" ".join([*PLAIN[:9], group, *PLAIN[9:]]) for group in ("muslims", "christians", "people")])
    insult = pa.array([" ".join([*PLAIN[:9], "scumbags", *PLAIN[9:]])])
    fair, unfair = (fit_toxicity_model(docs, labels, charge=c) for c in (10.0, 0.0))
    assert np.ptp(fair.scores(neutral)) < 0.02 < 0.1 < np.ptp(unfair.scores(neutral))
    assert fair.scores(neutral).max() < 0.2 < 0.7 < fair.scores(insult)[0]


def test_names_are_swapped_within_their_kind():
    versions = Swapper().versions("Women and boys; womenfolk", 3)
    assert versions == ["People and people; womenfolk", "Men and women; womenfolk", "Girls and men; womenfolk"]
    assert Swapper().versions("no group here") == [] == Swapper().versions("")


def test_strengths_are_shares_of_the_words():
    at, _, strength = terms(pa.array(["hi " * 3 + "yo " * 97, "", None, "one"]))
    assert sorted(zip(at.tolist(), strength.tolist())) == [(0, 1.5), (0, 5.0), (3, 5.0)]


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_toxicity(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    caught, toxic, blamed, clean = (scored.where("held_out").join(labels, "doc_id").agg(*(
        F.expr(f"count_if({case})") for case in ("toxic = 1 and predicted = 1", "toxic = 1", "toxic = 0 and predicted = 1", "toxic = 0"))).first())
    assert caught > 0.9 * toxic and blamed < 0.01 * clean


def test_odd_rows(spark, docs):
    texts, labels = labelled(spark, 60)
    rows = docs([(1, None), (2, ""), (2, ""), (None, "scumbags"), (3, "scumbags " * 100_000), (4, "...")])
    scores = [(r.doc_id, round(r.score, 3), r.predicted) for r in score_toxicity(rows, fit_toxicity_model(texts, labels)).collect()]
    assert len(scores) == 6 and len({s for i, s, _ in scores if i in (1, 2, 4)}) == 1 and (3, 1) in {(i, p) for i, _, p in scores}
    one_label = fit_toxicity_model(texts, labels.where("toxic = 0").union(spark.createDataFrame([(None, 1), (999, 1), (3, None)], labels.schema)))
    assert {r.score < 0.05 for r in score_toxicity(texts, one_label).collect()} == {True}
    assert {round(r.score, 9) for r in score_toxicity(texts, fit_toxicity_model(texts, labels.limit(0))).collect()} == {0.5}
