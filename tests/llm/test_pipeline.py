import os

import corpus_pipeline


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, kept = docs.count(), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), name)
        assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
        assert 0 < kept.count() <= before
        before = kept.count()
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.select("doc_id").distinct().count() == before


def test_copies_of_short_lines_leave_nothing_behind(spark, docs):
    text = "Contents\n---\nPage 1\nthe same longer line of seven words"
    rows = docs([(1, text), (2, text), (3, f"{text}\nnew"), (4, "..."), (5, None)])
    kept = {r.doc_id: r.text for r in corpus_pipeline.repeated_lines(spark, rows, "").collect()}
    assert kept == {1: text, 3: "---\nnew", 4: "...", 5: None}
