"""Headline scoring: worked headlines and a plain-Python statement of the rules."""

import os

import duckdb
import pytest

from shockcast.operators.sentiment import score_headlines
from shockcast.plans.news_jobs import headline_sentiment
from tests.headline_rules import compound

# Three invented lexicon entries and two modifiers for the worked headlines.
LEXICON = [("rally", 2.0), ("strong", 2.0), ("slump", -2.0)]
MODIFIERS = [("not", "negator"), ("very", "booster")]
WORKED = [
    ("EUR/USD rally", 0.4588),
    ("EUR/USD not strong", -0.3570),
    ("EUR/USD very strong", 0.5095),
    ("EUR/USD RALLY today", 0.5766),
    ("EUR/USD rally today!!", 0.5550),
    ("EUR/USD strong but slump", -0.4588),
    ("EUR/USD unchanged", 0.0),
    ("   \t ", 0.0),
    (None, 0.0),
]


def test_worked_headlines(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(WORKED)], "id long, title string")
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, role string")
    got = {r.id: r.compound for r in score_headlines(docs, ["id"], lex, mods).collect()}
    for i, (_, expected) in enumerate(WORKED):
        assert got[i] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_headlines_follow_the_rules(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.article_id: r.compound for r in headline_sentiment(spark, data_dir).collect()}
    con = duckdb.connect()
    lex = dict(con.execute(f"SELECT token, valence FROM '{data_dir}/lexicon.parquet'").fetchall())
    roles = dict(con.execute(f"SELECT token, role FROM '{data_dir}/modifiers.parquet'").fetchall())
    arts = con.execute(f"SELECT DISTINCT ON (article_id) article_id, title FROM '{data_dir}/articles.parquet'").fetchall()
    assert len(got) == len(arts)
    for aid, title in arts:
        assert got[aid] == pytest.approx(compound(title, lex, roles), abs=1e-12), title


def test_scores_lie_in_range(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = headline_sentiment(spark, data_dir).agg({"compound": "min"}).first()[0]
    assert out >= -1.0
    out = headline_sentiment(spark, data_dir).agg({"compound": "max"}).first()[0]
    assert out <= 1.0
