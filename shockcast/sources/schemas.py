"""Declared schemas of the input tables.

Reading with a declared schema keeps the jobs independent of schema inference
and fails fast when an input drifts.
"""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("invert", T.BooleanType()),
    T.StructField("language", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

FX_RATES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("seendate", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("sourcecountry", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("role", T.StringType()),
])

MACRO_OBS = T.StructType([
    T.StructField("indicator", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("released_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

FX_QUOTES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("quoted_at", T.TimestampType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
])

PRICES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PANEL = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "fx_rates": FX_RATES,
    "fx_quotes": FX_QUOTES,
    "articles": ARTICLES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "macro_obs": MACRO_OBS,
    "model_scores": MODEL_SCORES,
}
