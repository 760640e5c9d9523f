"""Lexicon-based compound sentiment of headlines, and daily means per series.

Scoring follows the VADER rules (Hutto and Gilbert, ICWSM 2014) that the
original job relied on, with the lexicon and its modifiers as input tables:

* tokens come from white-space splitting with edge punctuation stripped;
* capitals emphasise a word when only some tokens are in capitals;
* boosters and dampeners up to three tokens back change the magnitude,
  negators there flip and shrink it;
* words before the first "but" count half, words after it one and a half;
* exclamation and question marks amplify the sum, which is then
  normalised to (-1, 1).

Plan. Each token is paired with its three predecessors inside the token
array (by position, so no window or sort is needed), then headlines are
exploded to one row per token; the valence comes from a broadcast hash
lookup. Only lexicon hits (and one row per headline, so empty headlines
still score 0) go on to three more lookups for the predecessors' roles. The final sum groups by the headline key, which
the input is already partitioned on when it comes from a dedup or a top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockcast.functions.text import char_count, headline_tokens, is_upper

# VADER constants: capital emphasis, booster step, negation factor,
# distance damping for two and three tokens back, "but" weights,
# punctuation amplifiers and the normalisation constant.
CAPS_INCREMENT = 0.733
BOOSTER_STEP = 0.293
NEGATION_FACTOR = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_ALL = 0.18, 0.96
NORMALISATION_ALPHA = 15.0

LOOKUP_MAX_ROWS = 5_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking it holds at most ``max_rows`` rows.

    Beyond that bound the table is returned as is and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _sign_step(v: Column, up: Column) -> Column:
    return F.when(v > 0, up).otherwise(-up)


def prepare_lookups(lexicon: DataFrame, modifiers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lexicon and modifier lookups, broadcast when their size is checked to be small."""
    lex = bounded_broadcast(lexicon.select(F.col("token").alias("__tok"), "valence"))
    mods = bounded_broadcast(modifiers.select(F.col("token").alias("__mtok"), F.col("role")))
    return lex, mods


def score_headlines(docs: DataFrame, keys: Sequence[str], lexicon: DataFrame, modifiers: DataFrame,
                    text_col: str = "title", out: str = "compound",
                    lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Compound score per document key; null or blank text scores 0.

    ``lookups`` may pass the result of ``prepare_lookups`` to reuse it.
    """
    keys = list(keys)
    lex, mods = lookups if lookups is not None else prepare_lookups(lexicon, modifiers)

    base = docs.select(*keys, headline_tokens(text_col).alias("toks"),
                       char_count(text_col, "!").alias("n_excl"), char_count(text_col, "?").alias("n_quest"))
    n_upper = F.size(F.filter("toks", is_upper))
    base = (base.withColumn("cap_diff", (n_upper > 0) & (n_upper < F.size("toks")))
                .withColumn("but_at", F.array_position(F.transform("toks", F.lower), "but")))

    # Each token travels with its three predecessors only (read by array
    # position), so a long headline does not copy its whole token list into
    # every exploded row.
    items = F.transform("toks", lambda t, i: F.struct(
        t.alias("tok"),
        *[F.when(i >= d, F.element_at("toks", i + 1 - d)).alias(f"prev{d}") for d in (1, 2, 3)]))
    exploded = (base.withColumn("items", items).drop("toks")
                .select("*", F.posexplode_outer("items").alias("pos", "item"))
                .select(*keys, "n_excl", "n_quest", "cap_diff", "but_at", "pos", "item.*"))
    hits = (exploded.join(lex, F.lower(F.col("tok")) == F.col("__tok"), "left")
            .where(F.col("valence").isNotNull() | (F.coalesce(F.col("pos"), F.lit(0)) == 0)))

    # Roles of the three preceding tokens.
    for d in (1, 2, 3):
        m = mods.select(F.col("__mtok").alias(f"__m{d}"), F.col("role").alias(f"role{d}"))
        hits = hits.join(m, F.lower(F.col(f"prev{d}")) == F.col(f"__m{d}"), "left")

    cap = F.col("cap_diff")
    # Each rule step is its own column, so the expression stays linear in size.
    v = F.col("valence")
    hits = hits.withColumn("__v0", F.when(is_upper(F.col("tok")) & cap, v + _sign_step(v, F.lit(CAPS_INCREMENT)))
                           .otherwise(v))
    for d, damp in zip((1, 2, 3), DISTANCE_FACTORS):
        v = F.col(f"__v{d - 1}")
        role = F.col(f"role{d}")
        step = F.when(role == "booster", F.lit(BOOSTER_STEP)).when(role == "dampener", F.lit(-BOOSTER_STEP))
        step = F.when(v < 0, -step).otherwise(step)
        step = F.when(is_upper(F.col(f"prev{d}")) & cap, step + _sign_step(v, F.lit(CAPS_INCREMENT))).otherwise(step)
        hits = hits.withColumn(f"__s{d}", v + F.coalesce(step * F.lit(damp), F.lit(0.0)))
        hits = hits.withColumn(f"__v{d}", F.when(role == "negator", F.col(f"__s{d}") * F.lit(NEGATION_FACTOR))
                               .otherwise(F.col(f"__s{d}")))
    v = F.col("__v3")
    but_at = F.col("but_at")
    weight = (F.when(but_at == 0, F.lit(1.0))
              .when(F.col("pos") + 1 < but_at, F.lit(BEFORE_BUT))
              .when(F.col("pos") + 1 > but_at, F.lit(AFTER_BUT))
              .otherwise(F.lit(1.0)))
    contrib = F.when(F.col("valence").isNotNull(), v * weight)

    summed = (hits.groupBy(*keys)
              .agg(F.coalesce(F.sum(contrib), F.lit(0.0)).alias("s"),
                   F.max("n_excl").alias("n_excl"), F.max("n_quest").alias("n_quest")))
    q = F.col("n_quest")
    amp = (F.least(F.col("n_excl"), F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP)
           + F.when(q > 3, F.lit(QUESTION_ALL)).when(q > 1, q * F.lit(QUESTION_STEP)).otherwise(F.lit(0.0)))
    s = F.col("s")
    s = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s)
    compound = F.round(s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA)), 4)
    return summed.select(*keys, compound.alias(out))


def daily_mean(scored: DataFrame, by: Sequence[str] = ("series_id", "date"),
               col: str = "compound") -> DataFrame:
    """Plain mean score and article count per series and day (zeros included)."""
    return scored.groupBy(*by).agg(F.avg(col).alias("sentiment"), F.count(F.lit(1)).alias("articles"))


def attach_sentiment(prices: DataFrame, daily: DataFrame, keys: Sequence[str] = ("series_id", "date")) -> DataFrame:
    """Left join of daily sentiment onto price rows; days without news score 0."""
    return (prices.join(daily.select(*keys, "sentiment"), list(keys), "left")
            .fillna({"sentiment": 0.0}))
