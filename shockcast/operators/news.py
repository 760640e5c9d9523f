"""News search: dated and deduplicated articles, keyword search and the
per-chunk article cap, all as one distributed scan.

The original job paged a news service per 31-day chunk with at most 250
articles per request. Here every series' searches run at once over the
landed article table:

* each title yields the currency-pair shaped substrings it contains, and a
  join on (keyword, language) replaces a per-series scan;
* of the copies that a search finds under one url only the smallest id counts;
* the 250-per-chunk cap is worked out from the number of articles per keyword
  and day, so an article meets only the series and chunks that keep it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockcast.functions.dates import chunk_index, parse_seen_date
from shockcast.session import materialize

CHUNK_DAYS = 31
CHUNK_SPAN = 30
PER_CHUNK = 250
# Keywords are currency pairs written BASE/QUOTE; titles are scanned for
# every (overlapping) substring of that shape.
PAIR_SHAPE = r"^[a-z]{3}/[a-z]{3}$"
PAIR_SCAN = r"(?=([a-z]{3}/[a-z]{3}))"


def normalise_language(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def dated_articles(articles: DataFrame) -> DataFrame:
    """Articles with a usable seen date, one row per article_id.

    Rows sharing an article_id are exact copies, so ``distinct`` (a hash
    aggregate over the row) removes them.
    """
    return (articles.withColumn("date", parse_seen_date("seendate"))
            .where(F.col("date").isNotNull())
            .distinct())


def first_per_url(articles: DataFrame, cols: list[str]) -> DataFrame:
    """Drop re-fetches: per url only the row with the smallest article_id.

    ``min_by`` is a combinable aggregate, so a url with many copies is
    reduced map-side. Rows without a url are never merged; their repeated
    ids are copies and collapse.
    """
    others = [c for c in cols if c not in ("url", "article_id")]
    with_url = (articles.where(F.col("url").isNotNull())
                .groupBy("url")
                .agg(F.min("article_id").alias("article_id"),
                     F.min_by(F.struct(*others), "article_id").alias("__r"))
                .select("article_id", "url", *[F.col(f"__r.{c}").alias(c) for c in others]))
    without = articles.where(F.col("url").isNull()).dropDuplicates(["article_id"]).select(
        "article_id", "url", *others)
    return with_url.unionByName(without)


def search_articles(articles: DataFrame, keyword: str, language: str, start: str, end: str) -> DataFrame:
    """Articles whose title contains ``keyword`` (any case), in ``language``, dated in [start, end]."""
    dated = articles.withColumn("date", parse_seen_date("seendate"))
    hit = (F.lower(F.col("title")).contains(keyword.lower())
           & (normalise_language("language") == language.strip().lower())
           & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (dated.where(hit).select("article_id", "series_id", "date", "title", "language").distinct())


def search_plan(bounds: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per series its keyword, language and price date window."""
    return (bounds.join(instruments.select("series_id", "keyword", "language"), "series_id")
            .select("series_id", F.lower("keyword").alias("kw"), normalise_language("language").alias("lang"),
                    "first_date", "last_date"))


def date_chunks(bounds: DataFrame, chunk_days: int = CHUNK_DAYS, span_days: int = CHUNK_SPAN) -> DataFrame:
    """Request chunks: chunk k starts at first + 31k and ends 30 days later or at last."""
    n = F.floor(F.datediff("last_date", "first_date") / F.lit(chunk_days)).cast("int")
    chunks = bounds.where(F.col("first_date") <= F.col("last_date")).select(
        "series_id", "first_date", "last_date", F.explode(F.sequence(F.lit(0), n)).alias("chunk"))
    start = F.date_add("first_date", F.col("chunk") * F.lit(chunk_days))
    return chunks.select("series_id", "chunk", start.alias("chunk_start"),
                         F.least(F.date_add(start, span_days), F.col("last_date")).alias("chunk_end"))


def keyword_hits(articles: DataFrame, plan: DataFrame) -> DataFrame:
    """Dated articles by the searches that return them: kw, lang, date, article_id, url, title.

    Series that share a keyword and language share these rows.
    """
    searches = plan.select("kw", "lang").distinct()
    arts = (articles.select("article_id", "url", "title", parse_seen_date("seendate").alias("date"),
                            normalise_language("language").alias("lang"))
            .where(F.col("date").isNotNull() & F.col("title").isNotNull()))
    cols = ["kw", "lang", "date", "article_id", "url", "title"]
    pairs = arts.where(F.lower("title").rlike(PAIR_SCAN)).select("*", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("title"), F.lit(PAIR_SCAN), 1))).alias("kw"))
    hits = pairs.join(searches.where(F.col("kw").rlike(PAIR_SHAPE)), ["kw", "lang"], "left_semi").select(*cols)
    other = searches.where(~F.col("kw").rlike(PAIR_SHAPE))
    if not other.isEmpty():
        # Keywords of another shape fall back to a substring test against each title.
        by_text = arts.join(other.withColumnRenamed("lang", "plang"),
                            (F.col("lang") == F.col("plang")) & F.lower("title").contains(F.col("kw")))
        hits = hits.unionByName(by_text.select(*cols))
    return hits


def first_hits(hits: DataFrame) -> DataFrame:
    """One row per search, day and url (the smallest article_id), with whether the url has hits on other days too."""
    key = F.coalesce("url", F.concat(F.lit("\u0000"), F.col("article_id").cast("string"))).alias("ukey")
    days = (hits.select("kw", "lang", "date", key, "article_id", "title").groupBy("kw", "lang", "ukey", "date")
            .agg(F.min(F.struct("article_id", "title")).alias("r")))
    other_days = F.count(F.lit(1)).over(Window.partitionBy("kw", "lang", "ukey")) > 1
    return days.withColumn("several", other_days).select("kw", "lang", "date", "ukey", "several", "r.article_id", "r.title")


def daily_candidates(hits: DataFrame, n: int = PER_CHUNK) -> DataFrame:
    """kw, lang, date, ukey, article_id, title: of each search and day the ``n`` smallest ids, as no chunk keeps more of one day.

    A url seen on several days counts once, on a day that depends on the series' dates, so these few rows skip the
    cap. Only they have a ``ukey``.
    """
    rows = first_hits(hits).withColumn("ukey", F.when(F.col("several"), F.col("ukey"))).drop("several")
    place = F.row_number().over(Window.partitionBy("kw", "lang", "date", "ukey").orderBy("article_id"))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def capped_candidates(hits: DataFrame, plan: DataFrame, n: int = PER_CHUNK,
                      describe: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """series_id, chunk, date, kept: for every series and day the articles among the ``n`` latest of their chunk.

    ``kept`` is an array of structs in the order of ``article_id``. ``describe`` gets the candidates once, before they meet any
    series, and may replace their title by another column, such as a score.

    Series only meet the number of articles found on each day. This tells how many of a day they keep, and each day's
    list is then cut to that length, so no article is copied to a series before it is known to be kept.
    """
    found = materialize(describe(daily_candidates(hits, n)))
    article = F.struct("article_id", *[c for c in found.columns if c not in ("kw", "lang", "date", "ukey", "article_id")])
    search, once = ["kw", "lang", "date"], found.where("ukey IS NULL")
    during = F.col("date").between(F.col("first_date"), F.col("last_date"))
    place = ["series_id", chunk_index("date", "first_date").alias("chunk"), *search]
    # urls seen on several days, each on the day that counts for the series
    moved = (found.where("ukey IS NOT NULL").join(plan, ["kw", "lang"]).where(during).groupBy("series_id", "ukey")
             .agg(F.min(F.struct(article.alias("own"), *place[1:])).alias("r")).select("series_id", "r.*"))
    counts = once.groupBy(*search).agg(F.count(F.lit(1)).alias("found"))
    days = counts.join(plan, ["kw", "lang"]).where(during).select(*place, "found")
    later = Window.partitionBy("series_id", "chunk").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    room = (days.unionByName(moved, allowMissingColumns=True).repartition("series_id", "chunk").groupBy("series_id", "chunk", *search)
            .agg(F.coalesce(F.max("found"), F.lit(0)).alias("found"), F.array_sort(F.collect_list("own")).alias("own"))
            .withColumn("room", n - F.coalesce(F.sum(F.col("found") + F.size("own")).over(later), F.lit(0)))
            .where("room > 0").withColumn("room", F.col("room").cast("int")).drop("found"))
    lists = once.groupBy(*search).agg(F.array_sort(F.collect_list(article)).alias("shared"))
    both = (F.when(F.size("own") == 0, F.col("shared")).when(F.col("shared").isNull(), F.col("own"))
            .otherwise(F.array_sort(F.concat("shared", "own"))))
    return room.join(lists, search, "left").select("series_id", "chunk", "date", F.slice(both, 1, F.col("room")).alias("kept"))


def capped_search(articles: DataFrame, bounds: DataFrame, instruments: DataFrame,
                  n: int = PER_CHUNK) -> DataFrame:
    """The news request loop as one scan: ``series_id, chunk, article_id, date, title``."""
    plan = search_plan(bounds, instruments)
    kept = capped_candidates(keyword_hits(articles, plan), plan, n)
    return kept.select("series_id", "chunk", "date", F.inline("kept")).select("series_id", "chunk", "article_id", "date", "title")
