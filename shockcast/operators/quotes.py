"""Clean mid prices from raw intraday quotes, and what they say about days and headlines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockcast.functions.dates import utc_date
from shockcast.functions.numeric import is_valid_rate
from shockcast.operators.long_series import RANGE_ROWS, latest_before, over_ranges

#: Earlier quotes that a price is held against, and how far it may lie from their median.
REFERENCE_ROWS, MOST_OFF = 30, 0.1
RANGE_DAYS = 30


def classify_quotes(quotes: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each quote once, with mid, reference and a ``reason`` (null when it is usable).

    ``one_sided`` quotes lack a price above 0, ``crossed`` ones bid more than they ask. The mid price of all others is
    ``mistyped`` when it lies more than a tenth off the median of the series' 30 two-sided quotes before it (fewer at the start).
    """
    once = quotes.dropDuplicates(["series_id", "quoted_at"])
    reason = F.when(~(is_valid_rate("bid") & is_valid_rate("ask")), "one_sided").when(F.col("bid") > F.col("ask"), "crossed")
    sided = once.withColumn("reason", reason)

    def with_reference(df: DataFrame, keys: list[str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("quoted_at").rowsBetween(-REFERENCE_ROWS, -1)
        mids = F.array_sort(F.collect_list("mid").over(before))
        n = F.size("__mids")
        middle = (F.get("__mids", F.floor((n - 1) / 2).cast("int")) + F.get("__mids", F.floor(n / 2).cast("int"))) / 2  # null without any
        return df.withColumn("__mids", mids).withColumn("reference", middle).drop("__mids")

    two_sided = sided.where("reason is null").withColumn("mid", (F.col("bid") + F.col("ask")) / 2)
    checked = over_ranges(two_sided, ["series_id"], ["quoted_at"], utc_date("quoted_at"), with_reference, back=REFERENCE_ROWS, rows=range_rows)
    off = F.abs(F.col("mid") - F.col("reference")) > MOST_OFF * F.col("reference")
    return (checked.withColumn("reason", F.when(off, "mistyped"))
            .unionByName(sided.where("reason is not null"), allowMissingColumns=True))


def daily_ranges(mids: DataFrame) -> DataFrame:
    """quotes, open, high, low and close of each series and UTC day with a quote."""
    return mids.groupBy("series_id", utc_date("quoted_at").alias("date")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min_by("mid", "quoted_at").alias("open"), F.max("mid").alias("high"), F.min("mid").alias("low"),
        F.max_by("mid", "quoted_at").alias("close"))


def range_volatility(days: DataFrame, n: int = RANGE_DAYS) -> DataFrame:
    """``days`` with range_vol, the daily volatility that the highs and lows of the last ``n`` rows speak for."""
    frame = Window.partitionBy("series_id").orderBy("date").rowsBetween(1 - n, 0)
    squares = F.avg(F.log(F.col("high") / F.col("low")) ** 2).over(frame)
    return days.withColumn("range_vol", F.when(F.count(F.lit(1)).over(frame) == n, F.sqrt(squares / (4 * math.log(2)))))


def first_crossings(labels: DataFrame, mids: DataFrame) -> DataFrame:
    """``labels`` with quotes, crossed_at and direction: when the price first moved by a day's threshold.

    ``labels`` has series_id, date, until, close and threshold, and the time looked at is that after ``date`` up to ``until``. Days
    without a quote in it are left out. Highs and lows tell on which day the price crossed, so only that day's quotes are looked
    through.
    """
    crosses = lambda mid: F.abs(F.log(mid / F.col("close"))) >= F.col("threshold")
    days = daily_ranges(mids).select("series_id", F.col("date").alias("day"), "quotes", "high", "low")
    spans = labels.where("until > date").withColumn("day", F.explode(F.sequence(F.date_add("date", 1), "until")))
    first = spans.join(days, ["series_id", "day"]).groupBy(*labels.columns).agg(
        F.sum("quotes").alias("quotes"), F.min(F.when(crosses(F.col("high")) | crosses(F.col("low")), F.col("day"))).alias("day"))
    quotes = mids.select("series_id", utc_date("quoted_at").alias("day"), "quoted_at", "mid")
    moment = (first.where("day is not null").join(quotes, ["series_id", "day"]).where(crosses(F.col("mid")))
              .groupBy("series_id", "date").agg(F.min(F.struct("quoted_at", "mid")).alias("at")))
    return (first.drop("day").join(moment, ["series_id", "date"], "left")
            .select(*labels.columns, "quotes", F.col("at.quoted_at").alias("crossed_at"), F.signum(F.col("at.mid") - F.col("close")).cast("int").alias("direction")))


def moves_after(events: DataFrame, mids: DataFrame, at: str = "seen_at", hours: int = 24) -> DataFrame:
    """``events`` with price_before, price_after and move: the latest prices at the event and ``hours`` later.

    Events without an earlier price are left out. Without a quote in between, price_after and move are null.
    """
    values = mids.select("series_id", F.col("quoted_at").alias("asked_at"), F.col("quoted_at"), "mid")
    turn = lambda n, asked_at: F.struct(F.lit(n).alias("turn"), asked_at.alias("asked_at"))
    asked = events.select("*", F.explode(F.array(turn(0, F.col(at)), turn(1, F.col(at) + F.expr(f"interval {hours} hours")))).alias("ask"))
    found = latest_before(asked.select(*events.columns, "ask.*"), values, ["series_id"], "asked_at", ["quoted_at", "mid"], utc_date)
    price = lambda turn, fresh=F.lit(True): F.max(F.when((F.col("turn") == turn) & fresh, F.col("mid")))
    return (found.groupBy(*events.columns).agg(price(0).alias("price_before"), price(1, F.col("quoted_at") > F.col(at)).alias("price_after"))
            .where("price_before is not null").withColumn("move", F.log(F.col("price_after") / F.col("price_before"))))
