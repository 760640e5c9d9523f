"""Generic time-series helpers: forward fill and carrying values over a daily calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, cols: Sequence[str], key: Sequence[str] | None, order: str = "date") -> DataFrame:
    """Carry each column's last non-null value forward without limit; leading nulls stay.

    ``key=None`` fills over the whole table in ``order``; use it only for
    small aggregated tables (one row per date).
    """
    w = (Window.partitionBy(*key) if key else Window.partitionBy()).orderBy(order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(frame))
    return out


def carry_daily(obs: DataFrame, key: Sequence[str] = ("indicator",), date: str = "date",
                until: Column | None = None) -> DataFrame:
    """One row per calendar day from each observation to the day before the next one.

    The last observation of a key covers only its own day, or every day up to
    ``until`` when that is later. Each observation expands to its own span,
    so the work is spread over the observations, not over keys.
    """
    w = Window.partitionBy(*key).orderBy(date)
    nxt = F.lead(date).over(w)
    last_end = F.col(date) if until is None else F.greatest(F.col(date), until)
    end = F.coalesce(F.date_sub(nxt, 1), last_end)
    cols = [c for c in obs.columns if c != date]
    spans = obs.withColumn("__end", end)
    return spans.select(*cols, F.explode(F.sequence(F.col(date), F.col("__end"))).alias(date)).select(
        *key, date, *[c for c in cols if c not in key])
