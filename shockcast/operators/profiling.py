"""Profiling and class-balance summaries of the price feature table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shockcast.operators.indicators import DOUBLE_FEATURE_COLUMNS, KEY, ORDER, series_window


def shock_rate(features: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Rows, shocks and their ratio, warm-up and unlabelled rows included."""
    return (features.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("shocks"))
            .withColumn("shock_rate", F.col("shocks") / F.col("rows")))


def class_counts(features: DataFrame, col: str = "target", by: Sequence[str] = (KEY,)) -> DataFrame:
    """Rows per group and label value."""
    return features.groupBy(*by, col).agg(F.count(F.lit(1)).alias("rows"))


def with_row_split(df: DataFrame, train: float = 0.8, out: str = "split",
                   key: str = KEY, order: str = ORDER) -> DataFrame:
    """Chronological split per series: the first ``floor(train * n)`` rows train."""
    rn = F.row_number().over(series_window(key, order))
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn(out, F.when(rn <= F.floor(n * F.lit(train)), "train").otherwise("test"))


def class_weight(features: DataFrame, train: float = 0.8) -> DataFrame:
    """Negatives over positives among each series' training rows (null with no positive).

    One aggregate over the split rows; it runs on the window's partitioning,
    so no shuffle follows the split.
    """
    tr = with_row_split(features.select(KEY, ORDER, "target"), train)
    is_train = F.col("split") == "train"
    counts = (tr.groupBy(KEY)
              .agg(F.count_if(is_train).alias("train_rows"),
                   F.count_if(is_train & (F.col("target") == 0)).alias("negatives"),
                   F.count_if(is_train & (F.col("target") == 1)).alias("positives")))
    return counts.withColumn("weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls per column in one pass: ``column, nulls, rows``."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (column, nulls)", "__rows as rows")


def per_column(df: DataFrame, columns: Sequence[str], by: Sequence[str], stats: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per group and column with ``stats`` of its values.

    The wide rows are aggregated as they are, so a partitioning by group serves again; only results are unpivoted.
    """
    wide = df.groupBy(*by).agg(*[stat(F.col(c).cast("double")).alias(f"{c}:{name}") for c in columns for name, stat in stats.items()])
    return wide.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"`{c}:{name}`").alias(name) for name in stats]) for c in columns])))


def describe_columns(df: DataFrame, columns: Sequence[str] = tuple(DOUBLE_FEATURE_COLUMNS),
                     by: Sequence[str] = (KEY,)) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per group and column."""
    found = per_column(df, columns, by, {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min,
                                         "q": lambda x: F.percentile(x, [0.25, 0.5, 0.75]), "max": F.max})
    return found.select(*by, "column", "count", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                        F.col("q")[2].alias("p75"), "max")


def column_medians(df: DataFrame, columns: Sequence[str] = tuple(DOUBLE_FEATURE_COLUMNS),
                   by: Sequence[str] = (KEY,)) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group and column."""
    return per_column(df, columns, by, {"median": F.median})


def impute_median(df: DataFrame, columns: Sequence[str] = tuple(DOUBLE_FEATURE_COLUMNS),
                  by: Sequence[str] = (KEY,)) -> DataFrame:
    """Replace nulls by the group's exact column median.

    The medians are window aggregates over the series partition, so the
    rows are not joined back and no extra shuffle is needed.
    """
    w = Window.partitionBy(*by)
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.median(c).over(w)))
    return out


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def date_bounds(prices: DataFrame, by: Sequence[str] = (KEY,), col: str = ORDER) -> DataFrame:
    """First and last date and row count per series."""
    return prices.groupBy(*by).agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"),
                                   F.count(F.lit(1)).alias("rows"))


def head_tail(prices: DataFrame, n: int = 5, cols: Sequence[str] = ("close",),
              key: str = KEY, order: str = ORDER) -> DataFrame:
    """First and last ``n`` rows of each series with their position from each end.

    Both ranks come from one window partitioning; Spark turns each
    ``row_number() <= n`` into a per-partition limit, so only ``2n`` rows per
    series leave the sort.
    """
    w_first = Window.partitionBy(key).orderBy(F.col(order).asc())
    w_last = Window.partitionBy(key).orderBy(F.col(order).desc())
    base = prices.select(key, order, *cols)
    head = (base.withColumn("position", F.row_number().over(w_first)).where(F.col("position") <= n)
            .withColumn("section", F.lit("head")))
    tail = (base.withColumn("position", F.row_number().over(w_last)).where(F.col("position") <= n)
            .withColumn("section", F.lit("tail")))
    return head.unionByName(tail).select(key, "section", "position", order, *cols)


def approx_quartiles(df: DataFrame, col: str = "log_return", by: Sequence[str] = (KEY,),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles with a mergeable sketch (rank error at most n / accuracy)."""
    x = F.col(col)
    out = (df.where(x.isNotNull()).groupBy(*by)
           .agg(F.count(x).alias("n"),
                F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q")))
    return out.select(*by, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def pooled_split(df: DataFrame, train: float = 0.8, order: str = ORDER, out: str = "split") -> DataFrame:
    """One cut-off date for all series.

    Rows per date are counted first (a small table, one row per calendar
    date); the running count over that table marks each date train or test,
    and the marks join back to the rows on the date.
    """
    per_date = df.groupBy(order).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy())
    marks = (per_date.withColumn("cum", running).withColumn("total", total)
             .select(order, F.when(F.col("cum") <= F.floor(F.col("total") * F.lit(train)), "train")
                     .otherwise("test").alias(out)))
    return df.join(marks, order)


def cut_off(df: DataFrame, share: float = 0.8, order: str = ORDER):
    """Latest date up to which at most ``share`` of the rows fall; None if the first date already has more."""
    split = pooled_split(df.select(order), share, order)
    return split.where(F.col("split") == "train").agg(F.max(order)).first()[0]


def fill_medians(df: DataFrame, known: DataFrame, columns: Sequence[str], by: str = KEY) -> tuple[DataFrame, list[str]]:
    """Replace nulls by medians of the ``known`` rows, so that no other row's values enter.

    A group without a value in a column takes the median over all groups, to within a ten-thousandth of the ranks.
    Columns without any value are dropped; the others are returned as a list.
    """
    overall = known.agg(*[F.percentile_approx(c, 0.5).cast("double").alias(c) for c in columns]).first()
    used = [c for c in columns if overall[c] is not None]
    medians = known.groupBy(by).agg(*[F.median(c).alias(f"median_{c}") for c in used])
    filled = df.join(medians, by, "left").select(
        *[c for c in df.columns if c not in columns], *[F.coalesce(c, f"median_{c}", F.lit(overall[c])).alias(c) for c in used])
    return filled, used


def numeric_columns(df: DataFrame, without: Sequence[str] = ("target",)) -> list[str]:
    """Columns of a numeric type, so a new one joins in by itself."""
    return [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in without]


def drift(df: DataFrame, columns: Sequence[str], by: str = KEY, split: str = "split") -> DataFrame:
    """Count, mean and sample deviation of each column over a group's train rows and over its test rows."""
    periods = ("train", "test")
    inside = {p: F.col(split) == p for p in periods}
    stats = [f(F.when(inside[p], F.col(c))).alias(f"{c}_{p}_{name}") for c in columns for p in periods
             for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    wide = df.groupBy(by).agg(*[F.count_if(inside[p]).alias(f"{p}_rows") for p in periods], *stats)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), *[x for p in periods for x in (
        F.col(f"{p}_rows"), F.col(f"{c}_{p}_mean").alias(f"{p}_mean"), F.col(f"{c}_{p}_std").alias(f"{p}_std"))]) for c in columns])
    return wide.select(by, F.inline(rows))


def correlations(df: DataFrame, columns: Sequence[str], by: str = KEY) -> DataFrame:
    """Pearson correlation of each pair of columns per group; null where a column has a single value."""
    pairs = list(combinations(sorted(columns), 2))
    wide = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in columns],
                              *[F.stddev_pop(c).alias(f"{c}_std") for c in columns], *[F.covar_pop(a, b).alias(f"{a}:{b}") for a, b in pairs])

    def value(a: str, b: str) -> Column:
        ratio = F.try_divide(F.try_divide(F.col(f"{a}:{b}"), F.col(f"{a}_std")), F.col(f"{b}_std"))
        return F.when(F.col(f"{a}_varies") & F.col(f"{b}_varies") & ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))

    rows = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col("rows"), value(a, b).alias("correlation"))
                     for a, b in pairs])
    return wide.select(by, F.inline(rows))
