"""Window work on series of any length: a series is cut into ranges of rows, so that many tasks share it.

A window over a whole series keeps it in one task. Here rows are numbered along their series, in chunks whose row
counts are added up, and cut into ranges by these numbers. A range also gets copies of the rows just before and
after it, so offsets and frames of that many rows give the same values as over the whole series.

Keys and the columns that give the order must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a range.
RANGE_ROWS = 200_000
RANGE, OWN = "__range", "__own"


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column) -> DataFrame:
    """``df`` with ``__row``, each row's number (from 0) along its series.

    ``chunk`` is an expression that never falls along the order, such as the day. A task numbers the rows of a chunk.
    """
    place = [*keys, "__chunk"]
    chunked = df.withColumn("__chunk", chunk)
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = chunked.groupBy(*place).agg(F.count(F.lit(1)).alias("__n")).withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(*place).orderBy(*order))
    rows = chunked.withColumn("__within", within).join(counts.drop("__n"), place)
    return rows.select(*df.columns, (F.col("__before") + F.col("__within") - 1).alias("__row"))


def over_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, compute: Callable[[DataFrame, list[str]], DataFrame],
                back: int = 0, ahead: int = 0, rows: int = RANGE_ROWS) -> DataFrame:
    """``compute`` applied to ranges of each series instead of whole ones.

    ``compute(df, keys)`` adds window columns partitioned by ``keys``; it may look ``back`` and ``ahead`` so many rows, and
    must keep all rows and the columns in ``keys`` and ``__own``. Rows must differ in ``order`` within a series.
    """
    rows = max(rows, back, ahead, 1)
    at, place = F.floor(F.col("__row") / rows), F.col("__row") % rows
    ranges = F.array(at, F.when(place >= rows - back, at + 1), F.when((place < ahead) & (at > 0), at - 1))
    copies = (numbered(df, keys, order, chunk).withColumn("__home", at).withColumn(RANGE, F.explode(F.array_compact(ranges)))
              .withColumn(OWN, F.col(RANGE) == F.col("__home")).drop("__row", "__home"))
    return compute(copies, [*keys, RANGE]).where(OWN).drop(RANGE, OWN)


def fill_forward(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str | Column], chunk: Column) -> DataFrame:
    """Carry each column's last value forward along its series, in two passes.

    The first fills within each ``chunk`` (an expression that never falls along the order); the second carries the last value
    of each chunk on, also across chunks without any.
    """
    inside = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn("__chunk", chunk).withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in columns})
    # the latest row of a chunk has all that the chunk can pass on
    place = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    ends = filled.groupBy(*keys, "__chunk").agg(F.max_by(F.struct(*columns), place).alias("__end"))
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "__chunk", *[F.last(f"__end.{c}", ignorenulls=True).over(earlier).alias(f"__{c}") for c in columns])
    both = filled.join(carried, [*keys, "__chunk"])
    return both.select(*[F.coalesce(c, f"__{c}").alias(c) if c in columns else c for c in df.columns])


def latest_before(rows: DataFrame, values: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str], chunk: Callable[[str], Column]) -> DataFrame:
    """``rows`` with ``columns`` of the latest row of ``values`` at or before them: an as-of join.

    Both have ``keys`` and the time ``at``; ``chunk`` turns the time's name into an expression that never falls with it. Both
    sides are put in one order and values carried forward, so no row is compared with more than its neighbours. ``values``
    have one row per key and time. Rows without an earlier value get nulls.
    """
    mine = [c for c in rows.columns if c not in (*keys, at)]
    left = rows.select(*keys, at, F.struct(F.lit(True).alias("row"), *mine).alias("__mine"), F.lit(None).cast(values.select(F.struct(*columns)).schema[0].dataType).alias("__value"))
    right = values.select(*keys, at, F.lit(None).cast(left.schema["__mine"].dataType).alias("__mine"), F.struct(*columns).alias("__value"))
    # at equal times values come first
    both = left.unionByName(right).withColumn("__turn", F.col("__mine").isNotNull())
    filled = fill_forward(both, ["__value"], keys, [at, "__turn"], chunk(at))
    return filled.where("__turn").select(*keys, at, *[F.col(f"__mine.{c}").alias(c) for c in mine], *[F.col(f"__value.{c}").alias(c) for c in columns])
