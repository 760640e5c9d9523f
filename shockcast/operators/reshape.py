"""Wide to long and back, and the storage order of the long panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "indicator",
            value: str = "value") -> DataFrame:
    """One row per non-null cell: ``keys, indicator, value`` with values as double."""
    keys, columns = list(keys), list(columns)
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(keys, columns, name, value).where(F.col(value).isNotNull())


def to_wide(panel: DataFrame, keys: Sequence[str], indicators: Sequence[str],
            int_columns: Sequence[str] = (), name: str = "indicator", value: str = "value") -> DataFrame:
    """Pivot a long panel back to one row per key; listed indicators become columns.

    The indicator list is given, so the pivot needs no extra pass to find
    its values. Missing indicators are null; ``int_columns`` are cast back.
    """
    wide = panel.groupBy(*keys).pivot(name, list(indicators)).agg(F.first(value))
    return wide.select(*keys, *[F.col(f"`{c}`").cast("int").alias(c) if c in int_columns else F.col(f"`{c}`")
                                for c in indicators])


def sort_panel(panel: DataFrame, keys: Sequence[str] = ("series_id", "date", "indicator")) -> DataFrame:
    """Storage order: series, date, then indicator (case-sensitive, binary order)."""
    return panel.orderBy(*keys)
