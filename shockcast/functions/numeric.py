"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is a number: not null, not NaN and not infinite."""
    x = _col(c)
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def is_valid_rate(c) -> Column:
    """A usable quote: a finite number above zero."""
    return is_finite(c) & (_col(c) > 0)


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)


def invert_rate(rate, invert) -> Column:
    """The price of a quote: ``1 / rate`` when the instrument is inverted."""
    r = _col(rate)
    return F.when(_col(invert), F.try_divide(F.lit(1.0), r)).otherwise(r)


def shock_threshold(vol, horizon: int = 10, k: float = 1.0) -> Column:
    """Daily volatility scaled to the horizon: ``k * vol * sqrt(horizon)``."""
    return _col(vol) * F.lit(k * math.sqrt(horizon))
