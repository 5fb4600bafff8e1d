"""Exact rounded ratios.

Rates are computed in integer arithmetic and rounded half away from zero to two
places, so a rate never depends on floating-point error, however large the counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places, as a double.

    ``numerator`` is an integer count of hundredths' units times ``scale`` / 100; pass
    ``scale=100`` for a plain ratio of integers. Null when the denominator is 0 or null.
    """
    n = numerator.cast("decimal(38,0)") * F.lit(scale)
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0))
    x = F.abs(n) * 2 + d
    y = d * 2
    # x - pmod(x, y) is a multiple of y, so this quotient is an exact integer.
    magnitude = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    return (F.signum(n).cast("decimal(38,0)") * magnitude).cast("double") / F.lit(100.0)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places; null when ``whole`` is 0."""
    return rounded_ratio(part, whole, scale=10000)
