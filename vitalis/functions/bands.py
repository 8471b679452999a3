"""Colour bands and status labels as generated ``CASE WHEN`` chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of


def band(c, bands, otherwise: str) -> Column:
    """Label of the first half-open band ``[low, high)`` holding the value.

    ``bands`` is a list of ``(low, high, label)``; a ``low`` of None means no
    lower limit.  A value in no listed band gets ``otherwise``; NULL gives NULL.
    """
    c = col_of(c)
    expr = None
    for low, high, label in bands:
        cond = c < F.lit(float(high))
        if low is not None:
            cond = (c >= F.lit(float(low))) & cond
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
    return F.when(c.isNotNull(), expr)


def target_status(c, higher_is_better: bool, success: float, warning: float) -> Column:
    """``success`` / ``warning`` / ``danger`` against two inclusive limits; NULL gives NULL."""
    c = col_of(c)
    if higher_is_better:
        expr = F.when(c >= success, "success").when(c >= warning, "warning").otherwise("danger")
    else:
        expr = F.when(c <= success, "success").when(c <= warning, "warning").otherwise("danger")
    return F.when(c.isNotNull(), expr)


def zone_above(c, green_above: float, yellow_above: float) -> Column:
    """green above the first edge, yellow above the second, else red; NULL gives NULL."""
    c = col_of(c)
    return F.when(c > green_above, "green").when(c > yellow_above, "yellow").when(c.isNotNull(), "red")


def zone_below(c, green_below: float, yellow_at_most: float) -> Column:
    """green below the first edge, yellow at or below the second, else red; NULL gives NULL."""
    c = col_of(c)
    return F.when(c < green_below, "green").when(c <= yellow_at_most, "yellow").when(c.isNotNull(), "red")


def flag_at_most(c, limit: float) -> Column:
    """green at or below the limit, yellow above it; NULL gives NULL."""
    c = col_of(c)
    return F.when(c <= limit, "green").when(c > limit, "yellow")
