"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, decimals: int) -> Column:
    """Round the scaled double half to even: ``rint(x * 10^d) / 10^d``.

    ``rint`` on the scaled value reproduces the usual "round half to even on the
    double" behaviour, where Spark's ``round`` (half up) and ``bround`` (decimal
    half even) differ on binary ties.
    """
    c = col_of(c)
    scale = float(10 ** decimals)
    if decimals == 0:
        return F.rint(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def null_if_nan(c) -> Column:
    """NaN becomes NULL, so comparisons and aggregates treat it as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_number(c) -> Column:
    """Text to double; blank, ``NaN``, ``--`` and other non-numbers give NULL."""
    c = col_of(c)
    return null_if_nan(c.try_cast("double"))
