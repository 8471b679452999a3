"""Display text of numbers, rounded half-even on the exact double value.

Fixed-point text is produced by Python's float formatting inside an
Arrow-batched pandas UDF: it rounds the exact binary value half to even
(``0.05`` to one decimal is ``0.1``, ``12.25`` is ``12.2``), which neither a
scaled ``rint`` nor Java's formatter reproduces in every case.  It only
formats short labels, a handful per person.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .numeric import col_of


@pandas_udf(StringType())
def _format_fixed(values: pd.Series, decimals: pd.Series) -> pd.Series:
    out = [None if pd.isna(v) else f"{float(v):.{int(d)}f}" for v, d in zip(values, decimals)]
    return pd.Series(out, dtype=object)


def fixed(c, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` places; NULL stays NULL."""
    return _format_fixed(col_of(c).cast("double"), F.lit(decimals))


def signed_fixed(c, decimals: int) -> Column:
    """Like :func:`fixed`, with a leading ``+`` when the value is positive."""
    c = col_of(c)
    return F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")), fixed(c, decimals))


def or_nan(text: Column, value) -> Column:
    """``nan`` where the value is NULL."""
    return F.when(col_of(value).isNull(), F.lit("nan")).otherwise(text)


@pandas_udf(StringType())
def _format_formula(intercept: pd.Series, coef: pd.Series, features: pd.Series) -> pd.Series:
    out = []
    for a, cs, fs in zip(intercept, coef, features):
        if pd.isna(a):
            out.append(None)
            continue
        terms = "".join(f" + ({float(c):.4f} × {f})" for c, f in zip(cs, fs))
        out.append(f"TSS = {float(a):.2f}{terms}")
    return pd.Series(out, dtype=object)


def linear_formula(intercept, coef, features) -> Column:
    """``TSS = a + (c × feature) ...`` with the intercept to 2 decimals and coefficients to 4."""
    return _format_formula(col_of(intercept).cast("double"), col_of(coef), col_of(features))
