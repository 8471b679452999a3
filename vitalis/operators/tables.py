"""Generic table operators: date ranges, conforming columns, numeric coercion, rounding rules,
dropping empty rows and chronological output."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from ..functions.numeric import round_half_even, to_number


def between_dates(df: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  exclude: Iterable[dt.date] = (), date: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end`` (either bound optional), minus excluded dates.

    Plain comparisons with literals, so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date) <= F.lit(end))
    excluded = list(exclude)
    if excluded:
        cond = cond & ~F.col(date).isin(*excluded)
    return df.filter(cond)


def conform(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None,
            missing_type: DataType = DoubleType()) -> DataFrame:
    """Project to ``columns`` in that order; ``renames`` maps an output name to its source column,
    and a column with no source becomes a typed NULL."""
    renames = renames or {}
    have = set(df.columns)
    out = []
    for c in columns:
        src = renames.get(c, c)
        out.append(F.col(src).alias(c) if src in have else F.lit(None).cast(missing_type).alias(c))
    return df.select(*out)


def coerce_numeric(df: DataFrame, columns: Sequence[str], on_null: str = "keep") -> DataFrame:
    """Columns to doubles (unparseable text and NaN become NULL), then keep, zero-fill or drop NULLs."""
    present = [c for c in columns if c in df.columns]
    out = df.withColumns({c: to_number(F.col(c).cast("string")) if dict(df.dtypes)[c] == "string"
                          else F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in present})
    if on_null == "zero":
        return out.fillna(0.0, subset=present)
    if on_null == "drop":
        return out.dropna(subset=present)
    return out


def round_columns(df: DataFrame, rules: Mapping[int, Sequence[str]]) -> DataFrame:
    """Round each listed column half-even to its number of decimals; absent columns are skipped."""
    have = set(df.columns)
    return df.withColumns({c: round_half_even(F.col(c), d) for d, cols in rules.items() for c in cols if c in have})


def drop_empty_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose every non-key column is NULL (an empty string counts as a value)."""
    return df.dropna(how="all", subset=[c for c in df.columns if c not in keys])


def chronological(df: DataFrame, keys: Sequence[str] = ("subject_id",), date: str = "date") -> DataFrame:
    """Order rows by date within each person's output, without a global sort."""
    return df.sortWithinPartitions(*keys, date)
