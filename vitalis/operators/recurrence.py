"""Exponentially weighted loads in one ordered pass over each person's days."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)
OUTPUT_ROWS = 10_000


def decay(tau: float) -> float:
    """Daily decay factor ``exp(-1 / tau)``, computed once for all rows."""
    return math.exp(-1.0 / tau)


def ewma(
    daily: DataFrame,
    keys: Sequence[str],
    value: str,
    time_constants: Mapping[str, float],
    through: dt.date | None = None,
    fill: float | None = None,
    since: str | None = None,
) -> DataFrame:
    """``y[0] = x[0]``; ``y[t] = y[t-1] * k + x[t] * (1 - k)`` per key over dates.

    Each step needs the one before it, which no window aggregate gives.  Rows are
    partitioned by key and sorted by date, and one pass carries the last loads
    from row to row, so the cost is linear in the days and no history is held.

    With ``through`` the series is completed to a gap-free calendar from the
    key's first date through that date, empty dates taking ``fill`` and later
    dates dropping out.  After a null value the loads start anew.

    ``since`` names one of the keys, a date.  Rows before it are not returned; they
    only bring the loads to where they stood on that date.
    """
    decays = [decay(tau) for tau in time_constants.values()]
    end = None if through is None else (through - EPOCH).days
    if through is not None:
        daily = daily.filter(F.col("date") <= F.lit(through))
    begin = None if since is None else keys.index(since)
    rows = daily.select(*keys, F.unix_date("date").alias("date"), F.col(value).cast("double").alias(value))

    def calendar(days: Iterator[tuple]) -> Iterator[tuple]:
        """(Day, value) of one key, with the missing days when the series is to be completed."""
        last = None
        for *_, day, x in days:
            if end is not None:
                yield from ((missing, fill) for missing in range(day if last is None else last + 1, day))
                x = fill if x is None else x
            yield day, x
            last = day
        if end is not None:
            yield from ((missing, fill) for missing in range(last + 1, end + 1))

    def loads(days: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(days, key=lambda row: row[:-2]):
            y = [None] * len(decays)
            first = None if begin is None else (key[begin] - EPOCH).days
            for day, x in calendar(own):
                y = [x if x is None or last is None else last * k + x * (1.0 - k) for last, k in zip(y, decays, strict=True)]
                if first is None or day >= first:
                    yield *key, day, x, *y

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        days = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        names = [*first.schema.names, *time_constants]
        kinds = [*first.schema.types, *[pa.float64()] * len(decays)]
        for some in batched(loads(days), OUTPUT_ROWS):
            columns = [pa.array(c, kind) for c, kind in zip(zip(*some, strict=True), kinds, strict=True)]
            columns[len(keys)] = columns[len(keys)].cast(pa.date32())
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = dict(rows.dtypes) | {"date": "date"}
    fields = [f"`{c}` {kinds[c]}" for c in rows.columns] + [f"`{name}` double" for name in time_constants]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "date", value).mapInArrow(run, ", ".join(fields))
