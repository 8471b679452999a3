"""Keep one row per key by an explicit precedence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt_out(df: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys``, to ``tasks`` tasks if these are more than run at once.

    Otherwise Spark chooses: it joins small partitions, so that a task's rows may grow
    with the table.
    """
    many = tasks is not None and tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *keys) if many else df.repartition(*keys)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], tasks: int | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows are dealt out by key first.  The greatest of whole rows is found by sorting
    them, and a sort before the shuffle would hold all that a task reads; after it,
    a task has one partition, whose size does not follow that of the files.  ``tasks``:
    see :func:`dealt_out`.
    """
    others = [c for c in df.columns]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        dealt_out(df, keys, tasks)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
        .select("_row.*")
    )
