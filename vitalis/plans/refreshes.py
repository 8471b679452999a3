"""Stored tables that take in new landings and replace their own last week.

The look-back rule decides by each person's last stored date, which a refresh can move.  So the same
landings must not be applied twice: every version of a table says how far its landings go, and a
run takes only later ones.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.refresh import refresh_lookback
from ..rules import LOOKBACK_DAYS
from ..session import file_system, is_finished, run_folder
from ..sources.activity import activity_records
from ..sources.landed import Landed
from ..sources.wellness import wellness_stats

YEAR_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def last_version(spark: SparkSession, state: str) -> str | None:
    """Folder of the newest finished version in ``state``."""
    fs, folder = file_system(spark, state)
    names = sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []
    return next((os.path.join(state, n) for n in reversed(names) if is_finished(spark, os.path.join(state, n, "landed"))), None)


def take_landings(
    docs: DataFrame,
    state: str,
    shape: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    tiebreak: Sequence[str] = (),
    before: dt.datetime | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Bring the table in ``state`` up to date with what landed since its last version, and return it.

    ``shape`` makes table rows of landed documents; ``before`` leaves later landings to
    the next run.  Each run with news writes a version of its own, which counts once
    it is complete.  Without news the stored version is returned as it is.
    """
    spark = docs.sparkSession
    previous = last_version(spark, state)
    if before is not None:
        docs = docs.filter(F.col("landed_at") < F.lit(before))
    if previous:
        applied = spark.read.parquet(os.path.join(previous, "landed")).first().through
        docs = docs.filter(F.col("landed_at") > F.timestamp_micros(F.lit(applied)))
    # Files may land during the run: what came after this moment is left to the next one.
    through = docs.agg(F.unix_micros(F.max("landed_at"))).first()[0]
    if previous and through is None:
        return spark.read.parquet(os.path.join(previous, "table"))
    docs = docs.filter(F.col("landed_at") <= F.timestamp_micros(F.lit(through or 0)))
    fresh = shape(docs)
    if previous:
        fresh = refresh_lookback(spark.read.parquet(os.path.join(previous, "table")), fresh, keys, days, tiebreak)
    number = int(os.path.basename(previous).removeprefix("version-")) + 1 if previous else 0
    out = os.path.join(state, f"version-{number:06d}")
    fresh.write.mode("overwrite").parquet(os.path.join(out, "table"))
    spark.range(1).select(F.lit(through or 0).cast("long").alias("through")).write.mode("overwrite").parquet(os.path.join(out, "landed"))
    return spark.read.parquet(os.path.join(out, "table"))


def _in_two_runs(docs: DataFrame, name: str, since: dt.datetime, **how) -> DataFrame:
    """The table as of ``since``, then refreshed with everything that landed from then on."""
    state = run_folder(docs.sparkSession, name)
    take_landings(docs, state, before=since, **how)
    return take_landings(docs, state, **how)


def activities_refresh_job(spark: SparkSession, root: str, since: dt.datetime = YEAR_END) -> DataFrame:
    """Workouts as of ``since``, with their last week replaced by what landed later."""
    keys = ["subject_id", "date", "type", "duration"]
    return _in_two_runs(Landed(spark, root).activity_docs, "activities_refresh", since, shape=activity_records, keys=keys, tiebreak=["activityId"])


def wellness_refresh_job(spark: SparkSession, root: str, since: dt.datetime = YEAR_END) -> DataFrame:
    """Daily wellness as of ``since``, with its last week replaced by what landed later."""
    return _in_two_runs(Landed(spark, root).wellness_docs, "wellness_refresh", since, shape=wellness_stats, keys=["subject_id", "date"])
