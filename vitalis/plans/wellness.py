"""Daily wellness: stress, body battery, race predictions, carried VO2max and workout totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import dealt_out
from ..operators.windows import carry_forward
from ..rules import DATA_START, STRENGTH_TYPE
from ..sources.activity import latest_workouts, workout_date, workout_type
from ..sources.landed import Landed
from ..sources.wellness import STAT_FIELDS, wellness_stats

K = "subject_id"

TOTAL_COLUMNS = ["training_load", "tss", "duration", "distance", "elevation_gain", "strength_minutes"]
WELLNESS_COLUMNS = (
    ["subject_id", "date"] + STAT_FIELDS
    + ["predicted_5k", "predicted_10k", "predicted_half", "predicted_marathon", "vo2max"]
    + TOTAL_COLUMNS
)


def activity_totals(activity_docs: DataFrame) -> DataFrame:
    """Per person and workout day: summed load, vendor TSS, duration, distance, climb, strength minutes.

    Sums skip NULLs (NULL when all are NULL); strength minutes are 0 without strength workouts.
    """
    src = ["subject_id", "startTimeLocal", "activityType", "activityTrainingLoad", "trainingStressScore",
           "duration", "distance", "elevationGain"]
    w = latest_workouts(activity_docs, src).select(
        K, workout_date().alias("date"), workout_type().alias("type"),
        "activityTrainingLoad", "trainingStressScore", "duration", "distance", "elevationGain",
    )
    strength = F.when(F.col("type") == STRENGTH_TYPE, F.col("duration"))
    return w.groupBy(K, "date").agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.sum("activityTrainingLoad").alias("training_load"),
        F.sum("trainingStressScore").alias("tss"),
        F.sum("duration").alias("duration"),
        F.sum("distance").alias("distance"),
        F.sum("elevationGain").alias("elevation_gain"),
        (F.coalesce(F.sum(strength), F.lit(0.0)) / 60.0).alias("strength_minutes"),
    )


def build_wellness_daily(wellness_docs: DataFrame, activity_docs: DataFrame, start: dt.date = DATA_START,
                         tasks: int | None = None) -> DataFrame:
    """Latest pull per person and date from ``start``, with workout totals, carried VO2max and zero fill.

    A date with distance > 0 and a VO2max is an anchor; other dates take the
    latest earlier anchor's value.  Every NULL numeric column becomes 0
    afterwards; the stress qualifier stays as given.
    """
    stats = wellness_stats(wellness_docs.filter(F.col("date") >= F.lit(start)), tasks)
    return wellness_from_tables(stats, activity_totals(activity_docs).drop("n_workouts"), tasks=tasks)


def totals_from_records(records: DataFrame) -> DataFrame:
    """Daily workout totals from clean workout rows (measures already zero-filled)."""
    strength = F.when(F.col("type") == STRENGTH_TYPE, F.col("duration"))
    return records.groupBy(K, "date").agg(
        F.sum("training_load").alias("training_load"),
        F.sum("tss").alias("tss"),
        F.sum("duration").alias("duration"),
        F.sum("distance").alias("distance"),
        F.sum("elevation_gain").alias("elevation_gain"),
        (F.coalesce(F.sum(strength), F.lit(0.0)) / 60.0).alias("strength_minutes"),
    )


def wellness_from_tables(stats: DataFrame, totals: DataFrame, start: dt.date = DATA_START,
                         tasks: int | None = None) -> DataFrame:
    """Daily wellness from a stats table and a workout-totals table (see :func:`build_wellness_daily`)."""
    stats = stats.filter(F.col("date") >= F.lit(start))
    # Both sides are sorted: judged by its small files, a side could be sent whole to every task.
    joined = stats.join(totals.hint("merge"), [K, "date"], "left")
    anchor = (F.col("distance") > 0) & F.col("vo2max").isNotNull()
    carried = carry_forward(dealt_out(joined, [K], tasks), [K], "vo2max", anchor)
    numeric = [c for c in WELLNESS_COLUMNS if c not in ("subject_id", "date", "stressQualifier")]
    return carried.select(
        K, "date", "stressQualifier", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in numeric]
    ).select(*WELLNESS_COLUMNS)


def wellness_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return wellness_stats(Landed(spark, root).wellness_docs)


def wellness_daily_job(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return build_wellness_daily(land.wellness_docs, land.activity_docs)
