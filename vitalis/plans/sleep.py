"""Daily sleep and recovery: one main sleep per person and date, and its interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import add_hours, at_clock, time_text
from ..operators.dedup import latest_by
from ..sources.landed import Landed
from ..sources.sleep import latest_sleep_docs, recovery_scores, shape_sleep

K = "subject_id"

SLEEP_RECOVERY_COLUMNS = [
    "subject_id", "date", "sleep_time", "sleep_id", "sleep_score_performance",
    "sleep_score_consistency", "sleep_score_efficiency", "sleep_duration", "sleep_rem",
    "sleep_deep", "sleep_light", "sleep_awake", "recovery_score", "resting_hr", "hrv", "spo2", "skin_temp",
]


def main_sleeps(sessions: DataFrame) -> DataFrame:
    """Scored sleeps that are not naps."""
    return sessions.filter((~F.col("nap")) & (F.col("score_state") == "SCORED"))


def build_sleep_recovery(sleep_docs: DataFrame, recovery_docs: DataFrame) -> DataFrame:
    """One main sleep per person and date (the latest start), with its recovery scores left-joined."""
    return sleep_recovery_from_tables(shape_sleep(latest_sleep_docs(sleep_docs)), recovery_scores(recovery_docs))


def sleep_recovery_from_tables(sessions: DataFrame, recovery: DataFrame) -> DataFrame:
    """Daily sleep and recovery from a sessions table and a recovery table (see :func:`build_sleep_recovery`)."""
    nightly = latest_by(main_sleeps(sessions), [K, "date"], ["local_start", "id"])
    recovery = recovery.select(
        "sleep_id", "recovery_score", "resting_hr", "hrv", "spo2", "skin_temp"
    )
    joined = nightly.withColumnRenamed("id", "sleep_id").join(recovery.hint("merge"), "sleep_id", "left")  # never sent whole to every task
    return joined.select(
        K, "date", time_text("local_start").alias("sleep_time"), "sleep_id",
        "sleep_score_performance", "sleep_score_consistency", "sleep_score_efficiency",
        "sleep_duration", "sleep_rem", "sleep_deep", "sleep_light", "sleep_awake",
        "recovery_score", "resting_hr", "hrv", "spo2", "skin_temp",
    )


def sleep_intervals(daily: DataFrame) -> DataFrame:
    """Night interval rebuilt from date, start clock and hours, with midpoint and an ``Hh Mm`` label.

    A start clock strictly after 20:00:00 belongs to the evening before the date.
    """
    rows = daily.filter(F.col("sleep_time").isNotNull() & F.col("sleep_duration").isNotNull())
    evening = F.col("sleep_time") > F.lit("20:00:00")
    start = at_clock(F.col("date"), F.col("sleep_time"))
    start = F.when(evening, F.timestamp_add("DAY", F.lit(-1), start)).otherwise(start)
    hours = F.floor(F.col("sleep_duration")).cast("long")
    minutes = F.floor((F.col("sleep_duration") - hours) * 60).cast("long")
    shaped = rows.select(
        K, "date", start.alias("sleep_start"), add_hours(start, F.col("sleep_duration")).alias("sleep_end"),
        F.concat(hours.cast("string"), F.lit("h "), minutes.cast("string"), F.lit("m")).alias("label"),
    )
    half = F.floor(F.timestamp_diff("MICROSECOND", F.col("sleep_start"), F.col("sleep_end")) / 2).cast("long")
    return shaped.select(
        K, "date", "sleep_start", "sleep_end",
        F.timestamp_add("MICROSECOND", half, F.col("sleep_start")).alias("midpoint"), "label",
    )


def sleep_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.sleep import sleep_sessions
    return sleep_sessions(Landed(spark, root).sleep_docs)


def recovery_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return recovery_scores(Landed(spark, root).recovery_docs)


def sleep_recovery_daily_job(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return build_sleep_recovery(land.sleep_docs, land.recovery_docs)


def sleep_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return sleep_intervals(sleep_recovery_daily_job(spark, root))
