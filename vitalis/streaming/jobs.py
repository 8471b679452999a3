"""Streaming maintenance of glucose statistics, alerts, sleep sessions, workout totals,
the device journal and daily nutrition."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_by
from ..operators.parts import PartedTable
from ..plans.common import SNAPSHOT_AS_OF
from ..rules import DATA_START, GLUCOSE_START, JOURNAL_COLUMNS, READING_HIGH, STRENGTH_TYPE
from ..schemas import ACTIVITY_DOCS, DIARY_DAYS, GLUCOSE_EXPORT, JOURNAL_ANSWERS, SLEEP_DOCS
from ..sources.activity import workout_date, workout_type
from ..sources.diary import shape_nutrition
from ..sources.glucose import glucose_readings
from ..sources.journal import device_answers
from ..sources.sleep import SESSION_COLUMNS, shape_sleep
from ..session import run_folder
from .sink import appended_to, merged_into, stream_source

K = "subject_id"


def glucose_daily_stats_stream(spark: SparkSession, export_path: str, work: str, start: dt.date = GLUCOSE_START) -> DataFrame:
    """Whole-day glucose statistics kept current as export lines arrive.

    A streaming aggregation per person and local date holds count, mean,
    spread and max in the checkpointed state, so late lines update their day
    and a restart neither loses nor double-counts lines.  Each batch puts the days
    it changed into the table.
    """
    readings = glucose_readings(stream_source(spark, export_path, GLUCOSE_EXPORT), start)
    agg = readings.groupBy(K, "date").agg(
        F.avg("glucose").alias("mean_glucose"),
        F.stddev_samp("glucose").alias("std_glucose"),
        F.max("glucose").alias("max_glucose"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return merged_into(agg, work, [K, "date"], output_mode="update").read()


def high_glucose_alerts_stream(spark: SparkSession, export_path: str, work: str, start: dt.date = GLUCOSE_START) -> DataFrame:
    """Alerts for readings above the high edge, appended once per export line across restarts."""
    readings = glucose_readings(stream_source(spark, export_path, GLUCOSE_EXPORT), start)
    alerts = readings.filter(F.col("glucose") > READING_HIGH).select("seq", K, "datetime", "glucose")
    return appended_to(alerts, work)


def sleep_sessions_stream(spark: SparkSession, docs_path: str, work: str) -> DataFrame:
    """Sleep-session table kept by id as documents land; the greatest ``landed_at`` wins in any arrival order.

    The table keeps ``landed_at``, so an older version that arrives late never
    replaces a newer one.
    """
    docs = stream_source(spark, docs_path, SLEEP_DOCS)
    table = merged_into(docs, work, ["id"], lambda batch: shape_sleep(latest_by(batch, ["id"], ["landed_at"]), extra=["landed_at"]), ["landed_at"])
    return table.read().select(*SESSION_COLUMNS)


def workout_totals(workouts: DataFrame) -> DataFrame:
    """Daily workout totals per person from one row per workout."""
    strength = F.sum(F.when(F.col("type") == STRENGTH_TYPE, F.col("duration")))
    return workouts.groupBy(K, "date").agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.sum("activityTrainingLoad").alias("training_load"),
        F.sum("trainingStressScore").alias("tss"),
        F.sum("duration").alias("duration"),
        F.sum("distance").alias("distance"),
        F.sum("elevationGain").alias("elevation_gain"),
        (F.coalesce(strength, F.lit(0.0)) / 60.0).alias("strength_minutes"),
    )


def workout_totals_stream(spark: SparkSession, docs_path: str, work: str) -> DataFrame:
    """Daily workout totals per person, counting each workout once, with its latest landed version.

    Workouts are merged by id into a table of their own.  The totals lie in parts by
    person like the workouts, and a batch renews the parts of those it touched, so a
    workout that moves to another day leaves its old day as well.
    """

    def shape(batch: DataFrame) -> DataFrame:
        return latest_by(batch, ["activityId"], ["landed_at"]).select(
            "activityId", "landed_at", K, workout_date().alias("date"), workout_type().alias("type"),
            "activityTrainingLoad", "trainingStressScore", "duration", "distance", "elevationGain",
        )

    docs = stream_source(spark, docs_path, ACTIVITY_DOCS)
    schema = workout_totals(shape(spark.createDataFrame([], docs.schema))).schema
    totals = PartedTable(spark, os.path.join(work, "totals"), schema, [K, "date"])

    def renew(workouts: PartedTable, touched: list[int]) -> None:
        if touched:
            totals.replace(touched, workout_totals(workouts.read(touched)))

    merged_into(docs, work, ["activityId"], shape, ["landed_at"], after=renew)
    return totals.read()


def journal_days_stream(spark: SparkSession, answers_path: str, work: str) -> DataFrame:
    """Widened device journal per person and day, maintained from a stream of answers.

    The state keeps each day's (seq, column, answer) triples, so answers
    concatenate in ``seq`` order whatever order they arrive in.
    """
    tracked = device_answers(stream_source(spark, answers_path, JOURNAL_ANSWERS))
    agg = tracked.groupBy(K, "date").agg(F.collect_list(F.struct("seq", "column", "answer")).alias("_answers"))

    def widen(batch: DataFrame) -> DataFrame:
        cols = []
        for col in JOURNAL_COLUMNS:
            picked = F.filter(F.array_sort(F.col("_answers")), lambda a: a.getField("column") == F.lit(col))
            text = F.array_join(F.transform(picked, lambda a: a.getField("answer")), "")
            cols.append(F.nullif(text, F.lit("")).alias(col))
        return batch.select(K, "date", *cols)

    return merged_into(agg, work, [K, "date"], widen, output_mode="update").read()


def diary_nutrition_stream(
    spark: SparkSession, days_path: str, work: str, start: dt.date = DATA_START, as_of: dt.date = SNAPSHOT_AS_OF
) -> DataFrame:
    """Daily nutrition kept current as diary days land; the greatest ``landed_at`` of a day wins.

    Each diary row is shaped on its own, so the stream needs no state; the table
    keeps ``landed_at`` to tell which landing is the latest.
    """
    days = stream_source(spark, days_path, DIARY_DAYS).filter(
        (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of))
    )
    rows = days.select(K, "date", "landed_at", "goals", "meals", "exercises")

    def shape(batch: DataFrame) -> DataFrame:
        return shape_nutrition(latest_by(batch, [K, "date"], ["landed_at"]), extra=["landed_at"])

    return merged_into(rows, work, [K, "date"], shape, ["landed_at"]).read().drop("landed_at")


# Entry points over landed tables: each run gets a fresh working folder in the shared folder.

def _landed(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def glucose_stream_daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return glucose_daily_stats_stream(spark, _landed(root, "glucose_export"), run_folder(spark, "glucose_stream_daily_stats"))


def high_glucose_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return high_glucose_alerts_stream(spark, _landed(root, "glucose_export"), run_folder(spark, "high_glucose_stream"))


def sleep_stream_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return sleep_sessions_stream(spark, _landed(root, "sleep_docs"), run_folder(spark, "sleep_stream_upsert"))


def activity_stream_daily_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return workout_totals_stream(spark, _landed(root, "activity_docs"), run_folder(spark, "activity_stream_daily_totals"))


def journal_stream_days_job(spark: SparkSession, root: str) -> DataFrame:
    return journal_days_stream(spark, _landed(root, "journal_answers"), run_folder(spark, "journal_stream_days"))


def diary_stream_nutrition_job(spark: SparkSession, root: str) -> DataFrame:
    return diary_nutrition_stream(spark, _landed(root, "diary_days"), run_folder(spark, "diary_stream_nutrition"))
