"""Training load: daily workout features, stress score, chronic/acute loads and audits."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numeric import round_half_even
from ..operators.recurrence import ewma
from ..rules import (
    ATL_DAYS,
    AUDIT_HIGH_ATL,
    AUDIT_HIGH_CTL,
    AUDIT_HIGH_TSS,
    CTL_DAYS,
    DATA_START,
    RUNNING_TYPES,
    STRENGTH_TYPE,
    STRESS_FORMULAS,
    TRAIL_TYPE,
    TSB_JUMP,
)
from ..session import materialize
from ..sources.activity import latest_workouts, workout_date, workout_type
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF

K = "subject_id"
LOAD_COLUMNS = ["TSS", "CTL", "ATL", "TSB"]
log = logging.getLogger(__name__)
FEATURE_COLUMNS = [
    "subject_id", "date", "types", "category", "is_trail", "tss", "training_load",
    "duration", "aerobic_te", "anaerobic_te", "avg_hr", "max_hr",
]


def categorize(types: Column) -> Column:
    """running if any type is running or trail running; else strength if any is strength training; else other."""
    return (
        F.when(F.arrays_overlap(types, F.array(*[F.lit(t) for t in RUNNING_TYPES])), F.lit("running"))
        .when(F.array_contains(types, STRENGTH_TYPE), F.lit("strength"))
        .otherwise(F.lit("other"))
    )


def trail_flag(types: Column) -> Column:
    """1 when any type contains ``trail_running``."""
    return F.when(F.exists(types, lambda t: t.contains(TRAIL_TYPE)), 1).otherwise(0).cast("int")


def stress_score(category: Column, values: dict) -> Column:
    """Training stress score of a day by its category's linear formula; 0 without duration; floored at 0."""
    expr = None
    for cat, (intercept, terms) in STRESS_FORMULAS.items():
        total = F.lit(intercept)
        for feature, coef in terms:
            total = total + F.lit(coef) * values[feature]
        expr = F.when(category == cat, total) if expr is None else expr.when(category == cat, total)
    raw = F.when(values["duration"] == 0, F.lit(0.0)).otherwise(expr)
    return F.greatest(raw, F.lit(0.0))


def daily_training_features(activity_docs: DataFrame) -> DataFrame:
    """Per person and workout day: sorted types, category, trail flag, summed loads, heart rate.

    Sums skip NULLs, ``avg_hr`` is the mean of reported heart rates, and any
    NULL result becomes 0.
    """
    src = ["subject_id", "startTimeLocal", "activityType", "trainingStressScore", "activityTrainingLoad",
           "duration", "aerobicTrainingEffect", "anaerobicTrainingEffect", "averageHR", "maxHR"]
    w = latest_workouts(activity_docs, src).select(
        K, workout_date().alias("date"), workout_type().alias("type"),
        "trainingStressScore", "activityTrainingLoad", "duration", "aerobicTrainingEffect",
        "anaerobicTrainingEffect", "averageHR", "maxHR",
    )

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0.0))

    daily = w.groupBy(K, "date").agg(
        F.array_sort(F.collect_list("type")).alias("types"),
        z(F.sum("trainingStressScore")).alias("tss"),
        z(F.sum("activityTrainingLoad")).alias("training_load"),
        z(F.sum("duration")).alias("duration"),
        z(F.sum("aerobicTrainingEffect")).alias("aerobic_te"),
        z(F.sum("anaerobicTrainingEffect")).alias("anaerobic_te"),
        z(F.avg("averageHR")).alias("avg_hr"),
        z(F.max("maxHR")).alias("max_hr"),
    )
    return daily.select(
        K, "date", "types", categorize(F.col("types")).alias("category"), trail_flag(F.col("types")).alias("is_trail"),
        "tss", "training_load", "duration", "aerobic_te", "anaerobic_te", "avg_hr", "max_hr",
    )


def build_training_load(activity_docs: DataFrame, as_of: dt.date, start: dt.date = DATA_START) -> DataFrame:
    """``subject_id, date, TSS, CTL, ATL, TSB`` on a gap-free calendar from each person's first workout to ``as_of``.

    Measures count NULL as 0 (the heart-rate mean too).  TSS is rounded to one
    decimal before the loads are folded; TSB is the unrounded CTL - ATL, and
    all three loads are rounded last.
    """
    src = ["subject_id", "startTimeLocal", "activityType", "activityTrainingLoad", "duration",
           "aerobicTrainingEffect", "anaerobicTrainingEffect", "averageHR"]
    w = latest_workouts(activity_docs, src).select(
        K, workout_date().alias("date"), workout_type().alias("type"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(n) for n, c in [
            ("training_load", "activityTrainingLoad"), ("duration", "duration"),
            ("aerobic_te", "aerobicTrainingEffect"), ("anaerobic_te", "anaerobicTrainingEffect"),
            ("avg_hr", "averageHR"),
        ]],
    )
    return training_load_from_records(w, as_of, start)


def training_days(activity_docs: DataFrame, as_of: dt.date, start: dt.date = DATA_START) -> DataFrame:
    """Persons and dates of :func:`build_training_load`, from the workouts' start times alone."""
    dates = latest_workouts(activity_docs, [K, "startTimeLocal"]).select(K, workout_date().alias("date"))
    first = dates.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(as_of))).groupBy(K).agg(F.min("date").alias("first"))
    return first.select(K, F.explode(F.sequence("first", F.lit(as_of))).alias("date"))


def daily_scores(records: DataFrame) -> DataFrame:
    """``subject_id, date, TSS`` of every workout day from clean workout rows."""
    daily = records.groupBy(K, "date").agg(
        F.collect_list("type").alias("types"),
        F.sum("training_load").alias("training_load"),
        F.sum("duration").alias("duration"),
        F.sum("aerobic_te").alias("aerobic_te"),
        F.sum("anaerobic_te").alias("anaerobic_te"),
        F.avg("avg_hr").alias("avg_hr"),
    )
    cat = categorize(F.col("types"))
    values = {c: F.col(c) for c in ("training_load", "duration", "aerobic_te", "anaerobic_te", "avg_hr")}
    values["is_trail"] = trail_flag(F.col("types"))
    return daily.select(K, "date", round_half_even(stress_score(cat, values), 1).alias("TSS"))


def load_columns(loads: DataFrame) -> DataFrame:
    """The table's columns from unrounded CTL and ATL."""
    return loads.select(
        K, "date", "TSS",
        round_half_even(F.col("CTL"), 1).alias("CTL"),
        round_half_even(F.col("ATL"), 1).alias("ATL"),
        round_half_even(F.col("CTL") - F.col("ATL"), 1).alias("TSB"),
    )


def training_load_from_records(records: DataFrame, as_of: dt.date, start: dt.date = DATA_START) -> DataFrame:
    """Training load from clean workout rows (``date, type`` and zero-filled measures)."""
    scored = daily_scores(records.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(as_of))))
    # Empty calendar days have no duration, so their score is 0.
    return load_columns(ewma(scored, [K], "TSS", {"CTL": CTL_DAYS, "ATL": ATL_DAYS}, through=as_of, fill=0.0))


def tsb_jumps(load: DataFrame, limit: float = TSB_JUMP) -> DataFrame:
    """Days whose TSB differs from the previous row's by more than ``limit``, with the signed change."""
    w = Window.partitionBy(K).orderBy("date")
    prev = F.lag("TSB").over(w)
    return (
        load.select(K, "date", "TSB", (F.col("TSB") - prev).alias("change"))
        .filter(F.abs(F.col("change")) > limit)
    )


AUDIT_CHECKS = [
    ("negative_tss", "error"), ("negative_ctl", "error"), ("negative_atl", "error"),
    ("high_tss", "warning"), ("high_ctl", "warning"), ("high_atl", "warning"),
    ("tsb_jump", "warning"), ("missing_date", "warning"),
]


def audit_training_load(load: DataFrame) -> DataFrame:
    """Findings per person and check (``n > 0`` only) and whether the person passed (no errors)."""
    w = Window.partitionBy(K).orderBy("date")
    jump = (F.abs(F.col("TSB") - F.lag("TSB").over(w)) > TSB_JUMP)
    flagged = load.select(K, "date", "TSS", "CTL", "ATL", jump.alias("_jump"))
    counts = flagged.groupBy(K).agg(
        F.count_if(F.col("TSS") < 0).alias("negative_tss"),
        F.count_if(F.col("CTL") < 0).alias("negative_ctl"),
        F.count_if(F.col("ATL") < 0).alias("negative_atl"),
        F.count_if(F.col("TSS") > AUDIT_HIGH_TSS).alias("high_tss"),
        F.count_if(F.col("CTL") > AUDIT_HIGH_CTL).alias("high_ctl"),
        F.count_if(F.col("ATL") > AUDIT_HIGH_ATL).alias("high_atl"),
        F.count_if(F.coalesce(F.col("_jump"), F.lit(False))).alias("tsb_jump"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count_distinct("date")).cast("long").alias("missing_date"),
    )
    errors = sum(F.col(c) for c, sev in AUDIT_CHECKS if sev == "error")
    counts = counts.withColumn("passed", errors == 0)
    stacked = counts.select(
        K, "passed",
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.lit(s).alias("severity"), F.col(c).cast("long").alias("n")) for c, s in AUDIT_CHECKS])).alias("f"),
    )
    return stacked.select(K, "f.check", "f.severity", "f.n", "passed").filter(F.col("n") > 0)


class TrainingLoadError(ValueError):
    """The training-load table has negative loads."""


def has_errors(findings: DataFrame) -> bool:
    """Whether any finding of the audit is an error."""
    return not findings.filter(F.col("severity") == "error").isEmpty()


def validate_training_load(load: DataFrame) -> DataFrame:
    """Run the audit and write its findings once; raise when any is an error, else return them."""
    findings = materialize(audit_training_load(load), "training_findings")
    if has_errors(findings):
        raise TrainingLoadError("training load has negative TSS, CTL or ATL")
    return findings


# Entry points over landed tables.

def daily_training_features_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_training_features(Landed(spark, root).activity_docs)


def training_load_daily_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """The training-load table, written once and validated; warnings go to the log."""
    load = materialize(build_training_load(Landed(spark, root).activity_docs, as_of), "training_load")
    warnings = validate_training_load(load).groupBy("check").agg(F.sum("n").alias("n"), F.count("*").alias("people"))
    for row in warnings.collect():  # one row per check
        log.warning("training load: %s %d times for %d people", row.check, row.n, row.people)
    return load


def training_load_audit_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Findings of the audit; the run fails when any is an error."""
    return validate_training_load(build_training_load(Landed(spark, root).activity_docs, as_of))


def tsb_jumps_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return tsb_jumps(build_training_load(Landed(spark, root).activity_docs, as_of))


def activity_records_job(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.activity import activity_records
    return activity_records(Landed(spark, root).activity_docs)


def run_features_job(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.activity import run_features
    return run_features(Landed(spark, root).activity_docs)
