"""Workout documents to clean workout rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import parse_local
from ..operators.dedup import latest_by
from ..rules import RUN_FEATURE_TYPES

# Output measure and the vendor field it copies.
MEASURES = [
    ("duration", "duration"),
    ("training_load", "activityTrainingLoad"),
    ("aerobic_te", "aerobicTrainingEffect"),
    ("anaerobic_te", "anaerobicTrainingEffect"),
    ("avg_hr", "averageHR"),
    ("max_hr", "maxHR"),
    ("avg_power", "avgPower"),
    ("norm_power", "normPower"),
    ("intensity_factor", "intensityFactor"),
    ("tss", "trainingStressScore"),
    ("distance", "distance"),
    ("elevation_gain", "elevationGain"),
]

RECORD_COLUMNS = ["activityId", "subject_id", "date", "type"] + [m for m, _ in MEASURES]


def latest_workouts(docs: DataFrame, columns=None) -> DataFrame:
    """Latest landed version of each workout (re-landed copies are identical).

    ``columns`` prunes the documents before the dedup, so only those fields
    are read and carried through the shuffle.
    """
    if columns is not None:
        keep = ["activityId", "landed_at"] + [c for c in columns if c not in ("activityId", "landed_at")]
        docs = docs.select(*keep)
    return latest_by(docs, ["activityId"], ["landed_at"])


def workout_date(docs_col: str = "startTimeLocal"):
    return F.to_date(parse_local(F.col(docs_col)))


def workout_type():
    return F.coalesce(F.col("activityType.typeKey"), F.lit("unknown"))


RECORD_SOURCE_COLUMNS = ["subject_id", "startTimeLocal", "activityType"] + [src for _, src in MEASURES]


def shape_records(workouts: DataFrame) -> DataFrame:
    """Local date, type (``unknown`` when missing) and measures with NULL as 0."""
    return workouts.select(
        "activityId",
        "subject_id",
        workout_date().alias("date"),
        workout_type().alias("type"),
        *[F.coalesce(F.col(src), F.lit(0.0)).alias(name) for name, src in MEASURES],
    )


def activity_records(docs: DataFrame) -> DataFrame:
    """One clean row per workout."""
    return shape_records(latest_workouts(docs, RECORD_SOURCE_COLUMNS))


def run_features(docs: DataFrame) -> DataFrame:
    """Per-run feature rows (running, trail and treadmill runs), values as given."""
    cols = ["subject_id", "activityName", "startTimeLocal", "activityType", "distance", "elevationGain",
            "averageSpeed", "maxSpeed", "calories", "averageHR"]
    latest = latest_workouts(docs, cols).filter(F.col("activityType.typeKey").isin(*RUN_FEATURE_TYPES))
    start = parse_local(F.col("startTimeLocal"))
    return latest.select(
        "activityId",
        "subject_id",
        "activityName",
        start.alias("startTimeLocal"),
        F.to_date(start).alias("date"),
        "distance",
        "elevationGain",
        "averageSpeed",
        "maxSpeed",
        "calories",
        "averageHR",
    )
