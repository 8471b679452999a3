"""Daily wellness pulls to one row per person and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import latest_by

STAT_FIELDS = [
    "stressQualifier",
    "averageStressLevel",
    "restStressPercentage",
    "lowStressPercentage",
    "mediumStressPercentage",
    "highStressPercentage",
    "bodyBatteryHighestValue",
    "bodyBatteryLowestValue",
    "bodyBatteryDuringSleep",
]

# Race-prediction output column and its field in the first prediction.
RACE_FIELDS = [
    ("predicted_5k", "time5K"),
    ("predicted_10k", "time10K"),
    ("predicted_half", "timeHalfMarathon"),
    ("predicted_marathon", "timeMarathon"),
]

STATS_COLUMNS = ["subject_id", "date"] + STAT_FIELDS + [c for c, _ in RACE_FIELDS] + ["vo2max"]


def shape_wellness(pulls: DataFrame, extra=()) -> DataFrame:
    """Nine stress and body-battery fields, the first race prediction and a non-zero VO2max (plus ``extra`` columns)."""
    first_race = F.try_element_at(F.col("race_predictions"), F.lit(1))
    vo2 = F.try_element_at(F.col("max_metrics"), F.lit(1)).getField("generic").getField("vo2MaxValue")
    return pulls.select(
        "subject_id",
        "date",
        *[F.col("stats").getField(f).alias(f) for f in STAT_FIELDS],
        *[first_race.getField(src).alias(name) for name, src in RACE_FIELDS],
        F.when(vo2 != 0, vo2).alias("vo2max"),
        *extra,
    )


def wellness_stats(pulls: DataFrame, tasks: int | None = None) -> DataFrame:
    """Latest pull per person and date, flattened before the shuffle; no zero filling."""
    return latest_by(shape_wellness(pulls, extra=["landed_at"]), ["subject_id", "date"], ["landed_at"], tasks).drop("landed_at")
