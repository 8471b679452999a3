"""Sleep and recovery documents to one row per sleep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import localize, sleep_day
from ..operators.dedup import latest_by

MS_PER_HOUR = 3_600_000.0

SESSION_COLUMNS = [
    "id", "subject_id", "nap", "score_state", "local_start", "local_end", "date",
    "sleep_score_performance", "sleep_score_consistency", "sleep_score_efficiency",
    "sleep_duration", "sleep_awake", "sleep_light", "sleep_deep", "sleep_rem",
]

RECOVERY_COLUMNS = ["sleep_id", "subject_id", "score_state", "recovery_score", "resting_hr", "hrv", "spo2", "skin_temp"]


def latest_sleep_docs(docs: DataFrame) -> DataFrame:
    """Latest landed version of each sleep document."""
    return latest_by(docs.select(*[f.name for f in docs.schema.fields]), ["id"], ["landed_at"])


def shape_sleep(docs: DataFrame, extra=()) -> DataFrame:
    """Local start and end, sleep date, scores and stage hours of each document row (plus ``extra`` columns)."""
    stage = "score.stage_summary."
    local_start = localize(F.col("start"), F.col("timezone_offset"))
    return docs.select(
        "id",
        "subject_id",
        "nap",
        "score_state",
        local_start.alias("local_start"),
        localize(F.col("end"), F.col("timezone_offset")).alias("local_end"),
        sleep_day(local_start).alias("date"),
        F.col("score.sleep_performance_percentage").alias("sleep_score_performance"),
        F.col("score.sleep_consistency_percentage").alias("sleep_score_consistency"),
        F.col("score.sleep_efficiency_percentage").alias("sleep_score_efficiency"),
        (F.col(stage + "total_in_bed_time_milli") / MS_PER_HOUR).alias("sleep_duration"),
        (F.col(stage + "total_awake_time_milli") / MS_PER_HOUR).alias("sleep_awake"),
        (F.col(stage + "total_light_sleep_time_milli") / MS_PER_HOUR).alias("sleep_light"),
        (F.col(stage + "total_slow_wave_sleep_time_milli") / MS_PER_HOUR).alias("sleep_deep"),
        (F.col(stage + "total_rem_sleep_time_milli") / MS_PER_HOUR).alias("sleep_rem"),
        *extra,
    )


def sleep_sessions(docs: DataFrame) -> DataFrame:
    """One row per sleep id (latest version), naps and unscored sleeps included."""
    return shape_sleep(latest_sleep_docs(docs))


def shape_recovery(docs: DataFrame) -> DataFrame:
    return docs.select(
        "sleep_id",
        "subject_id",
        "score_state",
        F.col("score.recovery_score").alias("recovery_score"),
        F.col("score.resting_heart_rate").alias("resting_hr"),
        F.col("score.hrv_rmssd_milli").alias("hrv"),
        F.col("score.spo2_percentage").alias("spo2"),
        F.col("score.skin_temp_celsius").alias("skin_temp"),
    )


def recovery_scores(docs: DataFrame) -> DataFrame:
    """One row per sleep id (latest landed version); unscored rows keep null measures."""
    return shape_recovery(latest_by(docs, ["sleep_id"], ["landed_at"]))
