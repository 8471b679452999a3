"""Declared schemas of the landed tables.

Landed documents are read with these schemas rather than inferred ones, so a
missing optional field becomes null instead of changing the plan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


D, L, S = DoubleType(), LongType(), StringType()

SLEEP_DOCS = _s(
    ("id", S),
    ("subject_id", L),
    ("start", S),
    ("end", S),
    ("timezone_offset", S),
    ("nap", BooleanType()),
    ("score_state", S),
    (
        "score",
        _s(
            ("sleep_performance_percentage", D),
            ("sleep_consistency_percentage", D),
            ("sleep_efficiency_percentage", D),
            (
                "stage_summary",
                _s(
                    ("total_in_bed_time_milli", L),
                    ("total_awake_time_milli", L),
                    ("total_no_data_time_milli", L),
                    ("total_light_sleep_time_milli", L),
                    ("total_slow_wave_sleep_time_milli", L),
                    ("total_rem_sleep_time_milli", L),
                ),
            ),
        ),
    ),
    ("landed_at", TimestampType()),
)

RECOVERY_DOCS = _s(
    ("sleep_id", S),
    ("subject_id", L),
    ("cycle_id", L),
    ("score_state", S),
    (
        "score",
        _s(
            ("recovery_score", D),
            ("resting_heart_rate", D),
            ("hrv_rmssd_milli", D),
            ("spo2_percentage", D),
            ("skin_temp_celsius", D),
        ),
    ),
    ("landed_at", TimestampType()),
)

ACTIVITY_DOCS = _s(
    ("activityId", L),
    ("subject_id", L),
    ("activityName", S),
    ("startTimeLocal", S),
    ("activityType", _s(("typeKey", S))),
    ("duration", D),
    ("activityTrainingLoad", D),
    ("aerobicTrainingEffect", D),
    ("anaerobicTrainingEffect", D),
    ("averageHR", D),
    ("maxHR", D),
    ("avgPower", D),
    ("normPower", D),
    ("intensityFactor", D),
    ("trainingStressScore", D),
    ("distance", D),
    ("elevationGain", D),
    ("averageSpeed", D),
    ("maxSpeed", D),
    ("calories", D),
    ("landed_at", TimestampType()),
)

WELLNESS_DOCS = _s(
    ("subject_id", L),
    ("date", DateType()),
    (
        "stats",
        _s(
            ("averageStressLevel", D),
            ("restStressPercentage", D),
            ("lowStressPercentage", D),
            ("mediumStressPercentage", D),
            ("highStressPercentage", D),
            ("stressQualifier", S),
            ("bodyBatteryHighestValue", D),
            ("bodyBatteryLowestValue", D),
            ("bodyBatteryDuringSleep", D),
        ),
    ),
    (
        "race_predictions",
        ArrayType(_s(("time5K", D), ("time10K", D), ("timeHalfMarathon", D), ("timeMarathon", D))),
    ),
    ("max_metrics", ArrayType(_s(("generic", _s(("vo2MaxValue", D)))))),
    ("landed_at", TimestampType()),
)

_POINT = ArrayType(_s(("dateTime", S), ("value", S)))

BODY_PULLS = _s(
    ("pull_id", L),
    ("subject_id", L),
    ("fetched_at", TimestampType()),
    ("body_weight", _POINT),
    ("body_fat", _POINT),
)

NUTRIENTS = _s(
    ("calories", D),
    ("carbohydrates", D),
    ("fat", D),
    ("protein", D),
    ("sodium", D),
    ("sugar", D),
)

DIARY_DAYS = _s(
    ("subject_id", L),
    ("date", DateType()),
    ("goals", _s(("calories", D))),
    (
        "meals",
        ArrayType(
            _s(
                ("name", S),
                ("entries", ArrayType(_s(("name", S), ("quantity", D), ("nutrition_information", NUTRIENTS)))),
            )
        ),
    ),
    ("exercises", ArrayType(_s(("entries", ArrayType(_s(("nutrition_information", MapType(S, D)))))))),
    ("landed_at", TimestampType()),
)

GLUCOSE_EXPORT = _s(
    ("subject_id", L),
    ("device_serial", L),
    ("device_timestamp", S),
    ("record_type", IntegerType()),
    ("historic_glucose", D),
    ("scan_glucose", D),
    ("seq", L),
)

JOURNAL_ANSWERS = _s(
    ("subject_id", L),
    ("cycle_start", S),
    ("question_text", S),
    ("answered_yes", BooleanType()),
    ("seq", L),
)

FORM_ROWS = _s(("subject_id", L), ("sheet_row", L), ("cells", ArrayType(S)))

TIMED_MEALS = _s(
    ("subject_id", L),
    ("date", DateType()),
    ("time", S),
    ("carbs", D),
    ("sugar", D),
    ("fiber", D),
    ("fat", D),
    ("protein", D),
)

STRESS_LABELS = _s(("subject_id", L), ("date", DateType()), ("tp_tss", D))

WORKOUT_LOG = _s(
    ("workout_id", L),
    ("subject_id", L),
    ("workout_day", DateType()),
    ("title", S),
    ("workout_type", S),
)

LANDED = {
    "sleep_docs": SLEEP_DOCS,
    "recovery_docs": RECOVERY_DOCS,
    "activity_docs": ACTIVITY_DOCS,
    "wellness_docs": WELLNESS_DOCS,
    "body_pulls": BODY_PULLS,
    "diary_days": DIARY_DAYS,
    "glucose_export": GLUCOSE_EXPORT,
    "journal_answers": JOURNAL_ANSWERS,
    "form_rows": FORM_ROWS,
    "timed_meals": TIMED_MEALS,
    "stress_labels": STRESS_LABELS,
    "workout_log": WORKOUT_LOG,
}
