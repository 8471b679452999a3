"""The integrated daily table (one record per person per day) and the reporting table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import zone_above, zone_below
from ..functions.numeric import round_half_even
from ..operators.dedup import dealt_out
from ..operators.tables import conform, drop_empty_rows, round_columns
from ..functions.text import standardize_answer
from ..rules import (
    CALORIES_ZONE,
    DASHBOARD_ALIASES,
    DASHBOARD_ALWAYS_NULL,
    DASHBOARD_COLUMNS,
    DASHBOARD_ONE_DECIMAL,
    DASHBOARD_TWO_DECIMALS,
    DATA_START,
    HEADLINE_METRICS,
    HEIGHT_M,
    INTEGRATED_ROUNDING,
    JOURNAL_COLUMNS,
    MEAN_GLUCOSE_ZONE,
    RECOVERY_ZONE,
)
from ..sources.body import body_daily
from ..sources.diary import NUTRITION_COLUMNS, nutrition_daily
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF
from .glucose import build_glucose_daily, readings_of
from .journal import build_journal
from .sleep import build_sleep_recovery
from .training import LOAD_COLUMNS, build_training_load, training_days
from .wellness import WELLNESS_COLUMNS, build_wellness_daily

K = "subject_id"
KEYS = [K, "date"]

# Source tables of the integrated table, in column order.
SOURCES = ["training", "sleep", "nutrition", "glucose", "wellness", "journal", "body"]

# Landed tables that the daily tables are built from.
DAILY_SOURCES = ["sleep_docs", "recovery_docs", "activity_docs", "wellness_docs", "body_pulls", "diary_days", "glucose_export",
                 "journal_answers", "form_rows"]

# Tables without empty rows: they hold 0, or an empty answer, where nothing was recorded.
NEVER_EMPTY = {"training", "nutrition", "wellness", "journal"}


def daily_tasks(spark: SparkSession, root: str) -> int:
    """How many tasks share the rows of the daily tables, so that none sorts more as the landed tables grow."""
    return Landed(spark, root).tasks(DAILY_SOURCES)


def daily_tables(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF,
                 columns: Collection[str] | None = None) -> dict[str, DataFrame]:
    """The seven daily tables built from the landed tables under ``root``.

    With ``columns``, those a report needs, the training, nutrition and wellness
    tables bring only persons and dates where they hold none of them, and read
    nothing else of their documents.
    """
    land, tasks = Landed(spark, root), daily_tasks(spark, root)

    def needed(own: Collection[str]) -> bool:
        return columns is None or not set(own).isdisjoint(columns)

    def days(docs: DataFrame) -> DataFrame:
        return docs.filter(F.col("date") >= F.lit(DATA_START)).select(*KEYS).distinct()

    diary = land.diary_days
    return {
        "training": (build_training_load if needed(LOAD_COLUMNS) else training_days)(land.activity_docs, as_of),
        "sleep": build_sleep_recovery(land.sleep_docs, land.recovery_docs),
        "nutrition": nutrition_daily(diary, DATA_START, as_of, tasks) if needed(set(NUTRITION_COLUMNS) - set(KEYS))
        else days(diary.filter(F.col("date") < F.lit(as_of))),
        "glucose": build_glucose_daily(readings_of(spark, root), land.sleep_docs),
        "wellness": build_wellness_daily(land.wellness_docs, land.activity_docs, tasks=tasks) if needed(set(WELLNESS_COLUMNS) - set(KEYS))
        else days(land.wellness_docs),
        "journal": build_journal(land.journal_answers, land.form_rows, tasks),
        "body": body_daily(land.body_pulls, tasks),
    }


def integrate(tables: Mapping[str, DataFrame], start: dt.date = DATA_START, columns: Collection[str] | None = None,
              tasks: int | None = None) -> DataFrame:
    """One row per person and date present in any daily table, from ``start`` on.

    The vendor ``tss`` and the ``sleep_id`` are dropped, journal answers are
    standardised to Yes / No / empty, values are rounded half-even by the
    integrated rounding rules, and rows with nothing but keys are dropped
    (an empty answer counts as a value).  Empty rows go before the tables meet, and
    only in tables that can have them.  With ``columns`` the result has the same rows
    but only these columns, and no others are shuffled.

    The seven tables share the key ``(subject_id, date)`` and each is unique on
    it, so the outer join is written as a union followed by one grouping: a
    single shuffle, where a chain of full outer joins would reshuffle the
    growing result at every step.  A row of the union holds its own table's values
    as one struct, not a null for each column of the others, so it is sorted cheaply.
    ``tasks`` tasks share the rows (see :func:`daily_tasks`).
    """
    prepared = []
    for name in SOURCES:
        if name not in tables:
            continue
        t = tables[name].filter(F.col("date") >= F.lit(start))
        if name == "wellness" and "tss" in t.columns:
            t = t.drop("tss")
        if name == "sleep" and "sleep_id" in t.columns:
            t = t.drop("sleep_id")
        if name == "journal":
            t = t.select(*KEYS, *[standardize_answer(F.col(c)).alias(c) for c in t.columns if c not in KEYS])
        t = t if name in NEVER_EMPTY else drop_empty_rows(t, KEYS)
        prepared.append(t if columns is None else t.select(*KEYS, *[c for c in t.columns if c in columns]))
    holders: dict[str, list[str]] = {}
    for k, t in enumerate(prepared):
        for c in t.columns:
            if c not in KEYS:
                holders.setdefault(c, []).append(f"_{k}")
    packed = [t.select(*KEYS, F.struct(F.lit(True).alias("_there"), *[c for c in t.columns if c not in KEYS]).alias(f"_{k}")) for k, t in enumerate(prepared)]
    union = packed[0]
    for t in packed[1:]:
        union = union.unionByName(t, allowMissingColumns=True)
    rows = dealt_out(union, KEYS, tasks).groupBy(*KEYS).agg(*[F.first(f"_{k}", ignorenulls=True).alias(f"_{k}") for k in range(len(packed))])
    merged = rows.select(*KEYS, *[F.coalesce(*[F.col(f"{k}.{c}") for k in ks]).alias(c) for c, ks in holders.items()])
    return round_columns(merged, INTEGRATED_ROUNDING)


def dashboard(integrated: DataFrame, height_m: float = HEIGHT_M) -> DataFrame:
    """The 44 reporting columns per person and date, in their fixed order.

    ``bmi`` and ``fat_weight`` come from the already rounded weight and body
    fat; then ``sleep_duration`` is rounded to 2 decimals, loads and body
    composition to 1, and every other number to 0 (half-even).
    """
    source_cols = [c for c in DASHBOARD_COLUMNS if c not in ("bmi", "fat_weight")]
    base = conform(integrated.drop(*[c for c in DASHBOARD_ALWAYS_NULL if c in integrated.columns]),
                   [K, *source_cols], DASHBOARD_ALIASES)
    base = base.withColumn("bmi", F.col("weight") / F.lit(height_m * height_m)).withColumn(
        "fat_weight", F.col("weight") * F.col("body_fat") / F.lit(100.0)
    )
    text = set(JOURNAL_COLUMNS) | {"sleep_start_time", "date"}

    def rounded(c: str):
        if c in text:
            return F.col(c)
        if c in DASHBOARD_TWO_DECIMALS:
            return round_half_even(F.col(c), 2).alias(c)
        if c in DASHBOARD_ONE_DECIMAL:
            return round_half_even(F.col(c), 1).alias(c)
        return round_half_even(F.col(c), 0).alias(c)

    return base.select(K, *[rounded(c) for c in DASHBOARD_COLUMNS])


def daily_zones(integrated: DataFrame) -> DataFrame:
    """Day-view colour zones of recovery, net calories and mean glucose (NULL value, NULL zone)."""
    return integrated.select(
        *KEYS,
        zone_above(F.col("recovery_score"), *RECOVERY_ZONE).alias("recovery_zone"),
        zone_below(F.col("calories_net"), *CALORIES_ZONE).alias("calories_zone"),
        zone_below(F.col("mean_glucose"), *MEAN_GLUCOSE_ZONE).alias("glucose_zone"),
    )


def integrated_daily_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF,
                         columns: Collection[str] | None = None) -> DataFrame:
    return integrate(daily_tables(spark, root, as_of, columns), columns=columns, tasks=daily_tasks(spark, root))


def dashboard_daily_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return dashboard(integrated_daily_job(spark, root, as_of, [DASHBOARD_ALIASES.get(c, c) for c in DASHBOARD_COLUMNS]))


def headline_metrics(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """The reporting table with the headline metrics alone; these keep their names in it."""
    return dashboard(integrated_daily_job(spark, root, as_of, HEADLINE_METRICS)).select(*KEYS, *HEADLINE_METRICS)


def daily_zones_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return daily_zones(integrated_daily_job(spark, root, as_of, ["recovery_score", "calories_net", "mean_glucose"]))
