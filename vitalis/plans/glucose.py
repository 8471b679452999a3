"""Glucose: daily statistics, wake-up values, zones, two-hour peaks and meal responses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.bands import band, flag_at_most
from ..functions.time import localize
from ..operators.dedup import latest_by
from ..operators.windows import asof_nearest, forward_max, forward_max_by_time
from ..rules import (
    GLUCOSE_FLAG_MEAN,
    GLUCOSE_FLAG_STD,
    GLUCOSE_FLAG_WAKE,
    GLUCOSE_START,
    PEAK_HORIZON_MINUTES,
    READING_HIGH,
    READING_LOW,
    TARGET_RANGE,
)
from ..session import run_folder
from ..sources.glucose import glucose_readings
from ..sources.landed import Landed, publish
from ..sources.meals import MEAL_NUTRIENTS, timed_meals

K = "subject_id"


def wake_times(sleep_docs: DataFrame) -> DataFrame:
    """Per person and local wake date, the earliest local end of a non-nap sleep (any score state)."""
    latest = latest_by(sleep_docs.select("id", "subject_id", "end", "timezone_offset", "nap", "landed_at"), ["id"], ["landed_at"])
    return first_wakes(latest.select(K, "nap", localize(F.col("end"), F.col("timezone_offset")).alias("local_end")))


def first_wakes(sessions: DataFrame) -> DataFrame:
    """Wake times (see :func:`wake_times`) from a sessions table."""
    ends = sessions.filter(~F.col("nap")).select(K, F.col("local_end").alias("wake"))
    return ends.filter(F.col("wake").isNotNull()).groupBy(K, F.to_date("wake").alias("date")).agg(F.min("wake").alias("wake"))


def daily_stats(readings: DataFrame) -> DataFrame:
    """Mean, sample standard deviation (NULL for one reading), max and count per person and date."""
    return readings.groupBy(K, "date").agg(
        F.avg("glucose").alias("mean_glucose"),
        F.stddev_samp("glucose").alias("std_glucose"),
        F.max("glucose").alias("max_glucose"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def time_in_range(readings: DataFrame, target: tuple[float, float] = TARGET_RANGE) -> DataFrame:
    """Percentages of each day's readings below, within and above the target range; every reading weighs the same."""
    low, high = target
    n = F.count(F.lit(1))
    return readings.groupBy(K, "date").agg(
        (100.0 * F.count_if(F.col("glucose") < low) / n).alias("time_below_range"),
        (100.0 * F.count_if(F.col("glucose").between(low, high)) / n).alias("time_in_range"),
        (100.0 * F.count_if(F.col("glucose") > high) / n).alias("time_above_range"),
        n.alias("n_readings"),
    )


def build_glucose_daily(readings: DataFrame, sleep_docs: DataFrame) -> DataFrame:
    """Statistics of each day's readings at or after waking, and the first such reading.

    Days without a wake time, or without a reading after it, give no row.
    """
    return glucose_after_waking(readings, wake_times(sleep_docs))


def _place_in_day(time: Column, seq: Column) -> Column:
    """A number that orders the readings of one day by time, then ``seq`` (NULL first)."""
    micros = (F.hour(time) * 60 + F.minute(time)) * F.lit(60_000_000).cast("long") + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    number = F.coalesce(seq.cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return micros.cast("decimal(12,0)") * F.lit(Decimal(2 * 10**19)) + number


def glucose_after_waking(readings: DataFrame, wakes: DataFrame) -> DataFrame:
    """Daily statistics (see :func:`build_glucose_daily`) from readings and wake times.

    Readings are never sorted: they pass by the few wake times of their partition, and
    time and ``seq`` make one number, which a hash aggregate can keep.
    """
    after = readings.join(wakes.hint("shuffle_hash"), [K, "date"], "inner").filter(F.col("datetime") >= F.col("wake"))
    return after.groupBy(K, "date").agg(
        F.avg("glucose").alias("mean_glucose"),
        F.stddev_samp("glucose").alias("std_glucose"),
        F.max("glucose").alias("max_glucose"),
        F.min_by("glucose", _place_in_day(F.col("datetime"), F.col("seq"))).alias("wake_up_glucose"),
    )


def glucose_day_flags(daily: DataFrame) -> DataFrame:
    """green/yellow flags of mean, spread and wake-up value against fixed limits."""
    return daily.select(
        K, "date", "mean_glucose", "std_glucose", "wake_up_glucose",
        flag_at_most(F.col("mean_glucose"), GLUCOSE_FLAG_MEAN).alias("mean_flag"),
        flag_at_most(F.col("std_glucose"), GLUCOSE_FLAG_STD).alias("std_flag"),
        flag_at_most(F.col("wake_up_glucose"), GLUCOSE_FLAG_WAKE).alias("wake_flag"),
    )


def glucose_days_status(daily: DataFrame) -> DataFrame:
    """Days with a mean glucose ranked newest first, with the scorecard colour of the mean."""
    from ..rules import SCORECARD

    bands, other = next((vb, vo) for m, _, vb, vo, _, _ in SCORECARD if m == "mean_glucose")
    w = Window.partitionBy(K).orderBy(F.col("date").desc())
    days = daily.filter(F.col("mean_glucose").isNotNull())
    return days.select(
        K, "date", F.row_number().over(w).cast("int").alias("rank"), "mean_glucose",
        band(F.col("mean_glucose"), bands, other).alias("status"),
    )


def reading_zone(readings: DataFrame) -> DataFrame:
    """red above the high edge, green below the low edge, yellow between (edges yellow)."""
    g = F.col("glucose")
    zone = F.when(g > READING_HIGH, "red").when(g < READING_LOW, "green").otherwise("yellow")
    return readings.select("seq", K, "datetime", "glucose", zone.alias("zone"))


def two_hour_peaks(readings: DataFrame, horizon_minutes: int = PEAK_HORIZON_MINUTES) -> DataFrame:
    """Each reading with the person's highest reading from its time to ``horizon`` later."""
    cols = readings.select("seq", K, "datetime", "glucose")
    return forward_max(cols, [K], "datetime", "glucose", "peak_2h", horizon_minutes)


def meal_glucose_response(meals: DataFrame, readings: DataFrame) -> DataFrame:
    """Each meal with its nearest reading (no distance limit) and that reading's two-hour peak."""
    nearest = asof_nearest(meals, readings, [K], "meal_time", "datetime", "seq", ["glucose"]).withColumnRenamed("datetime_matched", "reading_time")
    peaks = forward_max_by_time(readings, [K], "datetime", "glucose", "peak_2h").withColumnRenamed("datetime", "reading_time")
    return nearest.join(peaks, [K, "reading_time"], "left").select(K, "meal_time", *MEAL_NUTRIENTS, "reading_time", "glucose", "peak_2h")


def meal_timeline(readings: DataFrame, meals: DataFrame) -> DataFrame:
    """Readings and meals on one time line, matched on exact person and time (full outer join)."""
    r = readings.select(K, "datetime", "glucose")
    m = meals.select(K, F.col("meal_time").alias("datetime"), *MEAL_NUTRIENTS)
    return r.join(m, [K, "datetime"], "full").select(K, "datetime", "glucose", *MEAL_NUTRIENTS)


def refresh_whole_day(stored: DataFrame, readings: DataFrame, export_date: dt.date, as_of: dt.date) -> DataFrame:
    """Refresh stored whole-day statistics from a newer export.

    A stale export (dated before ``as_of``) leaves the stored table as it is.
    Otherwise each person's stored last day is dropped (it may have been
    partial) and whole-day statistics of the export are appended for every
    date after the last remaining stored day; people with nothing stored get a
    full load.
    """
    from ..operators.refresh import is_fresh, rewrite_last_day

    if not is_fresh(export_date, as_of):
        return stored
    return rewrite_last_day(stored, daily_stats(readings), restart_at_last=False)


# Entry points over landed tables.

def readings_of(spark: SparkSession, root: str, start: dt.date = GLUCOSE_START) -> DataFrame:
    return glucose_readings(Landed(spark, root).glucose_export, start)


def meals_of(spark: SparkSession, root: str, start: dt.date = GLUCOSE_START) -> DataFrame:
    return timed_meals(Landed(spark, root).timed_meals, start)


def glucose_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return readings_of(spark, root)


def rejected_lines(export: DataFrame) -> DataFrame:
    """Export lines set aside by the reading cleaner, with the reason: unparsed time or no glucose."""
    from ..functions.numeric import null_if_nan
    from ..functions.time import parse_day_first

    parsed = parse_day_first(F.col("device_timestamp"))
    glucose = F.coalesce(null_if_nan(F.col("historic_glucose")), null_if_nan(F.col("scan_glucose")))
    reason = F.when(parsed.isNull(), F.lit("unparsed_time")).when(glucose.isNull(), F.lit("no_glucose"))
    return export.select("seq", K, "device_serial", "device_timestamp", "record_type", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def glucose_rejected_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return rejected_lines(Landed(spark, root).glucose_export)


def glucose_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return build_glucose_daily(readings_of(spark, root), Landed(spark, root).sleep_docs)


def glucose_daily_whole_day_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_stats(readings_of(spark, root))


def glucose_time_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily time-in-range table, written to a new location."""
    return publish(time_in_range(readings_of(spark, root)), run_folder(spark, "glucose_time_in_range"))


def glucose_day_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return glucose_day_flags(glucose_daily_job(spark, root))


def glucose_days_status_job(spark: SparkSession, root: str) -> DataFrame:
    return glucose_days_status(glucose_daily_job(spark, root))


def reading_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_zone(readings_of(spark, root))


def glucose_two_hour_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    return two_hour_peaks(readings_of(spark, root))


def meal_glucose_response_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_glucose_response(meals_of(spark, root), readings_of(spark, root))


def meal_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_timeline(readings_of(spark, root), meals_of(spark, root))
