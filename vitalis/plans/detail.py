"""Per person-day detail view: glucose trace and peak, zones, sleep interval, meals and foods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.diary import latest_meals
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF
from .glucose import readings_of, reading_zone
from .integrated import daily_tables, daily_tasks, daily_zones, integrate
from .nutrition import meal_food_names, meal_totals
from .sleep import sleep_intervals

K = "subject_id"
KEYS = [K, "date"]


def glucose_trace(readings: DataFrame) -> DataFrame:
    """Per person-day the glucose trace, its count, first and last reading, peak value and time, and readings per zone.

    ``glucose_trace`` has one element for each minute with readings, in order: the
    lowest and highest value and the number of readings.  So no minute is left out,
    and even a dense shared account has at most 1440 elements a day.
    """
    zones = {"readings_high": "red", "readings_normal": "yellow", "readings_low": "green"}
    zoned = reading_zone(readings).withColumn("date", F.to_date("datetime"))
    minutes = zoned.groupBy(*KEYS, F.date_trunc("minute", "datetime").alias("minute")).agg(
        F.min("glucose").alias("lowest"),
        F.max("glucose").alias("highest"),
        F.count(F.lit(1)).alias("readings"),
        F.min("datetime").alias("first_reading"),
        F.max("datetime").alias("last_reading"),
        F.min_by("datetime", F.struct(-F.col("glucose"), F.col("datetime"))).alias("peak_time"),
        *(F.count_if(F.col("zone") == zone).alias(name) for name, zone in zones.items()),
    )
    return minutes.groupBy(*KEYS).agg(
        F.sum("readings").alias("n_readings"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.max("highest").alias("peak_glucose"),
        F.min_by("peak_time", F.struct(-F.col("highest"), F.col("peak_time"))).alias("peak_time"),
        *(F.sum(name).alias(name) for name in zones),
        F.sort_array(F.collect_list(F.struct("minute", "lowest", "highest", "readings"))).alias("glucose_trace"),
    )


def day_detail(integrated: DataFrame, readings: DataFrame, latest_days: DataFrame) -> DataFrame:
    """Every person-day of the integrated table with its glucose, sleep, meal and food details."""
    base = integrated.select(*KEYS, "mean_glucose", "recovery_score", "calories_net", "sleep_time", "sleep_duration")
    zones = daily_zones(integrated)
    sleep = sleep_intervals(integrated.select(*KEYS, "sleep_time", "sleep_duration")).select(
        *KEYS, "sleep_start", "sleep_end", "midpoint", F.col("label").alias("sleep_label")
    )
    totals = meal_totals(latest_days).groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct("meal", "cals", "carbs", "fat", "prot", "sugar"))).alias("meal_totals")
    )
    foods = meal_food_names(latest_days).groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct("meal_index", "meal", "foods"))).alias("meal_foods")
    )
    out = base.join(zones, KEYS, "left")
    for part in (glucose_trace(readings), sleep, totals, foods):
        out = out.join(part, KEYS, "left")
    return out


def day_detail_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    integrated = materialize(integrate(daily_tables(spark, root, as_of), tasks=daily_tasks(spark, root)))
    return day_detail(integrated, readings_of(spark, root), latest_meals(Landed(spark, root).diary_days))
