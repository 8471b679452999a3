"""Nutrition: daily totals, flattened food entries, meal totals and display food names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.text import clean_food_name
from ..rules import DATA_START, MEAL_TYPES
from ..sources.diary import food_entries, latest_meals, nutrition_daily
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF

K = "subject_id"

# Meal-total output column and the nutrient it sums.
MEAL_TOTALS = [("cals", "calories"), ("carbs", "carbohydrates"), ("fat", "fat"), ("prot", "protein"), ("sugar", "sugar")]


def meal_totals(latest_days: DataFrame) -> DataFrame:
    """Four rows per diary day: rounded nutrient totals of the meals named like each meal type.

    Computed inside each diary row (a filter over its meals, then sums over
    their entries), so no shuffle follows the dedup.  Other meal names are not
    counted; a type with no entries gives zeros.
    """
    types = F.array(*[F.lit(t) for t in MEAL_TYPES])
    per_type = latest_days.select(K, "date", "meals", F.explode(types).alias("meal"))
    chosen = F.flatten(F.transform(
        F.filter(F.coalesce(F.col("meals"), F.array()), lambda m: F.lower(m.getField("name")) == F.col("meal")),
        lambda m: F.coalesce(m.getField("entries"), F.array()),
    ))

    def total(field: str):
        s = F.aggregate(chosen, F.lit(0.0), lambda acc, e: acc + F.coalesce(e.getField("nutrition_information").getField(field), F.lit(0.0)))
        return round_half_even(s, 0)

    return per_type.select(K, "date", "meal", *[total(src).alias(name) for name, src in MEAL_TOTALS])


def meal_food_names(latest_days: DataFrame) -> DataFrame:
    """Cleaned display names per person, day and meal, in entry order; meals without entries drop out."""
    meals = latest_days.select(K, "date", F.posexplode("meals").alias("meal_index", "m"))
    return meals.filter(F.size(F.col("m.entries")) > 0).select(
        K, "date", F.col("meal_index").cast("int").alias("meal_index"), F.col("m.name").alias("meal"),
        F.transform(F.col("m.entries"), lambda e: clean_food_name(e.getField("name"))).alias("foods"),
    )


def food_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return food_entries(latest_meals(Landed(spark, root).diary_days))


def nutrition_daily_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF, start: dt.date = DATA_START) -> DataFrame:
    return nutrition_daily(Landed(spark, root).diary_days, start, as_of)


def meal_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_totals(latest_meals(Landed(spark, root).diary_days))


def meal_food_names_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_food_names(latest_meals(Landed(spark, root).diary_days))
