"""Food diaries: latest landing per day, flattened entries and daily nutrition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import latest_by

ENTRY_NUTRIENTS = [
    ("calories", "calories"),
    ("carbs", "carbohydrates"),
    ("fat", "fat"),
    ("protein", "protein"),
    ("sodium", "sodium"),
    ("sugar", "sugar"),
]

NUTRITION_COLUMNS = [
    "subject_id", "date", "calories_burned", "carbs", "fat", "protein", "sodium", "sugar",
    "calories_consumed", "calories_goal", "calories_net", "calories_consumed_breakfast",
    "calories_consumed_lunch", "calories_consumed_dinner", "calories_consumed_snacks",
]

BURNED_KEY = "calories burned"


def latest_diary(days: DataFrame, tasks: int | None = None) -> DataFrame:
    """Latest landed version of each person's diary day."""
    return latest_by(days, ["subject_id", "date"], ["landed_at"], tasks)


def latest_meals(days: DataFrame) -> DataFrame:
    """Meals of the latest landing of each diary day; goals and exercises are not even read."""
    return latest_diary(days.select("subject_id", "date", "meals", "landed_at"))


def food_entries(latest_days: DataFrame) -> DataFrame:
    """One row per logged food with 0-based meal and entry positions; nulls kept."""
    meals = latest_days.select("subject_id", "date", F.posexplode("meals").alias("meal_index", "m"))
    entries = meals.select(
        "subject_id", "date", "meal_index", F.col("m.name").alias("meal"),
        F.posexplode("m.entries").alias("entry_index", "e"),
    )
    return entries.select(
        "subject_id",
        "date",
        F.col("meal_index").cast("int").alias("meal_index"),
        F.col("entry_index").cast("int").alias("entry_index"),
        "meal",
        F.col("e.name").alias("food"),
        F.col("e.quantity").alias("quant"),
        *[F.col("e.nutrition_information").getField(src).alias(name) for name, src in ENTRY_NUTRIENTS],
    )


def _sum_entries(entries: Column, field: str) -> Column:
    """Sum of one nutrient over an entry array, nulls skipped, 0 when empty."""
    return F.aggregate(
        F.coalesce(entries, F.array()),
        F.lit(0.0),
        lambda acc, e: acc + F.coalesce(e.getField("nutrition_information").getField(field), F.lit(0.0)),
    )


def _meal_calories(position: int) -> Column:
    meal = F.try_element_at(F.col("meals"), F.lit(position))
    return _sum_entries(meal.getField("entries"), "calories")


def shape_nutrition(latest_days: DataFrame, extra=()) -> DataFrame:
    """Daily totals computed inside each diary row with higher-order functions (no shuffle)."""
    all_entries = F.flatten(F.transform(F.coalesce(F.col("meals"), F.array()), lambda m: F.coalesce(m.getField("entries"), F.array())))
    first_exercise = F.try_element_at(F.col("exercises"), F.lit(1)).getField("entries")
    burned = F.aggregate(
        F.coalesce(first_exercise, F.array()),
        F.lit(0.0),
        lambda acc, e: acc + F.coalesce(F.try_element_at(e.getField("nutrition_information"), F.lit(BURNED_KEY)), F.lit(0.0)),
    )
    consumed = _sum_entries(all_entries, "calories")
    goal = F.col("goals.calories")
    return latest_days.select(
        "subject_id",
        "date",
        burned.alias("calories_burned"),
        _sum_entries(all_entries, "carbohydrates").alias("carbs"),
        _sum_entries(all_entries, "fat").alias("fat"),
        _sum_entries(all_entries, "protein").alias("protein"),
        _sum_entries(all_entries, "sodium").alias("sodium"),
        _sum_entries(all_entries, "sugar").alias("sugar"),
        consumed.alias("calories_consumed"),
        goal.alias("calories_goal"),
        (consumed - goal).alias("calories_net"),
        _meal_calories(1).alias("calories_consumed_breakfast"),
        _meal_calories(2).alias("calories_consumed_lunch"),
        _meal_calories(3).alias("calories_consumed_dinner"),
        _meal_calories(4).alias("calories_consumed_snacks"),
        *extra,
    )


def nutrition_daily(days: DataFrame, start: dt.date, as_of: dt.date, tasks: int | None = None) -> DataFrame:
    """Daily nutrition from the latest landing of each day, ``start <= date < as_of``.

    Every landing is summed up where it is read, so the latest one is found among rows of
    a few numbers and no meals are shuffled or sorted.
    """
    window = days.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))
    return latest_diary(shape_nutrition(window, extra=["landed_at"]), tasks).drop("landed_at")
