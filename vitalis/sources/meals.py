"""Timed meals of sensor wearers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import at_clock

MEAL_NUTRIENTS = ["carbs", "sugar", "fiber", "fat", "protein"]


def timed_meals(meals: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Meals with ``meal_time`` = date + clock; repeated rows are kept."""
    out = meals.select("subject_id", at_clock(F.col("date"), F.col("time")).alias("meal_time"), *MEAL_NUTRIENTS)
    out = out.filter(F.col("meal_time").isNotNull())
    if start is not None:
        out = out.filter(F.col("meal_time") >= F.lit(start).cast("timestamp_ntz"))
    return out
