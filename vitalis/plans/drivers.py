"""What goes together with a person's health: habits, diet and training, and single foods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numeric import round_half_even
from ..functions.text import clean_food_name
from ..rules import DATA_START
from ..sources.body import body_daily
from ..sources.diary import latest_meals, nutrition_daily
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF
from .glucose import build_glucose_daily, daily_stats, readings_of
from .journal import build_journal
from .sleep import build_sleep_recovery
from .wellness import build_wellness_daily

K = "subject_id"

# Each pillar's metric and its possible drivers, by the daily table that has them.
PILLARS = {
    "sleep": (("sleep", "sleep_score_performance"), {"journal": ["bed_full", "read_bed", "screen_bed"]}),
    "recovery": (("sleep", "recovery_score"), {"journal": ["alcohol", "stretch"]}),
    "glucose": (("glucose", "wake_up_glucose"), {"nutrition": ["sugar", "carbs"]}),
    "body_composition": (("body", "body_fat"), {"nutrition": ["calories_net", "fat"], "journal": ["avoid_processed_foods"]}),
    "training": (("wellness", "training_load"), {"wellness": ["strength_minutes", "duration"], "nutrition": ["protein"]}),
}


def habit_value(answer: Column) -> Column:
    """1 for an answer that starts with yes or is true, 0 for no or false, in any case; else NULL."""
    text = F.lower(answer)
    return F.when(text.startswith("yes") | (text == "true"), 1.0).when(text.startswith("no") | (text == "false"), 0.0)


def driver_analysis(tables: Mapping[str, DataFrame], start: dt.date = DATA_START) -> DataFrame:
    """Correlation and slope of every pillar's metric on each of its drivers, per person.

    Only days on which both sides are known count, for each pair on its own.  The
    tables meet in one grouping by person and date, with just the columns that the
    pairs need, and all pairs are summed up in one pass over it.  A constant side has
    no correlation, a constant driver no ``effect``.  For a yes-or-no habit the slope
    is the difference of the two means.
    """
    wanted: dict[str, list[str]] = {}
    for (table, metric), drivers in PILLARS.values():
        for name, columns in [(table, [metric]), *drivers.items()]:
            wanted.setdefault(name, []).extend(c for c in columns if c not in wanted.get(name, []))
    parts = []
    for name, columns in wanted.items():
        values = [(habit_value(F.col(c)) if name == "journal" else F.col(c).cast("double")).alias(c) for c in columns]
        parts.append(tables[name].filter(F.col("date") >= F.lit(start)).select(K, "date", *values))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    days = every.groupBy(K, "date").agg(*[F.max(c).alias(c) for c in every.columns if c not in (K, "date")])
    pairs = F.array(*[
        F.struct(F.lit(pillar).alias("pillar"), F.lit(d).alias("driver"), F.lit(metric).alias("metric"), F.col(d).alias("x"), F.col(metric).alias("y"))
        for pillar, ((_, metric), drivers) in PILLARS.items() for columns in drivers.values() for d in columns
    ])
    known = days.select(K, F.inline(F.filter(pairs, lambda p: p.getField("x").isNotNull() & p.getField("y").isNotNull())))
    driver_varies, together = F.min("x") < F.max("x"), F.covar_pop("x", "y")
    return known.groupBy(K, "pillar", "driver", "metric").agg(
        F.count("*").alias("n"),
        F.when(driver_varies & (F.min("y") < F.max("y")), F.try_divide(together, F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
        F.when(driver_varies, F.try_divide(together, F.var_pop("x"))).alias("effect"),
    )


def food_glucose_ranking(diary: DataFrame, glucose: DataFrame) -> DataFrame:
    """Each person's foods by how much higher glucose peaks on days with them than on the others.

    ``diary`` has one row per diary day with its ``meals``, ``glucose`` the day's
    ``max_glucose``.  The mean without a food follows from the person's total less the
    days with it, so no food is matched with the days on which it was not eaten.
    """
    entries = F.flatten(F.transform(F.coalesce("meals", F.array()), lambda m: F.coalesce(m.getField("entries"), F.array())))
    eaten = diary.select(K, "date", entries.alias("entries")).filter(F.size("entries") > 0)
    name = F.transform("entries", lambda e: F.regexp_replace(F.lower(clean_food_name(e.getField("name"))), r"(?U)^\s+|\s+$", ""))
    foods = F.array_distinct(F.filter(name, lambda n: n != ""))
    days = eaten.select(K, "date", foods.alias("foods")).join(glucose.select(K, "date", "max_glucose"), [K, "date"])
    totals = days.groupBy(K).agg(F.count("*").alias("days"), F.sum("max_glucose").alias("total"))
    own = days.select(K, F.explode("foods").alias("food"), "max_glucose").groupBy(K, "food").agg(
        F.count("*").alias("n_days"), F.sum("max_glucose").alias("with")
    )
    peaks = own.join(totals, K).select(
        K, "food", "n_days",
        (F.col("with") / F.col("n_days")).alias("peak_with"),
        F.try_divide(F.col("total") - F.col("with"), F.col("days") - F.col("n_days")).alias("peak_without"),
    )
    peaks = peaks.withColumn("rise", F.col("peak_with") - F.col("peak_without"))
    order = Window.partitionBy(K).orderBy(round_half_even(F.col("rise"), 6).desc_nulls_last(), "food")
    return peaks.withColumn("rank", F.row_number().over(order))


def driver_analysis_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    land = Landed(spark, root)
    return driver_analysis({
        "sleep": build_sleep_recovery(land.sleep_docs, land.recovery_docs),
        "nutrition": nutrition_daily(land.diary_days, DATA_START, as_of),
        "glucose": build_glucose_daily(readings_of(spark, root), land.sleep_docs),
        "wellness": build_wellness_daily(land.wellness_docs, land.activity_docs),
        "journal": build_journal(land.journal_answers, land.form_rows),
        "body": body_daily(land.body_pulls),
    })


def food_glucose_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return food_glucose_ranking(latest_meals(Landed(spark, root).diary_days), daily_stats(readings_of(spark, root)))
