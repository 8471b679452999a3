"""Body composition in kilograms, whichever unit each person's scale reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..rules import HEIGHT_M
from ..sources.body import body_daily
from ..sources.landed import Landed

K = "subject_id"
POUNDS = 1 / 0.45359237  # in a kilogram
TYPICAL_KG = 75.0
PLAUSIBLE_KG = (50.0, 150.0)  # a weight that lies in here in both units leaves the unit open


def _steps(ratio: Column) -> Column:
    """How many times the ratio holds the factor between the units, to the nearest whole number."""
    return F.round(F.ln(ratio) / math.log(POUNDS)).cast("int")


def _kilograms(weight: Column, step: Column) -> Column:
    return weight / F.pow(F.lit(POUNDS), step)


def weights_in_kilograms(body: DataFrame) -> DataFrame:
    """``subject_id, date, weight_kg, unit, unit_sure`` of every day with a weight.

    Nobody's weight doubles between two weighings, so where a series jumps by the
    factor between pounds and kilograms, the unit has changed.  A person who used
    both units thereby tells which is which.  For the others the unit is the one
    that puts their median nearer to a usual weight; ``unit_sure`` is false where
    the other one would be plausible too.  Days that fit neither unit, such as those
    with a slipped decimal point, have no ``weight_kg`` and no ``unit``.
    """
    by_date = Window.partitionBy(K).orderBy("date")
    days = body.filter(F.col("weight") > 0).select(K, "date", "weight")
    days = days.withColumn("step", F.coalesce(_steps(F.col("weight") / F.lag("weight").over(by_date)), F.lit(0)))
    days = days.withColumn("step", F.sum("step").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    # The kilogram step of each person: the one that, with the pound step above it, holds most days.
    levels = days.groupBy(K, "step").agg(F.count("*").alias("n"), F.median(_kilograms(F.col("weight"), F.col("step"))).alias("usual"))
    choices = levels.select(K, F.explode(F.array("step", F.col("step") - 1)).alias("kilograms"), "n", "usual").groupBy(K, "kilograms").agg(
        F.sum("n").alias("n"), F.count("*").alias("units"), F.max_by("usual", "n").alias("usual")
    )
    usual_kg = F.col("usual") * F.pow(F.lit(POUNDS), F.col("kilograms"))
    order = F.struct("n", -F.abs(F.ln(usual_kg / TYPICAL_KG)))
    chosen = choices.groupBy(K).agg(F.max_by(F.struct("kilograms", "units", usual_kg.alias("kg")), order).alias("own")).select(K, "own.*")
    unit_step = F.col("step") - F.col("kilograms")
    unit = F.when(unit_step == 0, "kg").when(unit_step == 1, "lb")
    # What the person would weigh, were all weights in the other unit.
    other = F.when(unit_step == 0, F.col("kg") / POUNDS).otherwise(F.col("kg") * POUNDS)
    return days.join(chosen, K).select(
        K, "date",
        F.when(unit.isNotNull(), _kilograms(F.col("weight"), unit_step)).alias("weight_kg"),
        unit.alias("unit"),
        F.when(unit.isNotNull(), (F.col("units") == 2) | ~other.between(*PLAUSIBLE_KG)).alias("unit_sure"),
    )


def body_composition(body: DataFrame, height_m: float = HEIGHT_M) -> DataFrame:
    """Weight in kilograms, body mass index, body fat and fat mass per person and day."""
    fat = body.select(K, "date", "body_fat")
    return weights_in_kilograms(body).join(fat, [K, "date"]).select(
        K, "date", "weight_kg",
        (F.col("weight_kg") / (height_m * height_m)).alias("bmi"),
        "body_fat",
        (F.col("weight_kg") * F.col("body_fat") / 100.0).alias("fat_kg"),
        "unit", "unit_sure",
    )


def body_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return body_composition(body_daily(Landed(spark, root).body_pulls))
