"""Overlapping body-scale pulls to one weight and body-fat value per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import to_number
from ..functions.time import parse_iso_date
from ..operators.dedup import dealt_out


def _points(pulls: DataFrame, field: str) -> DataFrame:
    """One row per series element with its number and pull precedence: (fetched_at, pull_id, position)."""
    return pulls.select(
        "subject_id", "pull_id", "fetched_at", F.posexplode(field).alias("pos", "pt")
    ).select(
        "subject_id",
        parse_iso_date(F.col("pt.dateTime")).alias("date"),
        F.lit(field == "body_weight").alias("is_weight"),
        to_number(F.col("pt.value")).alias("value"),
        F.struct("fetched_at", "pull_id", "pos").alias("precedence"),
    ).filter(F.col("date").isNotNull())


def body_daily(pulls: DataFrame, tasks: int | None = None) -> DataFrame:
    """Daily weight and body fat, each from the latest pull holding the date, last element within it.

    Non-numeric text gives NULL and the row stays; dates with fat but no weight give no
    row; units are kept as given.  Pulls overlap little, so their elements are dealt out
    by day before they are sorted, weight and fat together.
    """
    points = _points(pulls, "body_weight").unionByName(_points(pulls, "body_fat"))

    def latest(chosen: Column) -> Column:
        return F.max_by("value", F.when(chosen, F.col("precedence")))

    days = dealt_out(points, ["subject_id", "date"], tasks).groupBy("subject_id", "date").agg(
        F.bool_or("is_weight").alias("weighed"),
        latest(F.col("is_weight")).alias("weight"),
        latest(~F.col("is_weight")).alias("body_fat"),
    )
    return days.filter("weighed").select("subject_id", "date", "weight", "body_fat")
