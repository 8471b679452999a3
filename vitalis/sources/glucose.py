"""Concatenated glucose-sensor exports to clean readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import null_if_nan
from ..functions.time import parse_day_first, time_text

READING_COLUMNS = ["subject_id", "seq", "date", "time", "glucose", "datetime"]


def _parsed(export: DataFrame) -> DataFrame:
    return export.select(
        "subject_id",
        "seq",
        "device_timestamp",
        parse_day_first(F.col("device_timestamp")).alias("datetime"),
        F.coalesce(null_if_nan(F.col("historic_glucose")), null_if_nan(F.col("scan_glucose"))).alias("glucose"),
    )


def glucose_readings(export: DataFrame, start: dt.date) -> DataFrame:
    """Lines with a day-first local time and a glucose value, from ``start`` on.

    Glucose is the historic value, else the scanned one.  Repeated lines are
    kept, each with its own ``seq``.
    """
    p = _parsed(export)
    ok = p.filter(
        F.col("datetime").isNotNull()
        & F.col("glucose").isNotNull()
        & (F.to_date("datetime") >= F.lit(start))
    )
    return ok.select(
        "subject_id",
        "seq",
        F.to_date("datetime").alias("date"),
        time_text("datetime").alias("time"),
        "glucose",
        "datetime",
    )


def unparsed_lines(export: DataFrame) -> DataFrame:
    """Export lines set aside because their timestamp does not parse (header text, junk)."""
    return export.filter(parse_day_first(F.col("device_timestamp")).isNull())
