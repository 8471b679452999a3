"""Every cleaned table as CSV, for spreadsheets and dashboards."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.csv_files import read_csv, write_csv
from .common import SNAPSHOT_AS_OF
from .nightly import DAILY, nightly_refresh

# Tables that people scroll through are ordered as a whole, the others as they are stored.
BY_DATE = ("integrated_daily", "dashboard_daily")
EXPORTED = (*DAILY, "activities", "food_entries", "glucose_readings", *BY_DATE)


def export_tables(spark: SparkSession, tables: str, out: str) -> dict[str, DataFrame]:
    """Write the tables of a finished refresh in ``tables`` as CSV under ``out``; return each as read back."""
    found = {}
    for name in EXPORTED:
        table = spark.read.parquet(os.path.join(tables, name))
        path = write_csv(table, os.path.join(out, name), ["date", "subject_id"] if name in BY_DATE else ())
        found[name] = read_csv(spark, path, table.schema)
    return found


def csv_tables_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Build all tables, export them, and return the food entries from their CSV."""
    run = run_folder(spark, "csv_tables")
    tables = os.path.join(run, "tables")
    nightly_refresh(spark, root, tables, as_of)
    return export_tables(spark, tables, os.path.join(run, "csv"))["food_entries"]
