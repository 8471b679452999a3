"""How old the files are that people export by hand."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SNAPSHOT_AS_OF

# Sensor and journal exports are made by hand; the other tables are pulled from services.
HAND_MADE = ("glucose_export", "journal_answers")


def export_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``table_name, file, modified`` of every file of one landed table: a single file or a folder with any subfolders.

    Only the listing is read, not the files.  A folder without files gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.join(root, f"{name}.parquet"))
    return files.select(F.lit(name).alias("table_name"), F.col("path").alias("file"), F.col("modificationTime").alias("modified"))


def stale_exports(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF, tables: Sequence[str] = HAND_MADE) -> DataFrame:
    """Hand-made exports last modified before ``as_of``, with their age in days.

    A refresh for ``as_of`` needs an export of that day or later: an older one lacks
    the day's last readings, and rewriting the last stored day from it would lose some.
    """
    files = reduce(DataFrame.unionByName, [export_files(spark, root, name) for name in tables])
    age = F.datediff(F.lit(as_of), F.to_date("modified"))
    return files.withColumn("age_days", age).filter(F.col("age_days") > 0)
