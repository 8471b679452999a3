"""Landed-table reader and the publishing of refreshed tables."""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LANDED
from ..session import file_system

# Landed bytes (packed, as Parquet) whose daily rows one task sorts at a time.
TASK_BYTES = 8 * 2**20


class Landed:
    """The landed tables under one root folder, each ``<root>/<name>.parquet``.

    Every table is read with its declared schema, so columns are pruned and
    filters pushed into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED[name]).parquet(self.path(name))

    def tasks(self, names: Collection[str], task_bytes: int = TASK_BYTES) -> int:
        """How many tasks share the rows of these tables, so that none gets more as the tables grow."""
        found = [file_system(self.spark, self.path(name)) for name in names]
        return 1 + sum(fs.getContentSummary(path).getLength() for fs, path in found) // task_bytes

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.table(name)
        raise AttributeError(name)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write a refreshed table to a new location under ``folder`` and read it back.

    The stored table is never overwritten in place, so a failed run leaves it
    intact and readers switch to the new copy only once it is complete.
    """
    import uuid

    path = os.path.join(folder, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
