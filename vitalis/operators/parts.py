"""Stored tables that are changed in parts and switch to a new version at once."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import file_system, is_finished
from .dedup import latest_by

PARTS = 16
KEPT_VERSIONS = 2  # readers of the last version may still be under way when the next one comes


class PartedTable:
    """A table under ``path``, dealt into parts by the hash of ``part_by``, with one row per ``keys``.

    A change writes the parts it touches to a new folder, then a list that says
    where each part lies.  The newest finished list is the table: readers see all of a
    change or nothing of it, and a writer that stops half-way leaves the table as it
    was.  Untouched parts stay where they are.  A table has one writer at a time.

    Superseded folders that this object wrote itself are removed after
    ``KEPT_VERSIONS`` further changes; those of earlier runs are left to whoever
    looks after the storage (:meth:`folders` tells which ones are in use).
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], part_by: Sequence[str] = ("subject_id",), parts: int = PARTS
    ):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path, schema, list(keys), parts
        self.part = F.pmod(F.xxhash64(*part_by), F.lit(parts)).cast("int")
        self._written: dict[str, int] = {}

    def _lists(self) -> list[int]:
        """Numbers of the finished lists."""
        fs, folder = file_system(self.spark, os.path.join(self.path, "lists"))
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if is_finished(self.spark, os.path.join(self.path, "lists", name)))

    def folders(self) -> dict[int, str]:
        """Where each part lies that has rows."""
        lists = self._lists()
        if not lists:
            return {}
        rows = self.spark.read.schema("part int, folder string").parquet(os.path.join(self.path, "lists", f"{lists[-1]:09d}")).collect()
        return {row.part: row.folder for row in rows}  # one row per part

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The table, or only some of its parts."""
        places = [os.path.join(self.path, folder, f"part={k}") for k, folder in self.folders().items() if parts is None or k in parts]
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*places)

    def merge(self, rows: DataFrame, order: Sequence[str] = ()) -> list[int]:
        """Put ``rows`` in, one per key: the greatest ``order`` wins, then a new row before a stored one.

        Merging the same rows again changes nothing.  Returns the parts that were touched.
        """
        rows = rows.select(*self.schema.names).persist()
        try:
            touched = [row.part for row in rows.select(self.part.alias("part")).distinct().collect()]
            if touched:
                both = self.read(touched).withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
                self.replace(touched, latest_by(both, self.keys, [*order, "_new"]))
        finally:
            rows.unpersist()
        return touched

    def replace(self, parts: Sequence[int], rows: DataFrame) -> None:
        """Let ``rows`` be all that the given parts hold."""
        folder = os.path.join("data", uuid.uuid4().hex)
        place = os.path.join(self.path, folder)
        rows.select(*self.schema.names, self.part.alias("part")).repartition(len(parts), "part").write.partitionBy("part").parquet(place)
        fs, handle = file_system(self.spark, place)
        filled = [x.getPath().getName().removeprefix("part=") for x in fs.listStatus(handle) if x.isDirectory()]
        now = {k: old for k, old in self.folders().items() if k not in parts} | {int(k): folder for k in filled}
        version = max(self._lists(), default=0) + 1
        table = self.spark.createDataFrame(list(now.items()), "part int, folder string")
        table.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, "lists", f"{version:09d}"))
        self._written[folder] = version
        self._remove_superseded(set(now.values()), version)

    def _remove_superseded(self, used: set[str], version: int) -> None:
        for folder in [f for f in self._written if f not in used]:
            # The number says since when nobody needs the folder.
            if self._written[folder] > 0:
                self._written[folder] = -version
            elif version + self._written[folder] >= KEPT_VERSIONS:
                fs, handle = file_system(self.spark, os.path.join(self.path, folder))
                fs.delete(handle, True)
                del self._written[folder]
