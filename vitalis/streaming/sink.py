"""Where streams end: tables that every batch is merged into, and folders of batches that only grow."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.parts import PartedTable
from ..session import file_system

BATCH = "batch_id"


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """File stream over a landed Parquet table (a folder of files, or one local file)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(
    stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], output_mode: str = "append", name: str | None = None
) -> None:
    """Give ``write`` everything available now in batches, then stop; progress and state stay in ``checkpoint``.

    After a stop the last batch may come again, so ``write`` must take it twice
    without harm.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def merged_into(
    stream: DataFrame,
    work: str,
    keys: Sequence[str],
    shape: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    order: Sequence[str] = (),
    output_mode: str = "append",
    after: Callable[[PartedTable, list[int]], None] | None = None,
) -> PartedTable:
    """Merge every batch, as ``shape`` makes it, into the table in ``work``; return the table.

    Of rows with equal ``keys`` the greatest ``order`` wins, else the latest batch.
    ``after`` gets the table and the parts that a batch has changed.
    """
    spark = stream.sparkSession
    table = PartedTable(spark, os.path.join(work, "table"), shape(spark.createDataFrame([], stream.schema)).schema, keys)

    def write(batch: DataFrame, _: int) -> None:
        touched = table.merge(shape(batch), order)
        if after:
            after(table, touched)

    run_available(stream, os.path.join(work, "checkpoint"), write, output_mode)
    return table


def appended_to(stream: DataFrame, work: str) -> DataFrame:
    """Write every batch to a folder of its own, which a repeated batch replaces; return all rows so far."""
    target = os.path.join(work, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"{BATCH}={batch_id}"))

    run_available(stream, os.path.join(work, "checkpoint"), write)
    spark = stream.sparkSession
    fs, folder = file_system(spark, target)
    if not fs.exists(folder):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(target).select(*stream.columns)
