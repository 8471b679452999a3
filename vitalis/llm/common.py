"""Helpers shared by the training-data operators: tables, written results, folds."""

from __future__ import annotations

import ctypes
import functools
import inspect
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalis.session import run_folder

# Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared folder, and read back.

    Later passes read the copy, so nothing is computed twice and a lost
    executor costs only the tasks it was running.
    """
    path = run_folder(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, job: str, key: str, **options: str) -> DataFrame:
    """As :func:`written`, but in buckets by ``key``: grouping or joining the copy by it moves none of its rows."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    name = f"{job}_{os.path.basename(path)}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.options(**options, path=path).bucketBy(parts, key).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog forgets the name; the files stay
    return table


def fold(key: Column, folds: int) -> Column:
    """Number of the fold (0 to ``folds - 1``) that a key's text falls into by CRC-32."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null gives no bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def labelled_sample(docs: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """(``doc_id``, ``label``, ``text``) of at most ``per_class`` documents of each class.

    ``classes`` has ``doc_id`` and ``label``; rows with a null in either are left
    out.  The documents are those with the smallest hash of their id, so the choice
    is stable and independent of partitions.  Hashes are spread evenly, so a class of
    any size is first cut to about twice as many rows as wanted, where they lie; only
    these are ranked.  Only the chosen ids, a bounded number for each class, are sent
    to the scan of the texts.
    """
    known = classes.where("doc_id is not null and label is not null").select("doc_id", "label", F.xxhash64("doc_id").alias("hash"))
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))  # one row for each class
    early = F.col("size") * (F.col("hash") / 2.0**64 + 0.5) <= 2 * per_class + 100
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    chosen = (
        known.join(F.broadcast(sizes), "label")
        .where(early)
        .select("doc_id", "label", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= per_class)
        .drop("place")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def pack_array(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, its low bytes first, then the next ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack_array(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def release_memory() -> None:
    """Give freed memory back to the machine, where another task's worker may need it.

    Workers live on between tasks, and both Arrow and the C library keep what they
    once had.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim is not None:
        trim(0)


def releasing(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``function`` of a group, which gives back the memory it worked in."""

    @functools.wraps(function)
    def run(*tables: pa.Table) -> pa.Table:
        try:
            return function(*tables)
        finally:
            release_memory()

    run.__signature__ = inspect.signature(function)  # Spark tells by it what to pass
    return run


def sliced(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a worker unpacks few texts at a time."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)
    release_memory()
