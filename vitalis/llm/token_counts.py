"""Token counts of whole texts without tokenising each of them."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import read_table, sliced, written
from .packing import _parts, read_vocabulary

LIMIT = 2048
COMMON_PARTS = 1 << 17  # most frequent parts, whose counts every task holds (some 2 MB)
SLICE_DOCS = 500


def _frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts of the texts; then for each part of each text its text, its place among those, and how often it occurs."""
    parts, ends = _parts(texts.cast(pa.string()))
    parts = parts.dictionary_encode()
    owners = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    pairs, counts = np.unique(owners * len(parts.dictionary) + parts.indices.to_numpy(), return_counts=True)
    return parts.dictionary, *np.divmod(pairs, max(1, len(parts.dictionary))), counts


def _occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, SLICE_DOCS):
        parts, _, places, counts = _frequencies(batch.column(0))
        total = np.bincount(places, counts, len(parts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([parts, pa.array(total)], ["part", "occurs"])


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every distinct pre-token (``part``) of the texts once, with its number of pieces and how often it ``occurs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own already
        tokenizer = Tokenizer.from_str(vocabulary)
        for batch in sliced(batches, 5000):
            encoded = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(x) for x in encoded], pa.int64()))

    parts = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(_occurring, "part string, occurs long")
    return parts.groupBy("part").agg(F.sum("occurs").alias("occurs")).mapInArrow(counted, "part string, occurs long, pieces long")


def _most_frequent(parts: DataFrame, at_most: int) -> pa.Table:
    """The parts that occur most often, ``at_most`` of them, with their pieces.

    Parts are counted by steps of an eighth of a power of two in their frequency; as many whole steps
    are taken as fit, so nothing is sorted and no task sends more than it holds of them.
    """
    step = F.floor(8 * F.log2("occurs"))
    steps = parts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # some 500 rows at most
    lowest, total = math.inf, 0
    for row in steps:
        total += row["count"]
        if total > at_most:
            break
        lowest = row.step
    return parts.where(step >= lowest).select("part", "pieces").toArrow()


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT, common_parts: int = COMMON_PARTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    The tokenizer sees each distinct pre-token of the whole table once.  A document's
    count is the sum of its pre-tokens' pieces times their frequency.  The
    ``common_parts`` most frequent ones are summed where the document lies; the
    others are joined to the table of all pre-tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has no bytes and no tokens.  Every row gives one row, also rows that repeat
    an id or have none.  An empty table gives an empty result.
    """
    parts = written(count_pieces(docs, vocabulary), "token_counts")
    common = _most_frequent(parts, common_parts)
    names, pieces = common["part"].combine_chunks(), common["pieces"].to_numpy()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, SLICE_DOCS):
            texts = batch.column(1)
            found, owners, places, counts = _frequencies(texts)
            known = pc.index_in(found, value_set=names).fill_null(-1).to_numpy()
            each = np.where(known >= 0, pieces[known], 0) if len(pieces) else np.zeros(len(found), np.int64)
            tokens = np.bincount(owners, each[places] * counts, len(texts)).astype(np.int64)
            rare = known[places] < 0
            offsets = np.searchsorted(owners[rare], np.arange(len(texts) + 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([found.take(pa.array(places[rare])), pa.array(counts[rare])], ["part", "n"])
            columns = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.ListArray.from_arrays(offsets, others)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "others"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    known = texts.mapInArrow(summed, "doc_id long, n_bytes long, n_tokens long, others array<struct<part: string, n: long>>")
    # Written once, so that the numbers given to its rows stay the same for both readers.
    known = written(known.withColumn("row", F.monotonically_increasing_id()), "token_counts")
    rare = known.select("row", F.inline("others")).join(parts.select("part", "pieces"), "part")
    none = F.lit(None).cast("long")
    both = known.select("row", "doc_id", "n_bytes", "n_tokens").unionByName(
        rare.select("row", none.alias("doc_id"), none.alias("n_bytes"), (F.col("n") * F.col("pieces")).alias("n_tokens"))
    )
    sums = both.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    return sums.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"), read_vocabulary())
