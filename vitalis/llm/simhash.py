"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, sliced, utf8, written
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority vote of its word shingles' hashes.

    Words are lower-cased in A-Z only and separated by ASCII white space.  A text
    of fewer words than a shingle counts as one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)), strict=False))
    votes, total = np.zeros(BITS, np.int64), 0
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    while len(part := np.fromiter(islice(hashes, 1 << 15), "<u8")):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``bits``): every document's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 500):
            made = [fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(made, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("long"), utf8(F.col("text"))).mapInArrow(run, "doc_id long, bits long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of ``max_bits + 1`` consecutive segments that make up the ring of bits."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _long(bits: int) -> Column:
    """64 bits as the signed integer that Spark keeps them in."""
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _rotated(bits: Column, by: int) -> Column:
    """The ring of bits turned so that bit ``by`` comes first (lowest)."""
    return bits if by == 0 else F.shiftrightunsigned(bits, by).bitwiseOR(F.shiftleft(bits, BITS - by))


def _looks(start: int, chain: Column, flips: Column) -> Column:
    """The keys under which a fingerprint looks: its own chain, and the chain with each flip."""

    def key(flip: Column) -> Column:
        return F.struct(F.lit(start).alias("start"), chain.bitwiseXOR(flip).alias("key"), (flip != 0).alias("turned"))

    return F.transform(F.concat(F.array(F.lit(0).cast("long")), flips), key)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``), ``a < b``, of distinct fingerprints that differ in at most ``max_bits`` bits.

    The ring of bits is cut into ``max_bits + 1`` segments, so a chain of k
    segments has a budget of ``k * max_bits / (max_bits + 1)`` differing bits,
    rounded down: none in one segment, one in two.  Two fingerprints within
    ``max_bits`` have a segment from which every chain keeps to its budget.  The
    first two budgets are met inside an equi-join: the key is a chain of two
    segments, and one side also looks under every key with one bit of the second
    segment turned over.  As one turned bit changes the parity of a segment, only
    fingerprints with an odd second segment need to look.  The longer chains are
    then checked in turn, the full ring last.
    """
    if max_bits < 1:
        raise ValueError("max_bits must be 1 or more; equal fingerprints need no search")
    cuts = _segments(max_bits)
    starts = []
    for k, (first, length) in enumerate(cuts):
        follow = cuts[(k + 1) % len(cuts)][1]
        chain = _rotated(F.col("bits"), first).bitwiseAND(_long((1 << (length + follow)) - 1))
        flips = F.array(*(_long(1 << (length + bit)) for bit in range(follow)))
        odd = F.bit_count(F.shiftrightunsigned(chain, length)) % 2 == 1
        starts.append((k, chain, F.when(odd, flips).otherwise(F.array().cast("array<bigint>"))))
    stored = prints.select(
        F.col("bits").alias("a"), F.inline(F.array(*(F.struct(F.lit(k).alias("start"), c.alias("key")) for k, c, _ in starts)))
    )
    looks = prints.select(F.col("bits").alias("b"), F.inline(F.concat(*(_looks(*start) for start in starts))))
    unlike = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for k, (first, _) in enumerate(cuts):
        kept, length = F.lit(True), 0
        for step in range(len(cuts)):
            length += cuts[(k + step) % len(cuts)][1]
            budget = (step + 1) * max_bits // len(cuts)
            kept = kept & (F.bit_count(_rotated(unlike, first).bitwiseAND(_long((1 << length) - 1))) <= budget)
        within = F.when(F.col("start") == k, kept).otherwise(within)
    # Spark takes either side for as small as the fingerprints it is made of, so it must be told not to broadcast one.
    # Equal keys are found from both sides, turned ones from the odd side only.
    found = stored.hint("merge").join(looks, ["start", "key"]).where((F.col("a") < F.col("b")) | (F.col("turned") & (F.col("a") != F.col("b"))))
    return found.where(within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits.  Documents with equal fingerprints
    are one node of the search, so a group of copies costs no more than one text.
    A null, empty or blank text has fingerprint zero and is linked like any other.
    Rows without an id stay in the result but never name a component; repeated
    rows are repeated in the result.  An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    nodes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    pairs = near_pairs(nodes.select("bits"), max_bits)
    first = nodes.select(F.col("bits").alias("a"), F.col("first_id").alias("first_a"))
    other = nodes.select(F.col("bits").alias("b"), F.col("first_id").alias("first_b"))
    links = pairs.join(first.hint("merge"), "a").join(other.hint("merge"), "b").select("first_a", "first_b")
    groups = connected_components(links)
    named = nodes.join(groups.hint("merge"), nodes.first_id == groups.node, "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_table(spark, root, "documents"))
