"""How text filters act together: what each removes, alone and behind the others, in every order."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, sliced, utf8, written

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKS = b"#$%&*|"

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATIONS = bytes(range(0x80, 0xC0))  # bytes that do not begin a code point
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LONG_BYTES = 1 << 20  # texts beyond this are read word by word, so that their words never lie in memory at once
REPEATED = 16  # the bit of filter E; A to D are 1, 2, 4 and 8
PARTS_AT_ONCE = 2000  # each part has 326 rows in the recursion, which Spark ends at a million

METRICS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _count(measure: str, condition: str) -> str:
    """SQL that sums a measure over a part's cells ``c`` where the condition holds."""
    return f"aggregate(c.cells, 0L, (n, c) -> n + if({condition}, c.{measure}, 0L))"


BIT = "shiftleft(1, place)"
REMOVED = f"c.failed & o.applied = 0 AND c.failed & {BIT} <> 0"

# Level k holds every order of k filters.  A level extends each order by the letters it lacks and adds
# the counts of that step, which follow from the filters applied so far and the part's cells.
ORDERS = f"""
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, cast(array() AS array<struct<{", ".join(f"{m}: bigint" for m in METRICS)}>>) FROM {{cells}}
  UNION ALL
  SELECT o.part, concat(o.filter_order, letter), o.applied | {BIT}, array_append(o.steps, named_struct(
    'kept', {_count("docs", f"c.failed & (o.applied | {BIT}) = 0")},
    'removed', {_count("docs", REMOVED)},
    'redundant', {_count("docs", f"c.failed & o.applied <> 0 AND c.failed & {BIT} <> 0")},
    'unique_fails', {_count("docs", f"c.failed = {BIT}")},
    'good_lost', {_count("good", REMOVED)},
    'toxic_lost', {_count("toxic", REMOVED)}))
  FROM orders o JOIN {{cells}} c ON o.part = c.part
  LATERAL VIEW posexplode(array('A', 'B', 'C', 'D', 'E')) AS place, letter
  WHERE o.applied & {BIT} = 0
)
SELECT part, filter_order, place + 1 AS step, substring(filter_order, place + 1, 1) AS filter, counts.*
FROM orders LATERAL VIEW posexplode(steps) AS place, counts
WHERE length(filter_order) = 5
"""


def _word_counts(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct words."""
    if len(text) <= LONG_BYTES:
        words = text.split()  # at the same six bytes as WORD
        return len(words), len(set(words))
    count, distinct = 0, set()
    for count, word in enumerate(WORD.finditer(text), 1):
        distinct.add(word[0])
    return count, len(distinct)


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words, distinct = _word_counts(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUATIONS))
    failed = [
        words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words,
        100 * capitals > MAX_CAPITALS_PERCENT * points,
        len(text.translate(None, MARKS)) < len(text),
    ]
    return sum(bit << place for place, bit in enumerate(failed))


def _tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 500):
        texts = batch.column(2).to_pylist()
        failed = pa.array(np.array([failed_filters(text) for text in texts], np.int32))
        digests = pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), failed, digests], ["doc_id", "part", "failed", "digest"])


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each part's documents counted by the set of filters they fail.

    Returns ``part`` and ``cells``, at most 32 structs of ``failed`` (bits of A to
    E), ``docs``, ``good`` and ``toxic``.
    """
    last = F.lit(np.iinfo(np.int64).max)
    tested = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), utf8(F.col("text")))
    tested = tested.mapInArrow(_tested, "doc_id long, part string, failed int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = tested.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies of a text are counted, never gathered: of each kind of copy only the smallest id is kept.
    kind = ["digest", "part", "failed", "good", "toxic"]
    single = marked.groupBy(F.coalesce("doc_id", last).alias("doc_id"), *kind).agg(F.count("*").alias("n"))
    kinds = single.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    first = kinds.groupBy("digest").agg(F.min("first.doc_id").alias("first_id"))
    leading = F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct("failed", leading.alias("docs")),
        F.struct((F.col("failed") + REPEATED).alias("failed"), (F.col("n") - leading).alias("docs")),
    )
    cells = kinds.join(first, "digest").select("part", "good", "toxic", F.inline(split)).where("docs > 0").groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes in each of their 120 orders, for each language.

    Filters, by what a document fails: A has under ``MIN_WORDS`` words; B repeats
    its words (distinct ones under ``MIN_DISTINCT_PERCENT``); C has over
    ``MAX_CAPITALS_PERCENT`` of A-Z among its characters; D holds one of ``MARKS``;
    E has the text of a document with a smaller id, removed or not.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored.  Returns for each ``part``
    (a language; null is the empty string), ``filter_order`` and ``step`` the number
    of documents that are left after the step's filter (``kept``), that it
    ``removed``, that fail it but went before (``redundant``), that fail no other
    (``unique_fails``), the good and the toxic ones among the removed, and
    ``shapley``: what the filter removes summed over all orders.

    A null text is an empty one.  Documents without an id come after all others and
    are no copies of each other; the same holds for rows that repeat the smallest
    id of their text.  Where a document has several labels, any 1 counts.  An empty
    table has no parts and gives no rows.
    """
    cells = written(filter_cells(docs, labels), "filter_audit")
    groups = max(1, -(-cells.count() // PARTS_AT_ONCE))
    group = F.pmod(F.xxhash64("part"), F.lit(groups))
    parts = [cells] if groups == 1 else [cells.where(group == k) for k in range(groups)]
    steps = reduce(DataFrame.unionByName, [cells.sparkSession.sql(ORDERS, cells=some) for some in parts])
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filters' audit over the whole ``documents`` table and its ``labels``."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
