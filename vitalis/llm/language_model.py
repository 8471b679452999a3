"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The corpus has far more distinct word pairs than one machine can hold, so counts
stay spread out.  Texts are gathered into blocks; each block asks for the corpus
counts of its own distinct words and pairs, packed by key range, and gets them
back in the same order.  What moves grows with the corpus, never with a vocabulary
times the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, pack_array, read_table, unpack_array, utf8, written

FOLDS, HELD_OUT = 7, 2
BLOCK_TOKENS = 2_000_000
RANGE_KEYS = 3_000_000
KEY_BYTES = 6
EM_ROUNDS = 60
CELL = 4  # cells of a quarter octave
LEVELS = 1 << 10  # more than the cells of any estimate

# The end of a text is a token that no word equals; it is also the context of a text's first word.
END = xxhash.xxh64_intdigest(b"")

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, trained long, words binary, tokens binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def gather_blocks(docs: DataFrame) -> DataFrame:
    """Texts as token numbers, with the 64-bit hashes of the words they stand for, in blocks of some millions.

    ``docs`` has ``doc_id``, ``held_out`` and ``text`` as bytes.  A token is a word in
    lower-case A-Z, or the end of a text.
    """

    def block(number: int, rows: list[tuple], texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        ids, held, lengths = (list(c) for c in zip(*rows, strict=True))
        trained = sum(n for n, out in zip(lengths, held, strict=True) if not out)
        name = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays(
            [
                pa.array([name]),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([held], pa.list_(pa.bool_())),
                pa.array([lengths], pa.list_(pa.int32())),
                pa.array([trained], pa.int64()),
                pa.array([pack_array(words)], pa.binary()),
                pa.array([pack_array(tokens.astype("<u4"))], pa.binary()),
            ],
            ["block", "doc_ids", "held_out", "lengths", "trained", "words", "tokens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, size, number = [], [], 0, 0
        for batch in batches:
            for k in range(len(batch)):
                doc_id, held_out, text = (column[k].as_py() for column in batch.columns)
                words = text.lower().split()
                words.append(b"")
                texts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words)))
                rows.append((doc_id, held_out, len(words)))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield block(number, rows, texts)
                    rows, texts, size, number = [], [], 0, number + 1
        if rows:
            yield block(number, rows, texts)

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, BLOCKS)


def _keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a block's distinct words and pairs; each token's place among the words and among the pairs.

    Keys of words fill the lowest eighth of the 64-bit range, those of pairs the rest.
    The last array marks the tokens that count towards the model.
    """
    words, tokens = unpack_array(row["words"], "<u8"), unpack_array(row["tokens"], "<u4")
    own = words[tokens]
    before = np.concatenate([np.array([END], np.uint64), own[:-1]])
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + own
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    pairs, place = np.unique((mixed >> np.uint64(3)) * np.uint64(7) + np.uint64(1 << 61), return_inverse=True)
    counts = np.repeat(~np.array(row["held_out"], bool), row["lengths"])
    return np.concatenate([words >> np.uint64(3), pairs]), tokens, place + len(words), counts


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Counts over the whole corpus of every block's keys: (``block``, ``part``, ``known``, ``totals``).

    Keys are dealt into ``ranges`` equal ranges, a multiple of eight.  Inside a range
    six bytes tell keys apart: as there are as many ranges as the corpus needs, a
    mix-up stays as rare at any size.  A frequent word comes once from each block.
    ``known`` adds up to the number of distinct keys of a range that were counted.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, tokens, place, counts = _keys(row)
                own = np.bincount(tokens[counts], minlength=len(keys)) + np.bincount(place[counts], minlength=len(keys))
                edges = [(k << 64) // ranges for k in range(1, ranges)]
                cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)]
                short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                used = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(used), pa.int64()),
                        pa.array(used, pa.int32()),
                        pa.array([short[cuts[k] : cuts[k + 1]].tobytes() for k in used], pa.binary()),
                        pa.array([pack_array(own[cuts[k] : cuts[k + 1]].astype("<u4")) for k in used], pa.binary()),
                    ],
                    ["block", "part", "keys", "own"],
                )

    def add(table: pa.Table) -> pa.Table:
        short = [np.frombuffer(x, np.uint8).reshape(-1, KEY_BYTES) for x in table["keys"].to_pylist()]
        keys = np.zeros((sum(map(len, short)), 8), np.uint8)
        keys[:, :KEY_BYTES] = np.concatenate(short)
        distinct, place = np.unique(keys.view("<u8").ravel(), return_inverse=True)
        own = np.concatenate([unpack_array(x, "<u4") for x in table["own"].to_pylist()])
        totals = np.bincount(place, own, len(distinct)).astype("<i8")
        parts = np.split(totals[place], np.cumsum([len(x) for x in short])[:-1])
        known = [int((totals > 0).sum())] + [0] * (len(parts) - 1)
        return table.select(["block", "part"]).append_column("known", pa.array(known, pa.int64())).append_column(
            "totals", pa.array([pack_array(x) for x in parts], pa.binary())
        )

    asked = blocks.mapInArrow(ask, "block long, part int, keys binary, own binary")
    return asked.groupBy("part").applyInArrow(add, "block long, part int, known long, totals binary")


def _estimates(row: dict, totals: list[bytes], tokens_in_all: int, left_out: int) -> tuple[np.ndarray, ...]:
    """For each token of a block: its count, context bucket, pair and word estimates, and whether it was counted.

    With ``left_out`` 1, every counted token is taken out of the counts before it is estimated.
    """
    _, tokens, place, counts = _keys(row)
    count = np.concatenate([unpack_array(x, "<i8") for x in totals])
    out = counts * left_out
    word, pair = count[tokens], count[place]
    # Every text has one end, so the end's count is also that of text starts.
    ends = word[np.cumsum(row["lengths"]) - 1][0]
    context = np.concatenate([[ends], word[:-1]]) - out
    bucket = np.log2(context + 1).astype(int)
    return word, bucket, (pair - out) / np.maximum(context, 1), (word - out) / max(tokens_in_all - left_out, 1), counts


def fit_mixture(cells: np.ndarray, weights: np.ndarray, uniform: float, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Mixture weights of pair, word and uniform estimates for each context bucket, by expectation-maximisation.

    ``cells`` has rows (bucket, pair level, word level), levels in steps of a quarter
    octave with 0 for an estimate of zero; ``weights`` tells how often each occurs.
    """
    chance = np.where(cells[:, 1:] > 0, 2.0 ** (-(cells[:, 1:] - 1) / CELL), 0.0)
    chance = np.column_stack([chance, np.full(len(cells), uniform)])
    mixture = np.full((65, 3), 1 / 3)
    for _ in range(rounds):
        share = mixture[cells[:, 0]] * chance
        share *= (weights / share.sum(axis=1))[:, None]
        # One more observation of each kind keeps unseen buckets and kinds possible.
        sums = np.ones((65, 3)) / 3
        np.add.at(sums, cells[:, 0], share)
        mixture = sums / sums.sum(axis=1, keepdims=True)
    return mixture


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.  A
    word's probability mixes its share after the word before it, its share of all
    tokens, and a uniform one; the mixture depends on how frequent the word before
    is, and is learned on every counted token, each taken out of the counts first.
    Returns, per row of ``docs``, the number of tokens and known tokens, the tokens
    learned from, the score under add-one word counts, and the model's score.  Scores
    do not depend on how the rows are split.  A null, empty or blank text is its end alone; repeated rows score
    alike and count as often as they occur; an empty table gives an empty result.
    """
    named = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), utf8(F.col("text")).alias("text"))
    blocks = written(gather_blocks(named), "language_model")
    trained, size = blocks.agg(
        F.sum("trained"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    ).first()
    trained = trained or 0
    ranges = 8 * max(1, -(-(size or 0) // (8 * RANGE_KEYS)))
    counts = written(corpus_counts(blocks, ranges), "language_model")
    distinct = counts.where(F.col("part") < ranges // 8).agg(F.sum("known")).first()[0] or 0
    uniform = 1 / (distinct + 1)

    def joined(blocks: DataFrame, counts: DataFrame, run, schema: str) -> DataFrame:
        def each(own: pa.Table, found: pa.Table) -> pa.Table:
            return run(own.to_pylist()[0], found.sort_by("part")["totals"].to_pylist())

        return blocks.groupBy("block").cogroup(counts.select("block", "part", "totals").groupBy("block")).applyInArrow(each, schema)

    def cells(row: dict, totals: list[bytes]) -> pa.Table:
        _, bucket, pair, word, counted = _estimates(row, totals, trained, 1)
        cell = bucket[counted]
        for estimate in (pair[counted], word[counted]):
            level = np.zeros(len(cell), np.int64)
            some = estimate > 0
            level[some] = np.maximum(1 + np.rint(-CELL * np.log2(estimate[some])), 1)
            cell = cell * LEVELS + level
        found, often = np.unique(cell, return_counts=True)
        return pa.table(
            {"bucket": found // LEVELS**2, "pair": found // LEVELS % LEVELS, "word": found % LEVELS, "often": often.astype(np.int64)}
        )

    histogram = joined(blocks, counts, cells, "bucket long, pair long, word long, often long")
    rows = histogram.groupBy("bucket", "pair", "word").agg(F.sum("often").alias("often")).collect()  # bounded by the cells
    rows.sort()
    found = np.array(rows, np.int64).reshape(-1, 4)
    mixture = fit_mixture(found[:, :3], found[:, 3].astype(float), uniform)

    def score(row: dict, totals: list[bytes]) -> pa.Table:
        count, bucket, pair, word, _ = _estimates(row, totals, trained, 0)
        mixed = mixture[bucket]
        chance = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * uniform
        starts = np.cumsum([0, *row["lengths"][:-1]])
        base = np.log10((count + 1) / (trained + distinct + 1))
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": row["held_out"],
                "n_tokens": np.array(row["lengths"], np.int64),
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), trained, np.int64),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return joined(blocks, counts, score, SCORES)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under a model that has read no document of the held-out fold."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select("doc_id", "text", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")))
