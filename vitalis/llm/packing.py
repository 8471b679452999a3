"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import read_table, sliced, written

WINDOW = 2048
END_ID = 1
# Parts of words whose ids a worker keeps at hand, and pieces that are packed together.
CACHED_PARTS = 400_000
GROUP_PIECES = 4096

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

# Kinds of bytes: 1 blank, 2 letter, 3 mark that always begins a token behind a letter, 0 all others.
# A ' may open a suffix, and a | may end a special token.
BLANKS = b" \t\n\r"
MARKS = string.punctuation.encode().translate(None, b"'|")
KINDS = bytes(1 if k in BLANKS else 3 if k in MARKS else 2 if chr(k) in string.ascii_letters else 0 for k in range(256))
SPACED = bytes.maketrans(BLANKS, b"    ")
SMALL = bytes(range(256)).lower().translate(SPACED)


def _parts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Parts of the texts that the tokenizer never joins ids across, and the number of parts before each text's end.

    A part begins at a blank, which becomes a space, or at a mark behind a letter.
    Letters A-Z become small ones, as in the tokenizer, but for those that a
    combining accent follows: some accents only merge with a small letter.  Texts
    with "<|" keep all letters, since special tokens are told by their case.
    """
    texts = pc.binary_join_element_wise("", texts, " ")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    data = texts.buffers()[2].to_pybytes()[: ends[-1]]
    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    begins = kinds == 1
    begins[1:] |= (kinds[1:] == 3) & (kinds[:-1] == 2)
    if b"<|" in data:
        data = data.translate(SPACED)
    else:
        given, data = np.frombuffer(data, np.uint8), np.frombuffer(bytearray(data.translate(SMALL)), np.uint8)
        accented = np.flatnonzero((given[1:] == 0xCC) | (given[1:] == 0xCD))
        data[accented] = given[accented]
    starts = np.flatnonzero(begins).astype(np.int32)
    offsets = np.append(starts, np.int32(len(data)))
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(starts, ends)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Callable[[pa.StringArray], list[bytes]]:
    """Function from texts to their ids as little-endian 32-bit integers.

    Each distinct part of a batch is looked up; only parts not seen before go
    through the tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own already
    tokenizer = Tokenizer.from_str(vocabulary)
    last = np.zeros(tokenizer.get_vocab_size(), bool)  # ids that end a word
    last[[number for piece, number in tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
    known: dict[str, bytes] = {}

    def tokenized(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(parts: list[str]) -> None:
        words = [x for x in parts if x[1:].isalpha() and x[0] == " "]
        others = list(set(parts).difference(words))
        for k in range(0, len(words), 500):
            some = words[k : k + 500]
            (ids,) = tokenized(["".join(some)])  # one call for many words costs half as much
            ends = 4 * (np.flatnonzero(last[ids]) + 1)
            if len(ends) == len(some):
                data, ends = ids.tobytes(), ends.tolist()
                known.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
            else:  # a letter that the tokenizer takes apart
                others += some
        for k in range(0, len(others), 10_000):
            some = others[k : k + 10_000]
            known.update(zip(some, (ids.tobytes() for ids in tokenized(some)), strict=True))

    def encode(texts: pa.StringArray) -> list[bytes]:
        if len(known) > CACHED_PARTS:
            known.clear()
        parts, ends = _parts(texts)
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        learn([x for x in distinct if x not in known])
        found = pa.array([known[x] for x in distinct], pa.binary()).take(parts.indices)
        offsets = np.frombuffer(found.buffers()[1], np.int32)[np.append(0, ends)].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]

    return encode


def cut_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Documents as runs of token ids: full windows first, then what is left.

    Each document's ids end with ``end_id``.  Returns one row per piece with its
    document, the ids before it, its length, the CRC-32 of its ids and the
    document's number of ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in sliced(batches, 500):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows, strict=True)
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(run, PIECES)


def best_fit(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; ``lengths`` come in descending order.

    A segment tree over remaining capacities marks those that some open sequence
    has.  Each piece goes to the tightest open sequence that holds it: the first
    marked capacity at or above its length.
    """
    size = 1 << window.bit_length()
    marked = bytearray(2 * size)
    open_: list[list[int]] = [[] for _ in range(window + 1)]
    room: list[int] = []
    placed, offsets = [], []
    for length in lengths:
        node = size + length
        while not marked[node]:
            while node & 1 and node > 1:  # right children have nothing larger beside them
                node >>= 1
            if node <= 1:
                break
            node += 1
        if node <= 1:
            sequence = len(room)
            room.append(window)
        else:
            while node < size:
                node = 2 * node if marked[2 * node] else 2 * node + 1
            sequence = open_[node - size].pop()
            if not open_[node - size]:
                marked[node] = 0
                while node > 1 and not marked[node ^ 1]:
                    node >>= 1
                    marked[node] = 0
        placed.append(sequence)
        offsets.append(window - room[sequence])
        left = room[sequence] = room[sequence] - length
        if left:
            open_[left].append(sequence)
            node = size + left
            while node and not marked[node]:
                marked[node] = 1
                node >>= 1
    return placed, offsets


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Place every document's token ids into sequences of at most ``window`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents of
    more than a window are first cut into full windows; the pieces are packed by
    best-fit decreasing in groups of about ``GROUP_PIECES``, chosen by hash, so a
    group leaves at most a few sequences with room and no task grows with the
    table.  Returns the columns of :func:`cut_pieces` with ``sequence_id`` and
    ``offset``.  A null or empty text is its end id alone; repeated rows are
    packed like any others; an empty table gives an empty result.
    """
    pieces = written(cut_pieces(docs, vocabulary, window, end_id), "packing")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed, offsets = best_fit(table["length"].to_pylist(), window)
        number = np.array(placed, np.int64) * groups + table["part"][0].as_py()
        return table.drop_columns("part").append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(run, f"{PIECES}, sequence_id long, offset long")


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 ids."""
    return pack_documents(read_table(spark, root, "documents"), read_vocabulary())
