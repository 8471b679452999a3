"""Removing text that an earlier document already has, exactly to the byte."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitalis.session import run_folder

from .common import pack_array, read_table, release_memory, releasing, sliced, unpack_array, utf8, written
from .suffix_array import repeated_windows

WINDOW = 50
GRAM = 24
STEP = 1 << 20
BLOCK_BYTES = 12 << 20
RANGE_KEYS = 1_000_000
BUCKET_BYTES = 4 << 20
LARGE_BYTES = 1 << 20  # stretches of one first document that are more than this are compared by window
SLICE_BYTES = 2 << 20
SORT_BYTES = 1 << 16  # sorted at once, small enough for the processor's cache
KEY_BYTES = 6
LAST_ID = np.iinfo(np.int64).max  # stands for a missing id: later than any other
ALONE = np.iinfo(np.int64).min


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def window_runs(data: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows whose least gram is the same: its hash, and each run's first window.

    Equal windows have equal least grams, so two documents share a window only if
    they share a hash.  A hash stands for some fourteen bytes of text.
    """
    hashes, starts = [], []
    spread = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    for begin in range(0, len(data) - window + 1, STEP):
        part = np.ascontiguousarray(data[begin : begin + STEP + window - 1])
        eights = np.ndarray(len(part) - 7, "<u8", part.data, strides=(1,))
        count = len(part) - GRAM + 1
        least = sum(eights[8 * k : 8 * k + count] * spread[k] for k in range(GRAM // 8))
        least ^= least >> np.uint64(32)
        least *= spread[1]
        least ^= least >> np.uint64(29)
        size = 1
        while 2 * size <= window - GRAM + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = window - GRAM + 1 - size
        least = np.minimum(least[: len(least) - rest], least[rest:])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        hashes.append(least[first])
        starts.append(first + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Least values crowd near zero; spread out again they fill all ranges alike.
    mixed = np.concatenate(hashes) * spread[0]
    return mixed ^ (mixed >> np.uint64(31)), np.concatenate(starts)


def _store_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write texts in blocks of some megabytes, each a file that later steps read where they run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        held, size = [], 0

        def block() -> pa.RecordBatch:
            name = uuid.uuid4().hex
            pq.write_table(pa.Table.from_batches(held), f"{base}/{name}.parquet", filesystem=store, compression="zstd", use_dictionary=False)
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}.parquet"]), pa.array([size], pa.int64())], ["block", "bytes"])

        store.create_dir(base, recursive=True)
        for batch in sliced(batches, 500):
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", utf8(F.col("text")).alias("text"), *others).mapInArrow(run, "block string, bytes long")


def _read_block(path: str, columns: list[str] | None = None) -> tuple[pa.Table, np.ndarray, list[bytes]]:
    """A block's documents, their ids with missing ones last, and their texts."""
    store, name = _open(path)
    table = pq.read_table(name, filesystem=store, partitioning=None, columns=columns)
    ids = [LAST_ID if x is None else int(x) for x in table["doc_id"].to_pylist()]
    return table, np.array(ids, np.int64), table["text"].to_pylist()


def _block_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and first windows of all runs in a block's texts, and the number of runs of each text."""
    runs = [window_runs(np.frombuffer(text, np.uint8)) for text in texts]
    return np.concatenate([r[0] for r in runs]), np.concatenate([r[1] for r in runs]), np.array([len(r[0]) for r in runs])


def _ask(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """For each key range, a block's distinct hashes with the first and last document that has them."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    for batch in batches:
        for path in batch["block"].to_pylist():
            _, ids, texts = _read_block(path, ["doc_id", "text"])
            hashes, _, counts = _block_runs(texts)
            if not len(hashes):
                continue
            owners = np.repeat(ids, counts)
            order = np.argsort(hashes)
            heads = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
            keys, owners = hashes[order][heads], owners[order]
            first, last = np.minimum.reduceat(owners, heads), np.maximum.reduceat(owners, heads)
            short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if a < b:
                    packed = [short[a:b].tobytes(), pack_array(first[a:b]), pack_array((last != first)[a:b].astype("<u1"))]
                    columns = [pa.array([path]), pa.array([k], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "part", "keys", "firsts", "several"])
            del texts, hashes, owners, order, keys, short
            release_memory()


def _first_owners(table: pa.Table) -> pa.Table:
    """For each hash asked for, the first document that has it, or ``ALONE`` if no other document does."""
    short = [np.frombuffer(x, np.uint8).reshape(-1, KEY_BYTES) for x in table["keys"].to_pylist()]
    keys = np.zeros((sum(map(len, short)), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.concatenate(short)
    keys = keys.view("<u8").ravel()
    firsts = np.concatenate([unpack_array(x, "<i8") for x in table["firsts"].to_pylist()])
    several = np.concatenate([unpack_array(x, "<u1") for x in table["several"].to_pylist()])
    order = np.argsort(keys)
    changed = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    heads, group = np.flatnonzero(changed), np.cumsum(changed) - 1
    least, most = np.minimum.reduceat(firsts[order], heads), np.maximum.reduceat(firsts[order], heads)
    shared = (least != most) | (np.maximum.reduceat(several[order], heads) > 0)
    found = np.empty(len(keys), np.int64)
    found[order] = np.where(shared, least, ALONE)[group]
    parts = np.split(found, np.cumsum([len(x) for x in short])[:-1])
    return table.select(["block", "part"]).append_column("sources", pa.array([pack_array(x) for x in parts], pa.binary()))


SUMMARY = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
PIECES = "block string, slice int, source long, owner long, text binary, places binary"

REPEATS = "block string, owner long, places binary, size long, ranges binary"


def _cut_pieces(table: pa.Table) -> pa.Table:
    """The stretches of a block's texts that other documents may share, each distinct one once.

    Neighbouring runs with the same first document make one piece.  ``places`` has
    the number of the text and the offset for every occurrence.  Pieces are dealt into
    slices of some megabytes.
    """
    path = table["block"][0].as_py()
    _, ids, texts = _read_block(path, ["doc_id", "text"])
    hashes, starts, counts = _block_runs(texts)
    _, key = np.unique(hashes, return_inverse=True)
    sources = np.concatenate([unpack_array(x, "<i8") for x in table.sort_by("part")["sources"].to_pylist()])
    own = sources[key]
    document = np.repeat(np.arange(len(texts)), counts)
    changed = np.concatenate([[True], (own[1:] != own[:-1]) | (document[1:] != document[:-1])])
    heads = np.flatnonzero(changed)
    pieces: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
    for head, after in zip(heads.tolist(), [*heads[1:].tolist(), len(own)], strict=True):
        if own[head] == ALONE:
            continue
        k = int(document[head])
        inside = after < len(own) and document[after] == k
        begin, end = int(starts[head]), int(starts[after]) + WINDOW - 1 if inside else len(texts[k])
        pieces.setdefault((int(own[head]), texts[k][begin:end]), []).append((k, begin))
    before = np.cumsum([0, *(len(text) for _, text in pieces)]).tolist()
    rows = [
        (path, begin // SLICE_BYTES, source, int(min(ids[k] for k, _ in places)), text, np.array(places, "<i8").tobytes())
        for begin, ((source, text), places) in zip(before, pieces.items(), strict=False)
    ]
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _covered(found: np.ndarray) -> np.ndarray:
    """(Start, end) of the runs of bytes under the marked windows."""
    marks = np.flatnonzero(found)
    if not len(marks):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(marks) > WINDOW) + 1
    return np.column_stack([marks[np.concatenate([[0], breaks])], marks[np.append(breaks - 1, len(marks) - 1)] + WINDOW])


def _find_repeats(table: pa.Table) -> pa.Table:
    """Ranges of each piece that a smaller document has, among all pieces that may share a string."""
    texts, owners = table["text"].to_pylist(), table["owner"].to_pylist()
    least: dict[bytes, int] = {}
    together: dict[int, set[bytes]] = {}
    for source, text, owner in zip(table["source"].to_pylist(), texts, owners, strict=True):
        least[text] = min(owner, least.get(text, owner))
        together.setdefault(source, set()).add(text)
    # A string repeats only among pieces of one source; a text alone there, however often copied, has none.
    ranges: dict[bytes, np.ndarray] = {}
    batch, size = [], 0
    for own in [*(own for own in together.values() if len(own) > 1), None]:
        if batch and (own is None or size > SORT_BYTES):
            found = repeated_windows(batch, np.array([least[text] for text in batch], np.int64), WINDOW)
            ranges |= {text: _covered(marks) for text, marks in zip(batch, found, strict=True)}
            batch, size = [], 0
        batch += own or ()
        size += sum(map(len, own or ()))
    none = np.zeros((0, 2), np.int64)
    packed = [
        (ranges.get(text, none) if owner == least[text] else np.array([[0, len(text)]], np.int64)).astype("<i8").tobytes()
        for text, owner in zip(texts, owners, strict=True)
    ]
    return table.select(["block", "owner", "places"]).append_column("size", pa.array([len(t) for t in texts], pa.int64())).append_column(
        "ranges", pa.array(packed, pa.binary())
    )


class _Windows:
    """The windows of some pieces by 128-bit hash: the distinct ones in order, and the smallest owner of each."""

    def __init__(self, pieces: pa.Table) -> None:
        texts = pieces["text"].to_pylist()
        lengths = np.array([len(text) for text in texts])
        self.counts = lengths - WINDOW + 1
        self.owners = np.repeat(pieces["owner"].to_numpy(), self.counts)
        skipped = np.arange(len(texts)) * (WINDOW - 1)  # windows that lie across two pieces
        at = np.arange(len(self.owners)) + np.repeat(skipped, self.counts)
        joined = b"".join(texts)
        eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        high, low = (self._hashes(eights, np.uint64(x))[at] for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
        del at, eights, joined
        self.order, self.heads = _grouped(high, low)
        first = self.order[self.heads]
        self.high, self.low = high[first], low[first]
        self.least = np.minimum.reduceat(self.owners[self.order], self.heads)

    @staticmethod
    def _hashes(eights: np.ndarray, factor: np.uint64) -> np.ndarray:
        count = len(eights) + 8 - WINDOW
        key = np.zeros(count, np.uint64)
        for offset in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            key ^= eights[offset : offset + count]
            key *= factor
            key ^= key >> np.uint64(29)
        key *= np.uint64(0x9E3779B97F4A7C15)
        return key ^ (key >> np.uint64(32))

    def covered(self, least: np.ndarray) -> list[np.ndarray]:
        """Ranges of each piece under windows whose smallest owner, given for the distinct ones, is before its own."""
        found = np.empty(len(self.order), bool)
        found[self.order] = np.repeat(least, np.diff(np.append(self.heads, len(self.order)))) < self.owners[self.order]
        return [_covered(marks) for marks in np.split(found, np.cumsum(self.counts)[:-1])]


def _grouped(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that has equal keys side by side, and the places in it where another key begins."""
    for sort in (lambda: np.argsort(high), lambda: np.lexsort((low, high))):
        order = sort()
        other = high[order][1:] != high[order][:-1]
        unlike = low[order][1:] != low[order][:-1]
        if not (unlike & ~other).any():  # else the lower halves must be sorted as well
            break
    return order, np.flatnonzero(np.concatenate([[True], other | unlike]))


def _ask_windows(pieces: pa.Table, ranges: int) -> pa.Table:
    """For each key range, the distinct windows of a slice with their smallest owners."""
    own = _Windows(pieces)
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(own.high, edges).tolist(), len(own.high)]
    used = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    columns = {name: pa.array([pack_array(x[part]) for _, part in used], pa.binary()) for name, x in
               (("high", own.high), ("low", own.low), ("least", own.least))}
    keys = {name: pa.array([pieces[name][0].as_py()] * len(used), pieces[name].type) for name in ("block", "slice")}
    return pa.table({**keys, "part": pa.array([k for k, _ in used], pa.int32()), **columns})


def _least_owners(table: pa.Table) -> pa.Table:
    """For each window asked for, the smallest owner that any slice has."""
    packed = [[unpack_array(x, kind) for x in table[name].to_pylist()] for name, kind in (("high", "<u8"), ("low", "<u8"), ("least", "<i8"))]
    high, low, owners = map(np.concatenate, packed)
    order, heads = _grouped(high, low)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owners[order], heads), np.diff(np.append(heads, len(order))))
    parts = np.split(least, np.cumsum([len(x) for x in packed[0]])[:-1])
    return table.select(["block", "slice", "part"]).append_column("least", pa.array([pack_array(x) for x in parts], pa.binary()))


def _mark_windows(pieces: pa.Table, found: pa.Table) -> pa.Table:
    """Ranges of a slice's pieces that a smaller document has."""
    least = np.concatenate([unpack_array(x, "<i8") for x in found.sort_by("part")["least"].to_pylist()])
    ranges = [x.astype("<i8").tobytes() for x in _Windows(pieces).covered(least)]
    sizes = pa.array([len(text) for text in pieces["text"].to_pylist()], pa.int64())
    return pieces.select(["block", "owner", "places"]).append_column("size", sizes).append_column("ranges", pa.array(ranges, pa.binary()))


def _compare_windows(pieces: DataFrame, size: int) -> DataFrame:
    """What :func:`_find_repeats` finds, for pieces of any number that share a first document.

    A passage that many documents have brings a piece of each, with some bytes of its
    own surroundings.  Their windows are dealt out by hash, so no task has more than
    some millions, and a window comes once from each slice, however frequent it is.
    """
    ranges = -(-size // SLICE_BYTES)
    pieces = pieces.select("block", "slice", "owner", "text", "places")
    asked = pieces.groupBy("block", "slice").applyInArrow(
        releasing(lambda own: _ask_windows(own, ranges)), "block string, slice int, part int, high binary, low binary, least binary"
    )
    found = asked.groupBy("part").applyInArrow(releasing(_least_owners), "block string, slice int, part int, least binary")
    return pieces.groupBy("block", "slice").cogroup(found.groupBy("block", "slice")).applyInArrow(releasing(_mark_windows), REPEATS)


def _remove(blocks: pa.Table, repeats: pa.Table, summary: bool) -> pa.Table:
    """A block's texts without the bytes that repeat."""
    table, numbers, texts = _read_block(blocks["block"][0].as_py())
    covered: dict[int, list[np.ndarray]] = {}
    for owner, places, size, ranges in zip(*(repeats[c].to_pylist() for c in ("owner", "places", "size", "ranges")), strict=True):
        own = np.frombuffer(ranges, "<i8").reshape(-1, 2)
        for k, offset in np.frombuffer(places, "<i8").reshape(-1, 2).tolist():
            # Where the block has the piece twice, the later document has it from the earlier one.
            covered.setdefault(k, []).append((own if numbers[k] == owner else np.array([[0, size]])) + offset)
    kept, spans = [], []
    for k, text in enumerate(texts):
        ranges = np.concatenate(covered.get(k, [np.zeros((0, 2), np.int64)]))
        ranges = ranges[ranges[:, 0].argsort()]
        parts, place, count = [], 0, 0
        last = -1
        for begin, end in ranges.tolist():
            if begin > last:
                count += 1
                parts.append(text[place:begin])
            last = place = max(last, end)
        parts.append(text[place:] if place > 0 else text)
        kept.append(b"".join(parts))
        spans.append(count)
    if not summary:
        # A cut can fall inside a character, whose other bytes then go as well.
        return table.set_column(1, "text", pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()))
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_bytes": pa.array([len(x) for x in texts], pa.int64()),
            "n_removed": pa.array([len(x) - len(y) for x, y in zip(texts, kept, strict=True)], pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
        }
    )


def remove_repeats(docs: DataFrame, summary: bool = False) -> DataFrame:
    """Texts without the bytes that lie in a string of 50 bytes which also starts in a document with a smaller id.

    ``docs`` has an integer ``doc_id`` and ``text``.  Returns every row of ``docs`` with what
    is left of its text and all other columns as they are; with ``summary`` instead
    ``doc_id``, the numbers of bytes, removed bytes and removed runs, and the SHA-256
    of what is left.  Strings are judged on the input, so of many copies the first stays
    whole.  A null text is empty; documents of equal id do not remove from each
    other; rows without an id come after all others; an empty table gives an empty
    result.

    Texts are stored in blocks once.  Every block asks, for one hash in some fourteen
    bytes, which document is the first to have it and whether another one does.  The
    stretches under shared hashes meet the others of the same first document, where
    a suffix array finds the strings that repeat.  Where these are too many for one
    task, their windows are compared by 128-bit hash instead, spread over all tasks.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    blocks = written(_store_blocks(docs, folder), "repeats")
    count, size = blocks.agg(F.count("*"), F.sum("bytes")).first()
    ranges = max(1, -(-(size or 0) // (14 * RANGE_KEYS)))
    spread = blocks.repartition(max(1, count), "block")
    asked = spread.mapInArrow(
        lambda batches: _ask(batches, ranges), "block string, part int, keys binary, firsts binary, several binary"
    )
    sources = asked.groupBy("part").applyInArrow(releasing(_first_owners), "block string, part int, sources binary")
    pieces = written(sources.groupBy("block").applyInArrow(releasing(_cut_pieces), PIECES), "repeats", compression="zstd")
    large = F.col("size") > LARGE_BYTES
    sizes = pieces.groupBy("source").agg(F.sum(F.length("text")).alias("size"))
    # A row for each first document with too many, and one without a source for all others.
    sizes = written(sizes.groupBy(F.when(large, F.col("source")).alias("source")).agg(F.sum("size").alias("size")), "repeats")
    usual, many = sizes.agg(*(F.sum(F.when(x, F.col("size"))) for x in (F.col("source").isNull(), F.col("source").isNotNull()))).first()
    frequent = sizes.where("source is not null").select("source")
    buckets = max(1, -(-(usual or 0) // BUCKET_BYTES))
    repeats = (
        pieces.join(frequent, "source", "left_anti")
        .groupBy(F.pmod(F.xxhash64("source"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(releasing(_find_repeats), REPEATS)
    )
    if many:
        repeats = repeats.union(_compare_windows(pieces.join(frequent, "source", "left_semi"), many))
    rest = [f for f in docs.schema if f.name not in ("doc_id", "text")]
    schema = SUMMARY if summary else StructType([docs.schema["doc_id"], StructField("text", StringType()), *rest])
    return (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(releasing(lambda own, found: _remove(own, found, summary)), schema)
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), summary=True)
