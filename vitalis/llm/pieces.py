"""SentencePiece encoding and decoding as joins with the piece table."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import pack_array, read_table, release_memory, releasing, sliced, unpack_array, written_by

BLANK = "▁"
BLOCK_TEXTS = 5000
STEP = 1 << 20
# Parts of words of more characters than this are encoded one by one, not as joins.
LONGEST_PART = 4096
# Ids of so many words of blocks go back together.
RETURNED_WORDS = 1 << 18
START_BITS, LENGTH_BITS, ID_BITS = 13, 6, 21
NO_ID = (1 << ID_BITS) - 1
BLOCKS = "block long, doc_ids array<long>, lengths array<int>, tokens binary, words array<string>, longest int"


def read_pieces(spark: SparkSession, folder: str | None = None, name: str = "piece_bpe_32k.model") -> DataFrame:
    """(``id``, ``piece``, ``score``, ``kind``) of a SentencePiece file; ``kind`` is ``text``, ``byte`` or ``control``.

    ``folder`` is by default the one that TOKENIZER_DIR names.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    rows = []
    for k in range(model.get_piece_size()):
        kind = "byte" if model.is_byte(k) else "control" if model.is_control(k) or model.is_unknown(k) else "text"
        rows.append((k, model.id_to_piece(k), float(model.get_score(k)), kind))
    return spark.createDataFrame(rows, "id int, piece string, score double, kind string")


def _packed(rank: Column) -> Column:
    """An edge as one integer: rank of its piece, start, length and id, so that edges sort by rank and start."""
    high = F.shiftleft(rank.cast("long"), START_BITS + LENGTH_BITS + ID_BITS)
    low = F.shiftleft(F.col("start").cast("long"), LENGTH_BITS + ID_BITS) + F.shiftleft(F.col("n").cast("long"), ID_BITS)
    return high + low + F.coalesce("id", F.lit(NO_ID))


def _start(edge: Column) -> Column:
    return F.shiftright(edge, LENGTH_BITS + ID_BITS).bitwiseAND((1 << START_BITS) - 1).cast("int")


def _end(edge: Column) -> Column:
    return _start(edge) + F.shiftright(edge, ID_BITS).bitwiseAND((1 << LENGTH_BITS) - 1).cast("int")


def _merged(edges: Column, length: Column) -> Column:
    """(Start, id) of a word's pieces by byte-pair merges: packed ``edges`` come in the order of their pieces' ranks.

    The fold keeps, for every place where a symbol starts, where it ends.  An edge
    joins two neighbouring symbols if exactly these two lie under it.  Parts of a
    piece have better ranks than the piece, so one pass makes the merges in the
    same order as repeated search for the best pair.
    """
    start = F.transform(F.sequence(F.lit(0), length), lambda i: i + 1)

    def merge(ends: Column, edge: Column) -> Column:
        middle = F.get(ends, _start(edge))
        joined = F.transform(
            ends, lambda end, i: F.when(i == _start(edge), _end(edge)).when(i == middle, F.lit(-1)).otherwise(end)
        )
        return F.when(F.get(ends, middle) == _end(edge), joined).otherwise(ends)

    def chosen(ends: Column) -> Column:
        final = F.filter(edges, lambda edge: F.get(ends, _start(edge)) == _end(edge))
        known = lambda edge: edge.bitwiseAND((1 << ID_BITS) - 1).cast("int")
        return F.sort_array(
            F.transform(final, lambda e: F.struct(_start(e).alias("start"), F.when(known(e) != NO_ID, known(e)).alias("id")))
        )

    return F.aggregate(edges, start, merge, chosen)


def _viterbi(edges: Column, length: Column) -> Column:
    """(Start, id) of the pieces with the highest sum of scores; ``edges`` come in the order of their ends.

    The fold keeps the best total and path up to every place reached; ties keep the
    path whose last piece starts first.
    """
    path = "array<struct<total:double,path:array<struct<start:int,id:int>>>>"
    start = F.expr(f"cast(array(struct(0.0, array())) as {path})")

    def step(best: Column, edge: Column) -> Column:
        before = F.get(best, edge["start"])
        reached = F.array(
            F.struct(before["total"] + edge["score"], F.concat(before["path"], F.array(F.struct(edge["start"], edge["id"]))))
        ).cast(path)
        better = before["total"] + edge["score"] > F.get(best, edge["end"])["total"]
        return (
            F.when(F.size(best) == edge["end"], F.concat(best, reached))
            .when(better, F.concat(F.slice(best, F.lit(1), edge["end"]), reached))
            .otherwise(best)
        )

    return F.aggregate(edges, start, step, lambda best: F.get(best, length)["path"])


def encode_words(words: DataFrame, pieces: DataFrame, merges: bool = True) -> DataFrame:
    """``words`` with the ids of each ``word``.

    ``words`` has one row per distinct ``word``, blanks written as U+2581, and any
    column ``places`` to carry along.  Each word's substrings up to the longest
    piece are joined with the piece table; the edges found are grouped by word and
    folded.  With ``merges`` the file is a byte-pair vocabulary, whose scores are
    ranks of merges; else it is a unigram one and the best path wins.  Characters
    without a piece become the ids of their UTF-8 bytes.
    """
    longest, worst, first_byte = pieces.agg(
        F.max(F.when(F.col("kind") == "text", F.length("piece"))),
        F.min(F.when(F.col("kind") == "text", F.col("score"))),
        F.min(F.when(F.col("kind") == "byte", F.col("id"))),
    ).first()
    # What is carried along rides on a row of its own (start -1), not on every substring.
    starts = words.select("word", "places", F.explode(F.sequence(F.lit(-1), F.length("word") - 1)).alias("start"))
    lengths = F.when(F.col("start") < 0, 1).otherwise(F.least(F.lit(longest), F.length("word") - F.col("start")))
    spans = starts.select(
        "word", F.when(F.col("start") < 0, F.col("places")).alias("places"), "start", F.explode(F.sequence(F.lit(1), lengths)).alias("n")
    )
    rank = F.dense_rank().over(Window.partitionBy("kind").orderBy(F.desc("score")))
    table = pieces.where("kind = 'text'").select("piece", "id", "score", rank.alias("rank"))  # one row for each piece
    found = (
        spans.withColumn("piece", F.when(F.col("start") >= 0, F.substring("word", F.col("start") + 1, F.col("n"))))
        .join(F.broadcast(table), "piece", "left")
        .where("id is not null or n = 1")
    )
    path = F.struct((F.col("start") + F.col("n")).alias("end"), "start", F.coalesce("score", F.lit(worst - 10)).alias("score"), "id")
    edge = _packed(F.coalesce("rank", F.lit(0))) if merges else path
    grouped = found.select("word", "places", F.when(F.col("start") >= 0, edge).alias("edge")).groupBy("word").agg(
        F.sort_array(F.collect_list("edge")).alias("edges"),
        F.first("places", ignorenulls=True).alias("places"),
    )
    fold = _merged if merges else _viterbi
    path = grouped.select("word", "places", fold(F.col("edges"), F.length("word")).alias("path"))

    def spelled(start: Column) -> Column:
        code = F.hex(F.encode(F.substring("word", start + 1, F.lit(1)), "UTF-8"))
        return F.transform(
            F.sequence(F.lit(1), F.length(code), F.lit(2)),
            lambda k: F.conv(F.substring(code, k, F.lit(2)), 16, 10).cast("int") + first_byte,
        )

    ids = F.flatten(F.transform("path", lambda x: F.when(x["id"].isNull(), spelled(x["start"])).otherwise(F.array(x["id"]))))
    return path.select("word", "places", F.when(F.exists("path", lambda x: x["id"].isNull()), ids).otherwise(F.col("path")["id"]).alias("ids"))


def _merged_spans(word: str, table: dict[str, tuple[float, int]]) -> list[tuple[int, int]]:
    """(Start, end) of a word's pieces by byte-pair merges: the best pair first, of equal ones the leftmost."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap: list[tuple[float, int, int, int]] = []

    def offer(start: int, middle: int, end: int) -> None:
        if found := table.get(word[start:end]):
            heapq.heappush(heap, (-found[0], start, middle, end))

    for k in range(size - 1):
        offer(k, k + 1, k + 2)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue  # one of the two has been joined to another since
        ends[start], ends[middle] = end, -1
        if start:
            offer(before[start], start, end)
        if end < size:
            before[end] = start
            offer(start, end, ends[end])
    return [(start, end) for start, end in enumerate(ends) if end > 0]


def _best_spans(word: str, table: dict[str, tuple[float, int]]) -> list[tuple[int, int]]:
    """(Start, end) of the pieces with the highest sum of scores; ties as in :func:`_viterbi`."""
    longest, unknown = max(map(len, table)), min(score for score, _ in table.values()) - 10
    totals, starts = [0.0], [0]
    for end in range(1, len(word) + 1):
        best, chosen = -float("inf"), end - 1
        for start in range(max(0, end - longest), end):
            found = table.get(word[start:end])
            if found or start == end - 1:
                total = totals[start] + (found[0] if found else unknown)
                if total > best:
                    best, chosen = total, start
        totals.append(best)
        starts.append(chosen)
    spans, end = [], len(word)
    while end:
        spans.append((starts[end], end))
        end = starts[end]
    return spans[::-1]


def encode_long_words(words: DataFrame, pieces: DataFrame, merges: bool = True) -> DataFrame:
    """The same as :func:`encode_words`, for few words of any length: the time hardly grows faster than a word."""
    rows = pieces.where("kind <> 'control'").collect()  # as many rows as the vocabulary has
    table = {r.piece: (r.score, r.id) for r in rows if r.kind == "text"}
    first_byte = min((r.id for r in rows if r.kind == "byte"), default=0)
    spans = _merged_spans if merges else _best_spans

    def ids(word: str) -> list[int]:
        out: list[int] = []
        for start, end in spans(word, table):
            found = table.get(word[start:end])
            out.extend([found[1]] if found else [first_byte + byte for byte in word[start:end].encode()])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 100):
            found = pa.array([ids(word) for word in batch["word"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["places"], found], ["word", "places", "ids"])

    words = words.select("word", "places")
    return words.mapInArrow(run, f"word string, places {words.dtypes[1][1]}, ids array<int>")


def _cuts(pieces: DataFrame) -> np.ndarray:
    """For each pair of bytes, whether a text may be cut between them.

    That holds where the second begins a character and no piece has the two side by
    side: pieces never cross such a cut.  Among others it holds in front of a blank.
    """
    cuts = np.ones((256, 256), bool)
    cuts[:, 0x80:0xC0] = False  # inside a character
    for (piece,) in pieces.where("kind = 'text'").select("piece").collect():  # as many rows as the vocabulary has
        data = piece.replace(BLANK, " ").encode()
        cuts[list(data[:-1]), list(data[1:])] = False
    return cuts


def _gather_blocks(docs: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Texts as numbers of the distinct parts that they consist of, in blocks of ``BLOCK_TEXTS`` texts at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(sliced(batches, BLOCK_TEXTS)):
            texts = pc.replace_substring(pc.fill_null(batch.column(1), ""), BLANK, " ")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
            begins = np.zeros(len(data), bool)
            for k in range(0, len(data) - 1, STEP):
                after = data[k + 1 : k + 1 + STEP]
                begins[k + 1 : k + 1 + STEP] = cuts[data[k : k + len(after)], after]
            begins[ends[:-1][np.diff(ends) > 0]] = True
            starts = np.flatnonzero(begins).astype(np.int32)
            del begins
            offsets = pa.py_buffer(np.append(starts, np.int32(len(data))))
            parts = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
            # The most frequent parts get the lowest numbers, which compress best.
            numbers = parts.indices.to_numpy()
            order = np.argsort(-np.bincount(numbers, minlength=len(parts.dictionary)), kind="stable")
            places = np.empty(len(order), "<u4")
            places[order] = np.arange(len(order))
            columns = [
                pa.array([(TaskContext.get().partitionId() << 32) + number]),
                pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(np.searchsorted(starts, ends))], pa.list_(pa.int32())),
                pa.array([pack_array(places[numbers])], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), parts.dictionary.take(pa.array(order))),
                pa.array([np.diff(np.append(starts, len(data))).max(initial=0)], pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "lengths", "tokens", "words", "longest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def _return_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``places`` and ``ids`` of words, rows for the blocks: many words' numbers, lengths and ids packed in each."""
    waiting: list[pa.Table] = []

    def packed() -> pa.RecordBatch:
        found = pa.concat_tables(waiting).sort_by([("block", "ascending"), ("number", "ascending")]).combine_chunks()
        waiting.clear()
        blocks, numbers = found["block"].to_numpy(), found["number"].to_numpy()
        ids = found["ids"].combine_chunks()
        lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
        ends, ids = np.concatenate([[0], np.cumsum(lengths)]), ids.flatten().to_numpy()
        begins = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
        rows = []
        for a, b in zip(begins, [*begins[1:], len(blocks)], strict=True):
            steps = np.diff(numbers[a:b], prepend=0)
            rows.append(pack_array(np.concatenate([steps, lengths[a:b], ids[ends[a] : ends[b]]]).astype("<u4")))
        sizes = np.diff(begins, append=len(blocks)).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(blocks[begins]), pa.array(sizes), pa.array(rows, pa.binary())], ["block", "n", "found"])

    for batch in batches:
        places = batch["places"]
        owners = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
        block, number = places.flatten().flatten()
        waiting.append(pa.table({"block": block, "number": number, "ids": batch["ids"].take(pa.array(owners))}))
        if sum(map(len, waiting)) >= RETURNED_WORDS:
            yield packed()
    if sum(map(len, waiting)):
        yield packed()
    release_memory()


def _returned(rows: pa.Table) -> pa.ListArray:
    """Ids of a block's words in the order of their numbers, from the rows of :func:`_return_ids`."""
    numbers, lengths, ids = [np.zeros(0, int)], [np.zeros(1, int)], [np.zeros(0, "<u4")]
    for n, data in zip(rows["n"].to_pylist(), rows["found"], strict=True):
        values = unpack_array(data.as_buffer(), "<u4")
        numbers.append(np.cumsum(values[:n]))
        lengths.append(values[n : 2 * n])
        ids.append(values[2 * n :])
    offsets = np.cumsum(np.concatenate(lengths)).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
    return found.take(pa.array(np.argsort(np.concatenate(numbers))))


def encode_texts(docs: DataFrame, pieces: DataFrame, merges: bool = True) -> DataFrame:
    """(``doc_id``, ``ids``): every text in piece ids, as the SentencePiece library gives them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Only distinct
    words go through the lattice: texts are gathered into blocks, each block's words
    are encoded with those of all others, and their ids come back to the block, which
    stays where it was written.
    A null or empty text has no ids; repeated rows are encoded alike; an empty
    table gives an empty result.  Stretches of over ``LONGEST_PART`` characters in which
    any two neighbours may be joined, such as a line of one letter, are encoded whole by
    :func:`encode_long_words`.
    """
    blocks = written_by(_gather_blocks(docs, _cuts(pieces)), "pieces", "block", compression="zstd")
    long = F.length("word") > LONGEST_PART

    def distinct(blocks: DataFrame, chosen: Column) -> DataFrame:
        words = blocks.select("block", F.posexplode("words").alias("number", "word")).where(chosen)
        # Few words repeat within a task: lists made before the shuffle would only be longer rows.
        words = words.withColumn("word", F.translate("word", " ", BLANK)).repartition("word")
        return words.groupBy("word").agg(F.collect_list(F.struct("block", "number")).alias("places"))

    rare = distinct(blocks.where(F.col("longest") > LONGEST_PART), long)
    encoded = encode_words(distinct(blocks, ~long), pieces, merges).union(encode_long_words(rare, pieces, merges))
    encoded = encoded.select("places", "ids").mapInArrow(_return_ids, "block long, n int, found binary")

    @releasing
    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        found = _returned(found)
        tokens = pa.array(unpack_array(row["tokens"], "<u4"))
        ids = found.take(tokens) if len(tokens) else pa.array([], pa.list_(pa.int32()))
        # Ends of the texts, first in words and then in ids.
        cuts = ids.offsets.to_numpy()[np.cumsum([0, *row["lengths"]])]
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.ListArray.from_arrays(cuts, ids.flatten())})

    return (
        blocks.select("block", "doc_ids", "lengths", "tokens")
        .groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(run, "doc_id long, ids array<int>")
    )


def _text(spelled: pa.BinaryArray) -> pa.StringArray:
    """Texts from their bytes, without the blank put before each."""
    try:
        return pc.replace_substring_regex(spelled.cast(pa.string()), r"\A ", "", max_replacements=1)
    except pa.ArrowInvalid:
        return pa.array([x.removeprefix(b" ").decode("utf-8", "replace") for x in spelled.to_pylist()], pa.string())


def decode_texts(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` with ``text`` from its ``ids``; control ids stand for nothing, and damaged bytes for U+FFFD.

    A text that held U+2581 itself has blanks there, as in the library.
    """
    table = [b""] * (1 + pieces.agg(F.max("id")).first()[0])
    for row in pieces.where("kind <> 'control'").collect():  # as many rows as the vocabulary has
        table[row.id] = bytes([int(row.piece[3:5], 16)]) if row.kind == "byte" else row.piece.replace(BLANK, " ").encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(table, pa.binary())
        for batch in sliced(batches, 500):
            ids = pc.fill_null(batch["ids"], pa.scalar([], batch["ids"].type))
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(ends, spelled.take(ids.flatten())), b"")
            yield pa.RecordBatch.from_arrays([*batch.columns, _text(texts)], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{fields}, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, with the CRC-32 of the text that they decode to."""
    pieces = read_pieces(spark)
    encoded = encode_texts(read_table(spark, root, "documents"), pieces)
    return decode_texts(encoded, pieces).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.crc32(F.encode("text", "UTF-8")).alias("decoded_crc32")
    )
