"""Repair of chat conversations into alternating turns by the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
ENDINGS = ".!?"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

PIECE_TURNS = 1 << 14  # longer conversations are summed up piece by piece
BATCH_TURNS = 1 << 17  # turns whose grammar is learned together
MIN_USES = 4  # a pair that occurs less often gets no rule
OUTPUT_ROWS = 5000

PIECE = (
    "blank: long, duplicate: long, truncated: long, illegal: long, turns: long, first_turn: long, last_turn: long, "
    "first_role: string, last_role: string, costs: array<long>, audits: array<string>"
)
RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

PIECE_KINDS = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
PIECE_TYPE = pa.struct([(name, PIECE_KINDS[kind]) for name, kind in (field.split(": ") for field in PIECE.split(", "))])

# A transfer has, for each state before and after some turns, the least cost of edits between the two
# and their audit, or None.  The state is the role before: nothing, system, user or assistant.
# An audit is a rope: one letter, or a pair of ropes.  So rules share the audits of their parts.
STATES = "-sua"
Transfer = list[tuple[int, "str | tuple"] | None]


def _letters(rope: str | tuple) -> Iterator[str]:
    """The rope's letters from left to right."""
    todo = [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, tuple):
            todo += part[::-1]
        elif part:
            yield part


def _better(one: tuple | None, other: tuple | None) -> tuple | None:
    """The cheaper entry; at equal cost the one whose audit comes first.

    Of two audits of the same turns at equal cost none begins the other: the rest
    could only be insertions, which cost something.
    """
    if one is None or other is None or one[0] != other[0]:
        return min(filter(None, (one, other)), key=lambda x: x[0], default=None)
    return next((one if a < b else other for a, b in zip(_letters(one[1]), _letters(other[1]), strict=False) if a != b), one)


def joined(first: Transfer, second: Transfer) -> Transfer:
    """Min-plus product: the transfer of two stretches of turns, one behind the other."""
    out: Transfer = [None] * 16
    for before in range(4):
        for between in range(4):
            left = first[4 * before + between]
            if left is None:
                continue
            for after in range(4):
                right = second[4 * between + after]
                if right is not None:
                    at = 4 * before + after
                    both = (left[0] + right[0], (left[1], right[1]) if left[1] and right[1] else left[1] or right[1])
                    out[at] = _better(out[at], both)
    return out


def _edge(moves: dict[tuple[str, str], tuple[int, str]]) -> Transfer:
    return [moves.get((before, after)) for before in STATES for after in STATES]


# Inserting a user turn goes anywhere but behind a user, an assistant turn only behind a user.
STAY = {(state, state): (0, "") for state in STATES}
INSERTED = _edge(
    STAY
    | {(state, "u"): (INSERT_COST, "I") for state in "-sa"}
    | {(state, "a"): (2 * INSERT_COST, ("I", "I")) for state in "-s"}
    | {("u", "a"): (INSERT_COST, "I")}
)


@cache
def turn_transfer(symbol: int) -> Transfer:
    """Transfer of one turn and of insertions before it.

    Symbol 0 is a turn that must go; 1 to 8 are a role (system, user, assistant,
    other) and whether the text is cut off.
    """
    moves = {(state, state): (DELETE_COST, "D") for state in STATES}
    if symbol:
        role, cut = "sua-"[(symbol - 1) // 2], TRUNCATED_COST * ((symbol - 1) % 2)
        for before, after in [("-", "s"), ("-", "u"), ("s", "u"), ("a", "u"), ("u", "a")]:
            if role == after:
                moves[before, after] = (cut, "K")
            elif after != "s":
                moves[before, after] = (REROLE_COST + cut, "R")
    return joined(INSERTED, _edge(moves))


def repair_rules(sequences: list[bytes], min_uses: int = MIN_USES) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: the most frequent pair of neighbours becomes a symbol, again and again.

    Returns the rules, of which number k stands for symbol ``9 + k``, and the
    sequences in the symbols that are left.
    """
    text = np.concatenate([np.frombuffer(s + b"\xff", np.uint8) for s in sequences]).astype(np.int64)
    text[text == 255] = -1  # ends a sequence
    rules: list[tuple[int, int]] = []
    while True:
        size = 9 + len(rules)
        inside = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
        pairs = text[inside] * size + text[inside + 1]
        found, uses = np.unique(pairs, return_counts=True)
        if not len(found) or uses.max() < min_uses:
            break
        left, right = divmod(int(found[uses.argmax()]), size)
        at = inside[pairs == found[uses.argmax()]]
        if left == right:  # in a run of equal symbols only every other pair can be taken
            begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
        rules.append((left, right))
    ends = np.flatnonzero(text < 0)
    return rules, [part[part >= 0].tolist() for part in np.split(text, ends + 1)[:-1]]


def sequence_transfers(sequences: list[bytes]) -> dict[bytes, Transfer]:
    """Transfer of every distinct sequence of turns; one product for each rule serves all that hold it."""
    distinct = sorted(set(sequences))
    rules, short = repair_rules(distinct)
    known = [turn_transfer(symbol) for symbol in range(9)]
    for left, right in rules:
        known.append(joined(known[left], known[right]))

    def whole(symbols: list[int]) -> Transfer:
        parts = [known[symbol] for symbol in symbols]
        while len(parts) > 1:  # neighbours first, so that ropes stay flat
            parts = [joined(*two) if len(two) == 2 else two[0] for two in batched(parts, 2)]
        return parts[0]

    return dict(zip(distinct, map(whole, short), strict=True))


def _marked(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, turn, initial, fault, symbol) of every row; the first fault counts."""
    last = None
    for conv_id, at, turn, role, digest, ending, first_at in rows:
        here = (conv_id, at, role, digest)
        if not ending:
            fault = "blank"
        elif here == last or (first_at is not None and at > first_at):
            fault = "duplicate"
        else:
            fault = None if ending in ENDINGS else "truncated"
        last = here
        gone = fault in ("blank", "duplicate")
        yield conv_id, turn, role[:1], fault, 0 if gone else 1 + 2 * ("sua".find(role[:1] or "-") % 4) + (fault is not None)


def _piece(rows: tuple[tuple, ...]) -> dict:
    """Counts over neighbouring turns of one conversation."""
    _, turns, roles, faults, _ = zip(*rows, strict=True)
    known = [turn for turn in turns if turn is not None]
    return {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")} | {
        "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False)),
        "turns": len(set(known)),
        "first_turn": known[0] if known else None,
        "last_turn": known[-1] if known else None,
        "first_role": roles[0],
        "last_role": roles[-1],
    }


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of conversations, in order, from rows sorted by conversation and turn."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    pieces = (some for _, own in groupby(_marked(rows), key=lambda row: row[0]) for some in batched(own, PIECE_TURNS))
    place = TaskContext.get().partitionId() << 40
    waiting, size = [], 0

    def flush() -> pa.RecordBatch:
        nonlocal place
        sequences = [bytes(row[4] for row in piece) for piece in waiting]
        transfers = sequence_transfers(sequences)
        texts = {
            s: {"costs": [x and x[0] for x in t], "audits": [x and "".join(_letters(x[1])) for x in t]} for s, t in transfers.items()
        }
        found = [_piece(piece) | texts[s] for piece, s in zip(waiting, sequences, strict=True)]
        places = range(place, place + len(waiting))
        place += len(waiting)
        columns = [pa.array([piece[0][0] for piece in waiting], pa.int64()), pa.array(places, pa.int64()), pa.array(found, PIECE_TYPE)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "at", "piece"])

    for piece in pieces:
        waiting.append(piece)
        size += len(piece)
        if size >= BATCH_TURNS:
            yield flush()
            waiting, size = [], 0
    if waiting:
        yield flush()


def _folded(pieces: list[dict]) -> dict:
    """One conversation's counts and its cheapest audit from its pieces in order."""
    out = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal"], 0)
    state: Transfer = [(0, ""), None, None, None] + [None] * 12
    turns, first, last, role = 0, None, None, None
    for piece in pieces:
        for name in ("blank", "duplicate", "truncated", "illegal"):
            out[name] += piece[name]
        out["illegal"] += role is not None and role + piece["first_role"] not in LEGAL
        role = piece["last_role"]
        if piece["turns"]:
            turns += piece["turns"] - (piece["first_turn"] == last)
            first, last = piece["first_turn"] if first is None else first, piece["last_turn"]
        costs, audits = piece["costs"], piece["audits"]
        state = joined(state, [None if cost is None else (cost, audit) for cost, audit in zip(costs, audits, strict=True)])
    state = joined(state, INSERTED)
    cost, audit = _better(state[STATES.index("-")], state[STATES.index("a")])
    if first is not None:
        out["gaps"] = last - first + 1 - turns
    return out | {"cost": cost, "audit": "".join(_letters(audit))}


def edited_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation, from its turns in order."""
    before = "-"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        before = role[0]
        yield role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its pieces followed by its turns; texts are hashed as they pass."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)

    def results() -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            kinds = groupby(own, key=lambda row: row[1])
            kind, some = next(kinds)
            if kind == 0:  # only says that the conversation exists
                kind, some = next(kinds, (None, ()))
            found = _folded([row[2] for row in some])
            digest, between = hashlib.sha256(), ""
            for _, turns in kinds:
                for role, text in edited_turns(found["audit"], ((row[3], row[4]) for row in turns)):
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield {"conv_id": conv_id, **found, "repaired_sha256": digest.hexdigest()}

    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])
    for some in batched(results(), OUTPUT_ROWS):
        yield pa.RecordBatch.from_pylist(list(some), kinds)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make its turns alternate.

    A repaired conversation is empty or an optional system turn followed by pairs of
    user and assistant.  Edits: Keep a turn (0), Rerole it to user or assistant (2),
    Delete it (3), Insert an empty one (2).  Turns without text and turns whose role
    and text came before must go; keeping one that does not end in ``.``, ``!`` or
    ``?`` costs 1.  ``audit`` has the edits' initials, of equally cheap ones those
    that sort first; ``repaired_sha256`` is the hash of the lines ``role:text``.

    Sequences of turns are compressed by a Re-Pair grammar that the conversations of
    a task share.  Each rule is solved once, from state to state, and a conversation
    joins the rules it consists of.  Long conversations are dealt out in ranges of
    turns for this; only the hash, which cannot be split, reads the texts of a
    conversation one after another, without holding them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns without a number come first, equal numbers go by role and text
    hash, and a null role or text counts as one blank.  Rows without ``conv_id`` form
    one conversation.  Ids of ``conversations`` that have no turns get zeros and an
    empty audit.  Empty tables give an empty result.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(np.iinfo(np.int64).min)).alias("at"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )
    short = rows.select("conv_id", "at", "turn", "role", "digest", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("ending"))
    repeats = (
        short.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1")
    ).select(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest")], "first_at")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    order = ["conv_id", "at", "role", "digest"]
    pieces = (
        short.join(repeats, same, "left")
        .select("conv_id", "at", "turn", "role", "digest", "ending", "first_at")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_summed, f"conv_id long, at long, piece struct<{PIECE}>")
        .withColumn("kind", F.lit(1))
    )
    every = pieces.unionByName(rows.drop("turn").withColumn("kind", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct().withColumn("kind", F.lit(0))
        every = every.unionByName(ids, allowMissingColumns=True)
    return (
        every.repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", "at", "role", "digest")
        .select("conv_id", "kind", "piece", "role", "text")
        .mapInArrow(_repaired, RESULT)
    )
