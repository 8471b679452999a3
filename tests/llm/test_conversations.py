"""Conversation repair against a shortest-path search; all chat turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from vitalis.llm import conversations

NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _searched(rows):
    """The cheapest repair, found edit by edit."""
    rows = [(turn, *(" " if x is None else x for x in words)) for turn, *words in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "-", ())], set()
    while True:
        cost, audit, place, state, out = heapq.heappop(queue)
        if place == len(rows) and state in "-a":
            break
        if (place, state) in done:
            continue
        done.add((place, state))
        for after in NEXT[state].replace("s", ""):
            heapq.heappush(queue, (cost + 2, audit + "I", place, after, (*out, (NAMES[after], ""))))
        if place == len(rows):
            continue
        _, role, text = rows[place]
        heapq.heappush(queue, (cost + 3, audit + "D", place + 1, state, out))
        if faults[place] in ("blank", "duplicate"):
            continue
        cut = faults[place] == "truncated"
        for after in NEXT[state]:
            if role[:1] == after:
                heapq.heappush(queue, (cost + cut, audit + "K", place + 1, after, (*out, (role, text))))
            elif after != "s":
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", place + 1, after, (*out, (NAMES[after], text))))
    turns = [turn for turn, *_ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(11)
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Hello.", "Yes!", "and then", "Why? ", "", " \n", None, "é.", "end. "]
    chats = {}
    for conv_id in range(120):
        turns = range(pick.randint(1, 9))
        chats[conv_id] = [(pick.choice([t, t, t, t + 3, None]), pick.choice(roles), pick.choice(texts) or pick.choice(texts)) for t in turns]
    chats[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    chats[500] = [(t, pick.choice(roles), f"{t % 150}{pick.choice('.a')}") for t in range(400)]
    chats[501] = [(t, "user", f"{t}.") for t in range(200)]
    return chats


def _repaired(spark, chats, ids=()):
    rows = [(k, *turn, 1, "x") for k, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at long, piece string").repartition(5)
    named = spark.createDataFrame([(k, 1) for k in ids], "conv_id long, kind long") if ids else None
    found = conversations.repair_conversations(turns, named).collect()
    assert len(found) == len({row.conv_id for row in found})
    return {row.conv_id: tuple(row)[1:] for row in found}


def test_repair_equals_search(spark, made_up):
    assert _repaired(spark, made_up) == {k: _searched(turns) for k, turns in made_up.items()}


def test_long_conversations_are_joined_from_pieces(spark, made_up, monkeypatch):
    """Pieces of seven turns in small batches give the same repair as whole conversations."""
    monkeypatch.setattr(conversations, "PIECE_TURNS", 7)
    batches = conversations._summed

    def small(rows):
        conversations.PIECE_TURNS, conversations.BATCH_TURNS = 7, 20
        return batches(rows)

    monkeypatch.setattr(conversations, "_summed", small)
    assert _repaired(spark, made_up) == {k: _searched(turns) for k, turns in made_up.items()}


def test_conversations_without_turns(spark):
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    found = _repaired(spark, {1: [(0, "user", "Hi.")]}, ids=[1, 2, 2])
    assert found[2] == nothing and found[1][5:7] == (2, "KI") and len(found) == 2
    assert _repaired(spark, {}) == {}


def test_grammar_gives_back_its_sequences():
    pick = random.Random(4)
    sequences = [bytes(pick.choices(range(pick.choice([1, 2, 9])), k=pick.randint(1, 60))) for _ in range(80)]
    rules, short = conversations.repair_rules(sequences, 2)

    def spelled(symbol):
        return [symbol] if symbol < 9 else [x for part in rules[symbol - 9] for x in spelled(part)]

    assert rules and [bytes(x for symbol in some for x in spelled(symbol)) for some in short] == sequences
    assert sum(map(len, short)) < sum(map(len, sequences)) / 2
