"""The filters' audit against a direct count over every order; all rows are made up for the test."""

import collections
import itertools
import random

import pytest

from vitalis.llm import filter_audit


def _failed(text):
    words = [w for w in text.translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }
    return {letter for letter, failed in tests.items() if failed}


def _expected(docs, labels):
    rows = []
    for doc_id, text, lang in docs:
        here = 1 << 70 if doc_id is None else doc_id
        copied = any((t or "") == (text or "") and k is not None and k < here for k, t, _ in docs)
        own = [x for x in labels if x[0] == doc_id and doc_id is not None]
        rows.append((lang or "", _failed(text or "") | ({"E"} if copied else set()), any(q == 1 for _, q, _ in own), any(t == 1 for *_, t in own)))
    found = {}
    removed_by = collections.Counter()
    for part in {row[0] for row in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [row for row in rows if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                counts = [sum(letter in row[1] for row in gone), sum(row[1] == {letter} for row in left + gone)]
                left = [row for row in left if letter not in row[1]]
                gone += removed
                found[part, order, step] = (len(left), len(removed), *counts, sum(r[2] for r in removed), sum(r[3] for r in removed))
                removed_by[part, letter] += len(removed)
    return {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "Aé" * 9, " ".join(words), " ".join(words) + " | ", " ".join(["ab", "Cd"] * 200), "x " * 199, "x\x0by " * 100]
    texts += [" ".join(pick.choices(words[: pick.choice([9, 400])], k=pick.randint(190, 260))) + pick.choice(["", "$", "A" * 50]) for _ in range(30)]
    docs = [(k, pick.choice(texts), pick.choice(["en", "fr", None, ""])) for k in range(150)]
    docs += [docs[7], (None, texts[4], "en"), (None, "only here", "en"), (None, "only here", "en"), (7, "x", "fr")]
    labels = [(k, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for k in range(0, 160, 2)] + [(4, 1, 0), (None, 1, 1)]
    return docs, labels


def _audit(spark, docs, labels):
    docs = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, failed int")
    labels = spark.createDataFrame([(*x, "x") for x in labels], "doc_id long, quality int, toxic int, digest string")
    return filter_audit.audit_filters(docs.repartition(3), labels)


def test_every_order_equals_a_direct_count(spark, made_up):
    rows = _audit(spark, *made_up).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[name] for name in [*filter_audit.METRICS, "shapley"]) for r in rows}
    assert len(found) == len(rows) and found == _expected(*made_up)


def test_many_languages_are_dealt_out_to_several_recursions(spark, made_up, monkeypatch):
    monkeypatch.setattr(filter_audit, "PARTS_AT_ONCE", 1)
    rows = _audit(spark, *made_up).collect()
    assert len(rows) == 3 * 600 and {r.part for r in rows} == {"", "en", "fr"}


def test_long_texts_are_counted_word_by_word(monkeypatch):
    text = b"a b\x0bc  a \n" * 50
    whole = filter_audit._word_counts(text)
    monkeypatch.setattr(filter_audit, "LONG_BYTES", 10)
    assert filter_audit._word_counts(text) == whole == (200, 3)
    assert filter_audit._word_counts(b" " * 20) == (0, 0)


def test_no_documents(spark):
    assert _audit(spark, [], []).count() == 0
