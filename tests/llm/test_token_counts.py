"""Token counts against the tokenizer over whole texts; all rows are made up for the test."""

import collections
import random

import pytest
from tokenizers import Tokenizer

from vitalis.llm import token_counts
from vitalis.llm.packing import read_vocabulary


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    words = ["alpha", "beta's", "the", "of", "ÉTÉ", "naïve", "x1", "2048", "é", "don't", "<|endoftext|>", "<|ENDOFTEXT|>", "☃", "|", "a.b,c", "\x00"]
    texts = [None, "", " \n\t ", "a", "x" * 5000, " ".join(pick.choices(words, k=6000)), "<|startoftext|>a<|endoftext|>"]
    texts += ["".join(w + pick.choice([" ", "\n", "", " "]) for w in pick.choices(words, k=pick.randint(1, 80))) for _ in range(60)]
    return [*enumerate(texts), (3, "a"), (3, "another text"), (None, "a b"), (None, "a b")]


@pytest.mark.parametrize("common", [0, 8, token_counts.COMMON_PARTS])
def test_counts_equal_the_tokenizer(spark, rows, common):
    """Whether parts are summed in place or joined, every row gets the tokenizer's own count."""
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, pieces long, part string").repartition(3)
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = collections.Counter()
    for doc_id, text in rows:
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), tokens, tokens > 2048] += 1
    found = token_counts.count_tokens(docs, read_vocabulary(), common_parts=common)
    assert collections.Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(docs.where("false"), read_vocabulary(), common_parts=common).count() == 0


def test_most_frequent_parts_are_bounded(spark):
    parts = spark.createDataFrame([(f"p{k}", 1 + k // 10, 1) for k in range(100)], "part string, occurs long, pieces long")
    for bound in (0, 5, 35, 1000):
        taken = token_counts._most_frequent(parts, bound)["part"].to_pylist()
        assert len(taken) <= bound and all(f"p{k}" in taken for k in range(100 - len(taken), 100))
