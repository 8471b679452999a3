"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, labelled_sample, read_table, sliced, utf8

FOLDS, HELD_OUT = 5, 0
PER_LABEL = 1500
GOOD_FROM = 0.3
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-")
OWN = 7


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with a word (one blank line if none), and the lines' lengths in bytes.

    A line has its number of words, their mean length, the share of words that
    repeat in the line, the shares of capitals, digits and symbols, and whether the
    same line came before.
    """
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        rows.append(
            (
                min(np.log1p(n) / 4, 2.0),
                min(size / n / 10, 3.0),
                1 - len(set(words)) / n,
                1 - len(line.translate(None, UPPER)) / size,
                1 - len(line.translate(None, DIGITS)) / size,
                min((size - len(line.translate(None, SYMBOLS))) / n, 3.0),
                float(line in seen),
            )
        )
        seen.add(line)
        sizes.append(size)
    if not rows:
        return np.zeros((1, OWN), np.float32), np.ones(1, np.float32)
    return np.array(rows, np.float32), np.array(sizes, np.float32)


class Lines:
    """Lines of many documents side by side: the k-th lines of all documents that have one follow each other.

    A pass over the longest document's lines then serves all documents at once.
    """

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]]):
        counts = np.array([len(sizes) for _, sizes in documents])
        self.order = np.argsort(-counts, kind="stable")
        counts = counts[self.order]
        # Documents are in descending order of length, so those with a k-th line come first.
        self.active = len(counts) - np.searchsorted(counts[::-1], np.arange(1, counts[0] + 1))
        self.starts = np.concatenate([[0], np.cumsum(self.active)])
        self.document = np.concatenate([np.arange(n) for n in self.active])
        step = np.repeat(np.arange(len(self.active)), self.active)
        own = np.vstack([features for features, _ in (documents[k] for k in self.order)])
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        place = first[self.document] + step
        before, after = step > 0, step + 1 < counts[self.document]
        near = lambda there, shift: np.where(there[:, None], own[place + shift * there], 0)
        edges = np.column_stack([~before, ~after, np.ones(len(place))])
        self.features = np.hstack([own[place], near(before, -1), near(after, 1), edges]).astype(np.float64)
        self.sizes = np.concatenate([sizes for _, sizes in (documents[k] for k in self.order)])[place]

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and expected number of moves between labels (forward-backward)."""
        local = np.exp(np.stack([-scores / 2, scores / 2], axis=1).clip(-300, 300))
        step = np.exp(moves)
        forward, backward = np.empty_like(local), np.ones_like(local)
        pairs = np.zeros((2, 2))
        for k, n in enumerate(self.active):
            here = slice(self.starts[k], self.starts[k] + n)
            made = local[here]
            if k:
                made = made * (forward[self.starts[k - 1] : self.starts[k - 1] + n] @ step)
            forward[here] = made / made.sum(axis=1, keepdims=True)
        for k in range(len(self.active) - 1, 0, -1):
            n = self.active[k]
            here, last = slice(self.starts[k], self.starts[k] + n), slice(self.starts[k - 1], self.starts[k - 1] + n)
            ahead = local[here] * backward[here]
            made = ahead @ step.T
            joint = forward[last][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[last] = made / made.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def by_document(self, good: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' chances for each document, in the order given."""
        n = len(self.order)
        mean = np.bincount(self.document, good * self.sizes, n) / np.bincount(self.document, self.sizes, n)
        out = np.empty(n)
        out[self.order] = mean
        return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features, scores of moves between labels, and the scale from mean chance to document score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Chance from 0 to 1 that each document is good."""
        lines = Lines(documents)
        good, _ = lines.marginals(lines.features @ self.weights, self.moves)
        return 1 / (1 + np.exp(-(self.slope * lines.by_document(good) + self.offset)))


def fit_chain(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 150) -> QualityModel:
    """Fit the field to documents whose every line takes the document's label.

    The log-likelihood, less a small penalty on the weights, is climbed with the
    forward-backward gradient; each document counts once however many lines it
    has.  A logistic curve then maps the length-weighted mean chance to the label.
    """
    lines = Lines(documents)
    truth = labels[lines.order][lines.document].astype(float)
    share = 1 / np.bincount(lines.document)[lines.document]
    weights, moves = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    stays = np.zeros((2, 2))
    for label in (0, 1):
        stays[label, label] = ((truth == label).sum()) - (labels == label).sum()
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    size = [np.zeros_like(weights), np.zeros_like(moves)]
    for turn in range(1, rounds + 1):
        good, pairs = lines.marginals(lines.features @ weights, moves)
        slopes = [
            lines.features.T @ ((truth - good) * share) / len(labels) - 1e-4 * weights,
            (stays - pairs) / max(stays.sum(), 1) - 1e-2 * moves,
        ]
        for k, (value, slope) in enumerate(zip((weights, moves), slopes, strict=True)):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.99 * size[k] + 0.01 * slope**2
            value += 0.1 * (speed[k] / (1 - 0.9**turn)) / (np.sqrt(size[k] / (1 - 0.99**turn)) + 1e-8)
    good, _ = lines.marginals(lines.features @ weights, moves)
    mean = lines.by_document(good)
    slope, offset = 1.0, 0.0
    for _ in range(500):
        miss = labels - 1 / (1 + np.exp(-(slope * mean + offset)))
        slope, offset = slope + 2 * ((miss * mean).mean() - 1e-3 * slope), offset + 2 * miss.mean()
    return QualityModel(weights, moves, float(slope), float(offset))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Fit the field on at most ``per_label`` documents of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or
    1); null labels teach nothing.  Features are made where the texts are.  Without
    both labels there is nothing to tell apart, and every document scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1000):
            made = [line_features(text or b"") for text in batch["text"].to_pylist()]
            parts = [pa.array([x[k].tobytes() for x in made], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *parts], ["doc_id", "label", "own", "sizes"])

    classes = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = labelled_sample(docs.select("doc_id", utf8(F.col("text")).alias("text")), classes, per_label)
    rows = sample.mapInArrow(run, "doc_id long, label int, own binary, sizes binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.own))
    marks = np.array([r.label for r in rows])
    if len(set(marks)) < 2:
        return QualityModel(np.zeros(3 * OWN + 3), np.zeros((2, 2)), 0.0, 0.0)
    made = [(np.frombuffer(r.own, np.float32).reshape(-1, OWN), np.frombuffer(r.sizes, np.float32)) for r in rows]
    return fit_chain(made, marks)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(``doc_id``, ``score``): chance from 0 to 1 that each document is good, from its whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null, empty or
    blank text is scored as one blank line; repeated rows score alike; an empty
    table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2000):
            made = model.scores([line_features(text) for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made)], ["doc_id", "score"])

    return docs.select("doc_id", utf8(F.col("text"))).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that has seen no label of the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
