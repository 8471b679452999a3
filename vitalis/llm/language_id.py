"""Language identification by nearest centroid over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .common import fold, labelled_sample, read_table, sliced

FOLDS, HELD_OUT = 4, 2
PER_LANGUAGE = 400
CENTROIDS = 3
GRAMS = (1, 2, 3)
DIMENSIONS = 1 << 14
STEP = 1 << 20
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of UTF-8 bytes occurs in a text's letters, other characters being one blank."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    data = np.where(letter, data, 32)[keep].astype(np.uint32)
    counts = np.zeros(DIMENSIONS, np.int64)
    for begin in range(0, len(data), STEP):
        part = data[begin : begin + STEP + max(GRAMS) - 1]
        code = np.zeros(len(part), np.uint32)
        for size in range(1, max(GRAMS) + 1):
            code = code[: len(part) - size + 1] * np.uint32(257) + part[size - 1 :] + np.uint32(1)
            if size in GRAMS:
                slots = (code * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
                counts += np.bincount(slots[:STEP], minlength=DIMENSIONS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and least similarity of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit TF-IDF vectors of rows of n-gram counts."""
        made = np.log1p(counts).astype(np.float32) * self.weights
        return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-12)

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to the nearest centroid, and whether that is near enough, for each row."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = cosines[np.arange(len(best)), best]
        return [self.languages[k] for k in best], score, score >= self.floors[best]


def _clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of up to ``clusters`` groups of unit vectors, each started from the vector least like the others."""
    centres = vectors.mean(axis=0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-12)
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) for k in range(len(centres)) if (own == k).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit the centroids on at most ``per_language`` documents of each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null language teach
    nothing.  The n-gram counts are made where the texts are; the fit itself runs
    on the bounded sample of count vectors.  A prediction is rejected where its
    similarity is below half of what nearly all training texts of that language have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 500):
            made = [gram_counts(text or "") for text in batch["text"].to_pylist()]
            used = [np.flatnonzero(counts) for counts in made]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["label"],
                    pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                    pa.array([m[u].astype("<u4").tobytes() for m, u in zip(made, used, strict=True)], pa.binary()),
                ],
                ["label", "slots", "counts"],
            )

    classes = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, classes, per_language).mapInArrow(run, "label string, slots binary, counts binary")
    rows = sorted((r for r in sample.collect() if len(r.slots) > 0), key=lambda r: (r.label, r.slots, r.counts))
    counts = np.zeros((len(rows), DIMENSIONS), np.float32)
    for k, row in enumerate(rows):
        counts[k, np.frombuffer(row.slots, "<u2")] = np.frombuffer(row.counts, "<u4")
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(1)
    plain = LanguageModel(weights, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    vectors, labels = plain.vectors(counts), np.array([r.label for r in rows])
    centres, names, floors = [], [], []
    for language in sorted(set(labels)):
        own = vectors[labels == language]
        made = _clustered(own, centroids)
        floors += [0.5 * float(np.quantile((own @ made.T).max(axis=1), 0.01))] * len(made)
        centres.append(made)
        names += [language] * len(made)
    return LanguageModel(weights, np.vstack(centres) if centres else plain.centroids, names, np.array(floors))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` from each whole text.

    Columns of ``docs`` that have one of these names are replaced.  ``lang_pred`` is
    ``und``, with score 0 and not accepted, where the text is null or has no
    letter, or where the model knows no language.  Otherwise it is the language of
    the nearest centroid, accepted if that is near enough.
    """
    new = ["lang_pred", "lang_score", "lang_accepted"]
    docs = docs.drop(*new)
    spread = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages, centroids and dimensions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = spread.value
        for batch in sliced(batches, 250):
            texts = batch["text"].to_pylist()
            names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            spoken = [k for k, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
            if spoken:
                found, score, near = model.predict(np.array([gram_counts(texts[k]) for k in spoken]))
                scores[spoken], accepted[spoken] = np.clip(score, 0, 1), near
                for k, name in zip(spoken, found, strict=True):
                    names[k] = name
            columns = [*batch.columns, pa.array(names), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    kinds = (StringType(), DoubleType(), BooleanType())
    return docs.mapInArrow(run, StructType([*docs.schema, *map(StructField, new, kinds)]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that has seen no document of the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )
