"""From raw documents to packed training sequences: filter, deduplicate, trim and pack.

Every stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and returns those it keeps; the last returns the packed
pieces.  ``run`` writes each stage's result once and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import read_table, written
from vitalis.llm.language_id import fit_languages, identify_languages
from vitalis.llm.packing import pack_documents, read_vocabulary
from vitalis.llm.quality_rules import quality_verdicts
from vitalis.llm.repeats import remove_repeats
from vitalis.llm.simhash import simhash_groups


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; short, repetitive and symbol-laden ones go.

    A null or empty text is short.  Repeated rows are judged alike.
    """
    return quality_verdicts(docs, keep_documents=True).where("kept").select("document.*")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the table's own labels; those without letters or unlike all of them go.

    A null or empty text has no letters.  Repeated rows are judged alike.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")  # names may clash with new ones
    found = identify_languages(docs.select("text", own), fit_languages(docs)).where("lang_accepted")
    return found.select("text", "document.*").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id count as one document; rows without an id stay.
    """
    copies = written(simhash_groups(docs).where("doc_id <> component_id").select("doc_id").distinct(), "pipeline")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def new_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go, null texts too.

    ``n_chars`` is counted anew where the table has it.  Rows that share an id keep
    what they have in common.
    """
    left = remove_repeats(docs).where(F.length("text") > 0)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences; repeated rows are packed like any others."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_text),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
