"""Quality rules whose limits follow each language and source instead of fixed cutoffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, read_table, written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# A limit is this multiple of the rate that three in four documents of the group stay below.
TIMES = {"symbol_rate": 15.0, "dup_line_rate": 3.5, "repeat_rate": 14.0, "word_length": 1.4}
USUAL = 0.75
# A window found twice covers up to six words; a single find must not count against a text.
ONE_REPEAT = 2 * WINDOW_WORDS
# How many documents the wider group counts for when a group's own rate is mixed with it.
PRIOR = 100
SKETCH_K = 400
GROUP = ["lang", "source"]


def _repeated(spots: Column) -> Column:
    """Words that lie in a window found twice or more; ``spots`` has (hash, place) in order, or is empty."""
    same = F.filter(
        spots,
        lambda x, i: ((i > 0) & (F.get(spots, i - 1)["hash"] == x["hash"])) | (F.get(spots, i + 1)["hash"] == x["hash"]),
    )
    places = F.flatten(F.transform(same, lambda x: F.sequence(x["place"], x["place"] + (WINDOW_WORDS - 1))))
    return F.size(F.array_distinct(places))


def text_measures(docs: DataFrame) -> DataFrame:
    """(``document``, measures): each row as a struct, and what the rules count in its ``text``.

    Measures: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier line) and ``n_repeat_words`` (words in three-word
    windows found twice or more in the text).  A null text has no words.  All is
    computed inside the row, without a shuffle; windows are compared by 64-bit
    hash, and sorted only in texts where one repeats.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW_WORDS))),
    )
    counted = split.select(
        "document",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW_WORDS, windows).otherwise(F.expr("array()").cast("array<bigint>")).alias("windows"),
    )
    spots = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    sorted_ = counted.withColumn(
        "windows",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), spots).otherwise(
            F.expr("array()").cast("array<struct<hash:bigint,place:int>>")
        ),
    )
    return sorted_.withColumn("n_repeat_words", _repeated(F.col("windows")).cast("long")).drop("windows")


def _limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every rate for each language and source.

    One quantile sketch per group and rate is built with partial aggregation, so a
    source with a third of all rows is summed up where its rows lie.  Sketches merge
    into those of each language and of all documents.  A language's usual rate is
    the geometric mean of its own and that of all documents, weighted by the number
    of its documents against ``PRIOR``; a group's is mixed with its language's in the
    same way.  So small groups lean on wider ones, and no limit jumps when one more
    document arrives.
    """
    groups = measured.groupBy(*GROUP).agg(
        F.lit(0).alias("everything"), F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in TIMES)
    )
    # One row for each language and source, written so that the levels below don't read the documents again.
    groups = chosen = written(groups, "quality")
    for wider in ("lang", "everything"):
        merged = groups.groupBy(F.col(wider).alias(f"_{wider}")).agg(
            F.sum("n").alias(f"n_{wider}"), *(F.kll_merge_agg_double(m, SKETCH_K).alias(f"{m}_{wider}") for m in TIMES)
        )
        chosen = chosen.join(merged, F.col(wider).eqNullSafe(F.col(f"_{wider}")))

    def usual(sketch: str) -> Column:
        return F.ln(F.kll_sketch_get_quantile_double(sketch, F.lit(USUAL)))

    def mixed(own: Column, n: str, wide: Column) -> Column:
        return (F.col(n) * own + PRIOR * wide) / (F.col(n) + PRIOR)

    out = [F.col(g).alias(f"group_{g}") for g in GROUP]
    for m, times in TIMES.items():
        language = mixed(usual(f"{m}_lang"), "n_lang", usual(f"{m}_everything"))
        out.append((times * F.exp(mixed(usual(m), "n", language))).alias(f"{m}_limit"))
    return chosen.select(*out)


def quality_verdicts(docs: DataFrame, keep_documents: bool = False) -> DataFrame:
    """Measures of every document and whether the rules keep it.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  Returns one row per
    row of ``docs``: ``doc_id``, the measures of :func:`text_measures`,
    ``base_failed`` (fewer than 50 words, or more than half of them repeated) and
    ``kept``; with ``keep_documents`` also ``document``, the whole input row.
    A document that passes the base check is kept unless a rate lies above the
    limit of its language and source, which such documents alone decide.  To every
    count of symbols, repeated lines and repeated words one more find is added, so
    that no rate is zero and a limit never forbids the first find in a long text.  Null languages and sources are groups like
    any other; a null, empty or blank text has no words and fails the base check;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    own = F.col("document") if keep_documents else F.struct(*(F.col(f"document.{c}") for c in ("doc_id", *GROUP)))
    measured = text_measures(docs).select(
        own.alias("document"),
        *(f"document.{g}" for g in GROUP),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_symbols") + 1) / (F.col("n_words") + 1)).alias("symbol_rate"),
        ((F.col("n_dup_lines") + 1) / (F.col("n_lines") + 1)).alias("dup_line_rate"),
        ((F.col("n_repeat_words") + ONE_REPEAT) / (F.col("n_words") + ONE_REPEAT)).alias("repeat_rate"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
    )
    measured = written(measured, "quality")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for m in TIMES:
        within = within & (F.col(m) <= F.coalesce(f"{m}_limit", F.lit(float("inf"))))
    same = [F.col(g).eqNullSafe(F.col(f"group_{g}")) for g in GROUP]
    # Written first: where the groups are few, their known size lets the documents stay where they are.
    return measured.join(written(_limits(measured.where(~base)), "quality"), same, "left").select(
        *(["document"] if keep_documents else []),
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & within).alias("kept"),
    )


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the quality rules on every document of the ``documents`` table."""
    return quality_verdicts(read_table(spark, root, "documents"))
