"""Every stage of the corpus pipeline and the whole, over documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, lang_pred string, kept string, document int"
VOICES = {
    "en": "the house and river that garden with morning people walk under old bridge while children sing about winter".split(),
    "de": "der Garten und das Haus mit dem Fluss über alte Brücke während Kinder schön vom Winter singen möchten nicht".split(),
}


def _text(pick, lang, n):
    return " ".join(w + str(pick.randrange(90)) * (pick.random() < 0.3) for w in pick.choices(VOICES[lang], k=n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """60 documents, then odd ones: null, empty, blank, short, repetitive, a copy, a shared passage, a long text, a repeated row."""
    pick = random.Random(8)
    texts = [(lang := ["en", "de"][k % 2], _text(pick, lang, 120)) for k in range(60)]
    shared = _text(pick, "en", 40)
    texts += [("en", x) for x in (None, "", " \n ", "too short", "again and " * 300, texts[0][1])]
    texts += [("en", f"{_text(pick, 'en', 90)} {shared} {_text(pick, 'en', 90)}") for _ in range(2)]
    texts += [("de", _text(pick, "de", 20_000)), (None, "1 2 3 4 5 6 7 8 9 " * 3 + " ".join(str(k) for k in range(300)))]
    rows = [(k, text, lang, "a", "own", "k", k) for k, (lang, text) in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4).cache()


def _ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_keeps_its_documents_and_columns(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    clean = set(range(60))

    good = stages["quality rules"](spark, docs, "")
    assert good.columns == docs.columns and clean <= _ids(good) and not _ids(good) & {60, 61, 62, 63, 64}

    spoken = stages["language"](spark, docs, "")
    assert spoken.columns == docs.columns and not _ids(spoken) & {60, 61, 62, 69}
    assert len(clean & _ids(spoken)) >= 58 and {row.lang_pred for row in spoken.collect()} == {"own"}

    single = stages["near duplicates"](spark, docs, "")
    assert single.columns == docs.columns and clean <= _ids(single) and 65 not in _ids(single)

    new = stages["repeated passages"](spark, docs, "")
    texts = {row.doc_id: row.text for row in new.collect()}
    given = {row.doc_id: row.text for row in docs.collect()}
    assert new.columns == docs.columns and not set(texts) & {60, 61, 65}
    assert texts[66] == given[66] and 0 < len(texts[67]) < len(given[67]) and all(texts[k] == given[k] for k in clean)

    packed = stages["packing"](spark, docs, "")
    assert _ids(packed) == set(range(70)) and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_whole_pipeline(spark, docs, tmp_path):
    docs.withColumn("n_chars", F.length("text")).write.parquet(f"{tmp_path}/documents.parquet")
    kept = _ids(corpus_pipeline.run(spark, str(tmp_path)))
    assert len(kept & set(range(60))) >= 58 and {66, 67, 68} <= kept and not kept & {60, 61, 62, 63, 64, 65, 69}


def test_no_documents(spark, docs, tmp_path):
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
