"""The training-data operators against brute force, exact round trips and odd rows.

All rows here are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from vitalis.llm import language_id, language_model, packing, pieces, quality_rules, repeats, simhash, text_quality, topk, warc
from vitalis.llm.common import labelled_sample, read_table
from vitalis.llm.components import _starred, connected_components
from vitalis.llm.suffix_array import repeated_windows, suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, ids string, component string"
WORDS = ["alpha", "beta", "gamma", "delta", "the", "of", "and", "ÉTÉ", "naïve", "Über", "x1", "|", "#", "a"]


def _texts():
    pick = random.Random(5)
    long = " ".join(pick.choices(WORDS, k=9000))
    same = " ".join(pick.choices(WORDS, k=90))
    texts = [None, "", "  \n\t ", "a", "12 34", same, same, same[:200] + " new " + same[200:], long, long[5000:9000], "x" * 9000, "\x00b\x00 ☃▁c"]
    return texts + [" ".join(pick.choices(WORDS, k=pick.randint(1, 120))).replace("of", "of\n") for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, null ids, a repeated row, and further columns whose names the operators use themselves."""
    rows = [(k, text, ["en", "fr", None][k % 3], ["a", None][k % 2], 1, 0.5, "k", "i", "c") for k, text in enumerate(_texts(), 1)]
    rows += [rows[5], (None, rows[6][1], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def _empty(docs):
    return docs.where("false")


def test_suffix_order_equals_sorting():
    pick = random.Random(1)
    for _ in range(400):
        text = [pick.randint(1, pick.choice([1, 2, 5])) for _ in range(pick.randint(0, 30))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda k, t=text: t[k:])


def test_repeated_windows_equal_search():
    pick = random.Random(2)
    for _ in range(40):
        texts = [" ".join(pick.choices(["ab", "the", "x" * 30, "a" * 60, "\n"], k=pick.randint(0, 30))).encode() for _ in range(4)]
        owners = np.array([pick.randint(1, 3) for _ in texts])
        for text, owner, found in zip(texts, owners, repeated_windows(texts, owners, 50), strict=True):
            earlier = [t for t, o in zip(texts, owners, strict=True) if o < owner]
            assert list(found) == [any(text[p : p + 50] in t for t in earlier) for p in range(max(0, len(text) - 49))]


def _check_repeats(docs):
    rows = [(k if k is not None else 1 << 62, text.encode()) for k, text in _rows(docs)]
    expected = collections.Counter()
    for k, text in rows:
        seen = {t[p : p + 50] for j, t in rows if j < k for p in range(len(t) - 49)}
        cover = bytearray(len(text))
        for p in range(len(text) - 49):
            if text[p : p + 50] in seen:
                cover[p : p + 50] = b"\1" * 50
        kept = bytes(x for x, c in zip(text, cover, strict=True) if not c)
        runs = len([x for x in bytes(cover).split(b"\0") if x])
        expected[(None if k == 1 << 62 else k, len(text), sum(cover), runs, hashlib.sha256(kept).hexdigest())] += 1
    assert collections.Counter(map(tuple, repeats.remove_repeats(docs, summary=True).collect())) == expected


def test_repeats_are_removed_to_the_byte(docs):
    _check_repeats(docs)
    cut = repeats.remove_repeats(docs)
    assert cut.columns[0] == "doc_id" and sorted(cut.columns) == sorted(docs.columns) and cut.count() == docs.count()
    assert repeats.remove_repeats(_empty(docs)).count() == 0


def test_passage_of_many_documents_is_split(spark, monkeypatch):
    """All documents share a made-up passage between words of their own; no task may get all its copies."""
    limit, find = 3000, repeats._find_repeats

    def bounded(table):
        sizes = collections.Counter()
        for source, text in zip(table["source"].to_pylist(), table["text"].to_pylist(), strict=True):
            sizes[source] += len(text)
        assert max(sizes.values()) <= limit
        return find(table)

    monkeypatch.setattr(repeats, "LARGE_BYTES", limit, raising=False)
    monkeypatch.setattr(repeats, "SLICE_BYTES", limit, raising=False)
    monkeypatch.setattr(repeats, "_find_repeats", bounded)
    pick = random.Random(7)

    def words(n):
        return " ".join(str(pick.randrange(10**6)) for _ in range(n))

    passage, other = words(30), words(12)
    texts = [f"{words(20)} {passage} {words(k % 9)}{f' {other} ' * (k % 20 == 3)}{passage[:60] * (k % 3)}" for k in range(60)]
    docs = spark.createDataFrame([(k // 2 * 2, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    _check_repeats(docs)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(101, 130), 100), 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_star_steps_broadcast_nothing(spark, tmp_path):
    spark.range(1, 1000).select(F.col("id").alias("node"), (F.col("id") - 1).alias("low")).write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    assert all("Broadcast" not in _plan(_starred(edges, both_ways)) for both_ways in (True, False))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_pairs_equal_all_pairs(spark, max_bits):
    pick = random.Random(max_bits)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for x in list(prints):
        for _ in range(3):
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                x ^= 1 << bit
            prints.add(x)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    expected = {(a, b) for a, b in itertools.permutations(signed, 2) if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "bits long"), max_bits)
    assert {tuple(r) for r in found.collect()} == expected


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_for_near_pairs_broadcasts_nothing(spark, tmp_path):
    """A file of a few kilobytes gives 30 times its rows to the search, so its size says little."""
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(str(tmp_path / "prints"))
    assert "Broadcast" not in _plan(simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints"))))


def test_simhash_groups(docs):
    def fingerprint(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.simhash_groups(docs).collect()
    expected = collections.Counter((k, f"{fingerprint(text):016x}") for k, text in _rows(docs))
    assert collections.Counter((r.doc_id, r.fingerprint) for r in rows) == expected
    of = {r.doc_id: r.component_id for r in rows}
    assert of[1] == of[2] == of[3] == 1 and of[6] == of[7] == 6
    assert simhash.simhash_groups(_empty(docs)).count() == 0


def test_quality_measures_and_verdicts(docs):
    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.quality_verdicts(docs).collect()
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collections.Counter(tuple(r[n] for n in names) for r in rows) == collections.Counter((k, *measures(t)) for k, t in _rows(docs))
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.quality_verdicts(_empty(docs)).count() == 0


def test_limits_follow_each_source(spark):
    plain = " ".join(f"word{k}" for k in range(80))
    tagged = " ".join(f"#word{k}" for k in range(80))
    rows = [(k, f"{plain} {k}", "en", "prose") for k in range(300)] + [(1000 + k, f"{tagged} {k}", "en", "tags") for k in range(300)]
    rows += [(5000, tagged, "en", "prose"), (5001, tagged, "en", "tags")]
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept[5000] and kept[5001] and all(kept[k] for k in range(300)) and all(kept[1000 + k] for k in range(300))


def test_limits_equal_exact_quantiles(spark):
    """Sketches of few rows are exact, so the limits equal those from sorted rates; groups of one row and null names included."""
    pick = random.Random(5)
    names = list(quality_rules.TIMES)
    groups = [("en", "a")] * 150 + [("en", "b")] * 40 + [("fr", "a")] * 90 + [(None, "b")] * 7 + [("de", None)]
    rows = [(*g, *(pick.choice([0.02, pick.uniform(0.01, 3)]) for _ in names)) for g in groups]
    found = quality_rules._limits(spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{m} double" for m in names)))
    limits = {(r.group_lang, r.group_source): r for r in found.collect()}
    assert set(limits) == set(groups)

    def usual(column, chosen):
        rates = sorted(r[column] for r in chosen)
        return len(rates), math.log(rates[math.ceil(0.75 * len(rates)) - 1])

    for (lang, source), limit in limits.items():
        for column, name in enumerate(names, 2):
            _, mean = usual(column, rows)
            for chosen in ([r for r in rows if r[0] == lang], [r for r in rows if r[:2] == (lang, source)]):
                n, own = usual(column, chosen)
                mean = (n * own + quality_rules.PRIOR * mean) / (n + quality_rules.PRIOR)
            assert limit[f"{name}_limit"] == pytest.approx(quality_rules.TIMES[name] * math.exp(mean))


def test_rules_agree_with_labels(spark, data_dir):
    """Documents labelled bad go; of those labelled good only short and repetitive ones do."""
    root = f"{data_dir}/sf0.01"
    judged = quality_rules.document_verdicts(spark, root).join(read_table(spark, root, "labels"), "doc_id")
    assert judged.where("quality = 0 and kept").count() == 0
    assert judged.where("quality = 1 and not base_failed and not kept").count() == 0


def test_sample_holds_the_smallest_hashes_of_each_class(spark):
    """A large class, a small one, and rows without an id or a class."""
    classes = spark.range(30000).selectExpr("id as doc_id", "if(id % 1000 = 0, 'rare', if(id % 7 = 0, null, 'common')) as label")
    classes = classes.union(spark.sql("select cast(null as long), 'rare'"))
    found = labelled_sample(spark.range(30000).selectExpr("id as doc_id", "'x' as text"), classes, 100)
    hashes = [(r.label, r.hash, r.doc_id) for r in classes.dropna().withColumn("hash", F.xxhash64("doc_id")).collect()]
    expected = {(k, label) for label in ("rare", "common") for _, _, k in sorted(h for h in hashes if h[0] == label)[:100]}
    assert sorted((r.doc_id, r.label) for r in found.collect()) == sorted(expected)
    assert len(expected) == 130


def _labelled(spark):
    pick = random.Random(3)
    parts = {"en": ["th", "ing", "er", "ou", "wh"], "fr": ["eau", "que", "oi", "ç", "ê"]}
    rows = []
    for k in range(240):
        lang = ["en", "fr"][k % 2]
        words = ["".join(pick.choices(parts[lang], k=pick.randint(1, 3))) for _ in range(60)]
        good = k % 3 > 0
        text = "\n".join(" ".join(words[a : a + 10]) if good else " ".join(["BUY!!"] * 10) for a in range(0, 60, 10))
        rows.append((k, text, lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_languages_on_held_out_texts(spark, docs):
    labelled = _labelled(spark).where("quality = 1")
    model = language_id.fit_languages(labelled.where("doc_id < 150"))
    found = language_id.identify_languages(labelled.where("doc_id >= 150"), model).collect()
    assert all(r.lang_pred == r.lang and r.lang_accepted and 0 <= r.lang_score <= 1 for r in found)
    odd = language_id.identify_languages(docs, model)
    for r in odd.collect():
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    assert language_id.identify_languages(_empty(docs), language_id.fit_languages(_empty(docs))).count() == 0


def test_line_field_marginals_equal_enumeration():
    pick = np.random.default_rng(1)
    made = [(pick.random((n, text_quality.OWN), np.float32), pick.random(n, np.float32) + 1) for n in (3, 1, 4)]
    lines = text_quality.Lines(made)
    scores, moves = pick.normal(size=len(lines.sizes)), pick.normal(size=(2, 2))
    good, pairs = lines.marginals(scores, moves)
    expected, counted = np.zeros(len(scores)), np.zeros((2, 2))
    for document in range(3):
        own = np.flatnonzero(lines.document == document)
        total, hit, moved = 0, np.zeros(len(own)), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=len(own)):
            steps = list(zip(labels, labels[1:], strict=False))
            weight = np.exp(sum(s * (y - 0.5) for s, y in zip(scores[own], labels, strict=True)) + sum(moves[s] for s in steps))
            total, hit = total + weight, hit + weight * np.array(labels)
            for s in steps:
                moved[s] += weight
        expected[own], counted = hit / total, counted + moved / total
    assert np.allclose(good, expected) and np.allclose(pairs, counted)


def test_quality_of_held_out_texts(spark, docs):
    labelled = _labelled(spark)
    model = text_quality.fit_quality(labelled, labelled.where("doc_id < 150"))
    found = text_quality.score_quality(labelled, model).join(labelled, "doc_id").where("doc_id >= 150").collect()
    assert all((r.score >= 0.3) == bool(r.quality) for r in found)
    odd = text_quality.score_quality(docs, model)
    assert odd.where("score between 0 and 1").count() == docs.count()
    assert text_quality.score_quality(_empty(docs), model).count() == 0


def test_packing_round_trip(docs):
    vocabulary = packing.read_vocabulary()
    tokenizer = packing.Tokenizer.from_str(vocabulary)
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(named, vocabulary, window=256).toPandas().sort_values(["doc_id", "start"])
    for k, text in _rows(named):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        own, place = rows[rows.doc_id == k], 0
        for r in own.itertuples():
            assert (r.start, r.doc_tokens) == (place, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[place : place + r.length], "<u4").tobytes())
            place += r.length
        assert place == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packing.pack_documents(docs, vocabulary).agg(F.count_distinct("doc_id")).first()[0] == named.count()
    assert packing.pack_documents(_empty(docs), vocabulary).count() == 0


def test_ids_equal_the_tokenizer_for_odd_texts():
    """Made-up texts of accents, marks, special tokens in any case, blanks and letters that the tokenizer takes apart."""
    vocabulary = packing.read_vocabulary()
    parts = ["a", "B", "H", "T", "'s", "'S", "'", "|", "<|endoftext|>", "<|endofTEXT|>", "<|", " ", "\n", "\t", "\x0b", "\u00a0", ",", "!",
             "12", "É", "İ", "Σ", "\u0331", "\u030c", "\u0338", "ß", "日本", "\ufb2a", "ﬀ", "😀", "\u200d", "=", "\x00"]
    plain = [x for x in parts if "|" not in x]
    rnd = random.Random(5)
    for some in (parts, plain):
        texts = ["", *("".join(rnd.choices(some, k=rnd.randint(0, 12))) for _ in range(5000))]
        ids = packing.Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
        got = packing._encoder(vocabulary)(packing.pa.array(texts))
        assert got == [np.array(x.ids, "<u4").tobytes() for x in ids]


def test_best_fit_takes_the_tightest_room():
    pick = random.Random(4)
    lengths = sorted((pick.randint(1, 64) for _ in range(300)), reverse=True)
    room = []
    for length, place in zip(lengths, packing.best_fit(lengths, 64)[0], strict=True):
        fits = [r for r in room if r >= length]
        if place == len(room):
            assert not fits
            room.append(64)
        else:
            assert room[place] == min(fits)
        room[place] -= length


def test_language_model_counts_and_mixture(docs):
    named = docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 5 == 0).alias("held_out"), "score")
    rows = language_model.score_texts(named).collect()
    tokens = lambda text: [*text.encode().lower().split(), b""]
    counts = collections.Counter(t for r in named.collect() if not r.held_out for t in tokens(r.text or ""))
    total = sum(counts.values())
    texts = dict(_rows(docs))
    assert len(rows) == docs.count()
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert language_model.score_texts(_empty(named)).count() == 0


def test_scores_do_not_depend_on_the_split(docs):
    named = docs.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 5 == 0).alias("held_out"))
    one, many = (
        {(r.doc_id, r.n_tokens): r.score for r in language_model.score_texts(named.repartition(n, "text")).collect()} for n in (1, 20)
    )
    assert one == pytest.approx(many)


def test_web_archives_round_trip(spark, tmp_path):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é" * 40000, "\x1f", "b" * 10] * 3
    rows = [(k, f"http://x/{k} y" if k % 2 else None, text, 1) for k, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(2)
    archives = warc.write_warc(pages, str(tmp_path / "archives"), min_revisit_bytes=5)
    for split in (64, 1 << 20):  # ranges that begin inside records, and whole files
        found = {r.page_id: r for r in warc.read_warc(archives, split_bytes=split).collect()}
        assert len(found) == len(html)
        for k, text in enumerate(html):
            data = (text or "").encode()
            first = min(j for j, other in enumerate(html) if (other or "") == (text or ""))
            again = len(data) >= 5 and first != k
            assert found[k].refers_to == (first if again else None) and found[k].payload_bytes == len(data)
            assert found[k].payload == (None if again else data)
    assert warc.read_warc(warc.write_warc(pages.where("false"), str(tmp_path / "none"))).count() == 0


def test_top_inner_products_equal_brute_force(spark):
    pick = random.Random(6)
    vectors = [[pick.randint(-3, 3) for _ in range(4)] for _ in range(150)] + [[0] * 4] * 20 + [[2**30] * 4, None, [1]]
    rows = [(k % 165, v, 1) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    found = collections.Counter(tuple(r) for r in topk.top_inner_products(table, F.col("vec_id") % 10 == 0, 5).collect())
    expected = collections.Counter()
    for k, (name, query, _) in enumerate(rows):
        if query and name % 10 == 0:
            others = [(sum(a * b for a, b in zip(query, v, strict=True)), i) for j, (i, v, _) in enumerate(rows) if v and j != k and len(v) == len(query)]
            for rank, (score, i) in enumerate(sorted(others, key=lambda x: (-x[0], x[1]))[:5], 1):
                expected[(name, rank, i, score)] += 1
    assert found == expected
    assert topk.top_inner_products(table.where("false"), F.lit(True)).count() == 0


def test_pieces_equal_the_library_and_decode(spark, docs):
    import os

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = pieces.read_pieces(spark).cache()
    encoded = pieces.encode_texts(docs, table)
    texts = dict(_rows(docs))
    rows = pieces.decode_texts(encoded, table).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.text == texts[r.doc_id].replace("▁", " ")
        assert list(r.ids) == library.encode(texts[r.doc_id])
    assert pieces.encode_texts(_empty(docs), table).count() == 0
    # Made-up stretches without a place where pieces never cross.
    letters = "".join(random.Random(8).choices("acgt", k=20000))
    long = ["-" * 9000, " " * 9000, letters, f"a {letters[:5000]}é☃{letters[:7000]} b", "=" * 4097 + "-" * 5000]
    rows = pieces.encode_texts(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"), table).collect()
    assert {r.doc_id: list(r.ids) for r in rows} == dict(enumerate(map(library.encode, long)))


def test_blocks_of_tokens_stay_where_they_were_written(spark, docs):
    plan = pieces.encode_texts(docs, pieces.read_pieces(spark))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(block" in line]
    assert len(moved) == 1 and "tokens" not in moved[0]  # only the words' ids


def test_returned_ids_are_in_the_order_of_the_words(monkeypatch):
    monkeypatch.setattr(pieces, "RETURNED_WORDS", 5)
    pa, pick = pieces.pa, random.Random(4)
    expected = {block: [[pick.randrange(32000) for _ in range(pick.randint(1, 4))] for _ in range(9)] for block in (3, 1 << 33)}
    words = [([{"block": block, "number": k}], ids) for block, lists in expected.items() for k, ids in enumerate(lists)]
    pick.shuffle(words)
    places = pa.array([w[0] for w in words], pa.list_(pa.struct({"block": pa.int64(), "number": pa.int32()})))
    batch = pa.RecordBatch.from_arrays([places, pa.array([w[1] for w in words], pa.list_(pa.int32()))], ["places", "ids"])
    rows = pa.Table.from_batches(pieces._return_ids(batch.slice(k, 4) for k in range(0, len(words), 4)))
    for block, lists in expected.items():
        assert pieces._returned(rows.filter(pieces.pc.equal(rows["block"], block))).to_pylist() == lists


def test_best_path_equals_enumeration(spark):
    scores = {"a": -2.0, "b": -2.0, "ab": -3.0, "ba": -3.5, "aba": -4.0, "bb": -4.5, "▁": -1.0}
    rows = [(k, p, s, "text") for k, (p, s) in enumerate(scores.items())] + [(50 + k, f"<0x{k:02X}>", 0.0, "byte") for k in range(256)]
    table = spark.createDataFrame(rows, "id int, piece string, score double, kind string")
    words = ["ab", "ababba", "bbab", "abababab", "▁abb"]

    def best(word):
        if not word:
            return 0.0, ()
        options = [(scores[word[:n]], n) for n in range(1, 4) if word[:n] in scores and n <= len(word)]
        return max((s + best(word[n:])[0], (list(scores).index(word[:n]), *best(word[n:])[1])) for s, n in options)

    named = spark.createDataFrame([(w, [1]) for w in words], "word string, places array<int>")
    for encode in (pieces.encode_words, pieces.encode_long_words):
        for r in encode(named, table, merges=False).collect():
            ids = [list(scores)[k] for k in r.ids]
            assert "".join(ids) == r.word and sum(scores[p] for p in ids) == pytest.approx(best(r.word)[0])
