"""Corpus operators against brute force on small rows.  All texts here are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import (
    embedding_dedup,
    exact_dedup,
    licenses,
    minhash,
    packing,
    passages,
    pieces,
    quality,
    suffixes,
    toxicity,
    url_filter,
)

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ir", "ost", "um", "é")]
SCHEMA = "doc_id long, text string, kept string, names int"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, shared passages, odd texts, and columns that clash with the operators' own."""
    rng = random.Random(3)
    base = [_text(rng, 120) for _ in range(12)]
    texts = [*base, *base[:3], base[0].replace(" ", " \n\t", 4), None, "", "   ", "one", "漢字🙂" * 30, "a" * 900, "  x  y "]
    for _ in range(25):
        words = base[4].split()
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = _text(rng, 1)
        texts.append(" ".join(words))
    texts += [base[5][:300] + _text(rng, 50), _text(rng, 40) + base[5][100:420] + _text(rng, 9)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [64, 2])
def test_exact_copies_with_and_without_shared_buckets(corpus, bits):
    rows, docs = corpus
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs, block_bytes=100, bucket_bits=bits).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_near_copies_match_all_pairs(corpus):
    rows, docs = corpus
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[a] = min(part[a], part[b])
    found = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), part[i], part[i] == i) for i, s in sets.items()}


def test_near_copies_judge_rows_that_repeat_a_doc_id_by_their_own_text(spark):
    rng = random.Random(8)
    first, second = _text(rng, 90), _text(rng, 90)
    rows = [(7, first), (7, second), (7, second), (3, first + " end"), (9, "start " + second), (None, first), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=repr) == sorted(
        [(7, 86, 3, False), (7, 86, 7, True), (7, 86, 7, True), (3, 87, 3, True), (9, 87, 7, False),
         (None, 86, None, True), (None, 0, None, True)], key=repr)


def test_signatures_do_not_depend_on_how_many_shingles_are_taken_at_once(monkeypatch):
    data = np.frombuffer(_text(random.Random(6), 3000).encode(), np.uint8)
    at = np.array([0, 40, 40, 9000, len(data)])

    def signed():
        return minhash._signatures(minhash._shingle_sets(data, at, 5), 128)

    whole = signed()
    monkeypatch.setattr(minhash, "SIGNED_SHINGLES", 100)
    monkeypatch.setattr(minhash, "SLICE_BYTES", 50)
    assert (signed() == whole).all()


def test_tiles_find_a_link_to_every_other_component():
    import pandas as pd

    rows = [(1, 1, False, range(100)), (2, 2, False, range(10, 110)), (3, 3, False, range(500, 600)), (2, 2, True, range(10, 110))]
    tile = pd.DataFrame([(a, p, q, np.array(s)) for a, p, q, s in rows], columns=["a", "component_id", "asks", "shingles"])
    assert minhash._tile_links(tile, 75).values.tolist() == [[2, 1]]


@pytest.mark.parametrize(("shard_bytes", "most_segments"), [(passages.SHARD_BYTES, passages.MOST_SEGMENTS), (700, passages.MOST_SEGMENTS),
                                                            (passages.SHARD_BYTES, 2)])
def test_repeated_passages_match_a_count_of_all_windows(corpus, shard_bytes, most_segments):
    rows, docs = corpus
    data = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if times[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        expected[i] = bytes(np.frombuffer(b, np.uint8)[~gone])
    found = {r.doc_id: r for r in passages.without_repeats(docs, shard_bytes=shard_bytes, most_segments=most_segments).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found.values())
    assert passages.strip_repeats(docs).columns == docs.columns


def test_no_task_gathers_the_segments_of_a_crowded_anchor(spark, monkeypatch, tmp_path):
    rng = random.Random(11)
    shared = _text(rng, 80)
    rows = [(i, f"{_text(rng, 60)} {shared} {_text(rng, 60)}") for i in range(60)]
    compared = passages._window_rows

    def watched(length, shard_bytes):
        def rows(batches):
            def seen():
                for batch in batches:
                    assert max(Counter(batch.column("anchor").to_pylist()).values()) <= 20
                    yield batch
            return compared(length, shard_bytes)(seen())
        return rows

    monkeypatch.setattr(passages, "_window_rows", watched)
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), most_segments=20).collect()
    assert all(shared.encode() not in bytes(r.kept) and r.n_removed >= len(shared.encode()) for r in found)


@pytest.mark.parametrize(("letters", "length"), [(2, 6), (2, 13), (3, 9), (256, 2)])
def test_merged_shards_know_all_repeated_strings(letters, length):
    rng = np.random.default_rng(letters + length)
    shards = [rng.integers(0, letters, n).astype(np.uint8) for n in (60, 300, 41, 150)]
    starts = np.concatenate([np.r_[rng.random(len(s) - length) < 0.8, np.zeros(length, bool)] for s in shards])
    strings = [s.tobytes()[i:i + length] for s in shards for i in range(len(s))]
    times = Counter(s for s, counts in zip(strings, starts, strict=True) if counts)
    expected = [bool(counts) and times[s] > 1 for s, counts in zip(strings, starts, strict=True)]
    assert suffixes.repeated_places(shards, starts, length).tolist() == expected


def test_packing_has_every_token_once_and_no_gap(corpus):
    from tokenizers import Tokenizer

    rows, docs = corpus
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.packed_pieces(docs, sequence_tokens=64).collect()
    for i, text, *_ in rows:
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    places = sorted(64 * r.sequence_id + r.offset for r in found)
    assert places == np.cumsum([0] + [r.length for r in sorted(found, key=lambda r: (r.sequence_id, r.offset))])[:-1].tolist()


def test_spelled_out_added_tokens_are_read_as_the_library_does(spark):
    from tokenizers import Tokenizer

    # Made up for the test, like all texts here.
    texts = ["<|endoftext|>", "a b <|endoftext|> c", "one<|endoftext|>two  three", "<|endoftext|><|endoftext|> x", "x <|endoftext", "x \n<|endoftext|>\n y"]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in packing.packed_pieces(docs.coalesce(1)).collect()}
    assert found == {i: [*reference.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_pieces_equal_the_library_and_decode_back(corpus):
    import sentencepiece

    rows, docs = corpus
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    encoded = pieces.encode_texts(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: model.encode(t or "") for i, t, *_ in rows}
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded).collect()} == {i: t or "" for i, t, *_ in rows}


def test_texts_with_nul_and_other_rare_characters_are_encoded_as_the_library_does(spark, tmp_path):
    import sentencepiece

    texts = ["a\0b", "\0", "\0\0 words \0", "tab\tline\nend", "\U0010ffff x", None, "", "two  blanks ", "block \u2581 character"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_ids, r.ids, r.restored) for r in pieces.encode_documents(spark, str(tmp_path)).collect()}
    ids = [model.encode(t or "") for t in texts]
    assert found == {i: (len(x), x, "\u2581" not in (texts[i] or "")) for i, x in enumerate(ids)}


def test_license_places(spark):
    texts = ["Under the MIT License; under the mit license.", "cc-by-nc", "under the mit", None,
             "you may not use this file, except in full compliance with the License", "CC BY NC cc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {}
    for r in licenses.license_spans(docs).where("found").collect():
        spans.setdefault(r.doc_id, []).append((r.label, r.exact, r["first"]))
    assert {i: sorted(s) for i, s in spans.items()} == {
        0: [("mit", True, 0), ("mit", True, 4)], 1: [("cc-by-nc", True, 0)], 4: [("apache-2", False, 0)],
        5: [("cc-by-nc", True, 0), ("cc-by-nc", True, 3)]}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 32))
    vectors = [(centres[i % 6] + rng.normal(size=32) * 0.1).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(90, vectors[0], 0), (91, [0.0] * 32, 0), (92, None, 0),
                                                             (93, [float("nan")] * 32, 1), (94, vectors[0], None)]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:91]])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(91)] == (links.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(91, 95))


@pytest.mark.parametrize("common", [0.0, 0.7])
def test_pairs_just_above_the_limit_are_found(spark, common):
    """``common`` is the mean cosine of the data: the share of a direction that all vectors have."""
    rng = np.random.default_rng(9)

    def directions():
        drawn = np.c_[np.zeros(1000), rng.normal(size=(1000, 63))]
        return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)

    first, other = directions(), directions()
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    inner = (rng.uniform(0.931, 0.95, (1000, 1)) - common) / (1 - common)
    unit = np.sqrt(1 - common) * np.r_[first, inner * first + np.sqrt(1 - inner ** 2) * other]
    unit[:, 0] = np.sqrt(common)
    links = (unit @ unit.T >= 0.93).sum() - len(unit)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    assert 0.9 * links <= embedding_dedup.near_vectors(rows).agg(F.sum("n_links")).first()[0] <= links


def test_kneser_ney_chances_sum_to_one_and_junk_is_rejected(spark):
    rng = random.Random(5)
    clean = [_text(rng, 150) for _ in range(60)]
    junk = [" ".join(w.upper() + "%%$" for w in _text(rng, 100).split()) for _ in range(4)]
    rows = [(i, t, "en" if i % 2 else None) for i, t in enumerate([*clean, *junk, None, "hi"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = {r.doc_id: r.accepted for r in quality.judge_quality(docs, docs.where("doc_id < 50").select("doc_id")).collect()}
    assert judged == {i: not 60 <= i < 64 for i in range(66)}
    counts = docs.select("text").mapInArrow(quality._count_rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    model = quality.KneserNey(counts)
    context = counts.orderBy(F.desc("n")).first().gram >> 12 << 12
    chances = model.log2(spark.range(4096).select((F.col("id") + context).alias("gram"))).toPandas()
    assert abs(np.exp2(chances.log2.astype(float)).sum() - 1) < 0.01


def test_few_labelled_documents_are_misjudged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(3)) == 0
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where((F.col("quality") == 1) & ~unseen))
    accepted = {r.quality: r.share for r in judged.join(labels.where((F.col("quality") == 0) | unseen), "doc_id")
                .groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[0] < 0.05 and accepted[1] > 0.97


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        words, toxic = _text(rng, 60).split(), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgish", "zorgal", "kwabble"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.learn_toxicity(docs.where("doc_id < 300"))
    held = docs.where("doc_id >= 300").unionByName(spark.createDataFrame([(400, None, 0), (401, "", 0)], docs.schema))
    for r in toxicity.tag_toxicity(held, chain).join(held, "doc_id").collect():
        assert (r.score >= 0.5) == (r.toxic == 1)
        assert all(re.fullmatch(r"(zorg\w+|kwabble)( (zorg\w+|kwabble))*", r.text[s["first"]:s["last"] + 1]) for s in r.spans)


def test_url_rules_and_host_reputation(spark):
    urls = ["http://WWW.Example.com/en/a?x", "https://a.example.com/en/b", "http://x.com", "http://spam.org/a", "http://b.net/fr/#", None, "no"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("spam.org", 1)] * 80 + [("fine.org", 0)] * 300 + [(None, 1)], "host string, bad int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.host_reputation(outcomes)).collect()}
    assert found == {0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/b", "example.com/en/", "block"),
                     2: ("x.com", "", None, "allow"), 3: ("spam.org", "/a", None, "block"), 4: ("b.net", "/fr/", "net/fr/", "block"),
                     5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, minhash.near_duplicates, passages.without_repeats, packing.packed_pieces, pieces.encode_texts,
    licenses.license_spans, lambda d: toxicity.tag_toxicity(d, toxicity.ToxicChain({})),
    lambda d: quality.judge_quality(d.withColumn("lang", F.lit("en")), d.select("doc_id")),
    lambda d: embedding_dedup.near_vectors(d.selectExpr("doc_id AS vec_id", "array(1D) AS embedding", "1 AS label")),
    lambda d: url_filter.judge_urls(d.selectExpr("doc_id AS page_id", "text AS url"), url_filter.host_reputation(
        d.selectExpr("text AS host", "1 AS bad")))])
def test_empty_tables_give_empty_results(empty, operator):
    assert operator(empty).count() == 0


def test_exact_copies_of_a_very_long_text(spark):
    long = spark.range(3).select(F.col("id").alias("doc_id"), F.expr("repeat('some words  ', 1700000) || if(id = 2, 'x', '')").alias("text"))
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(long).collect()) == [
        (0, 0, 2), (1, 0, 2), (2, 2, 1)]


def test_license_phrases_match_a_search_of_every_place(spark):
    rng = random.Random(11)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    few = sorted({word for phrase in phrases for word in phrase.split()} | {"é", "x1"})
    texts = [None, "", "--"]
    for _ in range(150):
        parts = [rng.choice([*phrases, rng.choice(few), rng.choice(few)]) for _ in range(rng.randrange(1, 15))]
        texts.append(rng.choice([" ", "-", ".\n"]).join(parts).replace(" ", rng.choice([" ", "_", "  "])).title())
    texts += texts[-9:]
    rows = [(None if i == 9 else i // 2, text) for i, text in enumerate(texts)] + [(3, texts[7])] * 2

    def searched(doc_id, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        first = [i for i, _ in places]
        return (doc_id, len(words), len(places), min(first, default=None), max(first, default=None), ",".join(sorted({l for _, l in places})))

    found = licenses.name_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).drop("labels", "score")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((searched(*row) for row in rows), key=repr)
