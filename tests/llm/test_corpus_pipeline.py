"""Stages of the corpus pipeline on rows that repeat a doc_id or have none.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from tabspark.llm import quality

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ir", "ost", "um")]


def _text(rng, n=80):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rng = random.Random(2)
    a, b, c, d, e = (_text(rng) for _ in range(5))
    rows = [(7, a), (7, a), (3, b), (None, b), (None, c), (None, c), (5, d), (5, e), (4, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = stage(spark, docs, "").collect()
    assert sorted(kept, key=str) == sorted([(7, a), (3, b), (None, c), (4, d), (5, e)], key=str)
    left = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(kept, docs.schema), "").collect()
    assert sorted(left, key=str) == sorted(kept, key=str)


def test_a_rejected_text_does_not_take_another_with_its_doc_id_along(spark, monkeypatch):
    rng = random.Random(4)
    clean = [(i, _text(rng), "en") for i in range(60)]
    junk = [(i, _text(rng).upper().replace(" ", "%$ "), "en") for i in (59, None)]
    docs = spark.createDataFrame([*clean, *junk], "doc_id long, text string, lang string")
    monkeypatch.setattr(quality, "trusted_documents", lambda spark, data_dir: docs.where("doc_id < 50").select("doc_id"))
    assert sorted(corpus_pipeline.keep_quality(spark, docs, "").collect()) == clean


def test_columns_of_any_name_pass_through_every_stage(spark, monkeypatch):
    rng = random.Random(6)
    names = ["id", "of", "group", "rejected", "key", "row", "bands"]
    rows = [(i, _text(rng), "en", *[i] * len(names)) for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, " + ", ".join(f"{n} int" for n in names))
    monkeypatch.setattr(quality, "trusted_documents", lambda spark, data_dir: docs.select("doc_id"))
    first = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", *names]
    assert {tuple(r) for r in docs.collect()} == first and docs.count() == 40


def test_the_whole_pipeline_packs_every_text_that_stays_once(spark, tmp_path):
    rng = random.Random(7)
    texts = [_text(rng) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, texts[0], texts[1] + " x", None])],
                                 "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 50").selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["sequence_id", "offset"])
    kept = set(pieces.doc_id)
    assert 50 not in kept and 51 not in kept and len(kept) >= 45
    whole = pieces.groupby("doc_id")
    assert (whole.length.sum() == whole.doc_tokens.first()).all()
    assert (pieces.groupby("sequence_id").length.sum().iloc[:-1] == 2048).all()
