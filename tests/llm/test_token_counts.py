"""Token counts against the library itself.  All texts here are made up for the tests."""

import os
import random

from tokenizers import Tokenizer

from tabspark.llm.token_counts import TOKENIZER, count_tokens, document_tokens

PARTS = [" ", " ", " ", "\n", "\t", "\r\n", " ", "᠎", "\x1c", "\x85", "　", "a", "b", "don't", "'s", "1", "é",
         "中文", "🙂", ".", "!!", "<|endoftext|>", "word", "՘", "y" * 90]


def test_counts_equal_the_librarys(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "word " * 30_000, "z" * 20_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(3000)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(None if i == 7 else i // 2, text, -1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    want = [(text, len(tokenizer.encode(text or "", add_special_tokens=False))) for text in texts]
    assert sorted(((r.text, r.n_tokens) for r in count_tokens(docs).collect()), key=repr) == sorted(want, key=repr)


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bytes_and_limit_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "é" * 3), (2, None), (3, " a" * 1024), (4, " a" * 1025)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, document_tokens(spark, str(tmp_path)).collect())) == [
        (1, 6, 3, False), (2, 0, 0, False), (3, 2048, 1024, False), (4, 2050, 1025, True)]
