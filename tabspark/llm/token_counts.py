"""Token counts of texts by a map-side lookup in two tiers.

Byte-level BPE never merges across a single blank between two words, so a text's count is the sum of
the counts of its words.  The first tier is a table of frequent words and their counts, broadcast once:
the words that are entries of the vocabulary itself, so its size is bounded by the vocabulary.  All other
words are encoded where they are met, and each worker remembers them.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package, table_path

TOKENIZER = "byte_bpe_50k.json"
MOST_TOKENS = 1024
#: Words outside the broadcast table that a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64
#: Blanks that always start a new word for the tokenizer, whatever stands around them.
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
#: Blanks inside wider white space belong to a stretch that is encoded as a whole.
WIDE_BLANK = re.compile(r"\s \s")


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_words(path: str) -> dict[str, int]:
    """Tokens of each word, with the blank before it, that the vocabulary in ``path`` spells as one entry."""
    tokenizer = _tokenizer(path)
    entries = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    words = [entry for entry in entries if entry[:1] == " " and entry[1:].strip() and " " not in entry[1:]]
    return {word[1:]: len(found) for word, found in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class WordCounts(dict):
    """Tokens of words, with the blank before them, that this worker had to encode."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        added = sorted((token.content for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, word: str) -> int:
        n = self.encoded(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def of(self, text: str, frequent: dict[str, int]) -> int:
        """Tokens of a whole text.  An added token spelled out in it, such as <|endoftext|>, is one token."""
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            return len(parts) - 1 + sum(self.of(part, frequent) for part in parts)
        if not text:
            return 0
        first, *words = (SINGLE_BLANK.split(text) if WIDE_BLANK.search(text) else text.split(" "))
        return self.encoded(first) + sum(frequent.get(word) or self[word] for word in words)


@cache
def _word_counts(path: str) -> WordCounts:
    return WordCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each row's whole text, as the tokenizers library gives them.

    No special tokens are added, and nothing is truncated or padded.  Null and empty texts have no tokens.
    Rows that repeat are counted each, and every column of ``docs`` is kept, but for one named ``n_tokens``,
    which is replaced.  ``tokenizer`` is the path of a byte-level BPE description on the driver and every
    executor, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(frequent_words(path))
    kept = docs.drop("n_tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, frequent = _word_counts(path), table.value
        for batch in batches:
            counts = [words.of(value.as_py() or "", frequent) for value in batch.column(text)]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    return kept.mapInArrow(counted, kept.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every corpus document, and whether it is over the limit of one sequence."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))
