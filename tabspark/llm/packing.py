"""Packing tokenised documents into training sequences: concatenate, then cut.

One pass tokenises every document, adds the end token and notes how many tokens of the same task
come before it.  Totals per task, summed in task order, turn that into a position in one endless
row of tokens.  A second pass cuts the row into windows of fixed length.  Only the last window can
have padding; a document on a boundary gives one record for each window it touches.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.session import ship_package, store, table_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Holds the tokens outside the merged ones, each read as one token wherever a text spells it.
ADDED_TOKENS = "byte_bpe_50k.json"
#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
REMEMBERED = 400_000


class ByteBpe:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    A blank before a word always starts a new piece, so texts without double blanks can be encoded
    word by word, and words seen before come from memory.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, ADDED_TOKENS), encoding="utf-8") as description:
            self.added = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        import numpy as np

        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "  " in text or any(token in text for token in self.added):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


@cache
def _tokenizer(folder: str) -> ByteBpe:
    return ByteBpe(folder)


def _token_rows(folder: str, end_token: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, before = _tokenizer(folder).encode, end_token.to_bytes(4, "little"), 0
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = [encode(text.as_py() or "") + end for text in part.column("text")]
                counts = [len(x) // 4 for x in ids]
                starts = []
                for n in counts:
                    starts.append(before)
                    before += n
                yield pa.record_batch({"doc_id": part.column("doc_id"), "shard": pa.array([shard] * len(ids), pa.int32()),
                                       "before": pa.array(starts, pa.int64()), "doc_tokens": pa.array(counts, pa.int64()),
                                       "ids": pa.array(ids, pa.binary())})
    return rows


def packed_pieces(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Cut the tokens of all ``docs`` into sequences of ``sequence_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (its tokens, little-endian unsigned 32-bit), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` (the piece's place there).  Null and empty texts are their end
    token alone; where a text spells an added token, such as <|endoftext|>, it has that token.  Each row of ``docs`` is
    packed, also one that repeats a doc_id or has none.  Other columns are ignored.

    ``tokenizer_dir`` is a folder with the vocabulary on every executor, by default ``TOKENIZER_DIR``.
    """
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = store(docs.select("doc_id", "text").mapInArrow(
        _token_rows(folder, end_token), "doc_id long, shard int, before long, doc_tokens long, ids binary"), "packing/tokens")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass.
    shards = tokens.groupBy("shard").agg(F.sum("doc_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    at = F.col("shard_start") + F.col("before")
    size = F.lit(sequence_tokens)
    first, last = F.floor(at / size), F.floor((at + F.col("doc_tokens") - 1) / size)
    start = F.greatest(F.lit(0), F.col("sequence_id") * size - F.col("at"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * size - F.col("at"))
    return (tokens.join(F.broadcast(shards), "shard")
            .select("doc_id", "doc_tokens", "ids", at.alias("at"), F.explode(F.sequence(first, last)).alias("sequence_id"))
            .withColumn("start", start).withColumn("length", end - F.col("start"))
            .select("doc_id", "start", "length",
                    F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")).alias("ids"),
                    "doc_tokens", "sequence_id",
                    (F.col("at") + F.col("start") - F.col("sequence_id") * size).alias("offset")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each corpus document's tokens stand in the packed sequences, with a checksum of every piece."""
    return packed_pieces(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
