"""Prepares a text corpus for training: each stage reads what the one before it wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import exact_dedup, minhash, packing, passages, quality
from tabspark.session import store, table_path


#: Tells rows apart within a stage, also those that repeat a doc_id or have none.
ROW = "_stage_row"


def _one_of_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame], label: str) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id, and of several the first.

    ``group`` takes rows with a doc_id of their own each and returns their group in the column ``label``.
    """
    rows = store(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus_pipeline/rows")
    found = group(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), F.col(label).alias("group"))
    found = store(found.join(rows.select(ROW, "doc_id"), ROW), "corpus_pipeline/groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    dropped = found.join(found.groupBy("group").agg(first.alias(ROW)).select(ROW), ROW, "left_anti").select(ROW)
    # How many rows go depends on the corpus, so they are never broadcast, however few.
    return rows.join(dropped.hint("shuffle_hash"), ROW, "left_anti").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text of their language."""
    judged = quality.judge_quality(docs, quality.trusted_documents(spark, data_dir))
    rejected = judged.where("NOT accepted").select("doc_id", "lang", "text_hash").alias("rejected")
    # A doc_id can stand for several texts, and each has its own verdict.
    same = (F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id")) & F.col("docs.lang").eqNullSafe(F.col("rejected.lang"))
            & (F.xxhash64("docs.text") == F.col("rejected.text_hash")))
    return docs.alias("docs").join(rejected.hint("shuffle_hash"), same, "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return _one_of_each(docs, exact_dedup.exact_duplicates, "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _one_of_each(docs, minhash.near_duplicates, "component_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that stand in the corpus more than once."""
    return passages.strip_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, piece by piece."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
