"""Exact deduplication by deterministic block naming.

Each normalised text is cut into fixed-size blocks.  Equal blocks get equal integer names and
different blocks different ones; then adjacent names are paired and the pairs named in turn, until
one name is left for each document.  Two documents have the same final name only if their texts
are equal, byte for byte: no step relies on a hash being free of collisions.

A name is a pair of integers: the bucket (a 64-bit hash) an item falls into, and the item's rank
among the sorted, distinct items of that bucket.  Ranks above zero exist only where two different
items share a bucket, so nearly all names follow from the item alone, and only the smallest and
largest item of each bucket have to meet in one place to find the exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.session import store, table_path

BLOCK_BYTES = 4096
BUCKET_BITS = 64


def normalised(text: Column) -> Column:
    """The text with each run of blanks, tabs and line ends as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column, size: int) -> Column:
    def cut(data: Column) -> Column:
        last = F.greatest(F.octet_length(data) - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), F.floor(last / size).cast("int")),
                           lambda i: F.substring(data, i * size + 1, F.lit(size)))

    # Bound to a variable, or the text would be normalised and encoded again for every block.
    return F.transform(F.array(F.encode(text, "UTF-8")), cut)[0]


def _bucket(item: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(item), 64 - bits) if bits < 64 else F.xxhash64(item)


def _named(rows: DataFrame, carried: list[str], items: Column, bits: int) -> DataFrame:
    """The columns ``carried`` of ``rows``, which tell rows apart, and the names of ``items`` in ``names``."""
    flat = rows.select(F.explode(items).alias("item")).select(
        _bucket(F.col("item"), bits).alias("bucket"), "item")
    shared = (flat.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high"))
              .where("low != high").select("bucket"))
    shared = store(shared, "exact_dedup/shared_buckets")
    first = F.transform(items, lambda x: F.struct(_bucket(x, bits).alias("bucket"), F.lit(0).alias("rank")))
    if shared.isEmpty():
        return rows.select(*carried, first.alias("names"))
    ranks = (flat.join(shared, "bucket", "left_semi").distinct()
             .withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("item")) - 1))
    names = (rows.select(*carried, F.posexplode(items).alias("at", "item"))
             .withColumn("bucket", _bucket(F.col("item"), bits))
             .join(ranks, ["bucket", "item"], "left")
             .groupBy(*carried)
             .agg(F.sort_array(F.collect_list(F.struct(
                 "at", F.struct("bucket", F.coalesce("rank", F.lit(0)).alias("rank")).alias("name")))).alias("names")))
    return names.withColumn("names", F.col("names.name"))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``identity`` and ``text_sha256``.

    ``identity`` is equal exactly where normalised texts are.  ``bucket_bits`` can be lowered to
    make different blocks share buckets; the result stays the same.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    carried = ["row", "doc_id", "text_sha256"]
    named = _named(rows, carried, _blocks(F.col("text"), block_bytes), bucket_bits)
    level = store(named.withColumn("blocks", F.size("names")), "exact_dedup/names")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        half = F.floor((F.size("names") - 1) / 2).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), half), lambda i: F.struct(
            F.get("names", 2 * i).alias("left"), F.get("names", 2 * i + 1).alias("right")))
        level = store(_named(level, [*carried, "blocks"], pairs, bucket_bits), "exact_dedup/names")
        longest = (longest + 1) // 2
    return level.select("doc_id", F.struct("blocks", F.get("names", F.lit(0)).alias("name")).alias("identity"),
                        "text_sha256")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Find the documents whose normalised texts are equal.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest doc_id with that
    text), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count as empty.  A row without
    doc_id is never kept beside one that has an id; rows that repeat a doc_id with the same text
    share its outcome.  Columns other than doc_id and text are ignored.
    """
    found = text_identities(docs, block_bytes, bucket_bits)
    groups = store(found.groupBy("identity").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                   "exact_dedup/groups")
    return found.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the corpus documents are copies of another one, and which of each group stays."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


#: What ``document_copies`` returns.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
