"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of characters.

The model is counted over all trusted text.  Counts, discounts and back-off weights are Spark tables;
joining them to the n-grams that occur in the documents gives one table of chances.  That table is
cut into shards of bounded size, and each shard is broadcast and summed over the documents in turn,
so texts stay where they are read and no task ever holds more than one shard.

An n-gram of up to five characters is one integer, twelve bits for each character.  Characters
beyond the first 4,096 code points share numbers there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import discard, ship_package, store, table_path

ORDER = 5
CHAR_BITS = 12
#: N-grams in a shard, at twelve bytes each.
SHARD_GRAMS = 8_000_000
#: Characters taken at once: more when counting, so that fewer n-grams are shuffled.
COUNT_CHARS, SCORE_CHARS = 1 << 20, 1 << 18
#: A text is rejected beyond this quantile of trusted texts of its language, and ``FENCE`` times the
#: distance from their median to it.
QUANTILE, FENCE = 0.95, 1.0
#: Few characters say little: each text is judged as if so many more, typical of its language, were in it.
TYPICAL_CHARS = 60
#: One in so many trusted documents is not counted but sets the limits: counted texts look too likely.
HELD_BACK = 5


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``ORDER`` characters of all texts end to end, and how many each text has."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    chars = np.where(chars < 4096, chars, chars % np.uint64(3840) + np.uint64(256))
    sizes = np.array([len(t) for t in texts])
    if len(chars) < ORDER:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    grams = np.zeros(len(chars) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        grams = (grams << np.uint64(CHAR_BITS)) | chars[i:len(grams) + i]
    counts = np.maximum(sizes - ORDER + 1, 0)
    # Leave out the n-grams that start in one text and end in another.
    starts = np.cumsum(sizes) - sizes
    inside = np.zeros(len(chars) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + counts, -1)
    return grams[np.cumsum(inside)[:len(grams)] > 0].view(np.int64), counts


def _steps(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` characters."""
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield low, i
            low, size = i, 0
        size += len(text)
    if low < len(texts):
        yield low, len(texts)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").to_pylist()
        for low, high in _steps(texts, COUNT_CHARS):
            grams, times = np.unique(_grams(texts[low:high])[0], return_counts=True)
            yield pa.record_batch({"gram": pa.array(grams), "n": pa.array(times)})


def _score_rows(shard: Broadcast):
    """Each text's summed log2 chances of the n-grams that are in ``shard``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, chances = shard.value
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            for low, high in _steps(texts, SCORE_CHARS):
                seen, counts = _grams(texts[low:high])
                summed = np.zeros(len(seen) + 1)
                if len(seen) and len(grams):
                    # Looked up in order, neighbours in the shard are read one after the other.
                    by = np.argsort(seen)
                    wanted, found = seen[by], np.empty(len(seen))
                    at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
                    found[by] = np.where(grams[at] == wanted, chances[at], 0)
                    np.cumsum(found, out=summed[1:])
                ends = np.cumsum(counts)
                part = batch.slice(low, high - low)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang": part.column("lang"), "key": part.column("key"),
                                       "n_scored": pa.array(counts), "log2": pa.array(summed[ends] - summed[ends - counts])})
    return rows


def _low(gram: Column, chars: int) -> Column:
    return gram.bitwiseAND((1 << CHAR_BITS * chars) - 1)


class KneserNey:
    """Tables of an interpolated modified Kneser-Ney model, from counts of ``ORDER``-grams (gram, n).

    Below the highest order an n-gram counts once for each different character before it.
    """

    def __init__(self, counts: DataFrame):
        self.stored: list[DataFrame] = []
        self.seen: dict[int, DataFrame] = {}
        self.contexts: dict[int, DataFrame] = {}
        for order in range(ORDER, 0, -1):
            counts = store(counts, f"quality/counts_{order}")
            n1, n2, n3, n4 = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
            share = n1 / (n1 + 2 * n2) if n1 else 0.5
            # Where there are too few rare n-grams to tell, half a count is held back.
            d1, d2, d3 = (min(max(i - (i + 1) * share * b / a, 0.1), i - 0.1) if a and b else 0.5
                          for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
            held = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
            context = F.shiftright("gram", CHAR_BITS)
            totals = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), (F.sum(held) / F.sum("n")).alias("left"))
            self.contexts[order] = store(totals, f"quality/contexts_{order}")
            self.stored += [counts, self.contexts[order]]
            self.seen[order] = counts.select("gram", (F.col("n") - held).alias("kept"))
            if order > 1:
                counts = counts.groupBy(_low(F.col("gram"), order - 1).alias("gram")).agg(F.count("*").alias("n"))

    def discard(self) -> None:
        discard(*self.stored)

    def log2(self, grams: DataFrame) -> DataFrame:
        """``grams`` (gram) with ``log2``, the chance of its last character after the others."""
        chance = F.lit(2.0 ** -CHAR_BITS)
        for order in range(1, ORDER + 1):
            grams = (grams.withColumn("part", _low(F.col("gram"), order)).withColumn("context", F.shiftright("part", CHAR_BITS))
                     .join(self.seen[order].withColumnRenamed("gram", "part"), "part", "left")
                     .join(self.contexts[order], "context", "left"))
            chance = F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * chance
            grams = grams.select("gram", chance.alias("chance"))
            chance = F.col("chance")
        return grams.select("gram", F.log2("chance").cast("float").alias("log2"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity per character of every document under a model of all ``trusted`` texts (text).

    Returns ``doc_id``, ``lang``, ``text_hash`` (xxhash64), ``n_scored`` (characters judged) and ``perplexity``,
    null for null texts and those under five characters.  Rows that are equal in doc_id, text and lang give one row;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def counted(texts: DataFrame) -> DataFrame:
        return texts.select("text").mapInArrow(_count_rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))

    model = KneserNey(counted(trusted))
    known = store(model.log2(counted(docs).select("gram")), "quality/chances")
    model.discard()
    shards = known.count() // SHARD_GRAMS + 1
    docs = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("key"))
    sums = []
    for i in range(shards):
        table = known.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == i).toArrow().sort_by("gram")
        shard = spark.sparkContext.broadcast((table.column("gram").to_numpy(), table.column("log2").to_numpy()))
        sums.append(docs.mapInArrow(_score_rows(shard), "doc_id long, lang string, key long, n_scored long, log2 double"))
    discard(known)
    # Copies of a row are summed as often as it occurs, so the mean over all of them is its own.
    bits = -shards * F.sum("log2") / F.count("*")
    return reduce(DataFrame.union, sums).groupBy("doc_id", "lang", "key", "n_scored").agg(bits.alias("bits")).select(
        "doc_id", "lang", F.col("key").alias("text_hash"), "n_scored", F.when(F.col("n_scored") > 0, F.exp(F.log(F.lit(2.0)) * F.col("bits") / F.col("n_scored"))).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, fence: float = FENCE) -> DataFrame:
    """Accept documents that read like trusted ones of their language.

    ``trusted_ids`` names documents (doc_id) of good quality.  Returns ``doc_id``, ``lang``,
    ``text_hash``, ``perplexity``, ``limit`` and ``accepted``.  A text is accepted up to the limit of its language,
    and where there is no perplexity or no trusted text of its language to judge by.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    # The same join at every size: texts are shuffled once and never sorted.
    counted = docs.select("doc_id", "text").join(trusted_ids.where(~held_back).hint("shuffle_hash"), "doc_id", "left_semi")
    scored = store(perplexities(docs, counted), "quality/scores")
    middle, high = (F.percentile_approx("perplexity", F.lit(q), F.lit(10_000)) for q in (0.5, quantile))
    limits = (scored.join(trusted_ids.where(held_back), "doc_id", "left_semi").groupBy(F.coalesce("lang", F.lit("")).alias("of"))
              .agg(middle.alias("typical"), (high + fence * (high - middle)).alias("limit")))
    limits = store(limits, "quality/limits")
    bits = F.col("n_scored") * F.log("perplexity") + TYPICAL_CHARS * F.log("typical")
    likely = F.exp(bits / (F.col("n_scored") + TYPICAL_CHARS))
    return scored.join(limits, F.coalesce("lang", F.lit("")) == F.col("of"), "left").select(
        "doc_id", "lang", "text_hash", "perplexity", "limit", F.coalesce(likely <= F.col("limit"), F.lit(True)).alias("accepted"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every corpus document and whether it passes as quality text."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")), trusted_documents(spark, data_dir)).drop("text_hash")
