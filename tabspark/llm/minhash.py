"""Near-duplicate documents by SuperMinHash signatures over word shingles.

SuperMinHash gives every shingle one random permutation of the signature's places and lets it
compete for place ``p`` with its rank there plus a random fraction.  Ranks of one shingle differ
from place to place, which makes the estimate vary less than independent hashes do, and a shingle
can stop as soon as its next rank is above every value that still stands.

Signatures only propose pairs.  Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.components import connected_components
from tabspark.llm.texts import SLICE_BYTES, PartHashes, mixed, slices
from tabspark.session import discard, ship_package, store, table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
#: 32 bands of 4 places: two sets with similarity 0.75 miss each other in all bands in 5 of a million cases.
BANDS, BAND_PLACES = 32, 4

#: Shingles on each side of a tile, and those whose permutations are held at once.
TILE_SHINGLES, SIGNED_SHINGLES = 1_000_000, 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word, taking about ``SLICE_BYTES`` of text at once."""
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right")))
        begin = starts[low]
        hashes[low:high] = PartHashes(data[begin:ends[high - 1]]).of(starts[low:high] - begin, ends[low:high] - begin)
        low = high
    return hashes


def _shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``width`` words (all words, if fewer)."""
    data = _LOWER[data]
    word = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.r_[False, word[:-1]]))
    ends = np.flatnonzero(word & (edge[1:] | ~np.r_[word[1:], False])) + 1
    words = _word_hashes(data, starts, ends)
    first = np.searchsorted(starts, at)
    step = np.uint64(0xD6E8FEB86659FD93)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            total = total * step + part
        return mixed(total)

    rolled = joined([words[i:len(words) - width + 1 + i] for i in range(width)]) if len(words) >= width else words
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            sets.append(joined([words[i:i + 1] for i in range(a, b)]) if b > a else words[:0])
    return sets


def _signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One SuperMinHash signature for each set, a bounded number of shingles at a time."""
    standing = np.full((len(sets), places), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for low in range(0, len(shingles), SIGNED_SHINGLES):
        part = owner[low:low + SIGNED_SHINGLES]
        _compete(standing[part[0]:part[-1] + 1], part - part[0], shingles[low:low + SIGNED_SHINGLES])
    return standing


def _compete(standing: np.ndarray, owner: np.ndarray, seed: np.ndarray) -> None:
    """Lower the values that stand for each set by those of its shingles, rank by rank."""
    places = standing.shape[1]
    order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.int32), (len(seed), 1))
    for rank in range(places):
        # A set whose values all lie below this rank can't change any more.
        live = standing.max(axis=1)[owner] > rank
        if not live.all():
            owner, seed, order = owner[live], seed[live], order[live]
        if not len(seed):
            break
        draw = mixed(seed + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((draw >> np.uint64(40)) * np.uint64(places - rank) >> np.uint64(24)).astype(np.int64)
        rows = np.arange(len(seed))
        place = order[rows, pick]
        order[rows, pick] = order[:, rank]
        fraction = (draw & np.uint64(0xFFFFFFFFFF)) / 2.0**40
        np.minimum.at(standing.reshape(-1), owner * places + place, rank + fraction)


def _sums(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sums over each set that are equal for equal sets."""
    return (np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))


def _signature_rows(width: int, bands: int, band_places: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches, most=1 << 20):
            sets = _shingle_sets(data, at, width)
            bits = _signatures(sets, bands * band_places).view(np.uint64).reshape(len(sets), bands, band_places)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bits.shape[:2])
            for i in range(band_places):
                keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + bits[:, :, i])
            full = np.array([len(s) > 0 for s in sets], bool)
            flat = pa.array(keys[full].view(np.int64).reshape(-1))
            ends = np.r_[0, np.cumsum(full * bands)].astype(np.int32)
            set_sum, set_mix = _sums(sets)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_sum": pa.array(set_sum),
                "set_mix": pa.array(set_mix),
                "bands": pa.ListArray.from_arrays(pa.array(ends), flat)})
    return rows


def _set_rows(width: int):
    """The shingles of each class ``a``, from those texts that have its set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches):
            sets = _shingle_sets(data, at, width)
            set_sum, set_mix = _sums(sets)
            own = (set_sum == batch.column("set_sum").to_numpy()) & (set_mix == batch.column("set_mix").to_numpy())
            sets = [sets[i] for i in np.flatnonzero(own)]
            ends = np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32)
            flat = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.record_batch({"a": batch.column("a").filter(pa.array(own)),
                                   "shingles": pa.ListArray.from_arrays(pa.array(ends), flat)})
    return rows


def _confirmed(pairs: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough."""
    left = sets.select("a", F.col("shingles").alias("of_a"))
    right = sets.select(F.col("a").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("both", both)
            .where(100 * F.col("both") >= min_pct * (F.size("of_a") + F.size("of_b") - F.col("both")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_pct: int = MIN_SIMILARITY_PCT,
                    bands: int = BANDS, band_places: int = BAND_PLACES) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``min_pct`` % or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, its own included) and ``kept`` (whether that is its own).  Documents
    with null, empty or blank texts have no shingles and link with nothing, nor do rows without
    doc_id.  Rows that repeat a doc_id are each judged by their own text.  Other columns are ignored.

    Documents with equal sets form a class, which goes through the search once.  In each bucket of documents that agree in
    a band, all are compared with the smallest, then with the largest.  Documents of a bucket that are
    still in different components after that are compared with each other, tile by tile.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = store(docs.mapInArrow(_signature_rows(shingle_words, bands, band_places),
                                   "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"),
                   "minhash/signatures")
    same = ["n_shingles", "set_sum", "set_mix"]
    searched = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = store(searched.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"))
                    .withColumn("a", F.monotonically_increasing_id()), "minhash/classes")
    members = classes.select(F.explode("bands").alias("bucket"), "a")
    ends = store(members.groupBy("bucket").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high"),
                 "minhash/buckets")
    buckets = store(members.join(ends, "bucket"), "minhash/members")
    wanted = classes.join(buckets.select("a").distinct(), "a", "left_semi").select("doc_id", "a", "set_sum", "set_mix")
    # A doc_id can stand for several texts; rows that repeat one are read once.
    sets = store(docs.join(wanted, "doc_id").withColumn("key", F.xxhash64("text")).dropDuplicates(["doc_id", "a", "key"])
                 .mapInArrow(_set_rows(shingle_words), "a long, shingles array<long>"), "minhash/sets")
    links = classes.select("a", F.col("a").alias("b")).limit(0)
    reached = buckets.select("bucket", "a", F.col("a").alias("component_id"), "low", "high")
    for hub in ("low", "high"):
        pairs = (reached
                 .select("a", F.col(hub).alias("b")).where("a != b").distinct())
        links = store(links.union(_confirmed(pairs, sets, min_pct)), "minhash/links")
        parts = store(connected_components(links), "minhash/components")
        reached = _still_apart(buckets, parts)
    links = links.union(_links_across(reached, sets, min_pct))
    parts = store(connected_components(links), "minhash/components")
    placed = classes.join(parts.withColumnRenamed("id", "a"), "a", "left").select(
        *same, "doc_id", F.coalesce("component_id", "a").alias("component"))
    # Written first, so that Spark can split a component with very many classes in the join.
    smallest = store(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "minhash/smallest")
    whole = store(placed.join(smallest, "component").select(*same, "component_id"), "minhash/outcome")
    discard(classes, ends, buckets, sets, parts, smallest)
    # Rows without a doc_id or shingles are no member of any class.
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return signed.drop("bands").join(whole, same, "left").select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def _links_across(reached: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Links between documents in different components, for members of buckets that hold several.

    Buckets that share documents form a cluster.  Its largest component needs no comparisons inside,
    so all others' documents are compared with the whole cluster.  Both sides are dealt to tiles of
    bounded size, and a tile returns one link for each document and component, not all pairs.
    """
    clusters = connected_components(reached.select("a", F.col("low").alias("b")))
    apart = store(reached.select("a", "component_id").distinct()
                  .join(clusters.select(F.col("id").alias("a"), F.col("component_id").alias("cluster")), "a")
                  .join(sets.select("a", F.size("shingles").alias("n")), "a"), "minhash/clusters")
    parts = apart.groupBy("cluster", "component_id").agg(F.sum("n").alias("n"))
    sizes = store(parts.groupBy("cluster").agg(F.max_by("component_id", F.struct("n", "component_id")).alias("main"),
                                               F.sum("n").alias("total"), F.max("n").alias("largest")), "minhash/cluster_sizes")
    rows = apart.join(sizes.select("cluster", "main", F.ceil((F.col("total") - F.col("largest")) / TILE_SHINGLES).alias("down"),
                                   F.ceil(F.col("total") / TILE_SHINGLES).alias("across")), "cluster").where("down > 0")
    mine = F.xxhash64("a")
    asking = rows.where("component_id != main").select(
        "cluster", "a", "component_id", F.lit(True).alias("asks"), F.pmod(mine, "down").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)).alias("j"))
    asked = rows.select("cluster", "a", "component_id", F.lit(False).alias("asks"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("down") - 1)).alias("i"), F.pmod(mine, "across").alias("j"))
    return (asking.union(asked).join(sets, "a").groupBy("cluster", "i", "j")
            .applyInPandas(lambda tile: _tile_links(tile, min_pct), "a long, b long"))


def _tile_links(tile: pd.DataFrame, min_pct: int) -> pd.DataFrame:
    """For each asking document, one similar document of every other component in the tile."""
    asked, asking = tile[~tile.asks], tile[tile.asks]
    sizes = np.array([len(s) for s in asked.shingles], np.int64)
    owner = np.repeat(np.arange(len(asked)), sizes)
    values = np.concatenate([*asked.shingles, np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    ids, parts = asked.a.to_numpy(), asked.component_id.to_numpy()
    links = []
    for a, part, own in zip(asking.a, asking.component_id, asking.shingles, strict=True):
        low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(owner[at], minlength=len(asked))
        similar = np.flatnonzero((100 * both >= min_pct * (sizes + len(own) - both)) & (parts != part))
        _, first = np.unique(parts[similar], return_index=True)
        links += [(a, b) for b in ids[similar[first]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _still_apart(buckets: DataFrame, parts: DataFrame) -> DataFrame:
    """The members of buckets that still hold more than one component."""
    now = store(buckets.join(parts.withColumnRenamed("id", "a"), "a", "left")
                .select("bucket", "a", "low", "high", F.coalesce("component_id", "a").alias("component_id")),
                "minhash/reached")
    mixed_buckets = store(now.groupBy("bucket").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"))
                          .where("x != y").select("bucket"), "minhash/apart")
    return now.join(mixed_buckets, "bucket", "left_semi")


def document_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate corpus documents."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
