"""Removes passages that occur more than once anywhere in the corpus.

A place is a repeat if the ``MIN_BYTES`` bytes that start there also start somewhere else.  Every
such window holds one anchor: the short run of bytes in it with the smallest hash.  Equal windows
have equal anchors at equal distances, so neighbouring windows with one anchor form a segment, and
only segments that share an anchor can share windows.

Segments that are equal as a whole are repeats from end to end.  What is left are the edges of
repeated passages: there, one copy of each different segment goes to the task of its anchor.  Shards
of segments are sorted by their suffixes, and the Burrows-Wheeler transforms of shards that share an
anchor are merged, which gives the repeated windows byte for byte (see ``suffixes``).  Anchors with
more different segments than a task should gather are spread out: there, windows are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.suffixes import repeated_places
from tabspark.llm.texts import PartHashes, slices
from tabspark.session import discard, ship_package, store, table_path

MIN_BYTES = 200
ANCHOR_BYTES = 24
#: Bytes of segments that are sorted at once.
SHARD_BYTES = 1 << 18
#: Different segments of one anchor that a single task compares at most: about 1.5 MB.
MOST_SEGMENTS = 4096


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _segments(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and hash of each segment of the texts in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    hashes = PartHashes(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    # The hash in the high bits, the place in the low ones: of equal anchors the first in a window counts.
    bits = np.uint64(max(int(len(data)).bit_length(), 1))
    anchors = hashes.of(places, places + ANCHOR_BYTES)
    best = _sliding_min((anchors >> bits << bits) | places.astype(np.uint64), length - ANCHOR_BYTES + 1)
    place = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(place)]
    inside = np.arange(len(place)) + length <= at[row + 1]
    new = np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])]
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside) + 1
    return (row[first], first - at[row[first]], ends - first, anchors[place[first]].view(np.int64),
            hashes.of(first, ends + length - 1).view(np.int64))


def _segment_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches):
            row, first, size, anchor, whole = _segments(data, at, length)
            yield pa.record_batch({"key": batch.column("key").take(pa.array(row)), "first": pa.array(first.astype(np.int32)),
                                   "size": pa.array(size.astype(np.int32)), "anchor": pa.array(anchor), "whole": pa.array(whole)})
    return rows


def _cut_rows(length: int):
    """The bytes of the wanted segments of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches):
            wanted = batch.column("wanted")
            owner = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            parts = wanted.flatten()
            first, size = parts.field("first").to_numpy(), parts.field("size").to_numpy()
            start = at[owner] + first
            text = data.tobytes()
            yield pa.record_batch({
                "anchor": parts.field("anchor"), "key": batch.column("key").take(pa.array(owner)), "first": parts.field("first"),
                "size": parts.field("size"), "open": parts.field("open"),
                "part": pa.array([text[a:b] for a, b in zip(start, start + size + length - 1, strict=True)], pa.binary())})
    return rows


#: What ``_cut_rows`` returns.
CUT = "anchor long, key long, first int, size int, open boolean, part binary"


def _window_rows(length: int, shard_bytes: int):
    """Repeated windows of open segments; the segments come sorted by anchor."""
    def compare(segments: pa.Table) -> pa.RecordBatch:
        parts = segments.column("part").cast(pa.large_binary()).combine_chunks()
        parts = parts.chunk(0) if isinstance(parts, pa.ChunkedArray) else parts
        at = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:][:len(parts) + 1]
        data, at = np.frombuffer(parts.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]
        # No window starts in the last bytes of a part.
        starts = np.ones(len(data), bool)
        starts[(at[1:, None] - np.arange(1, length)).ravel()] = False
        again = np.zeros(len(data), bool)
        # Only segments with one anchor can share windows: shards hold whole anchors, and only the shards of a
        # larger anchor are merged.
        anchor = segments.column("anchor").to_numpy()
        new = np.r_[True, anchor[1:] != anchor[:-1]]
        group = at[np.flatnonzero(new)][np.cumsum(new) - 1] // shard_bytes
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            shards = np.array_split(np.arange(a, b), max(1, min(b - a, (at[b] - at[a]) // shard_bytes)))
            again[at[a]:at[b]] = repeated_places([data[at[s[0]]:at[s[-1] + 1]] for s in shards], starts[at[a]:at[b]], length)
        again &= np.repeat(segments.column("open").to_numpy(), np.diff(at))
        edge = np.diff(np.r_[False, again, False].astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(at, first, "right") - 1
        return pa.record_batch({"key": segments.column("key").combine_chunks().take(pa.array(owner)),
                                "first": pa.array((segments.column("first").to_numpy()[owner] + first - at[owner]).astype(np.int32)),
                                "size": pa.array((last - first).astype(np.int32))})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            # Everything before the last change of anchor is complete.
            change = np.flatnonzero(np.r_[len(waiting) > 0 and anchor[0] != last, anchor[1:] != anchor[:-1]])
            last = anchor[-1]
            if size + batch.nbytes > shard_bytes and len(change):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, int(change[-1]))]))
                waiting, size, batch = [], 0, batch.slice(int(change[-1]))
            waiting.append(batch)
            size += batch.nbytes
        if waiting:
            yield compare(pa.Table.from_batches(waiting))
    return rows


def _hash_rows(length: int):
    """The hash and place of every window of the segments."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches, "part"):
            size = np.diff(at) - length + 1
            owner = np.repeat(np.arange(len(batch)), size)
            inside = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
            start = at[owner] + inside
            whose = batch.select(["anchor", "key", "open"]).take(pa.array(owner))
            yield pa.record_batch({
                "anchor": whose.column("anchor"), "key": whose.column("key"), "open": whose.column("open"),
                "first": pa.array((batch.column("first").to_numpy()[owner] + inside).astype(np.int32)),
                "window": pa.array(PartHashes(data).of(start, start + length).view(np.int64))})
    return rows


def _clean_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in slices(batches):
            runs = batch.column("runs")
            owner = np.repeat(np.arange(len(batch)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            parts = runs.flatten()
            first = at[owner] + parts.field("first").to_numpy()
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + parts.field("size").to_numpy() + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[at] = True
            opens = gone & (edge[:-1] | ~np.r_[False, gone[:-1]])
            counted, opened = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(opens)]
            kept = data[~gone].tobytes()
            ends = at - counted[at]
            yield pa.record_batch({
                "row": batch.column("row"), "n_bytes": pa.array(np.diff(at)), "n_removed": pa.array(np.diff(counted[at])),
                "n_spans": pa.array(np.diff(opened[at])),
                "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})
    return rows


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES,
                    most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Take every byte out of ``docs`` that lies in a string of ``min_bytes`` bytes with another start.

    Returns per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes).  Strings never reach from one text into the next, and
    all copies go, the first included.  Null texts are empty; a row that repeats another one is a copy
    of it.  Columns other than doc_id and text are ignored.
    """
    return _cleaned(docs, ["doc_id"], min_bytes, shard_bytes, most_segments).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES,
                  most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """``docs`` with all its columns and the repeated passages gone from ``text``.

    A character that loses some of its bytes goes altogether.  ``n_chars``, if there is one, follows.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    cleaned = _cleaned(docs, others, min_bytes, shard_bytes, most_segments).select("row.*", text.alias("text")).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in others else cleaned


def _crowded_edges(docs: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated windows of the open segments in ``wanted``, without bringing those of one anchor together."""
    windows = store(docs.join(wanted, "key").select("key", "text", "wanted").mapInArrow(_cut_rows(min_bytes), CUT)
                    .mapInArrow(_hash_rows(min_bytes), "anchor long, key long, open boolean, first int, window long"), "passages/windows")
    again = store(windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1")
                  .select("anchor", "window"), "passages/again")
    edges = store(windows.where("open").join(again, ["anchor", "window"], "left_semi")
                  .select("key", "first", F.lit(1).alias("size")), "passages/crowded_edges")
    discard(windows, again)
    return edges


def _cleaned(docs: DataFrame, carried: list[str], min_bytes: int, shard_bytes: int, most_segments: int) -> DataFrame:
    """The rest of every text, beside the columns ``carried`` as the struct ``row``."""
    ship_package(docs.sparkSession)
    # Equal rows have equal keys, and so their windows count as repeated.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct(*carried).alias("row"))
    fields = docs.schema["row"].dataType.simpleString()
    segments = store(docs.select("key", "text").mapInArrow(
        _segment_rows(min_bytes), "key long, first int, size int, anchor long, whole long"), "passages/segments")
    different = store(segments.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "first", "size")).alias("one")), "passages/different")
    shared = different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    copies, anchors = store(different.where("times > 1").select("whole"), "passages/copies"), store(shared, "passages/anchors")
    copied = store(segments.join(copies, "whole", "left_semi").select("key", "first", "size"), "passages/copied")
    crowded = F.col("kinds") > most_segments

    def wanted_of(some: DataFrame) -> DataFrame:
        return store(different.join(some, "anchor", "left_semi")
                     .select("one.*", "anchor", (F.col("times") == 1).alias("open"))
                     .groupBy("key").agg(F.collect_list(F.struct("first", "size", "anchor", "open")).alias("wanted")), "passages/wanted")

    wanted = wanted_of(anchors.where(~crowded))
    if not anchors.where(crowded).isEmpty():
        copied = copied.union(_crowded_edges(docs, wanted_of(anchors.where(crowded)), min_bytes))
    discard(segments, different, copies, anchors)
    # Both joins below take the same columns of docs, so that Spark shuffles the texts once for both.
    edges = (docs.join(wanted, "key").select("key", "text", "row", "wanted").mapInArrow(
        _cut_rows(min_bytes), CUT)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_window_rows(min_bytes, shard_bytes), "key long, first int, size int"))
    runs = copied.union(edges).groupBy("key").agg(F.collect_list(F.struct("first", "size")).alias("runs"))
    return docs.join(runs, "key", "left").select("key", "text", "row", "runs").mapInArrow(
        _clean_rows(min_bytes), f"row {fields}, n_bytes long, n_removed long, n_spans long, kept binary")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every corpus document without repeated passages, as a checksum and counts."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
