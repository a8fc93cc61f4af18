"""Stretches of text that repeat themselves: the same few words over and over.

A run is a stretch of words in which words ``period`` apart are identical.  Periods are searched octave
by octave, in tiles as wide as the octave needs: a run holds at least three periods, so on a grid as fine as
the octave's shortest period some boundary has a whole grid step of matching words behind it.  Around each such
boundary, Z-functions give for every period of the octave at once how far words match to either side.
Tiles overlap and are solved on their own; what they find is shuffled by document and period, where
fragments that meet are stitched together.  All steps take time in proportion to a text's words, times
the number of octaves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.texts import slices
from tabspark.session import ship_package, store

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The first octave holds all periods below this, for which ``LEAST_WORDS`` is the stricter rule.
FIRST_OCTAVE = 8
#: Words compared along a grid step before a tile is solved.
PROBES = 7

FRAGMENTS = "array<struct<period:long,start:long,end:long>>"
RUNS = "array<struct<start:long,length:long,period:long>>"


def octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """First period, the one after the last, and grid step of each octave for texts of up to ``longest`` words."""
    yield 1, FIRST_OCTAVE, FIRST_OCTAVE
    low = FIRST_OCTAVE
    while LEAST_PERIODS * low <= longest:
        yield low, 2 * low, low
        low *= 2


def z_function(items: list) -> list[int]:
    """For each place, how many items from there on equal those from the start on (0 for the start itself)."""
    n, left, right = len(items), 0, 0
    z = [0] * n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _has_shorter(period: int, matches: list[int]) -> bool:
    """Whether the first ``period`` words themselves repeat a shorter stretch a whole number of times."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if shorter + matches[shorter] >= period:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def solve_tile(words: np.ndarray, at: int, low: int, high: int, step: int) -> Iterator[tuple[int, int, int]]:
    """Fragments around the boundary ``at``: a period, and from where to where words equal those a period later."""
    ahead = z_function(words[at:at + high + 2 * step].tolist())
    periods = [p for p in range(low, min(high, len(ahead))) if ahead[p] >= step and not _has_shorter(p, ahead)]
    if not periods:
        return
    before = words[max(0, at - step):at].tolist()[::-1]
    behind = z_function([*before, None, *words[max(0, at - step):at + high].tolist()[::-1]])
    for p in periods:
        back = behind[-len(before) - p] if before else 0
        yield p, at - back, at + min(ahead[p], 2 * step)


def crowded_boundaries(words: np.ndarray, low: int, high: int, step: int) -> np.ndarray:
    """Boundaries of an octave's grid after which a grid step of words may equal those a period later."""
    grid = -(-len(words) // step)
    padded = np.concatenate([words, -len(words) - np.arange(1, high + 2 * step + 1)])  # equal to nothing
    heads, bodies = padded[:grid * step:step], padded[low:low + grid * step].reshape(grid, step)[:, :high - low]
    at, period = np.nonzero(heads[:, None] == bodies)
    at, period = at * step, period + low
    for probe in np.unique(np.linspace(1, step - 1, PROBES).astype(int)):
        same = padded[at + probe] == padded[at + period + probe]
        at, period = at[same], period[same]
    return np.unique(at)


def run_fragments(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Fragments of the runs of each text, given as its words."""
    names: dict[bytes, int] = defaultdict(count().__next__)
    ends = np.cumsum([len(words) + 1 for words in texts])
    joined = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    for i, (words, end) in enumerate(zip(texts, ends.tolist())):
        joined[end - len(words) - 1:end - 1] = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
        joined[end - 1] = -1 - i  # no run goes past it
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for low, high, step in octaves(max(map(len, texts), default=0)):
        for at in crowded_boundaries(joined, low, high, step).tolist():
            text = int(np.searchsorted(ends, at, "right"))
            first = int(ends[text - 1]) if text else 0
            found[text] += [(p, start - first, end - first) for p, start, end in solve_tile(joined, at, low, high, step)]
    return found


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, starts in slices(batches):
        texts = [data[a:b].tobytes().split() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        fragments = [[{"period": p, "start": a, "end": b} for p, a, b in found] for found in run_fragments(texts)]
        yield pa.record_batch({
            "row": part.column("row"), "doc_id": part.column("doc_id"),
            "text": pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string()),
            "fragments": pa.array(fragments, pa.list_(pa.struct([(k, pa.int64()) for k in ("period", "start", "end")])))})


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = text.as_py().split(" ")
            kept = np.ones(len(words), bool)
            for run in runs.as_py():
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            texts.append(" ".join([words[i] for i in np.flatnonzero(kept).tolist()]))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Cut each run of repeated words down to its first period.

    Words are what stands between blanks, tabs and line ends.  A run is a stretch of at least 24 words
    and three periods, as long as it can be made, in which words ``period`` apart are identical; no shorter
    period does the same.  Returns one row per row of ``docs``: ``doc_id``, ``runs`` (first word from 0,
    length and period in words, in order) and ``text`` (the words that are left, a blank between them).

    Null texts are empty and have no runs.  Rows may repeat a doc_id or have none.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    tiled = store(rows.mapInArrow(_tiled, f"row long, doc_id {kind}, text string, fragments {FRAGMENTS}"), "periodic_runs/tiles")
    whole = tiled.where("size(fragments) = 0").select("doc_id", F.array().cast(RUNS).alias("runs"), "text")
    broken = tiled.where("size(fragments) > 0")
    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (broken.select("row", F.inline("fragments"))
                .withColumn("gap", F.coalesce(F.col("start") > reached, F.lit(False)).cast("long"))
                .withColumn("run", F.sum("gap").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
                .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
    runs = stitched.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    cut = (broken.join(runs, "row", "left").select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")
           .mapInArrow(_collapsed, f"doc_id {kind}, runs {RUNS}, text string"))
    return whole.unionByName(cut)


def describe_runs(docs: DataFrame) -> DataFrame:
    """The runs of each of ``docs``: how many, the one with most periods, and checksums of all and of what is left.

    Of equally many periods the first run counts, then the one with the shorter period.
    """
    # Word numbers are small enough for a quotient of two of them to be exact in its order.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    ordered = F.array_sort("runs", lambda a, b: F.when(F.struct(a.start, a.period) < F.struct(b.start, b.period), -1)
                           .when(F.struct(a.start, a.period) > F.struct(b.start, b.period), 1).otherwise(0))
    return (collapse_runs(docs).withColumn("runs", ordered).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
                    F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
                    F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
