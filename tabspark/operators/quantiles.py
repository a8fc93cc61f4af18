"""Exact and approximate column quantiles.

An exact quantile interpolates linearly at position ``p (n - 1)`` of the sorted
non-NULL values, as Spark's ``percentile`` does.  It is found by radix selection:
doubles are read as integers that sort alike, and one pass counts them by their
leading bits.  That tells which bin holds each wanted rank; the next pass counts
only what lies in those bins, by the bits that follow.  A double has 64 bits, so
five passes always suffice, and two usually do, as a bin whose values are all equal
is not searched further.  Tasks return counts per bin, never values in bulk.  The
``approx_*`` variants stop at a sketch, with a rank error bound of ``1 / accuracy``
of the rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.session import discard, ship_package, store

# Relative rank accuracy of the approximate path: ranks within n / 10000.
APPROX_ACCURACY = 10000
#: Bits that lie below those counted, pass by pass.
SHIFTS = (48, 36, 24, 12, 0)

#: A group and the position of a column.
Slot = tuple[Hashable, int]


def sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as integers in the same order; both zeros are one value, and NaN comes last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & 0x7FFF_FFFF_FFFF_FFFF)


def _double(key: int) -> float:
    bits = np.array([key], np.int64)
    return float((bits ^ ((bits >> 63) & 0x7FFF_FFFF_FFFF_FFFF)).view(np.float64)[0])


def _bins(columns: int, shift: int, bins: dict[Slot, np.ndarray] | None, above: int) -> Callable:
    """Counts of each column's values by their bits down to ``shift``, inside ``bins`` of bits down to ``above``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("by").dictionary_encode("encode")
            names, codes = groups.dictionary.to_pylist(), groups.indices.to_numpy()
            for i in range(columns):
                column = batch.column(f"c{i}")
                there = column.is_valid().to_numpy(zero_copy_only=False)
                keys, code = sortable(column.drop_null().to_numpy()), codes[there]
                order = np.lexsort((keys, code)) if len(names) > 1 else np.argsort(keys)
                keys, code = keys[order], code[order]
                if bins is not None:
                    ends = np.searchsorted(code, np.arange(len(names) + 1))
                    inside = [np.isin(keys[a:b] >> above, bins.get((name, i), ())) for name, a, b in zip(names, ends, ends[1:])]
                    inside = np.concatenate([*inside, np.zeros(0, bool)])
                    keys, code = keys[inside], code[inside]
                if not len(keys):
                    continue
                top = keys >> shift
                first = np.flatnonzero(np.r_[True, (top[1:] != top[:-1]) | (code[1:] != code[:-1])])
                after = np.r_[first[1:], len(keys)]
                yield pa.record_batch({
                    "by": groups.dictionary.take(pa.array(code[first])), "column": pa.array(np.full(len(first), i, np.int32)),
                    "bin": pa.array(top[first]), "n": pa.array(after - first), "low": pa.array(keys[first]),
                    "high": pa.array(keys[after - 1])})
    return counted


def group_quantiles(df: DataFrame, by: str | None, columns: Sequence[str], probs: Sequence[float]
                    ) -> dict[Hashable, dict[str, list]]:
    """``{group: {column: [q(p) for p in probs]}}`` for the values of ``by``, all rows being the group 0 without it.

    NULLs are ignored, and a column without values gives None.  The quantiles of all groups are returned to
    the driver, so groups must be few, such as counties; how many rows a group has does not matter.
    """
    ship_package(df.sparkSession)
    rows = store(df.select((F.col(by) if by else F.lit(0)).alias("by"),
                           *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]), "quantiles")
    kind = rows.schema["by"].dataType.simpleString()
    sizes: dict[Slot, int] = {}
    found: dict[tuple[Slot, int], float] = {}
    #: Ranks still looked for, with their bin and how many smaller values lie outside it.
    open_ranks: dict[tuple[Slot, int], tuple[int, int]] = {}
    above = 64
    for shift in SHIFTS:
        bins = None
        if sizes:
            inside = defaultdict(set)
            for (slot, _), (bin_, _) in open_ranks.items():
                inside[slot].add(bin_)
            bins = {slot: np.array(sorted(wanted)) for slot, wanted in inside.items()}
        counts = (rows.mapInArrow(_bins(len(columns), shift, bins, above),
                                  f"by {kind}, column int, bin long, n long, low long, high long")
                  .groupBy("by", "column", "bin").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
                  .toArrow())
        of = list(zip(counts.column("by").to_pylist(), counts.column("column").to_pylist()))
        slots = {slot: i for i, slot in enumerate(dict.fromkeys(of))}
        counts = counts.drop(["by", "column"]).to_pandas().assign(slot=[slots[slot] for slot in of]).sort_values(["slot", "bin"])
        for slot, (_, part) in zip(slots, counts.groupby("slot")):
            if bins is None:
                n = sizes[slot] = int(part.n.sum())
                spots = [p * (n - 1) for p in map(float, probs)]
                open_ranks |= {(slot, rank): (0, 0) for at in spots for rank in (math.floor(at), math.ceil(at))}
            top, n, low, high = (part[c].to_numpy() for c in ("bin", "n", "low", "high"))
            for key in [key for key in open_ranks if key[0] == slot]:
                bin_, below = open_ranks[key]
                first, last = (0, len(top)) if bins is None else np.searchsorted(top >> (above - shift), [bin_, bin_ + 1])
                upto = below + np.cumsum(n[first:last])
                at = int(np.searchsorted(upto, key[1], "right"))
                if low[first + at] == high[first + at]:
                    found[key] = _double(low[first + at])
                    del open_ranks[key]
                else:
                    open_ranks[key] = (int(top[first + at]), int(upto[at] - n[first + at]))
        above = shift
        if not open_ranks:
            break
    discard(rows)

    def between(slot: Slot, at: float) -> float:
        low, high = math.floor(at), math.ceil(at)
        a, b = found[slot, low], found[slot, high]
        return a if a == b or low == high else (high - at) * a + (at - low) * b

    groups = {group for group, _ in sizes} | (set() if by else {0})
    return {group: {c: [between((group, i), p * (sizes[group, i] - 1)) if (group, i) in sizes else None for p in map(float, probs)]
                    for i, c in enumerate(columns)} for group in groups}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """``{column: [q(p) for p in probs]}``; NULLs are ignored, and a column without values gives None."""
    return group_quantiles(df, None, columns, probs)[0] if columns else {}


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = APPROX_ACCURACY) -> dict[str, list]:
    """Like :func:`exact_quantiles` but from ``percentile_approx`` sketches."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c), list(map(float, probs)), accuracy).alias(c)
                   for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
