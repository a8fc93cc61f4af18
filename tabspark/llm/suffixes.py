"""Repeated strings of a fixed length, found by merging the Burrows-Wheeler transforms of shards.

A shard is a byte array taken as a ring.  Its transform lists the byte before each place, in the
order of the strings that start at the places.  Repeats within a shard follow from that order.  For
repeats across shards the orders are interleaved: each pass reads the byte before every place and
moves on to that place, which makes the interleave right by one more byte.  Places whose string no
other shard has leave the merge early, because the places before them can't be shared either.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any of the columns; the first row does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _sorted_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a ring in the order of their next ``length`` bytes, and each place's rank; equal strings share one."""
    known = min(8, length)
    key = np.zeros(len(data), np.uint64)
    for i in range(known):
        key = key << np.uint64(8) | np.roll(data, -i)
    while True:
        order = np.argsort(key)
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(_changes(key[order]))
        if known == length:
            return order, rank
        step = min(known, length - known)
        key = rank * (len(data) + 1) + np.roll(rank, -step)
        known += step


def _shared_places(shards: Sequence[np.ndarray], orders: Sequence[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places, counted over all shards, whose next ``length`` bytes stand in several shards, and a number for each string."""
    begin = np.cumsum([0, *map(len, shards)])
    before, back = [], []
    for data, order, base in zip(shards, orders, begin, strict=False):
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        before.append(data[order - 1])
        back.append(at[order - 1] + base)
    before, back = np.concatenate(before), np.concatenate(back)
    shard = np.repeat(np.arange(len(shards)), np.diff(begin))
    rows, block = np.arange(begin[-1]), np.zeros(begin[-1], np.int64)
    for _ in range(length):
        if not len(rows):
            break
        byte = before[rows]
        by = np.argsort(byte, kind="stable")
        rows = back[rows[by]]
        new = _changes(byte[by], block[by])
        block, first, owner = np.cumsum(new) - 1, np.flatnonzero(new), shard[rows]
        several = (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first))[block]
        rows, block = rows[several], block[several]
    places = np.concatenate([order + base for order, base in zip(orders, begin, strict=False)])
    return places[rows], block


def repeated_places(shards: Sequence[np.ndarray], starts: np.ndarray, length: int) -> np.ndarray:
    """For each place of all shards, whether the ``length`` bytes from there start at another place too.

    ``starts`` marks the places that count; the others are never repeats, nor do they make any.
    """
    again = np.zeros(len(starts), bool)
    orders, base = [], 0
    for data in shards:
        order, rank = _sorted_places(data, length)
        orders.append(order)
        counted = starts[base:base + len(data)]
        again[base:base + len(data)] = np.bincount(rank[counted], minlength=len(data) + 1)[rank] > 1
        base += len(data)
    if len(shards) > 1:
        places, block = _shared_places(shards, orders, length)
        counted = starts[places]
        places, block = places[counted], block[counted]
        again[places[np.bincount(block)[block] > 1]] = True
    return again & starts
