"""Shards of near-equal size whose largest is as small as whole groups allow.

Equal texts form a group that must stay together. Groups are ordered by a hash of
their text and cut into contiguous shards. The cuts come from a binary search for
the smallest capacity with which greedy filling needs no more than the wanted
number of shards. Only summed sizes of hash ranges reach the driver: a range is
split further only where a cut may fall into it, until the cuts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import settled, with_running_sum

#: Bits of the 63-bit group key, and how many of them each further level resolves.
KEY_BITS = 63
LEVEL_BITS = (12, 8, 8, 8, 8, 8, 8, 3)


@dataclass
class Ranges:
    """Consecutive key ranges: where each begins, its summed size, and whether it is a single group."""

    start: np.ndarray
    size: np.ndarray
    whole: np.ndarray


def group_key(text: Column) -> Column:
    """Places a text's group in the global order; equal texts, and null and empty ones, share a key."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)


def assign_shards(documents: DataFrame, shards: int, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Every document's shard and its gapless slot there.

    Returns ident, size (UTF-8 bytes plus 1), text_crc32, shard and slot. A null text
    has no bytes. One group larger than an even share gets a shard of its own size;
    an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = settled(
        documents.select(
            F.col(ident).alias("_id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            group_key(F.col(text)).alias("_key"),
        )
    )
    cuts = find_cuts(rows, shards)
    shard = sum((F.when(F.col("_key") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    placed = with_running_sum(rows.withColumn("shard", shard), F.lit(1), ["_key", "_id"], ["shard"], "slot")
    return placed.select(F.col("_id").alias(ident), "size", "text_crc32", "shard", "slot")


def find_cuts(rows: DataFrame, shards: int) -> list[int]:
    """Keys at which the second and later shards begin, from rows of ``_key`` and ``size``."""
    ranges = _summed(rows, KEY_BITS - LEVEL_BITS[0])
    done = LEVEL_BITS[0]
    for bits in LEVEL_BITS[1:]:
        split = ranges_to_split(ranges, shards)
        if not len(split):
            break
        parents = [int(k) >> (KEY_BITS - done) for k in ranges.start[split]]
        finer = _summed(rows.where(F.shiftright("_key", KEY_BITS - done).isin(parents)), KEY_BITS - done - bits)
        ranges = _replaced(ranges, split, finer)
        done += bits
    ranges.whole[:] = True
    capacity = smallest_capacity(ranges, shards)
    return [int(ranges.start[i]) for i in filled(ranges, capacity) if i < len(ranges.start)]


def _summed(rows: DataFrame, shift: int) -> Ranges:
    found = (
        rows.groupBy(F.shiftright("_key", shift).alias("b"))
        .agg(F.sum("size").alias("s"), (F.min("_key") == F.max("_key")).alias("w"))
        .orderBy("b")
        .collect()
    )
    start = np.array([r["b"] << shift for r in found], np.int64)
    return Ranges(start, np.array([r["s"] for r in found], np.int64), np.array([r["w"] for r in found], bool))


def _replaced(ranges: Ranges, split: np.ndarray, finer: Ranges) -> Ranges:
    kept = np.ones(len(ranges.start), bool)
    kept[split] = False
    start = np.concatenate([ranges.start[kept], finer.start])
    order = np.argsort(start, kind="stable")
    return Ranges(
        start[order],
        np.concatenate([ranges.size[kept], finer.size])[order],
        np.concatenate([ranges.whole[kept], finer.whole])[order],
    )


def filled(ranges: Ranges, capacity: int) -> list[int]:
    """Greedy cuts between whole ranges: the index at which each next shard begins."""
    ends = np.cumsum(ranges.size)
    cuts, at = [], 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        reach = int(np.searchsorted(ends, before + capacity, side="right"))
        if reach == at:
            return [*cuts, at, *range(at + 1, len(ends) + 2)]  # a range that fits nowhere: never few enough
        at = reach
        cuts.append(at)
    return cuts[:-1]


def smallest_capacity(ranges: Ranges, shards: int) -> int:
    """The least capacity with which greedy filling needs at most ``shards`` shards."""
    if not len(ranges.size):
        return 0
    low, high = int(max(ranges.size.max(), -(-ranges.size.sum() // shards))), int(ranges.size.sum())
    while low < high:
        middle = (low + high) // 2
        if len(filled(ranges, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def ranges_to_split(ranges: Ranges, shards: int) -> np.ndarray:
    """Ranges of several groups into which a cut may fall, given what is known so far.

    The true capacity lies between that of even shares (or the largest single group)
    and that of cuts between ranges. Greedy cuts move right with the capacity and
    with finer ranges, so cut number j lies between j shares less j ranges and j
    times the upper capacity.
    """
    if not len(ranges.size) or ranges.whole.all():
        return np.zeros(0, np.int64)
    high = smallest_capacity(ranges, shards)
    low = max(int(-(-ranges.size.sum() // shards)), int(ranges.size[ranges.whole].max(initial=1)))
    ends = np.cumsum(ranges.size)
    starts = ends - ranges.size
    chosen = np.zeros(len(ends), bool)
    least = 0
    for j in range(1, shards):
        at = int(np.searchsorted(ends, least + low, side="right"))
        least = int(ends[at - 1]) if at and ends[at - 1] > least else least
        chosen |= (ends > least) & (starts < j * high)
    return np.flatnonzero(chosen & ~ranges.whole)
