"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are embedded as the bit counts of their segments. The Manhattan
distance of two such vectors never exceeds the number of differing bits, so close
fingerprints lie close on the grid of vectors: each fingerprint is filed under its
own cell and the neighbouring ones, and two that may be linked meet in a cell. Only
those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.ordering import settled
from emporium.llm.text_buffers import mixed, string_buffer

SEGMENTS = 16
#: Cells with more fingerprints are linked through common neighbours instead of pair by pair.
PAIRWISE = 8
#: Neighbour values sorted at once for such a cell; bounds a task's memory.
NEAR_VALUES = 4_000_000
HASH_SEED = 42


def near_duplicates(documents: DataFrame, words: int = 3, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most two differing bits.

    Returns ident, fingerprint (16 hex digits) and component_id, the smallest ident of
    the group. Texts without words, null ones included, have fingerprint zero and are
    linked like any other. An empty table gives an empty result.
    """
    prints = settled(fingerprints(documents, words, text, ident))
    classes = prints.groupBy("_print").agg(F.min("_id").alias("_least"))
    links = connected_components(close_pairs(classes.select("_print")))
    named = classes.join(links, F.col("_print") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "_print"))
    named = settled(named.select("_print", "_least", "_group"))
    groups = named.groupBy("_group").agg(F.min("_least").alias("component_id"))
    labels = named.join(groups, "_group").select("_print", "component_id")
    return prints.join(labels, "_print").select(
        F.col("_id").alias(ident), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprints(documents: DataFrame, words: int, text: str, ident: str) -> DataFrame:
    """Each document's 64-bit fingerprint over its shingles of ``words`` words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = string_buffer(batch.column(1))
            raw = data.tobytes()
            found = [fingerprint(raw[a:b], words) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["_id", "_print"])

    light = documents.select(F.col(ident).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    return light.mapInArrow(signed, "_id long, _print long")


def fingerprint(text: bytes, words: int = 3) -> int:
    """Sets each bit that more than half of the text's shingle hashes have set."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    width = min(words, len(tokens))
    starts = np.concatenate([[0], ends])[: len(tokens) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes)).view(">u8")[0])


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cell, fingerprint) for each fingerprint's own cell and those one step away."""
    width = 64 // SEGMENTS
    shifts = np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(width)
    counts = np.bitwise_count((prints[:, None] >> shifts) & np.uint64((1 << width) - 1)).astype(np.int64)
    scale = (width + 1) ** np.arange(SEGMENTS, dtype=np.int64)
    own = counts @ scale
    up, down = own[:, None] + scale, own[:, None] - scale
    steps = np.concatenate([own[:, None], up, down], axis=1)
    valid = np.concatenate([np.ones((len(prints), 1), bool), counts < width, counts > 0], axis=1)
    return steps[valid], np.repeat(prints, valid.sum(axis=1))


def close_pairs(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints at most two bits apart, directly or through others."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, prints = grid_cells(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(prints.view(np.int64))], ["cell", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, prints in whole_groups(batches):
            a, b = linked(cells, prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    filed = classes.mapInArrow(spread, "cell long, print long")
    return filed.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two sorted columns in parts that never split the rows of one key."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
        if len(keys):
            cut = int(np.searchsorted(keys, keys[-1]))
            yield keys[:cut], values[:cut]
            keys, values = keys[cut:], values[cut:]
    yield keys, values


def linked(cells: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between the fingerprints that share a cell."""
    _, first, sizes = np.unique(cells, return_index=True, return_counts=True)
    size = np.repeat(sizes, sizes)
    small = np.flatnonzero((size > 1) & (size <= PAIRWISE))
    found = [(prints[:0], prints[:0])]
    for step in range(1, PAIRWISE):
        left = small[: max(len(small) - step, 0)]
        right = small[step:]
        close = (cells[left] == cells[right]) & (np.bitwise_count(prints[left] ^ prints[right]) <= 2)
        found.append((prints[left[close]], prints[right[close]]))
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    for at in np.flatnonzero(sizes > PAIRWISE):
        own = prints[first[at] : first[at] + sizes[at]]
        parts = np.uint64(len(own) * len(flips) // NEAR_VALUES + 1)
        for part in range(int(parts)):  # members that reach one value by a flip each lie within two bits
            near = [(own ^ f, own) for f in flips]
            near = [(v[keep], p[keep]) for v, p in near for keep in [mixed(v) % parts == part]]
            found.append(_stars(np.concatenate([v for v, _ in near]), np.concatenate([p for _, p in near])))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _stars(values: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links all fingerprints with the same value to the first of them."""
    order = np.argsort(values, kind="stable")
    values, prints = values[order], prints[order]
    head = np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1]), np.arange(len(values)), 0))
    other = np.flatnonzero(head != np.arange(len(values)))
    return prints[head[other]], prints[other]
