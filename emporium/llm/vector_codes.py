"""Short codes for vectors: each part is replaced by its nearest codebook entry, found in whole numbers only.

Vectors are scaled to integers, so that every machine gets the same codes. Parts and
entries go through a Walsh-Hadamard transform, which keeps distances up to a known
factor and gathers most of a difference in few coefficients. Squared differences are
added up one coefficient after the other, and an entry that has passed the distance of
a known entry is left out of the rest: sums only grow, so no nearest entry is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import settled, small

#: Rows taken through numpy at a time; bounds a task's memory.
ROWS = 4096
#: Largest component whose transformed squared distances are sure to fit 64 bits, for parts of up to 64 components.
SAFE = 1 << 21
LONGEST = (1 << 63) - 1
#: Sums travel as two numbers to this base, so that those of any 32-bit floats fit Spark's decimals.
DIGIT = 1 << 60


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part; ``scale`` units make one."""

    entries: list[list[list[int]]]
    scale: int

    @property
    def dimension(self) -> int:
        return sum(len(part[0]) for part in self.entries if part)

    def sha256(self) -> str:
        """Checksum of all components in decimal, joined by commas."""
        numbers = (str(x) for part in self.entries for entry in part for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def usable(vector: str) -> Column:
    """Vectors that are not null, not empty and hold no null, infinite or undefined component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def fit_codebooks(
    vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int = 4096, key: str = "vec_id", vector: str = "embedding"
) -> Codebooks:
    """Codebooks after ``rounds`` rounds of assigning all vectors and moving each entry to its parts' mean.

    Entries start as the parts of the vectors with the smallest keys (ties: the smaller
    vector). Means are rounded down, and an unused entry stays where it is. Unusable vectors
    are left out; all others must have one length, a multiple of ``parts``, else ValueError is
    raised. Without vectors the codebooks are empty. A round reads the table once; sums of
    at most parts x entries x length numbers come back from it.
    """
    kept = vectors.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    lengths = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] is None:
        return Codebooks([[] for _ in range(parts)], scale)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components, which {parts} equal parts do not hold")
    width = lengths[0] // parts
    first = [r["vector"] for r in kept.orderBy("key", "vector").limit(entries).collect()]
    numbers = [[_scaled(x, scale) for x in v] for v in first]
    books = Codebooks([[v[p * width : (p + 1) * width] for v in numbers] for p in range(parts)], scale)
    for _ in range(rounds):
        books = _moved(kept, books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, keep: list[str] | None = None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``code`` and ``error`` of every usable vector, and the columns named in ``keep``.

    The code holds each part's entry as two hexadecimal digits, the error is the squared
    distance to the entries in scaled units (the largest long if it is larger). Repeated rows
    and null keys give a row each. Without vectors the result is empty.
    """
    names = [f"_kept_{i}" for i in range(len(keep or []))]
    rows = vectors.where(usable(vector)).select(
        F.col(vector).cast("array<double>").alias("vector"), F.col(key).alias("key"), *[F.col(c).alias(n) for c, n in zip(keep or [], names)]
    )

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(part) for part in codebooks.entries]
        for rest, values in _blocks(batches, codebooks):
            found = [s.find(part) for s, part in zip(search, np.split(values, len(search), axis=1))]
            digits = np.array([f"{i:02x}" for i in range(max(len(s.entries) for s in search))])
            code = digits[found[0][0]].astype(object)
            for entry, _ in found[1:]:
                code = code + digits[entry]
            error = sum(distance.astype(object) for _, distance in found)
            error = pa.array([min(e, LONGEST) for e in error.tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(code.tolist(), pa.string()), error], [*rest.schema.names, "code", "error"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    out = rows.mapInArrow(coded, ", ".join([*kinds, "code string", "error long"]))
    return out.select(F.col("key").alias(key), "code", "error", *[F.col(n).alias(c) for c, n in zip(keep or [], names)])


def with_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """Adds the sum of ``error`` over all rows with the same value of ``group``; nulls form one group.

    Sums are built before rows move, so a value that very many rows have costs nothing more.
    """
    coded = settled(coded)
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LONGEST)).cast("long")
    sums = settled(coded.groupBy(F.col(group).alias("_group")).agg(total.alias(name)))
    return coded.join(small(sums), coded[group].eqNullSafe(sums["_group"])).drop("_group")


class NearestEntry:
    """Finds the nearest entry of one part's codebook, exactly; of equally near ones the first."""

    def __init__(self, entries: list[list[int]]):
        self.entries = entries
        width = len(entries[0]) if entries else 1
        self.size = 1 << (width - 1).bit_length()
        self.order = sequency_order(self.size)
        self.safe = max((abs(x) for e in entries for x in e), default=0) <= SAFE and width <= 64
        self.coefficients = self._transformed(np.array(entries, np.int64 if self.safe else object).reshape(-1, width))

    def _transformed(self, values: np.ndarray) -> np.ndarray:
        """Walsh-Hadamard coefficients of zero-padded rows, slowest changes first."""
        out = np.zeros((len(values), self.size), values.dtype)
        out[:, : values.shape[1]] = values
        half = 1
        while half < self.size:
            pairs = out.reshape(len(values), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(values), self.size)
            half *= 2
        return out[:, self.order]

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry and its squared distance."""
        # Whole numbers of any size, where 64 bits might not hold the sums.
        if not self.safe or (len(values) and max(-int(values.min()), int(values.max())) > SAFE):
            values = values.astype(object)
        parts, entries = self._transformed(values), self.coefficients
        sums = (parts[:, :1] - entries[None, :, 0]) ** 2
        guess = sums.argmin(axis=1)
        bound = ((parts - entries[guess]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        sums = sums[row, entry]
        for k in range(1, self.size):
            sums = sums + (parts[row, k] - entries[entry, k]) ** 2
            near = (sums <= bound[row]).astype(bool)
            row, entry, sums = row[near], entry[near], sums[near]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(sums, starts) if len(starts) else sums
        hits = np.flatnonzero((sums == least[row]).astype(bool))
        first = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
        return entry[first], least // self.size


def sequency_order(size: int) -> np.ndarray:
    """Places of the transform's rows in order of how often their signs change."""
    rows = np.ones((1, 1), np.int8)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1), kind="stable")


def _scaled(x: float, scale: int) -> int:
    """The whole number below ``scale`` times x, without rounding on the way."""
    top, bottom = float(x).as_integer_ratio()
    return top * scale // bottom


def _blocks(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The other columns and the scaled integers of at most ``ROWS`` vectors at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            block = batch.slice(at, ROWS)
            flat = block.column(0).flatten().to_numpy()
            if len(flat) != block.num_rows * books.dimension:
                raise ValueError(f"vectors must have {books.dimension} components")
            scaled = np.floor(flat * books.scale)
            exact = books.scale & (books.scale - 1) == 0 and np.abs(scaled).max(initial=0) < 2.0**62
            values = scaled.astype(np.int64) if exact else np.array([_scaled(x, books.scale) for x in flat.tolist()], object)
            yield pa.RecordBatch.from_arrays(block.columns[1:], block.schema.names[1:]), values.reshape(-1, books.dimension)


def _moved(kept: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the rounded-down mean of the parts that are nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(part) for part in books.entries]
        counts = [[0] * len(s.entries) for s in search]
        totals = [[[0] * len(s.entries[0]) for _ in s.entries] for s in search]
        for _, values in _blocks(batches, books):
            for p, part in enumerate(np.split(values, len(search), axis=1)):
                nearest = search[p].find(part)[0]
                for e in np.unique(nearest).tolist():
                    mine = part[nearest == e]
                    counts[p][e] += len(mine)
                    totals[p][e] = [a + int(b) for a, b in zip(totals[p][e], mine.astype(object).sum(axis=0) if mine.dtype == object else mine.sum(axis=0))]
        rows = [
            (p, e, i, *map(str, divmod(x, DIGIT)), n)
            for p, part in enumerate(totals) for e, entry in enumerate(part) if (n := counts[p][e]) for i, x in enumerate(entry)
        ]
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "entry", "place", "high", "low", "count"])

    found = kept.select("vector").mapInArrow(sums, "part int, entry int, place int, high string, low string, count long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    found = found.groupBy("part", "entry", "place").agg(*exact, F.sum("count").alias("count"))
    entries = [[list(entry) for entry in part] for part in books.entries]
    for r in found.collect():
        entries[r["part"]][r["entry"]][r["place"]] = (int(r["high"]) * DIGIT + int(r["low"])) // r["count"]
    return Codebooks(entries, books.scale)
