"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled to length one and turned by fast Hadamard pseudo-rotations; each
table files a vector under the signed axis nearest to its turned form. A query looks
under several axes of every table, and what it finds there is ranked by the exact
distance of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.ordering import settled

#: Measured on 51,000 random unit vectors of 64 components: these find 96 % of the ten nearest.
TABLES, PROBES = 8, 8
#: Vectors and queries compared at once; larger buckets are split into blocks of about this size.
BLOCK = 4096
CODED = "_id long, _query boolean, vector binary, axes array<int>, probes array<int>"
FOUND = "query_id long, vec_id long, score double"


def pseudo_rotations(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; padding to a power of two is included."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        turned *= row
        step = 1
        while step < size:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def signed_axes(turned: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` nearest signed axes of each row, nearest first: twice the axis, plus 1 for its negative side."""
    both = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :most]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, ident: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest other vectors found for every row for which ``queries`` is true.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller id. Vectors that are null, zero, or hold a null or
    non-finite component take no part; shorter vectors count as padded with zeros. A
    query whose probes hold fewer than ``k`` vectors is compared with all of them.
    """
    coded = settled(_coded(vectors, queries, ident, vector, tables, probes))
    found = settled(_ranked(_search(coded, coded.where("_query"), tables, k), k))
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    lacking = settled(coded.where("_query").join(full, F.col("_id") == F.col("query_id"), "left_anti"))
    if lacking.isEmpty():
        return found
    width = coded.agg(F.max(F.octet_length("vector"))).first()[0] // 8
    every = F.array(*[F.lit(i) for i in range(2 << max(width - 1, 0).bit_length())])
    rest = _ranked(_search(coded, lacking.withColumn("probes", every), 1, k), k)
    return found.join(full, "query_id", "left_semi").select("query_id", "rank", "vec_id", "score").union(rest)


def _coded(vectors: DataFrame, queries: Column, ident: str, vector: str, tables: int, probes: int) -> DataFrame:
    """Usable vectors as bytes, the bucket each table files them under, and the buckets a query looks in."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.append(0, np.cumsum(batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.diff(bounds)
            rows = np.zeros((len(batch), max(int(sizes.max(initial=0)), 1)))
            rows[np.repeat(np.arange(len(batch)), sizes), np.arange(len(values)) - np.repeat(bounds[:-1], sizes)] = values
            scale = np.abs(rows).max(axis=1, initial=0)
            kept = np.flatnonzero(np.isfinite(scale) & (scale > 0))
            rows, scale = rows[kept], scale[kept, None]
            unit = rows / scale
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            asked = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)[kept]
            axes, looks = [], []
            for table in range(tables):
                near = signed_axes(pseudo_rotations(unit, table), probes)
                base = table * 2 * (1 << max(rows.shape[1] - 1, 0).bit_length())
                axes.append(near[:, :1] + base)
                looks.append(near + base)
            looks = np.concatenate(looks, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(kept)),
                    pa.array(asked),
                    pa.array([r.tobytes() for r in rows], pa.binary()),
                    pa.array(list(np.concatenate(axes, axis=1).astype(np.int32)), pa.list_(pa.int32())),
                    pa.array([p if q else [] for p, q in zip(looks.astype(np.int32), asked)], pa.list_(pa.int32())),
                ],
                ["_id", "_query", "vector", "axes", "probes"],
            )

    width = vectors.agg(F.max(F.size(vector))).first()[0] or 1  # equal widths give equal rotations in all tasks
    padded = F.concat(F.col(vector).cast("array<double>"), F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(vector), F.lit(0))))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0))
    return usable.select(F.col(ident).cast("long").alias("_id"), queries.alias("_query"), padded.alias("_vector")).mapInArrow(code, CODED)


def _search(coded: DataFrame, queries: DataFrame, tables: int, k: int) -> DataFrame:
    """Distances of the ``k`` nearest vectors that each query meets in each bucket it looks in."""
    filed = coded.select("_id", "vector", F.explode(F.slice("axes", 1, tables)).alias("bucket"))
    asked = queries.select("_id", "vector", F.explode("probes").alias("bucket"))
    blocks = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    # one row for each bucket that both sides use, however many vectors there are
    sizes = F.broadcast(blocks(filed, "_parts").join(blocks(asked, "_groups"), "bucket"))
    part, group = F.pmod(F.xxhash64("_id"), "_parts").cast("int"), F.pmod(F.xxhash64("_id"), "_groups").cast("int")
    every = lambda many: F.explode(F.sequence(F.lit(0), F.col(many) - 1))
    filed = filed.join(sizes, "bucket").select("bucket", part.alias("part"), every("_groups").alias("group"), F.lit(False).alias("asks"), "_id", "vector")
    asked = asked.join(sizes, "bucket").select("bucket", every("_parts").alias("part"), group.alias("group"), F.lit(True).alias("asks"), "_id", "vector")
    return filed.union(asked).groupBy("bucket", "part", "group").applyInArrow(lambda block: _compare(block, k), FOUND)


def _compare(block: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest other vectors of the block."""
    asks = block["asks"].to_numpy()
    idents = block["_id"].to_numpy()
    rows = np.frombuffer(b"".join(block["vector"].to_pylist()), np.float64).reshape(len(idents), -1)
    vectors, queries = rows[~asks], rows[asks]
    names, askers = idents[~asks], idents[asks]
    out = []
    for at in range(0, len(queries) if len(vectors) else 0, 256):
        part = queries[at : at + 256]
        rough = (part**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1) - 2 * part @ vectors.T
        keep = min(k + 1, rough.shape[1])  # one of them may be the query itself
        edge = np.partition(rough, keep - 1, axis=1)[:, keep - 1 : keep]
        slack = 1e-9 * ((part**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1))
        for q, near in enumerate(rough <= edge + slack):
            near = np.flatnonzero(near & (names != askers[at + q]))
            exact = np.sqrt(((vectors[near] - part[q]) ** 2).sum(axis=1))
            best = np.lexsort((names[near], exact))[:k]
            out.append((np.full(len(best), askers[at + q]), names[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
