"""Token ids of a corpus in compressed, checksummed files, and reading them back.

A file is a Parquet file written by Spark, so it can lie in any store, appears only
once its task has succeeded, and is written again if an executor is lost. Each of its
rows holds the ids of consecutive documents, coded in blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ordering import settled, with_running_sum
from emporium.llm.range_coder import CodedIds, decode_ids, encode_ids
from emporium.llm.text_buffers import text_slices
from emporium.llm.token_ids import piece_tokenizer

#: Documents (int64 ids and int32 counts), then the fields of the coded ids as little-endian arrays.
FIELDS = {"documents": "<i8", "counts": "<i4", "kinds": "<u4", "frequencies": "<u2", "words": "<u2", "lengths": "<i4", "checksums": "<u4"}

#: A row is full with so many ids: more are coded faster, as their blocks go side by side, but take more memory.
ROW_IDS = 1_500_000


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, text: str = "text", ident: str = "doc_id") -> None:
    """Writes every document's ids, each ended by ``end_id``, in ascending order of ident.

    File names sort as their documents do. A null or empty text has just the end id;
    an empty table gives files without rows. Rows without an ident could not be found
    again and are left out.
    """

    def row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        documents, counts, ids = map(np.concatenate, zip(*parts))
        arrays = {"documents": documents, "counts": counts} | vars(encode_ids(ids))
        columns = [pa.array([arrays[f].astype(kind).tobytes()], pa.binary()) for f, kind in FIELDS.items()]
        return pa.RecordBatch.from_arrays(columns, list(FIELDS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, parts = piece_tokenizer(tokenizer_file), []
        for batch in batches:
            idents = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, bounds in text_slices(batch.column(1)):
                ids, ends = tokenizer.encode(data, bounds)
                parts.append((idents[first:last], np.diff(ends) + 1, np.insert(ids, ends[1:], end_id)))
                if sum(len(p[2]) for p in parts) >= ROW_IDS:
                    yield row(parts)
                    parts = []
        if parts:
            yield row(parts)

    light = documents.select(F.col(ident).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    ordered = light.where("_id is not null").repartitionByRange("_id").sortWithinPartitions("_id")
    ordered.mapInArrow(encode, ", ".join(f"{f} binary" for f in FIELDS)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, ident: str = "doc_id") -> DataFrame:
    """Each document's ident, ids, n_tokens and ids_crc32, decoded from the files; a damaged block fails the read."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fields = {f: np.frombuffer(row[f], kind) for f, kind in FIELDS.items()}
                documents, counts = fields.pop("documents"), fields.pop("counts")
                ids = decode_ids(CodedIds(int(counts.sum()), **fields)).astype("<u4")
                ends = np.append(0, np.cumsum(counts))
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                columns = [pa.array(documents), lists, pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "ids", "n_tokens", "ids_crc32"])

    return spark.read.parquet(path).mapInArrow(decode, f"`{ident}` long, ids array<int>, n_tokens long, ids_crc32 long")


def token_index(tokens: DataFrame, ident: str = "doc_id") -> DataFrame:
    """Where each document's ids start among all ids: ident, start, n_tokens, ids_crc32."""
    # Kept before the sort, which would decode the files once for its bounds and again for the rows.
    light = settled(tokens.select(ident, "n_tokens", "ids_crc32"))
    return with_running_sum(light, F.col("n_tokens"), [ident, "ids_crc32"]).select(ident, "start", "n_tokens", "ids_crc32")
