"""Sentencepiece ids of whole documents, and the texts they decode to."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.piece_merges import piece_encoder
from emporium.llm.text_buffers import row_slices, string_buffer


def encode_pieces(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids and the text that the ids decode to.

    ``model_file`` must lie at the same path on every executor. Returns ``key``,
    ``ids`` (binary: little-endian unsigned 32-bit integers, begin and end ids included)
    and ``decoded``. A null text counts as empty and has just the begin and end ids.
    Repeated rows and null keys give a row each, other columns are left out, and an empty
    table gives an empty result. Documents never leave their task, whatever their length.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in batches:
            texts = batch.column(1)
            for first, last in row_slices(string_buffer(texts)[1]):
                ids = [encoder.encode(t or "") for t in texts[first:last].to_pylist()]
                decoded = list(map(encoder.decode, ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["key", "ids", "decoded"]
                )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string"
    return rows.mapInArrow(encoded, schema).withColumnRenamed("key", key)
