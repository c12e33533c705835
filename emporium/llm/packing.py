"""Best-fit packing of tokenised documents into sequences of fixed length.

Every piece goes into the fullest sequence that still has room for it, longest
pieces first. Pieces of one length are interchangeable, and so are sequences with
equal gaps. A sweep therefore moves whole classes at once: the pieces of one
length, ranked across the cluster, meet the gaps in order of size, and the r-th
piece takes the r-th place, so no two pieces claim the same one. The gaps are
updated and the next shorter length follows. The sweeps see only how many pieces
each length has, at most one number per length, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ordering import settled, with_running_sum
from emporium.llm.text_buffers import text_slices
from emporium.llm.token_ids import piece_tokenizer

PIECES = "_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, text: str = "text", ident: str = "doc_id"
) -> DataFrame:
    """Places every document's token ids, ended by ``end_id``, in sequences of at most ``capacity``.

    Only documents longer than a sequence are cut, into full pieces behind a first
    one that may be shorter. Returns one row per piece: ident, piece, start (ids of
    the document before it), length, ids_crc32, sequence_id and offset (its place in
    the sequence). A null or empty text is a piece of one id; an empty table gives
    an empty result; repeated rows are packed as often as they occur.
    """
    pieces = settled(token_pieces(documents, tokenizer_file, capacity, end_id, text, ident))
    ranked = with_running_sum(pieces, F.lit(1), ["_id", "piece"], ["length"], "_rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = place_table(documents.sparkSession, place_classes(counts, capacity))
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(plan), here).select(
        F.col("_id").alias(ident),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
        "offset",
    )


def place_table(spark: SparkSession, places: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """The places as a DataFrame. From an Arrow table it takes no further Python processes on the executors."""
    columns = np.array(places, np.int64).reshape(-1, 5).T
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], ["_length", "_from", "_to", "_sequence", "offset"]))


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, text: str, ident: str) -> DataFrame:
    """Each document's pieces with the checksum of their ids as little-endian 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for batch in batches:
            idents = batch.column(0).to_pylist()
            for first, last, data, bounds in text_slices(batch.column(1)):
                ids, ends = tokenizer.encode(data, bounds)
                rows = []
                for i in range(last - first):
                    own = np.append(ids[ends[i] : ends[i + 1]], np.uint32(end_id))
                    start, length = 0, len(own) % capacity or capacity
                    for piece in range(-(-len(own) // capacity)):
                        rows.append((idents[first + i], piece, start, length, zlib.crc32(own[start : start + length].tobytes())))
                        start, length = start + length, capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col(ident).cast("long").alias("_id"), F.col(text).cast("string").alias("_text")).mapInArrow(cut, PIECES)


def place_classes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places by length class: (length, first rank, end rank, first sequence, offset).

    Rank r of a length goes to sequence ``first sequence + r - first rank``.
    """
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by free length: runs of sequences (first, how many)
    sizes: list[int] = []  # the free lengths that occur, ascending
    opened = 0

    def free(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not gaps.setdefault(gap, []):
                insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            for repeat, sequences, start in ((each, full, first), (left - full * each, 1, first + full)):
                if start == first + many or not sequences or not repeat:
                    continue
                for t in range(repeat):
                    places.append((length, rank, rank + sequences, start, capacity - gap + t * length))
                    rank += sequences
                left -= repeat * sequences
                free(gap - repeat * length, start, sequences)
                many, first = many - sequences, first + sequences
            free(gap, first, many)
    return places
