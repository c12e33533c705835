"""Exact removal of passages that occur more than once, by sorting suffixes.

A byte is repeated if a string of ``length`` bytes that covers it also starts anywhere
else in the corpus. Sorting every suffix would shuffle the corpus hundreds of times
over, so only suffixes at anchors are compared: places picked by the text around
them, such that every string of ``length`` bytes holds one, at the same place in each
of its copies. Anchors without an equal elsewhere drop out by their hashes, and those
whose whole surroundings recur are decided by them. The rest are grouped by their
text, and sorting what follows and what precedes them shows how far copies extend.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import small
from emporium.llm.suffix_sort import sort_strings
from emporium.llm.text_buffers import SpanHasher, mixed, text_slices
from emporium.operators.storage import delete
from emporium.session import new_location

LENGTH = 200
#: Bytes of an anchor's own text; an anchor's windows extend LENGTH - ANCHOR bytes to either side.
ANCHOR = 64
#: Groups with more different surroundings are compared window by window across the cluster.
MOST_IN_TASK = 20_000
#: Lists of places in documents are broadcast to the texts up to so many bytes in all; larger ones are joined by shuffling.
MOST_BROADCAST = 64 << 20
SPANS = "_id long, begin int, end int"
RUNS = "_id long, begins array<int>, ends array<int>"


def remove_repeats(documents: DataFrame, length: int = LENGTH, text: str = "text", ident: str = "doc_id", most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Each document without the bytes of passages that occur more than once.

    Returns ident, n_bytes, n_removed, n_spans (maximal removed runs), text and
    kept_sha256. The checksum is that of all remaining bytes; the text leaves out
    characters of which only a part remains. Copies are judged on the input,
    overlapping ones and those within one document included; matches never cross
    documents. A null text is empty. Rows without an ident stay as they are, and rows
    that share one lose what is repeated in any of them.
    """
    light = documents.select(F.col(ident).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    grouped = spans_by_document(light, length, most_in_task)
    schema = f"`{ident}` long, n_bytes long, n_removed long, n_spans long, text string, kept_sha256 string"
    return light.join(grouped, "_id", "left").select("_id", "_text", "begins", "ends").mapInArrow(_cut, schema)


def cut_texts(documents: DataFrame, length: int = LENGTH, text: str = "text", ident: str = "doc_id", keep_first: bool = False) -> DataFrame:
    """The documents, all columns kept, with repeated passages cut from their texts as remove_repeats does.

    With ``keep_first`` each repeated string stays where it occurs first, by ident and then
    by place, so no passage is lost to the corpus. Of a text that repeats itself without
    a break, one round remains. Rows that share an ident keep what only they repeat.
    """
    light = documents.select(F.col(ident).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    grouped = spans_by_document(light, length, MOST_IN_TASK, keep_first)
    at, width = documents.columns.index(text), len(documents.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in in_parts(batch)):
            texts = [
                t if not b else remaining((t or "").encode(), list(zip(b, e))).decode("utf-8", "ignore")
                for t, b, e in zip(*(part.column(i).to_pylist() for i in (at, width, width + 1)))
            ]
            columns = [*part.columns[:at], pa.array(texts, pa.string()), *part.columns[at + 1 : width]]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names[:width])

    unused = "_" * max(map(len, documents.columns))  # longer than any column's name with what follows
    grouped = grouped.toDF(*[f"{unused}{c}" for c in grouped.columns])
    joined = documents.join(grouped, documents[ident] == grouped[f"{unused}_id"], "left").drop(f"{unused}_id")
    return joined.mapInArrow(cut, documents.schema)


def spans_by_document(light: DataFrame, length: int, most_in_task: int, keep_first: bool = False) -> DataFrame:
    """One row for each document with repeated bytes: lists of where their maximal runs begin and end."""
    made: list[str] = []
    spans = repeated_spans(light, length, most_in_task, made, keep_first)
    grouped = spans.groupBy("_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    grouped = _small_lists(_stored(grouped.mapInArrow(_runs, RUNS), "repeated-spans", []), "begins", 8)
    for path in made:  # only the grouped spans are read from here on
        delete(light.sparkSession, path)
    return grouped


def _small_lists(frame: DataFrame, column: str, width: int) -> DataFrame:
    """Marks a stored table of lists, ``width`` bytes for each entry of ``column``, for broadcast if it is small in all."""
    size = frame.agg(F.sum(F.size(column) * F.lit(width) + 100)).first()[0] or 0
    return F.broadcast(frame) if size <= MOST_BROADCAST else frame


def repeated_spans(light: DataFrame, length: int, most_in_task: int, made: list[str], keep_first: bool = False) -> DataFrame:
    """Ranges of repeated bytes (_id, begin, end), which may overlap, from rows of ``_id`` and ``_text``.

    ``made`` receives the folders of the tables that the result reads.
    """
    reach = length - ANCHOR
    anchors = _stored(_anchors(light.where("_id is not null"), length), "anchors", made)
    # One anchor stands for all with the same surroundings; the first one if it is to stay.
    stands = [F.min("_id"), F.min_by("at", place(F.col("at")))] if keep_first else [F.first("_id"), F.first("at")]
    contexts = anchors.groupBy("key", "around").agg(F.count("*").alias("copies"), stands[0].alias("_id"), stands[1].alias("at"))
    contexts = _stored(contexts, "contexts", made)
    keys = contexts.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1")
    copied = contexts.where("copies > 1").select("key", "around", F.col("_id").alias("first_id"), F.col("at").alias("first_at"))
    whole = anchors.join(copied, ["key", "around"])
    if keep_first:
        whole = whole.where("_id <> first_id or at <> first_at")
    whole = whole.select("_id", F.col("at") - F.col("before"), F.col("at") + ANCHOR + F.col("after"))
    crowded = keys.where("kinds > 1").select("key", (F.col("kinds") > most_in_task).alias("crowded"))
    open_ends = contexts.join(crowded, "key").select("key", "crowded", "_id", "at")
    # Lists side by side take a third of the memory of one list of structs.
    places = open_ends.groupBy("_id").agg(*[F.collect_list(c).alias(f"{c}_list") for c in ("at", "key", "crowded")])
    places = _small_lists(_stored(places, "places", made), "at_list", 13)
    around = light.join(places, "_id").select("_text", "_id", "at_list", "key_list", "crowded_list").mapInArrow(_surroundings(reach), SURROUNDINGS)
    around = _stored(around, "surroundings", made)
    few = around.where("not crowded").repartition("key").sortWithinPartitions("key", "_id", "at").mapInArrow(_extents(reach, keep_first), SPANS)
    many = _window_extents(around.where("crowded"), length, keep_first)
    return whole.toDF("_id", "begin", "end").union(few).union(many)


def place(at: Column) -> Column:
    """A number that orders places in documents by ``_id``, then by ``at``."""
    return F.col("_id").cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + at


SURROUNDINGS = "key long, crowded boolean, _id long, at int, before int, after int, bytes binary"


def _stored(frame: DataFrame, label: str, made: list[str]) -> DataFrame:
    """The rows written once to the shared folder, compactly, and read from there."""
    path = new_location(frame.sparkSession, label)
    made.append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def in_parts(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that copies of their texts take little memory."""
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def slide(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """The least or greatest of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = better(values[:-reach], values[reach:])
        reach *= 2
    return better(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchor_places(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, SpanHasher]:
    """Starts and hashes of the least anchor in every string of ``length`` bytes of the joined texts."""
    hasher = SpanHasher(data)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), hasher
    hashes = hasher.windows(ANCHOR) | np.uint64(1)
    width = length - ANCHOR + 1
    least = slide(hashes, width, np.minimum)
    for end in bounds[1:-1]:
        least[max(end - length + 1, 0) : end] = 0  # strings that would run on into the next text
    edge = np.zeros(width - 1, np.uint64)
    chosen = slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes
    at = np.flatnonzero(chosen)
    return at, hashes[at], hasher


def _anchors(light: DataFrame, length: int) -> DataFrame:
    reach = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idents = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, bounds in text_slices(batch.column(1)):
                at, keys, hasher = anchor_places(data, bounds, length)
                texts = np.searchsorted(bounds, at, side="right") - 1
                before = np.minimum(at - bounds[texts], reach)
                after = np.minimum(bounds[texts + 1] - at - ANCHOR, reach)
                around = hasher.spans(at - before, at + ANCHOR + after) + mixed((before * 4096 + after).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view(np.int64)),
                        pa.array(around.view(np.int64)),
                        pa.array(idents[first + texts]),
                        *[pa.array(x.astype(np.int32)) for x in (at - bounds[texts], before, after)],
                    ],
                    ["key", "around", "_id", "at", "before", "after"],
                )

    return light.mapInArrow(find, "key long, around long, _id long, at int, before int, after int")


def _surroundings(reach: int):
    """Cuts out the bytes around each wanted place, padded with zeros beyond the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (part.to_pylist()[0] for batch in batches for part in in_parts(batch, 1)):
            text = (row["_text"] or "").encode()
            out = []
            for at, key, crowded in zip(row["at_list"], row["key_list"], row["crowded_list"]):
                if at + ANCHOR > len(text):
                    continue  # another row of the same ident
                before, after = min(at, reach), min(len(text) - at - ANCHOR, reach)
                around = bytes(reach - before) + text[at - before : at + ANCHOR + after] + bytes(reach - after)
                out.append((key, crowded, row["_id"], at, before, after, around))
            names = ("key", "crowded", "_id", "at", "before", "after", "bytes")
            types = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)

    return cut


def _extents(reach: int, keep_first: bool):
    """Spans that copies of each anchor's surroundings share, from rows sorted by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            held = table.slice(cut)
            yield spans_of(table.slice(0, cut), reach, keep_first)
        if held is not None:
            yield spans_of(held, reach, keep_first)

    return compare


def spans_of(rows: pa.Table, reach: int, keep_first: bool = False) -> pa.RecordBatch:
    """(_id, begin, end) of the repeated bytes around each anchor, all rows of a key included.

    With ``keep_first`` the first row that holds a string keeps it.
    """
    rows = rows.combine_chunks()
    many = len(rows)
    around = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(many, 2 * reach + ANCHOR)
    keys, at, before, after = (rows[c].to_numpy() for c in ("key", "at", "before", "after"))
    # classes[n]: rows in one class share the n bytes next to the anchor
    following, after_shared = sort_strings(keys, np.ascontiguousarray(around[:, reach + ANCHOR :]))
    preceding, before_shared = sort_strings(keys, np.ascontiguousarray(around[:, :reach][:, ::-1]))
    left, right = np.full(many, -1, np.int64), np.full(many, -1, np.int64)
    a, b = np.zeros(many, np.int64), np.zeros(many, np.int64)
    for n in range(reach + 1):  # strings that begin n bytes before the anchor
        a[following], b[preceding] = np.cumsum(after_shared < reach - n), np.cumsum(before_shared < n)
        able = np.flatnonzero((before >= n) & (after >= reach - n))
        pairs = a[able] * (many + 1) + b[able]
        order = np.argsort(pairs, kind="stable")
        same = pairs[order][1:] == pairs[order][:-1]
        repeats = np.append(False, same) | (np.append(same, False) & (not keep_first))
        again = able[order[repeats]] if len(able) else able
        left[again] = n
        right[again] = np.maximum(right[again], reach - n)
    found = np.flatnonzero(left >= 0)
    columns = (rows["_id"].to_numpy()[found], (at - left)[found].astype(np.int32), (at + ANCHOR + right)[found].astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_id", "begin", "end"])


def _window_extents(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same spans for crowded anchors: each string around them is a key of its own, counted before it is shuffled."""
    reach = length - ANCHOR
    starts = F.sequence(F.greatest(reach - F.col("after"), F.lit(0)), F.col("before"))
    able = rows.where(F.col("before") + F.col("after") >= reach)
    string = F.expr(f"substring(bytes, {reach} - n + 1, {length})")
    windows = able.select("_id", "at", "bytes", F.explode(starts).alias("n"))
    windows = windows.select("_id", (F.col("at") - F.col("n")).alias("begin"), F.xxhash64("n", string).alias("h"), F.hash(string).alias("g"))
    again = windows.groupBy("h", "g").agg(F.count("*").alias("copies"), F.min(place(F.col("begin"))).alias("first")).where("copies > 1")
    found = windows.join(again, ["h", "g"])
    if keep_first:
        found = found.where(place(F.col("begin")) > F.col("first"))
    return found.select("_id", "begin", (F.col("begin") + length).alias("end"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins each document's overlapping ranges."""
    for part in (part for batch in batches for part in in_parts(batch)):
        runs = [merged(b, e) for b, e in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
        lists = [pa.array([[run[side] for run in rs] for rs in runs], pa.list_(pa.int32())) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["_id", "begins", "ends"])


def merged(begins: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Maximal runs covered by the given ranges."""
    runs: list[tuple[int, int]] = []
    for begin, end in sorted(zip(begins, ends)):
        if runs and begin <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((begin, end))
    return runs


def remaining(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The bytes outside the runs."""
    return b"".join(data[x:y] for x, y in zip([0, *[r[1] for r in runs]], [*[r[0] for r in runs], len(data)]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in in_parts(batch)):
        idents, texts, begins, ends = (c.to_pylist() for c in part.columns)
        out = []
        for ident, text, b, e in zip(idents, texts, begins, ends):
            data = (text or "").encode()
            runs = list(zip(b or [], e or []))
            kept = remaining(data, runs)
            out.append((ident, len(data), len(data) - len(kept), len(runs), kept.decode("utf-8", "ignore"), hashlib.sha256(kept).hexdigest()))
        names = ["i", "n_bytes", "n_removed", "n_spans", "text", "kept_sha256"]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = zip(*out) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
