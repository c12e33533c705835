"""Toxicity scores from a linear classifier trained on confirmed toxic and unlabelled texts.

Nobody has to confirm that a text is harmless. The risk of calling texts harmless is
estimated on unlabelled text and corrected by the given share of toxic texts in it;
the corrected part is kept from falling below zero, so the model can't overfit it.

Features are the beginnings of words, which also catch inflected forms. Only
features that confirmed toxic texts hold clearly more often than others are kept,
so the length of a harmless text doesn't move its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import settled
from emporium.llm.text_buffers import mixed, text_slices

#: Lengths in bytes of the word beginnings; a shorter word counts with its end.
BEGINNINGS = (4, 5, 6, 8)
MOST_FEATURES = 4096
#: Text taken at once; the arrays of its word beginnings take about 25 times as much memory.
SLICE_BYTES = 1_000_000
#: A feature's least count among confirmed toxic texts, and how many times more frequent it must be there.
LEAST_TOXIC, LEAST_LIFT = 3, 3.0

_LETTER = np.zeros(256, np.uint8)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_LETTER[65:91] = np.arange(97, 123)


@dataclass
class ToxicityModel:
    """Weights of the kept features, in ascending order of the features, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        """Probabilities of ``count`` texts, given (text, feature number) pairs without repeats."""
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(texts, self.weights[features], count), -50, 50)))


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every word beginning of many texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    letters = np.zeros(len(data) + 16, np.uint8)
    letters[: len(data)] = _LETTER[data]
    starts = letters[: len(data)] > 0
    inner = starts[:-1].copy()
    starts[1:] &= ~inner
    starts[bounds[:-1][bounds[:-1] < len(data)]] = letters[bounds[:-1][bounds[:-1] < len(data)]] > 0
    at = np.flatnonzero(starts)
    text = np.searchsorted(bounds, at, side="right") - 1
    words = np.ndarray((len(data) + 8,), "<u8", letters.data, 0, (1,))[at]
    room = np.minimum(bounds[text + 1] - at, 8).astype(np.uint64)  # a word ends with its text
    words = words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - room * np.uint64(8)))
    ends = np.full(len(at), 8, np.uint64)
    for k in range(7, 0, -1):
        ends[(words >> np.uint64(8 * k)) & np.uint64(0xFF) == 0] = k
    found = []
    for length in BEGINNINGS:
        kept = np.minimum(ends, length) * np.uint64(8)
        found.append(mixed((words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - kept))) * np.uint64(9) + np.uint64(length)))
    return np.tile(text, len(BEGINNINGS)), np.concatenate(found)


def known_features(data: np.ndarray, bounds: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, number of a known feature) pairs."""
    texts, found = word_features(data, bounds)
    if not len(features) or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[features >> np.uint64(48)] = True
    hit = np.flatnonzero(maybe[found >> np.uint64(48)])
    place = np.minimum(np.searchsorted(features, found[hit]), len(features) - 1)
    same = features[place] == found[hit]
    pairs = np.unique(texts[hit][same] * len(features) + place[same])
    return pairs // len(features), pairs % len(features)


def training_examples(
    documents: DataFrame, confirmed: DataFrame, text: str = "text", ident: str = "doc_id", most_confirmed: int = 20_000, most_unlabelled: int = 40_000
) -> DataFrame:
    """(text, toxic, unlabelled): confirmed toxic documents and a sample of all documents, whether labelled or not.

    ``confirmed`` holds the idents of toxic documents. Each set is picked by a hash of
    ident and has about its most rows at most, which bounds what training shuffles and
    what the driver holds, whatever the size of the corpus. A document can be in both.
    Documents without an ident aren't drawn.
    """
    known = confirmed.where(F.col(ident).isNotNull()).select(ident).distinct()
    known = F.broadcast(known.where(_sampled(ident, "confirmed", known.count(), most_confirmed)).withColumn("_toxic", F.lit(True)))
    documents = documents.where(F.col(ident).isNotNull()).select(ident, text)
    drawn = _sampled(ident, "unlabelled", documents.count(), most_unlabelled)
    examples = documents.join(known, ident, "left").select(text, F.coalesce("_toxic", F.lit(False)).alias("toxic"), drawn.alias("unlabelled"))
    return examples.where("toxic or unlabelled")


def _sampled(ident: str, purpose: str, total: int, most: int) -> Column:
    return F.pmod(F.xxhash64(ident, F.lit(purpose)), F.lit(1_000_000)) < min(1_000_000, most * 1_000_000 // max(total, 1))


def fit_toxicity(examples: DataFrame, toxic: Column, unlabelled: Column | None = None, prior: float | None = None, text: str = "text") -> ToxicityModel:
    """Trains on ``examples``: rows with ``toxic`` true are confirmed, those with ``unlabelled`` true show how texts are in general.

    Without ``unlabelled`` all rows serve as such. ``prior`` is the share of toxic texts,
    confirmed or not, among the unlabelled ones; without it every toxic one is taken to be
    confirmed. Null texts count as empty. Without confirmed rows every text gets a score
    near zero.
    """
    labelled = examples.select(
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
        F.coalesce(toxic, F.lit(False)).alias("_toxic"),
        F.coalesce(F.lit(True) if unlabelled is None else unlabelled, F.lit(False)).alias("_general"),
    )
    labelled = settled(labelled)
    sizes = labelled.agg(F.count_if("_general"), F.count_if("_toxic")).first()
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -4.0)
    features = _telling_features(labelled, sizes[0], sizes[1])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_slices(batch.column(0), SLICE_BYTES):
                texts, known = known_features(data, bounds, features)
                ends = np.searchsorted(texts, np.arange(last - first + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(known.astype(np.int32)))
                marks = [batch.column(i).slice(first, last - first) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([*marks, lists], ["toxic", "general", "known"])

    table = labelled.mapInArrow(reduce, "toxic boolean, general boolean, known array<int>").toArrow()
    confirmed, general = (table[c].to_numpy().astype(bool) for c in ("toxic", "general"))
    lists = table["known"].to_pylist()
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    columns = np.fromiter((i for x in lists for i in x), np.int64, len(rows))
    if prior is None:
        prior = (confirmed & general).sum() / general.sum()
    prior = min(max(float(prior), 1e-6), 0.99)
    weights, bias = train_non_negative(rows, columns, confirmed, general, prior, len(features))
    return ToxicityModel(features, weights, bias)


def _telling_features(labelled: DataFrame, rows: int, confirmed: int) -> np.ndarray:
    """Features clearly more frequent in confirmed toxic texts than in unlabelled ones, at most MOST_FEATURES.

    Where many texts are toxic, no feature can be LEAST_LIFT times more frequent; the
    bound is then taken from the most telling one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, general = (batch.column(i).to_numpy(zero_copy_only=False).astype(bool) for i in (1, 2))
            for first, last, data, bounds in text_slices(batch.column(0), SLICE_BYTES):
                texts, found = word_features(data, bounds)
                order = np.lexsort((texts, found))
                texts, found = texts[order], found[order]
                once = np.append(True, (found[1:] != found[:-1]) | (texts[1:] != texts[:-1]))[: len(found)]
                texts, found = texts[once], found[once]
                kinds, place = np.unique(found, return_inverse=True)
                hits = np.bincount(place, toxic[first:last][texts], len(kinds)).astype(np.int64)
                counts = np.bincount(place, general[first:last][texts], len(kinds)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(hits), pa.array(counts)], ["f", "hits", "rows"])

    counted = labelled.mapInArrow(count, "f long, hits long, rows long").groupBy("f").agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"))
    lift = (F.col("hits") / confirmed) / (F.greatest("rows", F.lit(1)) / rows)
    counted = settled(counted.where(F.col("hits") >= LEAST_TOXIC).withColumn("lift", lift))
    ranked = counted.orderBy(F.desc(F.col("hits") * F.log("lift")), "f")
    best = ranked.first()
    kept = ranked.where(F.col("lift") >= min(LEAST_LIFT, 0.7 * best["lift"])).limit(MOST_FEATURES).select("f").collect() if best else []
    return np.sort(np.array([r["f"] for r in kept], np.int64).view(np.uint64))


def train_non_negative(
    rows: np.ndarray,
    columns: np.ndarray,
    confirmed: np.ndarray,
    general: np.ndarray,
    prior: float,
    features: int,
    steps: int = 1500,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Full-batch descent on the non-negative positive-unlabelled risk with logistic loss.

    The risk is prior * E_toxic[loss(toxic)] + max(0, E_general[loss(harmless)] - prior *
    E_toxic[loss(harmless)]). Where the second part is below zero, the step goes
    against it instead, as the risk estimator's authors propose.
    """
    n = len(confirmed)
    sure, usual = confirmed * (prior / max(int(confirmed.sum()), 1)), general / max(int(general.sum()), 1)
    theta, first, second = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = theta[-1] + np.bincount(rows, theta[columns], n)
        chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        harmless_loss = np.logaddexp(0, margin)
        negative_risk = ((usual - sure) * harmless_loss).sum()
        toward_toxic = sure * (chance - 1)
        toward_harmless = (usual - sure) * chance
        pull = toward_toxic + toward_harmless if negative_risk >= 0 else -toward_harmless
        gradient = np.append(np.bincount(columns, pull[rows], features), pull.sum()) + decay * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the column ``into``, the probability that a text is toxic, to the documents.

    Null and empty texts get the score of a text without any known feature. The
    input must not have a column of that name.
    """
    at = documents.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for first, last, data, bounds in text_slices(batch.column(at), SLICE_BYTES):
                found.append(model.scores(*known_features(data, bounds, model.features), last - first))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, into])

    return documents.mapInArrow(score, documents.select("*", F.lit(0.0).alias(into)).schema)
