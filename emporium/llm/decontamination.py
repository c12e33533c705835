"""Training documents that hold benchmark passages, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some of them, so a passage
is still hit when ignored words were replaced. The hashes of all masked positions of
the documents meet those of the benchmark items; every alignment hit is then checked
word by word. Everything runs as Spark expressions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.ordering import settled, small

#: A mask compares two pairs of neighbouring words, the second so many words after the first. With a fifth of
#: an item's words replaced, whichever they are, one of the masks still finds four words in place.
SEEDS = (2, 3)
#: Items of these lengths are too short for that and are found by so many words in a row.
RUNS = {1: 1, 2: 2, 3: 3, 5: 3}
#: Share of an item's words that must be equal at their places.
SIMILARITY = 0.8
#: A quoted part of an item counts from this share of its words and this many words on.
PART, PART_WORDS = 0.6, 13
#: Places of an item that lie so few words apart are one copy with words put in or left out.
NEAR = 5


def words(text: Column) -> Column:
    """The lower-case words of a text, split at white space and ASCII punctuation; null has none."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.filter(split, lambda w: w != "")


def ahead(hashes: Column, others: Column, steps: int) -> Column:
    """Combines each value with the one ``steps`` places on; null where there is none."""
    return F.zip_with(hashes, F.slice(others, steps + 1, F.size(others)), lambda a, b: a.bitwiseXOR(F.shiftleft(b, steps)))


def placed_seeds(rows: DataFrame, ident: str, tokens: Column, steps: tuple[int, ...] = SEEDS, runs: tuple[int, ...] = ()) -> DataFrame:
    """(ident, _at, _hash) for every place of the masks and of ``runs`` words in a row; ``_at`` is the place of the first word."""
    hashed = rows.select(ident, F.transform(tokens, lambda w: F.xxhash64(w)).alias("_words"))
    places = F.greatest(F.size("_words"), F.lit(1)).alias("_places")  # counted here, so the rows below carry no lists
    pairs = hashed.select(ident, places, "_words", ahead(F.col("_words"), F.col("_words"), 1).alias("_pairs"))
    in_a_row = {1: F.col("_words"), 2: F.col("_pairs"), 3: ahead(F.col("_pairs"), F.col("_words"), 2)}
    seeds = [ahead(F.col("_pairs"), F.col("_pairs"), step) for step in steps] + [in_a_row[run] for run in runs]
    placed = pairs.select(ident, "_places", F.posexplode(F.concat(*seeds)).alias("_index", "_hash"))
    return placed.where("_hash is not null").select(ident, F.pmod("_index", "_places").alias("_at"), "_hash")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    text: str = "text",
    ident: str = "doc_id",
    item_text: str = "text",
    item_ident: str = "item_id",
) -> DataFrame:
    """Every place where a document repeats a benchmark item or a large part of one, up to replaced words.

    Returns ident, item_ident, start_word (the place of the item's first word in the
    document, from 0; negative where the document begins inside the item), n_words (the
    item's), n_equal and similarity (their ratio). Words may also be put in or left out
    between longer equal stretches. A part counts if its own words are similar enough and
    it has at least PART of the item and PART_WORDS words. Null and empty texts match nothing; items of fewer
    than five words match only as exact copies. Repeated items are reported for each of
    their ids. Below a ``similarity`` of 0.8 some places can be missed.
    """
    items = settled(benchmark.select(F.col(item_ident).alias("_item"), words(F.col(item_text)).alias("_wanted")))
    short = {r[0] for r in items.select(F.size("_wanted").alias("n")).where(F.col("n").isin(*RUNS)).distinct().collect()}
    seeds = placed_seeds(items, "_item", F.col("_wanted"))
    for length in short:
        seeds = seeds.union(placed_seeds(items.where(F.size("_wanted") == length), "_item", F.col("_wanted"), (), (RUNS[length],)))
    seeds = small(settled(seeds.select("_item", F.col("_at").alias("_item_at"), "_hash")))
    tokens = documents.select(F.col(ident).alias("_id"), words(F.col(text)).alias("_words"))
    runs = tuple(sorted({RUNS[length] for length in short}))
    hits = placed_seeds(tokens, "_id", F.col("_words"), SEEDS, runs).join(seeds, "_hash")
    hits = hits.select("_id", "_item", (F.col("_at") - F.col("_item_at")).alias("_shift")).distinct()
    hits = small(settled(hits))
    held = documents.select(F.col(ident).alias("_id"), F.col(text).alias("_text")).join(hits, "_id").join(small(items), "_item")
    held = held.select("_id", "_item", "_shift", "_wanted", words(F.col("_text")).alias("_words"))
    place = lambda i: i + F.col("_shift")
    equal = F.filter(
        F.sequence(F.lit(0), F.size("_wanted") - 1),
        lambda i: (place(i) >= 0) & (place(i) < F.size("_words")) & (F.get("_words", F.greatest(place(i), F.lit(0))) == F.get("_wanted", i)),
    )
    placed = held.select("_id", "_item", "_shift", F.size("_wanted").alias("n_words"), equal.alias("_equal")).where(F.size("_equal") > 0).distinct()
    in_order = Window.partitionBy("_id", "_item").orderBy("_shift")
    begins = F.coalesce(F.col("_shift") - F.lag("_shift").over(in_order) > NEAR, F.lit(True)).cast("int")
    copies = placed.withColumn("_begins", begins).withColumn("_copy", F.sum("_begins").over(in_order))
    # Collected as a set of the item's places, a copy is never longer than the item.
    found = copies.select("_id", "_item", "_copy", "_shift", "n_words", F.explode("_equal").alias("_place")).groupBy("_id", "_item", "_copy", "n_words").agg(
        F.min("_shift").alias("start_word"), F.array_sort(F.collect_set("_place")).alias("_places")
    )
    found = found.withColumn("n_equal", F.size("_places")).withColumn("similarity", F.col("n_equal") / F.col("n_words"))
    part = F.greatest(F.ceil(F.col("n_words") * PART), F.lit(PART_WORDS))
    quoted = (F.col("n_equal") >= part * similarity) & (longest_overlap(F.col("_places"), similarity) >= part)
    return found.where((F.col("similarity") >= similarity) | quoted).select(
        F.col("_id").alias(ident), F.col("_item").alias(item_ident), "start_word", "n_words", "n_equal", "similarity"
    )


def longest_overlap(places: Column, similarity: float) -> Column:
    """Length of the longest stretch of an item in which at least a ``similarity`` of the words are equal, from their sorted places."""
    last = F.size(places) - 1

    def from_place(first: Column) -> Column:
        length = lambda end: F.get(places, end) - F.get(places, first) + 1
        return F.array_max(F.transform(F.sequence(first, last), lambda end: F.when(end - first + 1 >= length(end) * similarity, length(end)).otherwise(0)))

    return F.array_max(F.transform(F.sequence(F.lit(0), last), from_place))
