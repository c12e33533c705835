import random
import zlib

import numpy as np

from emporium.llm.sharding import Ranges, assign_shards, filled, smallest_capacity


def brute_capacity(sizes, shards):
    """The least largest sum over all ways to cut the list, by dynamic programming."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    best = total[1:].copy()
    for _ in range(shards - 1):
        best = np.array([min([max(best[j], total[i + 1] - total[j + 1]) for j in range(i)] + [best[i]]) for i in range(len(sizes))])
    return best[-1]


def test_capacity_is_minimal():
    rng = random.Random(3)
    for _ in range(60):
        sizes = np.array([rng.randint(1, 40) for _ in range(rng.randint(1, 25))])
        ranges = Ranges(np.arange(len(sizes)), sizes, np.ones(len(sizes), bool))
        for shards in (1, 2, 5):
            capacity = smallest_capacity(ranges, shards)
            assert capacity == brute_capacity(sizes, shards)
            assert len(filled(ranges, capacity)) < shards


def test_shards_keep_equal_texts_together_and_fill_slots(spark, documents):
    rng = random.Random(5)
    texts = ["word " * rng.randint(1, 60) + str(i % 700) for i in range(1500)] + [None, "", "same"] + ["same"] * 40 + ["é" * 50]
    frame = documents(texts)
    rows = assign_shards(frame, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == [3 * i for i in range(len(texts))]
    groups, slots, sizes = {}, {}, {}
    for r in rows:
        text = texts[r["doc_id"] // 3] or ""
        assert r["size"] == len(text.encode()) + 1 and r["text_crc32"] == zlib.crc32(text.encode())
        groups.setdefault(text, set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert all(len(g) == 1 for g in groups.values()) and set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * sum(sizes.values()) / 4


def test_cuts_equal_those_of_all_groups(spark, documents):
    from pyspark.sql import functions as F

    from emporium.llm.sharding import find_cuts, group_key

    rng = random.Random(11)
    texts = [f"{i % 2500} " + "x" * rng.choice([3, 30, 300]) for i in range(6000)]
    rows = documents(texts).select(F.octet_length("text").cast("long").alias("size"), group_key(F.col("text")).alias("_key")).cache()
    groups = rows.groupBy("_key").agg(F.sum("size").alias("s")).orderBy("_key").collect()
    exact = Ranges(np.array([g["_key"] for g in groups]), np.array([g["s"] for g in groups]), np.ones(len(groups), bool))
    cuts = [exact.start[i] for i in filled(exact, smallest_capacity(exact, 7))]
    found = find_cuts(rows, 7)
    shard = lambda c: [int(np.searchsorted(c, k, side="right")) for k in exact.start]
    assert shard(found) == shard(cuts)


def test_empty_table(spark, documents):
    assert assign_shards(documents(["x"]).limit(0), 16).collect() == []
