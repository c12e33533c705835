"""Vector codes against plain whole-number arithmetic over all entries."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from emporium.llm.vector_codes import NearestEntry, encode_vectors, fit_codebooks, sequency_order, with_group_error


def brute_force(rows, parts, entries, rounds):
    kept = [(k, v, g) for k, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    vectors = {k: [math.floor(Fraction(x) * 4096) for x in v] for k, v, _ in kept}
    width = len(next(iter(vectors.values()))) // parts

    def part(v, p):
        return v[p * width : (p + 1) * width]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    books = [[part(vectors[k], p) for k in sorted(vectors)[:entries]] for p in range(parts)]

    def nearest(v, p):
        return min(range(len(books[p])), key=lambda e: (far(part(v, p), books[p][e]), e))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            mine = [[part(v, p) for v in vectors.values() if nearest(v, p) == e] for e in range(len(books[p]))]
            moved.append([[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(mine, books[p])])
        books = moved
    codes = {k: [nearest(v, p) for p in range(parts)] for k, v in vectors.items()}
    errors = {k: sum(far(part(v, p), books[p][codes[k][p]]) for p in range(parts)) for k, v in vectors.items()}
    groups = {}
    for k, _, g in kept:
        groups[g] = groups.get(g, 0) + errors[k]
    text = ",".join(str(x) for p in books for e in p for x in e)
    return {k: ("".join(f"{c:02x}" for c in codes[k]), errors[k], groups[g]) for k, _, g in kept}, hashlib.sha256(text.encode()).hexdigest()


def coded(spark, rows, parts, entries, rounds):
    # The extra columns bear names that the results use too.
    frame = spark.createDataFrame([(*r, "x", 1.5) for r in rows], "vec_id long, embedding array<float>, label int, code string, error double").repartition(3)
    books = fit_codebooks(frame, parts, entries, rounds)
    out = with_group_error(encode_vectors(frame, books, keep=["label"]), "label", "label_error")
    return {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in out.collect()}, books.sha256()


@pytest.mark.parametrize("width, scale", [(8, 1.0), (12, 1.0), (8, 3e4), (4, 1e30)])
def test_equals_brute_force(spark, width, scale):
    r = np.random.default_rng(width)
    rows = [(i, [float(np.float32(x)) for x in r.normal(0, scale, width)], int(r.integers(3)) or None) for i in range(60)]
    rows += [(100 + i, rows[i % 7][1], 1) for i in range(20)]
    rows += [(200, None, 1), (201, [1.0] * (width - 1) + [None], 1), (202, [float("nan")] * width, 1), (203, [float("inf")] * width, 2), (204, [0.0] * width, None)]
    got, want = coded(spark, rows, 4, 5, 3), brute_force(rows, 4, 5, 3)
    top = (1 << 63) - 1
    assert got == ({k: (c, min(e, top), min(g, top)) for k, (c, e, g) in want[0].items()}, want[1])


def test_ties_go_to_the_first_entry():
    entries = [[0, 0, 0], [2, 2, 2], [2, 2, 2], [0, 0, 2]]
    entry, distance = NearestEntry(entries).find(np.array([[1, 1, 1], [2, 2, 2], [0, 0, 1]], np.int64))
    assert entry.tolist() == [0, 1, 0] and distance.tolist() == [3, 0, 1]


def test_no_entry_is_given_up_too_early():
    r = random.Random(2)
    for _ in range(100):
        width = r.randint(1, 9)
        entries = [[r.randint(-4, 4) for _ in range(width)] for _ in range(r.randint(1, 9))]
        values = [[r.randint(-4, 4) for _ in range(width)] for _ in range(20)]
        want = [min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(entries)) for v in values]
        entry, distance = NearestEntry(entries).find(np.array(values, np.int64))
        assert list(zip(distance.tolist(), entry.tolist())) == want


def test_sequency_order_sorts_by_sign_changes():
    assert sequency_order(4).tolist() == [0, 2, 3, 1]


def test_fewer_vectors_than_entries_and_none_at_all(spark):
    assert coded(spark, [(3, [1.0, 2.0], None)], 2, 16, 2)[0] == {3: ("0000", 0, 0)}
    assert coded(spark, [], 2, 16, 2) == ({}, hashlib.sha256(b"").hexdigest())


def test_uneven_vectors_are_refused(spark):
    with pytest.raises(ValueError):
        coded(spark, [(1, [1.0, 2.0], 1), (2, [1.0], 1)], 1, 2, 1)
