import random
import re

import numpy as np
import xxhash

from emporium.llm.simhash_dedup import fingerprint, linked, near_duplicates


def plain_fingerprint(text, words=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest member reachable over links of at most two bits, by search over all pairs."""
    left, out = dict(prints), {}
    while left:
        start = min(left)
        todo = [(start, left.pop(start))]
        while todo:
            i, p = todo.pop()
            out[i] = start
            near = [j for j, q in left.items() if (p ^ q).bit_count() <= 2]
            todo += [(j, left.pop(j)) for j in near]
    return out


def test_fingerprint_matches_definition(spark, documents):
    texts = ["", "  \t\n", "One", "one TWO", "a b c", "A B C d é É  x y", "x " * 50, "the cat sat on the mat"]
    for t in texts:
        assert fingerprint(t.encode()) == plain_fingerprint(t)
    rows = near_duplicates(documents(texts), 3).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {3 * i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}


def test_components_match_all_pairs(spark, documents):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "", "same text here", "same text here"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(150)]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    want = components({3 * i: plain_fingerprint(t) for i, t in enumerate(texts)})
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(texts)).collect()}
    assert got == want and len(set(got.values())) < len(texts)


def test_crowded_cells_keep_every_link():
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(3)}
    for _ in range(200):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    members = np.array(sorted(prints), np.uint64)
    a, b = linked(np.zeros(len(members), np.int64), members)
    parent = {int(m): int(m) for m in members}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 2
        parent[root(x)] = root(y)
    groups = components({m: m for m in parent})
    assert len({root(m) for m in parent}) == len(set(groups.values()))


def test_few_fingerprints_in_a_part():
    prints = np.array([1, 3, 15 << 40, 7], np.uint64)
    a, b = linked(np.array([5, 5, 5, 6]), prints)
    assert list(zip(a.tolist(), b.tolist())) == [(1, 3)]
    assert len(linked(np.zeros(0, np.int64), prints[:0])[0]) == 0


def test_empty_table(spark, documents):
    assert near_duplicates(documents(["x"]).limit(0)).collect() == []
