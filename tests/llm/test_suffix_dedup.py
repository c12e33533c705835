import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from emporium.llm.suffix_dedup import cut_texts, remove_repeats, spans_of
from emporium.llm.suffix_sort import sort_strings


def plain_removal(texts, length):
    """Marks every byte under a string that starts at two or more places."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(d) else 0
        out.append((len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, short, long = prose(48), prose(45)[:205], prose(200)
    texts = [None, "", "x" * 199, "y" * 700, prose(300), long, long, passage, passage * 2]
    for i in range(30):
        texts.append(prose(rng.randint(0, 40)) + passage[rng.randint(0, 30) : rng.randint(150, 400)] + prose(rng.randint(0, 40)))
        texts.append(prose(rng.randint(0, 9)) + short + prose(rng.randint(0, 60)))
        changed = long.split()
        changed[rng.randrange(len(changed))] = word()
        texts.append(" ".join(changed[rng.randint(0, 50) :]))
    return texts + ["\0" * 250, "a" + "\0" * 230 + "b"]


@pytest.mark.parametrize("most_in_task", [20_000, 5])
def test_removed_bytes_match_definition(spark, documents, most_in_task):
    texts = made_texts()
    rows = remove_repeats(documents(texts), most_in_task=most_in_task).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}
    want = {3 * i: w for i, w in enumerate(plain_removal(texts, 200))}
    wrong = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert len(got) == len(rows) == len(want) and not wrong


def test_cut_texts_keeps_other_columns(spark, documents):
    passage = "".join(map(chr, range(200, 420)))
    frame = documents([None, "a" + passage, passage + "b", "c"])
    rows = {r["doc_id"]: r for r in cut_texts(frame).collect()}
    assert cut_texts(frame).columns == frame.columns
    assert [rows[i]["text"] for i in (0, 3, 6, 9)] == [None, "a", "b", "c"] and rows[3]["source"] == "made"


def first_copies(texts, length):
    """Takes out every byte under a string that starts at an earlier place too."""
    seen, out = set(), []
    for data in [(t or "").encode() for t in texts]:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            gone[i : i + length] |= data[i : i + length] in seen
            seen.add(data[i : i + length])
        out.append(bytes(b for b, g in zip(data, gone) if not g).decode("utf-8", "ignore"))
    return out


@pytest.mark.parametrize("most_in_task", [20_000, 5])
def test_first_copies_stay(spark, documents, monkeypatch, most_in_task):
    monkeypatch.setattr("emporium.llm.suffix_dedup.MOST_IN_TASK", most_in_task)
    texts = made_texts()
    rows = {r["doc_id"]: r["text"] for r in cut_texts(documents(texts), keep_first=True).collect()}
    assert [rows[3 * i] or "" for i in range(len(texts))] == first_copies(texts, 200)


def test_lists_too_large_to_broadcast_and_clashing_columns(spark, documents, monkeypatch):
    monkeypatch.setattr("emporium.llm.suffix_dedup.MOST_BROADCAST", 0)
    passage = "".join(map(chr, range(200, 420)))
    frame = documents(["a" + passage, passage + "b", None]).selectExpr("*", "'x' as _id", "1 as begins", "2 as at_list")
    rows = {r["doc_id"]: r for r in cut_texts(frame, keep_first=True).collect()}
    assert [rows[i]["text"] for i in (0, 3, 6)] == ["a" + passage, "b", None] and rows[3]["_id"] == "x" and rows[3]["begins"] == 1


def test_sorting_matches_plain_order():
    rng = np.random.default_rng(2)
    strings = rng.integers(97, 99, (500, 60)).astype(np.uint8)
    strings[100:400, :45] = strings[0, :45]
    strings[200:220] = strings[200]
    groups = rng.integers(0, 4, 500)
    order, shared = sort_strings(groups, strings)
    rows = [(groups[i], strings[i].tobytes()) for i in order]
    assert rows == sorted(rows) and sorted(order) == list(range(500))
    for n in range(1, 500):
        (g, a), (h, b) = rows[n - 1], rows[n]
        common = next((k for k in range(60) if a[k] != b[k]), 60)
        assert shared[n] == (common if g == h else -1)


def test_part_without_rows():
    names = ("key", "_id", "at", "before", "after", "bytes")
    rows = pa.table({n: pa.array([], pa.binary() if n == "bytes" else pa.int64()) for n in names})
    assert spans_of(rows, 136).num_rows == 0


def test_empty_table(spark, documents):
    assert remove_repeats(documents(["x"]).limit(0)).collect() == []
