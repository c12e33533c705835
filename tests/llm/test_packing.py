import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from emporium.llm.packing import pack_documents, place_classes, place_table


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, g in enumerate(gaps) if g >= length]
        if fits:
            gaps[min(fits, key=lambda i: gaps[i])] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


def test_classes_fill_as_few_sequences_as_one_by_one():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.randint(3, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 120))]
        places, placed = {}, Counter()
        for length, low, high, sequence, offset in place_classes(Counter(lengths), capacity):
            for r in range(low, high):
                places.setdefault(sequence + r - low, []).append((offset, length))
                placed[length] += 1
        assert placed == Counter(lengths) and len(places) == best_fit_decreasing(lengths, capacity)
        for held in places.values():
            end = 0
            for offset, length in sorted(held):
                assert offset == end
                end += length
            assert end <= capacity


def test_pieces_cover_documents_and_sequences(spark, documents, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma", "x1"]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    texts += [None, "", "tail  \n\n ", "<|endoftext|> odd", "wide  space 　 x", "same", "same"]
    rows = pack_documents(documents(texts), path, capacity=32).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(by_doc) == len(texts)
    for doc, pieces in by_doc.items():
        ids = np.array(tokenizer.encode(texts[doc // 3] or "", add_special_tokens=False).ids + [0], "<u4")
        pieces.sort(key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert [p["length"] for p in pieces[1:]] == [32] * (len(pieces) - 1) and sum(p["length"] for p in pieces) == len(ids)
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
    for held in by_sequence.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 32


def test_empty_table(spark, documents, tokenizers_dir):
    assert pack_documents(documents(["x"]).limit(0), f"{tokenizers_dir}/byte_bpe_50k.json").collect() == []


def test_places_take_no_python_processes(spark):
    places = [(5, 0, 2, 0, 0), (3, 0, 1, 2, 0)]
    for rows in (places, []):
        table = place_table(spark, rows)
        assert "Python" not in table._jdf.queryExecution().toRdd().toDebugString()
        assert [tuple(r) for r in table.collect()] == rows
