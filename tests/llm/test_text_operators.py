import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.decontamination import RUNS, SEEDS, find_benchmark_passages, longest_overlap
from emporium.llm.html_text import extract_main_text, main_text
from emporium.llm.license_scan import CONTAINMENT, NOTICES, find_notices, prepared, scan_licenses
from emporium.llm.neighbours import nearest_neighbours
from emporium.llm.toxicity import fit_toxicity, score_toxicity, training_examples


def test_main_text_leaves_furniture_out():
    # Made-up page with parts that are no article text.
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="with-sidebar"><main><article>
    <header><h1>The Title</h1></header><p>Short one.<p class=ad>Buy now<p>Another &amp; line<br>two</p>
    <div class="comments"><p>I was the first to comment on this and it is a nice article for all of the people.</p></div>
    </article></main></div><div id="cookie-notice">We use cookies</div><footer>c</footer></body>"""
    assert main_text(page) == "The Title\nShort one.\nAnother & line two"
    assert [main_text(p) for p in (None, "", "<p>only", "a < b")] == ["", "", "only", "a < b"]


def test_links_end_with_their_element():
    text = "This is the first part of the story and it is long enough to be read as running text by all."
    for anchor in ('<a name="top">', '<a href="/x">'):
        assert main_text(f"<body><p>{anchor}Top</p><p>{text}</p><p>{text}</p>").count(text) == 2
    assert text not in main_text(f'<body><p>{text[:80]}</p><a href="/x"><div>{text}</div></a>')


PROSE = "The river was high in the morning and the boats that were tied to the pier had to be moved by hand."


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="content no-sidebar"><p>{PROSE}</p></div><div class="left-sidebar"><p>{PROSE}</p></div>', PROSE),
        (f'<article><header class="entry-header"><h1>High water</h1></header><p>{PROSE}</p></article>', f"High water\n{PROSE}"),
        (f'<article><h2 id="search-results">Found</h2><p>{PROSE}</p><div class="ad">Buy boats</div></article>', f"Found\n{PROSE}"),
        (f'<article><section id="related-work"><p>{PROSE}</p></section></article>', PROSE),
        (f"<article><p>{PROSE}</p><figure><img><figcaption>The pier</figcaption></figure></article>", f"{PROSE}\nThe pier"),
        (f"<article><p>{PROSE}</p><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds</p></article>", f"{PROSE}\nSo a=2 holds"),
        (f'<article><p>{PROSE}</p><p><a href="/x">See the tide tables</a></p><p>{PROSE}</p></article>', f"{PROSE}\nSee the tide tables\n{PROSE}"),
        (f'<article><p>{PROSE}</p><ul><li><a href="/x">Tides</a></li><li><a href="/y">Boats</a></li></ul></article>', PROSE),
        ("<body><nav>Меню</nav><p>" + "Утром вода в реке поднялась, и лодки у причала пришлось переставлять. " * 2 + "</p></body>", ("Утром вода в реке поднялась, и лодки у причала пришлось переставлять. " * 2).strip()),
        ("<body><p>" + "朝には川の水位が上がり、桟橋の船を動かさなければならなかった。" * 3 + "</p></body>", "朝には川の水位が上がり、桟橋の船を動かさなければならなかった。" * 3),
    ],
)
def test_articles_stay_whole(page, text):
    assert main_text(page) == text


def test_unclosed_elements_take_linear_time():
    started = time.process_time()
    main_text("<div>a</p></span></b>" * 40_000)
    assert time.process_time() - started < 5


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<p>x y"), (2, None, "<p>x y")], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in extract_main_text(pages).collect()) == [0, 3, 3]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_licenses_are_found_in_place(spark, documents):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = scan_licenses(documents([None, "", "é filler text. " + notice, "Licensed under the", "ALL rights\nreserved", "all rights"])).collect()
    assert {(r["doc_id"], r["license"], r["start"]) for r in rows} == {(6, "Apache-2.0", 16), (12, "All rights reserved", 0)}


def test_usual_license_wordings():
    gpl = "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
    wordings = {
        gpl.format("program", ":", "", ",", "3"): "GPL-3.0 header",
        gpl.format("program", ";", "", ";", "2"): "GPL-2.0",
        gpl.format("library", ";", "Lesser ", ";", "2.1"): "LGPL-2.1",
        gpl.format("library", ":", "Lesser ", ",", "3"): "LGPL-3.0",
        gpl.format("program", ":", "Affero ", ",", "3"): "AGPL-3.0",
        "The project is licensed under the MIT license, see LICENSE.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided": "ISC",
        "The author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    }
    for text, license in wordings.items():
        data = np.frombuffer(text.encode(), np.uint8)
        assert {found[1] for found in find_notices(data, np.array([0, len(data)]), prepared(NOTICES), CONTAINMENT)} == {license}, text


def test_benchmark_items_with_replaced_words(spark, documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(20)] for _ in range(5)]
    changed = [w if i not in (9, 15) else "other" for i, w in enumerate(items[1])]
    texts = [None, "", "x y " + " ".join(items[0]), " ".join(changed) + " end", " ".join(items[2][:9]), " ".join(word() for _ in range(300))]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    rows = find_benchmark_passages(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["n_equal"]) for r in rows} == {(6, 0, 2, 20), (9, 1, 0, 18)}


def test_a_seed_survives_every_fifth_replaced_word():
    for length in range(1, 25):
        masks = [(0, 1, step, step + 1) for step in SEEDS] + [tuple(range(RUNS[n])) for n in RUNS if n == length]
        places = [{at + i for i in mask} for mask in masks for at in range(length - mask[-1])]
        assert all(any(place.isdisjoint(replaced) for place in places) for replaced in combinations(range(length), length // 5))


def test_items_with_every_fifth_word_replaced_and_short_items(spark, documents):
    items = [[f"w{n}x{i}" for i in range(n)] for n in (1, 2, 3, 4, 5, 6, 10, 40)]
    texts = ["before " + " ".join("other" if i % 5 == 2 and len(t) >= 5 * (i // 5 + 1) else w for i, w in enumerate(t)) + " after" for t in items]
    benchmark = spark.createDataFrame([(3 * i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = find_benchmark_passages(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in rows) == [(3 * i, 3 * i, 1) for i in range(len(items))]


def test_partial_and_shifted_copies(spark, documents):
    word = lambda i: f"w{i}"
    item, other = [word(i) for i in range(100)], [f"x{i}" for i in range(60)]
    texts = [
        other + item[:70] + other,  # a large part
        other + item[:50] + ["new"] + item[50:] + other,  # a word put in
        item[:40] + item[42:],  # words left out
        other + item[:40] + other,  # too small a part
        other,
        None,
    ]
    frame = documents([t and " ".join(t) for t in texts])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    rows = {r["doc_id"]: (r["start_word"], r["n_equal"]) for r in find_benchmark_passages(frame, benchmark).collect()}
    assert rows == {0: (60, 70), 3: (60, 100), 6: (-2, 98)}
    assert find_benchmark_passages(frame.limit(0), benchmark).count() == find_benchmark_passages(frame, benchmark.limit(0)).count() == 0


def test_longest_overlap_matches_all_stretches(spark):
    rng = random.Random(5)
    rows = [(sorted(rng.sample(range(40), rng.randint(1, 30))),) for _ in range(60)]
    got = spark.createDataFrame(rows, "places array<int>").select("places", longest_overlap(F.col("places"), 0.8).alias("n")).collect()
    for places, n in got:
        assert n == max(b - a + 1 for a in places for b in places if b >= a and sum(a <= p <= b for p in places) >= 0.8 * (b - a + 1))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1600, [0.0] * 16), (1700, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        exact = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        exact[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert len(mine) == 10 and all(abs(exact[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(exact)[:10].tolist()))
    assert hits >= 0.9 * 150
    few = nearest_neighbours(frame.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]


def test_toxicity_on_held_out_texts(spark, documents):
    # Made-up words stand for insults.
    rng = random.Random(8)
    text = lambda bad: " ".join(rng.choice(["grumbo", "zonkig"]) if bad and i == 5 else f"w{rng.randrange(400)}x" for i in range(60))
    frame = documents([text(i % 5 == 0) for i in range(1000)] + [None, ""]).withColumn("bad", F.col("doc_id") % 15 == 0)
    model = fit_toxicity(frame.where("doc_id < 2000"), F.col("bad"))
    rows = score_toxicity(frame, model).where("doc_id >= 2000").collect()
    right = sum((r["score"] >= 0.3) == (r["bad"] and bool(r["text"])) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r["score"] <= 1 for r in rows)


def test_toxic_texts_that_nobody_confirmed(spark, documents):
    # Made-up words stand for insults; a fifth of the texts holds one, and an eighth of those is confirmed.
    rng = random.Random(9)
    text = lambda bad: " ".join(rng.choice(["grumbo", "zonkig"]) if bad and i == 5 else f"w{rng.randrange(400)}x" for i in range(60))
    frame = documents([text(i % 5 == 0) for i in range(2000)]).withColumn("bad", F.col("doc_id") % 15 == 0)
    examples = training_examples(frame, frame.where("doc_id % 120 = 0"))
    assert examples.where("unlabelled").count() == 2000 and examples.where("toxic").count() == 50
    rows = score_toxicity(frame, fit_toxicity(examples, F.col("toxic"), F.col("unlabelled"), prior=0.2)).collect()
    assert sum((r["score"] >= 0.3) == r["bad"] for r in rows) >= 0.97 * len(rows)
    few = training_examples(frame, frame.where("bad"), most_confirmed=100, most_unlabelled=500)
    assert 60 < few.where("toxic").count() < 140 and 400 < few.where("unlabelled").count() < 600
