"""License notices in texts, by MinHash over overlapping windows of word shingles.

A window about as long as a notice shares many of its minimal hashes. Each hash is a
band of its own, so one equal minimum retrieves the notice; with BANDS of them a
window that holds at least 0.8 of a notice is missed less than once in a thousand
times. What is retrieved is then checked by the exact share of the notice's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_buffers import SpanHasher, mixed, text_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 24

#: Public license notices by their usual short names; a license can have several wordings. Licenses of one family
#: differ in few words, so their wordings are cut to a part in which those words weigh more than a fifth.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 identifier": "SPDX-License-Identifier: Apache-2.0",
    "GPL-3.0 header": (
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "GPL-2.0": (
        "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "LGPL-3.0": "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-2.1": "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "AGPL-3.0": "terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC": "distribute this software for any purpose with or without fee is hereby granted",
    "CC0-1.0": ("waived all copyright and related or neighboring rights to", "CC0 1.0 Universal"),
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
}

_LOWER = np.zeros(256, np.uint8)
_LOWER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_LOWER[65:91] = np.arange(97, 123)


@dataclass
class Notice:
    """A notice's shingles and its minimal hash in each band."""

    name: str
    shingles: np.ndarray
    minima: np.ndarray


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and hash of every word: runs of letters, digits and bytes beyond ASCII, A-Z lower-cased."""
    letters = _LOWER[data]
    inside = np.concatenate([[False], letters > 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    breaks = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]  # a word ends with its text
    breaks = np.unique(breaks[inside[breaks] & inside[breaks + 1]]) if len(breaks) else breaks
    starts, ends = np.sort(np.concatenate([starts, breaks])), np.sort(np.concatenate([ends, breaks]))
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1, SpanHasher(letters).spans(starts, ends)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)])
    return total


def prepared(notices: dict[str, str | tuple[str, ...]]) -> dict[tuple[int, int], list[Notice]]:
    """Notices by shingle width and window length; one of fewer than five words is a single shingle."""
    groups: dict[tuple[int, int], list[Notice]] = {}
    for name, text in [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]:
        data = np.frombuffer(text.encode(), np.uint8)
        words = word_spans(data, np.array([0, len(data)]))[3]
        if len(words):
            shingles = np.unique(shingle_hashes(words, min(SHINGLE_WORDS, len(words))))
            minima = np.array([banded(shingles, b).min() for b in range(BANDS)], np.uint64)
            window = 1 << (len(shingles) - 1).bit_length()
            groups.setdefault((min(SHINGLE_WORDS, len(words)), window), []).append(Notice(name, shingles, minima))
    return groups


def banded(shingles: np.ndarray, band: int) -> np.ndarray:
    return mixed(shingles ^ np.uint64((band + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))


def retrieved(shingles: np.ndarray, window: int, notices: list[Notice]) -> Iterator[tuple[int, np.ndarray]]:
    """(notice number, starts of the windows that share a minimum with it)."""
    step = max(1, window // 8)
    hits: dict[int, list[np.ndarray]] = {}
    for band in range(BANDS):
        minima = banded(shingles, band)
        reach = 1
        while reach < window:  # minima over twice the reach from two neighbouring ones
            minima[:-reach] = np.minimum(minima[:-reach], minima[reach:])
            reach *= 2
        minima = minima[::step]
        for n, notice in enumerate(notices):
            hits.setdefault(n, []).append(np.flatnonzero(minima == notice.minima[band]) * step)
    for n, found in hits.items():
        yield n, np.unique(np.concatenate(found))


def scan_licenses(documents: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, containment: float = CONTAINMENT, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Every license notice that a document holds.

    Returns ident, license, containment (the share of the notice's shingles found),
    start and length (bytes of the text that the found shingles span). A notice that
    occurs several times gives a row for each place. Null and empty texts hold none.
    """
    groups = prepared(NOTICES if notices is None else notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idents = batch.column(0).to_pylist()
            rows = []
            for first, _, data, bounds in text_slices(batch.column(1)):
                rows += [(idents[first + t], *found) for t, *found in find_notices(data, bounds, groups, containment)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["i", "l", "c", "s", "n"])

    light = documents.select(F.col(ident).cast("long"), F.col(text).cast("string"))
    return light.mapInArrow(scan, f"`{ident}` long, license string, containment double, start long, length long")


def find_notices(
    data: np.ndarray, bounds: np.ndarray, groups: dict[tuple[int, int], list[Notice]], containment: float
) -> Iterator[tuple[int, str, float, int, int]]:
    """(text, license, containment, start, length) for every notice held by many joined texts."""
    starts, ends, texts, words = word_spans(data, bounds)
    for (width, window), notices in groups.items():
        shingles = shingle_hashes(words, width)
        if not len(shingles):
            continue
        whole = texts[: len(shingles)] == texts[width - 1 :]  # no shingle runs on into the next text
        shingles = np.where(whole, shingles, np.uint64(0))
        for n, places in retrieved(shingles, window, notices):
            own = notices[n].shingles
            near = np.unique((places[:, None] + np.arange(-window, 2 * window)).ravel())
            near = near[(near >= 0) & (near < len(shingles))]
            near = near[np.isin(shingles[near], own)]
            while len(near):  # each place spans at most twice the notice, within one text
                place = near[(near < near[0] + 2 * len(own)) & (texts[near] == texts[near[0]])]
                share = len(np.unique(shingles[place])) / len(own)
                if share >= containment:
                    text, begin, end = int(texts[place[0]]), int(starts[place[0]]), int(ends[place[-1] + width - 1])
                    yield text, notices[n].name, share, begin - int(bounds[text]), end - begin
                    near = near[near > place[-1]]
                else:
                    near = near[1:]
