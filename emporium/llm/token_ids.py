"""Token ids of whole texts, with each distinct word tokenised once per task.

Byte-pair merges never cross the white space in front of a word, so a text's ids
are the joined ids of its pieces, each running from one white-space run to the
next. A piece's ids are kept, and texts are put together from them in numpy.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from emporium.llm.text_buffers import SpanHasher
from emporium.llm.word_merges import WordMerges, byte_symbols

#: Pieces kept per Python process before the store starts afresh; bounds its memory.
KEPT_PIECES = 1_000_000
#: How byte-level vocabularies split text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: UTF-8 codes of white space beyond ASCII: a piece may not begin right behind one.
_WIDE_SPACES = np.array(
    [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080], np.uint32
)


class PlaceTable:
    """A place for each of many mixed 64-bit keys, looked up and added a whole array at a time."""

    def __init__(self, size: int = 1 << 16):
        self.count, self._keys, self._places = 0, np.zeros(size, np.uint64), np.full(size, -1, np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or -1."""
        last = len(self._keys) - 1
        at = (keys & np.uint64(last)).view(np.int64)
        places = self._places.take(at)
        other = np.flatnonzero((self._keys.take(at) != keys) & (places >= 0))
        while len(other):
            at[other] = now = at[other] + 1 & last
            places[other] = found = self._places[now]
            other = other[(self._keys[now] != keys[other]) & (found >= 0)]
        return places

    def add(self, keys: np.ndarray, places: np.ndarray) -> None:
        """Takes in distinct keys that are not there yet, with places that no other key has."""
        self.count += len(keys)
        if 2 * self.count > len(self._keys):
            known = self._places >= 0
            keys, places = np.append(self._keys[known], keys), np.append(self._places[known], places)
            self.__init__(1 << (4 * self.count).bit_length())
            self.count = len(keys)
        last = len(self._keys) - 1
        at = (keys & np.uint64(last)).view(np.int64)
        while len(keys):
            free = self._places[at] < 0
            self._places[at[free]] = places[free]
            lost = self._places[at] != places
            self._keys[at[~lost]] = keys[~lost]
            keys, places, at = keys[lost], places[lost], at[lost] + 1 & last


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The process's tokenizer for a file; later tasks find its pieces already known."""
    return PieceTokenizer(path)


class PieceTokenizer:
    """Gives the same ids as the tokenizer file does for whole texts, without added special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(self._tokenizer.to_str())
        self._ranks = _byte_level_ranks(self._tokenizer, spec)
        self._words = WordMerges(self._tokenizer, spec) if WordMerges.fits(spec) else None
        self._forget()

    def _forget(self) -> None:
        self._slots = PlaceTable()
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = piece_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        keys = SpanHasher(data).spans(starts, ends)
        if self._slots.count > KEPT_PIECES:
            self._forget()
        slots = self._slots.find(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            fresh, first, place = np.unique(keys[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())]
            slots[new] = place + self._learn(fresh, pieces)
        begins = self._bounds.take(slots)
        counts = self._bounds.take(slots + 1) - begins
        after = np.cumsum(counts)
        at = np.repeat(begins - (after - counts), counts)
        at += np.arange(len(at))
        ids = self._ids.take(at)
        texts = np.searchsorted(starts, bounds)
        return ids, np.concatenate([[0], after])[texts]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> int:
        ids, sizes = self._merge(pieces)
        base = len(self._bounds) - 1
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
        self._slots.add(keys, np.arange(base, base + len(pieces)))
        return base

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        if self._words:
            return self._words.encode(pieces)
        if self._ranks is None or any(s in p for s in self._special for p in pieces):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        else:
            found = list(map(self._ranks.encode_ordinary, pieces))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes


def _byte_level_ranks(tokenizer: Tokenizer, spec: dict) -> tiktoken.Encoding | None:
    """The same vocabulary as merge ranks, which encode short strings faster; None for other kinds of file."""
    plain = spec["normalizer"] is None and spec["model"]["type"] == "BPE" and not spec["model"].get("end_of_word_suffix")
    split = spec["pre_tokenizer"] or {}
    if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    to_byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each text and each white-space run behind a word begins."""
    space = _SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[0] = True
    at = np.flatnonzero(begins)
    wide = at[(at > 1)]
    wide = wide[data[wide - 1] >= 0x80]
    if len(wide):
        two = data[wide - 2].astype(np.uint32) << 8 | data[wide - 1]
        three = np.where(wide > 2, data[wide - 3], 0).astype(np.uint32) << 16 | two
        begins[wide[np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)]] = False
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(begins)
