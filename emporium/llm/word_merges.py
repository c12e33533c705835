"""Byte-pair merges of many distinct words at once, for vocabularies with an end-of-word mark.

Such a vocabulary's file lower-cases texts, drops white space and splits the rest into words
that are merged alone. A word occurs with many neighbours (a comma, a bracket, a capital), so
each is merged just once, and thousands of words take their next merge in the same numpy steps.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer

#: Words kept per Python process before the store starts afresh; bounds its memory.
KEPT_WORDS = 500_000
#: Longer words, in bytes, are left to the tokenizers library: their merges would take too many steps.
LONGEST = 48
#: How these vocabularies clean and split texts; other files are not handled here.
CLEANED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = "</w>"

_NO_RANK = np.int32(2**31 - 1)
_SPACES = " \t\n\r\v\f"


def _letters() -> str:
    """Letters of the common alphabets that are composed already and have one lower-case letter each."""
    blocks = [(0x61, 0x7B), (0x41, 0x5B), (0xC0, 0x250), (0x386, 0x3CF), (0x400, 0x482), (0x48A, 0x528), (0x3041, 0x3097), (0x30A1, 0x30FB), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4)]
    found = (chr(i) for first, end in blocks for i in range(first, end))
    # A capital sigma's lower-case letter depends on its place in the word.
    return "".join(c for c in found if unicodedata.category(c)[0] == "L" and len(c.lower()) == 1 and unicodedata.is_normalized("NFC", c + c.lower()) and c != "Σ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordMerges:
    """Gives the ids of text pieces as the tokenizer file does."""

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        self._tokenizer = tokenizer
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        vocabulary, pairs = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in pairs]
        self._inner = np.array([vocabulary[s] for s in byte_symbols()], np.int32)
        self._final = np.array([vocabulary[s + END] for s in byte_symbols()], np.int32)
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._ranks]
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        letters = _letters()
        self._plain = re.compile(f"[!-~{letters}]*")
        self._words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[0-9\n]|[^0-9\n{letters}]+")
        self._forget()

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether a tokenizer file cleans, splits and merges texts in the way that is built in here."""
        model, cleaning, splitting = spec["model"], spec["normalizer"] or {}, spec["pre_tokenizer"] or {}
        parts = splitting.get("pretokenizers") or [{}, {}]
        plain = not any(model.get(o) for o in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
        return (
            model["type"] == "BPE" and plain and model.get("end_of_word_suffix") == END and cleaning.get("normalizers") == CLEANED and len(parts) == 2
            and parts[0] == {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True}
            and parts[1].get("type") == "ByteLevel" and not parts[1].get("add_prefix_space") and not parts[1].get("use_regex", True)
        )

    def _forget(self) -> None:
        # A line feed stands between pieces and has no ids.
        self._slots: dict[str, int] = {"\n": 0}
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(2, np.int64)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has. White space stands around a piece only."""
        texts = [p.strip(_SPACES) for p in pieces]
        plain = np.fromiter((m is not None for m in map(self._plain.fullmatch, texts)), bool, len(texts))
        for special in self._special:
            plain &= np.fromiter((special not in t for t in texts), bool, len(texts))
        odd = np.flatnonzero(~plain)
        for i in odd.tolist():
            texts[i] = ""
        ids, sizes = self._of_words(self._words.findall("\n".join(texts).lower() + "\n"))
        if not len(odd):
            return ids, sizes
        found = [x.ids for x in self._tokenizer.encode_batch_fast([pieces[i] for i in odd.tolist()], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        at = np.repeat((np.cumsum(sizes) - sizes)[odd], counts)
        sizes[odd] = counts
        return np.insert(ids, at, np.fromiter((i for x in found for i in x), np.int32, int(counts.sum()))), sizes

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, and how many there are up to each line feed."""
        if len(self._slots) > KEPT_WORDS:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self._slots]
        if new:
            ids, sizes = self._merge([w.encode() for w in new])
            self._slots.update(zip(new, range(len(self._bounds) - 1, len(self._bounds) - 1 + len(new))))
            self._ids = np.concatenate([self._ids, ids])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        counts = self._bounds[slots + 1] - self._bounds[slots]
        after = np.cumsum(counts)
        ids = self._ids[np.repeat(self._bounds[slots] - (after - counts), counts) + np.arange(after[-1])]
        return ids, np.diff(after[slots == 0], prepend=0)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        sizes, parts, order = np.zeros(len(words), np.int64), [], []
        for shortest, longest in ((1, 6), (7, 10), (11, 16), (17, LONGEST)):
            at = np.flatnonzero((lengths >= shortest) & (lengths <= longest))
            if not len(at):
                continue
            place = np.arange(longest)
            ends = lengths[at, None] - 1
            symbols = data[np.minimum(starts[at, None] + place, len(data) - 1)]
            symbols = np.where(place < ends, self._inner[symbols], np.where(place == ends, self._final[symbols], -1))
            merged = self._merge_rows(symbols)
            sizes[at] = (merged >= 0).sum(axis=1)
            parts.append(merged[merged >= 0])
            order.append(at)
        at = np.flatnonzero(lengths > LONGEST)
        if len(at):
            found = [x.ids for x in self._tokenizer.encode_batch_fast([words[i].decode() for i in at.tolist()], add_special_tokens=False)]
            sizes[at] = list(map(len, found))
            parts.append(np.array([i for x in found for i in x], np.int32))
            order.append(at)
        # Back from groups of one length to the order of the words.
        order = np.concatenate(order)
        ids, counts, begins = np.concatenate(parts), sizes[order], np.cumsum(sizes) - sizes
        out = np.empty_like(ids)
        out[np.repeat(begins[order] - (np.cumsum(counts) - counts), counts) + np.arange(len(ids))] = ids
        return out, sizes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's place among the merges."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], _NO_RANK)

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merges each row's first pair of lowest rank, until no row has any; -1 fills up rows."""
        out, rows = symbols.copy(), np.arange(len(symbols))
        ranks = np.full(symbols.shape, _NO_RANK, np.int32)
        ranks[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        places = np.arange(symbols.shape[1])
        while len(rows):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            going = rank < _NO_RANK
            if not going.all():
                out[rows[~going]] = symbols[~going]
                rows, symbols, ranks, best, rank = rows[going], symbols[going], ranks[going], best[going], rank[going]
            behind, each = places > best[:, None], np.arange(len(rows))
            symbols[:, :-1] = np.where(behind[:, :-1], symbols[:, 1:], symbols[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            symbols[:, -1], ranks[:, -1] = -1, _NO_RANK
            now = symbols[each, best] = self._merged[rank]
            ranks[each, best] = self._rank(now, symbols[each, np.minimum(best + 1, len(places) - 1)])
            first = best > 0
            ranks[each[first], best[first] - 1] = self._rank(symbols[each[first], best[first] - 1], now[first])
        return out
