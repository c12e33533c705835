"""Byte-pair encoding of a sentencepiece model in time linear in the text.

Merging a text's symbols one pair at a time is slow. Instead, the last token of the
encoding of *every prefix* is stored: it is unique, and it is the one piece ending
there that stays apart from the last token of the prefix in front of it. An automaton
finds all pieces ending at each place, a test of two neighbouring pieces picks the right
one, and the whole encoding is then read off backwards.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece

#: How the models write a space.
SPACE = "▁"
#: Words kept per Python process before the store starts afresh; bounds its memory.
KEPT_WORDS = 700_000
#: Longer words are encoded each time, so that no single entry is large.
LONGEST_KEPT = 64


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a model file; later tasks find its words already known."""
    return PieceEncoder(path)


class MergeTable:
    """Which pieces merging can make, from what, and which pairs of them stay apart."""

    def __init__(self, ranked: list[tuple[int, str]]):
        """``ranked`` holds (id, text) of all pieces, the one merged first in front."""
        self.text = dict(ranked)
        self._ids = {text: i for i, text in ranked}
        self._rank = {i: place if len(text) > 1 else -1 for place, (i, text) in enumerate(ranked)}
        self._made_of: dict[int, tuple[int, int]] = {}
        self.width = max(self.text, default=0) + 1
        #: By left * width + right: whether merging leaves the joined text as these two pieces.
        self.apart = _Kept(lambda pair: self._stay_apart(*divmod(pair, self.width), len(self._rank)))
        for i, text in ranked:
            if len(text) > 1:
                halves = self._halves(i, text)
                if halves:
                    self._made_of[i] = halves
        self.reachable = [i for i, text in ranked if len(text) == 1 or i in self._made_of]

    def _halves(self, piece: int, text: str) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one; None if merging never comes to it."""
        rank = self._rank[piece]
        for cut in range(1, len(text)):
            left, right = self._ids.get(text[:cut]), self._ids.get(text[cut:])
            if left is None or right is None or max(self._rank[left], self._rank[right]) >= rank:
                continue
            known = all(self._rank[x] < 0 or x in self._made_of for x in (left, right))
            if known and self._stay_apart(left, right, rank):
                return left, right
        return None

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Runs the merges at the border backwards, looking for one across it that came first.

        ``limit`` is the rank below which a merge across the border would have been
        done before the state looked at. Of equal merges the leftmost comes first.
        """
        while True:
            across = self._ids.get(self.text[left] + self.text[right])
            if across is not None and self._rank[across] < limit:
                return False
            on_left, on_right = self._rank[left], self._rank[right]
            if on_left < 0 and on_right < 0:
                return True
            if on_left > on_right:
                limit, left = on_left, self._made_of[left][1]
            else:
                limit, right = on_right + 1, self._made_of[right][0]


class PieceEncoder:
    """Gives the ids that the sentencepiece library gives for whole texts, with begin and end ids.

    The model must be of the byte-pair kind with byte fallback, and only runs of
    spaces may share a score, as in the usual models; others raise ValueError.
    """

    def __init__(self, path: str):
        self.processor = model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [
            i for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        texts = {i: model.id_to_piece(i) for i in plain}
        self._runs = {len(t): i for i, t in texts.items() if not t.strip(SPACE)}
        words = [i for i in plain if texts[i].strip(SPACE) or len(texts[i]) == 1]
        scores = [model.get_score(i) for i in words]
        if len(set(scores)) < len(scores) or any(SPACE in texts[i][1:] for i in words) or 1 not in self._runs:
            raise ValueError("the model's pieces cannot be ranked word by word")
        # Runs of spaces are merged after everything else.
        if any(model.get_score(i) >= min(scores) for n, i in self._runs.items() if n > 1 and model.get_score(i) != min(scores)):
            raise ValueError("the model merges runs of spaces before words")
        ranked = [i for _, i in sorted(zip(scores, words), reverse=True)]
        self._table = MergeTable([(i, texts[i]) for i in ranked])
        self._automaton = ahocorasick.Automaton()
        self._lengths = [0] * self._table.width
        for i in self._table.reachable:
            self._automaton.add_word(texts[i], i)
            self._lengths[i] = len(texts[i])
        self._automaton.make_automaton()
        self._packed = [i.to_bytes(4, "little") for i in range(model.get_piece_size())]
        self._bytes = [self._packed[model.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        self._space = self._packed[self._runs[1]]
        self._after_space = _Words(lambda word: self._word(SPACE, word))
        self._elsewhere = _Words(lambda word: self._word("", word))
        self._begin, self._end = self._packed[model.bos_id()], self._packed[model.eos_id()]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, with begin and end ids."""
        first, *words = self.processor.normalize(text).split(SPACE)
        ids = [self._begin]
        if first:
            ids.append(self._elsewhere[first])
        if "" in words:
            ids.extend(self._spaced(words))
        else:
            ids.extend(map(self._after_space.__getitem__, words))
        ids.append(self._end)
        self._after_space.bound()
        self._elsewhere.bound()
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())

    def _spaced(self, words: list[str]):
        """Ids of words of which some have several spaces in front."""
        more = 0
        for word in words:
            if not word:
                more += 1
                continue
            ids = self._after_space[word]
            if more and ids.startswith(self._space):
                yield self._spaces(more + 1) + ids[len(self._space) :]
            elif more:
                yield self._spaces(more) + ids
            else:
                yield ids
            more = 0
        if more:
            yield self._spaces(more)

    def _spaces(self, count: int) -> bytes:
        """A run of spaces: pieces grow from the left as long as the vocabulary has the longer run."""
        run: list[int] = []
        for _ in range(count):
            run.append(1)
            while len(run) > 1 and run[-2] + run[-1] in self._runs:
                run[-2:] = [run[-2] + run[-1]]
        return b"".join(self._packed[self._runs[n]] for n in run)

    def _word(self, lead: str, word: str) -> bytes:
        # Line ends are in no piece, so what stands on either side is encoded on its own.
        if "\n" in word and len(word) > 1:
            head, *rest = re.split("(\n)", word)
            start = self._after_space[head] if lead and head else self._pieces(lead + head)
            return start + b"".join(self._elsewhere[part] for part in rest if part)
        return self._pieces(lead + word)

    def _pieces(self, text: str) -> bytes:
        """Ids of a text without inner spaces, through the last token of each of its prefixes."""
        apart, width, lengths = self._table.apart, self._table.width, self._lengths
        last = [-1] * (len(text) + 1)
        for end, piece in self._automaton.iter(text):
            end += 1
            if last[end] < 0:
                before = last[end - lengths[piece]]
                # No token in front: the text begins here, or a character of no piece stands there.
                if before < 0 or apart[before * width + piece]:
                    last[end] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece < 0:
                at -= 1
                ids.extend(self._bytes[b] for b in reversed(text[at].encode("utf-8", "replace")))
            else:
                at -= lengths[piece]
                ids.append(self._packed[piece])
        ids.reverse()
        return b"".join(ids)


class _Kept(dict):
    """Answers of a function, each worked out once."""

    def __init__(self, answer):
        super().__init__()
        self._answer = answer

    def __missing__(self, key):
        found = self[key] = self._answer(key)
        return found


class _Words(dict):
    """Ids of words already seen."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= LONGEST_KEPT and "\n" not in word[:-1]:
            self[word] = ids
        return ids

    def bound(self) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
