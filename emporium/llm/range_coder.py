"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start afresh and carry a checksum, so each can be read
alone. Within a block, the last id that followed the same two ids and the one that
followed the same single id are predicted; how often each prediction came true so far
decides how much of the coding range it gets. The rest goes to all ids by their
frequency. All blocks are coded side by side, one id of each per numpy step, which
makes up for Python's slowness.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK = 512
_TABLE_BITS = 9
_TOTAL_BITS, _SLOT_BITS, _CERTAIN_BITS = 20, 16, 12
_TOTAL, _SLOTS, _CERTAIN = 1 << _TOTAL_BITS, 1 << _SLOT_BITS, 1 << _CERTAIN_BITS
_TOP, _BOTTOM, _WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)


class DamagedBlock(ValueError):
    """A block's ids don't match its checksum."""


@dataclass
class CodedIds:
    """Coded blocks, their lengths in 16-bit words, the ids' checksums, and the frequencies they were coded with."""

    count: int
    kinds: np.ndarray  # uint32, ascending
    frequencies: np.ndarray  # uint16 of frequency less 1; they sum to 65,536
    words: np.ndarray  # uint16
    lengths: np.ndarray  # int32
    checksums: np.ndarray  # uint32


class _Lanes:
    """The predictions, their weights and the coding range of all blocks."""

    def __init__(self, lanes: int):
        self.two, self.one = (np.zeros(lanes << _TABLE_BITS, np.int32) for _ in range(2))
        self.base = np.arange(lanes, dtype=np.int64) << _TABLE_BITS
        self.trust_two, self.trust_one = np.full(lanes, _CERTAIN // 2), np.full(lanes, _CERTAIN // 4)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def predict(self, n: int) -> None:
        """Sets the first ``n`` lanes' predicted ids (plus 1; 0 is none) and their shares of the range."""
        mask = (1 << _TABLE_BITS) - 1
        last = self.last[:n] * 40503
        self.at_two = self.base[:n] + ((last + self.before[:n] * 30011 >> 3) & mask)
        self.at_one = self.base[:n] + (last >> 3 & mask)
        self.guess_two, self.guess_one = self.two.take(self.at_two), self.one.take(self.at_one)
        self.guess_one *= self.guess_one != self.guess_two
        most = _TOTAL - _TOTAL // 8
        self.any_two, self.any_one = self.guess_two > 0, self.guess_one > 0
        self.share_two = (self.trust_two[:n] * most >> _CERTAIN_BITS) * self.any_two
        self.share_one = (self.trust_one[:n] * (most - self.share_two) >> _CERTAIN_BITS) * self.any_one
        self.rest = self.share_two + self.share_one
        self.unit = _TOTAL - self.rest >> _SLOT_BITS

    def learn(self, n: int, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        """Takes in the ids that came, and which of them were predicted."""
        trust = self.trust_two[:n]
        trust += (by_two * (_CERTAIN - 32) + 16 - trust) * self.any_two >> 4
        trust = self.trust_one[:n]
        trust += (by_one * (_CERTAIN - 32) + 16 - trust) * (self.any_one & ~by_two) >> 4
        self.two[self.at_two] = self.one[self.at_one] = ids + 1
        self.before[:n], self.last[:n] = self.last[:n], ids

    def narrow(self, n: int, by_two: np.ndarray, by_one: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Takes the part of the range that codes an id; ``range`` holds one unit already.

        ``start`` and ``size`` say where an id that wasn't predicted lies among all ids.
        """
        start = np.where(by_one, self.share_two, self.rest + start * self.unit) * ~by_two
        size = np.where(by_two, self.share_two, np.where(by_one, self.share_one, size * self.unit))
        self.low[:n] += start.view(np.uint64) * self.range[:n]
        self.range[:n] *= size.view(np.uint64)

    def settled(self, n: int):
        """Yields lanes whose leading 16 bits are final, with their low ends, until none is left."""
        low, size, lanes = self.low[:n], self.range[:n], None
        while True:
            same = (low ^ (low + size)) < _TOP
            moving = np.flatnonzero(same | (size < _BOTTOM))
            if not len(moving):
                return
            low, size, same = low.take(moving), size.take(moving), same.take(moving)
            if not same.all():
                size = np.where(same, size, (~low + np.uint64(1)) & (_BOTTOM - np.uint64(1)))
            lanes = moving if lanes is None else lanes.take(moving)
            yield lanes, low
            low, size = low << _WORD, size << _WORD
            self.low[lanes], self.range[lanes] = low, size


def encode_ids(ids: np.ndarray) -> CodedIds:
    """Codes the ids in blocks of BLOCK."""
    ids = ids.astype(np.int64)
    kinds, place, counts = _kinds(ids)
    frequencies = _slots(counts)
    starts = np.cumsum(frequencies) - frequencies
    lanes = -(-len(ids) // BLOCK)
    state, columns = _Lanes(lanes), np.zeros((3, BLOCK, lanes), np.int64)
    for column, values in zip(columns, (ids, starts[place], frequencies[place])):
        column[:] = np.append(values, np.zeros(lanes * BLOCK - len(ids), np.int64)).reshape(lanes, BLOCK).T
    # An id takes at most 52 bits: 20 for its share, and 32 if the range is cut short.
    out, filled = np.zeros((lanes, 4 * BLOCK + 4), np.uint16), np.zeros(lanes, np.int64)
    for step in range(min(BLOCK, len(ids))):
        n = lanes if step < len(ids) - (lanes - 1) * BLOCK else lanes - 1
        now, start, size = columns[:, step, :n]
        state.predict(n)
        by_two, by_one = state.guess_two == now + 1, state.guess_one == now + 1
        state.range[:n] >>= np.uint64(_TOTAL_BITS)
        state.narrow(n, by_two, by_one, start, size)
        for moving, low in state.settled(n):
            out[moving, filled[moving]] = low >> np.uint64(48)
            filled[moving] += 1
        state.learn(n, now, by_two, by_one)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), filled] = (state.low >> np.uint64(shift)).astype(np.uint16)
        filled += 1
    words = out[np.arange(out.shape[1]) < filled[:, None]]
    return CodedIds(len(ids), kinds.astype(np.uint32), (frequencies - 1).astype(np.uint16), words, filled.astype(np.int32), _checksums(ids))


def decode_ids(coded: CodedIds) -> np.ndarray:
    """The ids as they were; raises DamagedBlock where a block doesn't give them back."""
    kinds, frequencies = coded.kinds.astype(np.int64), coded.frequencies.astype(np.int64) + 1
    starts = np.cumsum(frequencies) - frequencies
    slots = np.repeat(np.arange(len(kinds)), frequencies)
    lanes = len(coded.lengths)
    state, columns = _Lanes(lanes), np.zeros((BLOCK, lanes), np.int64)
    words = np.append(coded.words, np.zeros(4, np.uint16)).astype(np.uint64)
    at = np.cumsum(coded.lengths) - coded.lengths
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code, at = code << _WORD | words[at], at + 1
    for step in range(min(BLOCK, coded.count)):
        n = lanes if step < coded.count - (lanes - 1) * BLOCK else lanes - 1
        state.predict(n)
        state.range[:n] >>= np.uint64(_TOTAL_BITS)
        value = np.minimum((code[:n] - state.low[:n]) // state.range[:n], np.uint64(_TOTAL - 1)).astype(np.int64)
        by_two = value < state.share_two
        by_one = (value < state.rest) & ~by_two
        kind = slots.take((value - state.rest) // state.unit, mode="clip")
        now = np.where(by_two, state.guess_two - 1, np.where(by_one, state.guess_one - 1, kinds.take(kind)))
        state.narrow(n, by_two, by_one, starts.take(kind), frequencies.take(kind))
        for moving, _ in state.settled(n):
            code[moving] = code[moving] << _WORD | words[np.minimum(at[moving], len(words) - 1)]
            at[moving] += 1
        columns[step, :n] = now
        state.learn(n, now, by_two, by_one)
    ids = columns.T.ravel()[: coded.count] if coded.count >= BLOCK else columns[: coded.count, 0]
    damaged = np.flatnonzero(_checksums(ids) != coded.checksums)
    if len(damaged):
        raise DamagedBlock(f"checksums differ in blocks {damaged.tolist()[:10]}")
    return ids.astype(np.uint32)


def _kinds(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, ascending, each id's place among them, and how often each occurs."""
    if len(ids) == 0 or ids.max() >= 1 << 20:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    kinds = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[kinds] = np.arange(len(kinds))
    return kinds, places[ids], counts[kinds]


def _slots(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 65,536, in proportion to the counts."""
    if not len(counts):
        return counts
    spare = _SLOTS - len(counts)
    found = 1 + counts * spare // counts.sum()
    found[np.argmax(counts)] += _SLOTS - found.sum()
    return found


def _checksums(ids: np.ndarray) -> np.ndarray:
    plain = ids.astype("<u4")
    return np.array([zlib.crc32(plain[i : i + BLOCK].tobytes()) for i in range(0, len(plain), BLOCK)], np.uint32)
