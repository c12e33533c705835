"""Deep-shallow sorting of many byte strings of one length.

Strings are first sorted by their leading words, several bytes at a time, down to a
shallow depth. Only strings that still tie there share a long prefix; a blind trie,
which branches only where strings differ, puts each such group in order.
"""

from __future__ import annotations

import numpy as np

#: Bytes sorted word by word before the tries take over.
SHALLOW = 32


def sort_strings(groups: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by group and string, and each row's common prefix with the row before it.

    ``strings`` is a matrix of bytes. The first row of a group has the common prefix -1.
    """
    rows, length = strings.shape
    padded = np.zeros((rows, -(-length // 8) * 8), np.uint8)
    padded[:, :length] = strings
    words = padded.view(">u8").astype(np.uint64)
    shallow = min(SHALLOW // 8, words.shape[1])
    order = np.lexsort((*[words[:, k] for k in range(shallow - 1, -1, -1)], groups))
    if not rows:
        return order, np.zeros(0, np.int64)
    leading = np.column_stack([groups.astype(np.uint64), words[:, :shallow]])[order]
    heads = np.flatnonzero(np.append(True, (leading[1:] != leading[:-1]).any(axis=1)))
    sizes = np.diff(np.append(heads, rows))
    for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[head : head + size]
        values = [int.from_bytes(s, "big") for s in map(bytes, strings[members, SHALLOW:])] if length > SHALLOW else [0] * size
        order[head : head + size] = members[blind_trie_order(values)]
    return order, common_prefixes(groups[order], strings[order])


def blind_trie_order(values: list[int]) -> list[int]:
    """Positions of the values in ascending order, equal ones in the order given.

    A node is [bit, low side, high side] and tests one bit, the highest in which the
    values below it differ; a leaf is a value. An insertion walks down without
    comparing, compares once with the leaf it reaches, and branches where they differ.
    """
    places: dict[int, list[int]] = {}
    for i, value in enumerate(values):
        places.setdefault(value, []).append(i)
    distinct = iter(places)
    root: list | int = next(distinct)
    for value in distinct:
        node = root
        while type(node) is list:
            node = node[1 + (value >> node[0] & 1)]
        bit = (node ^ value).bit_length() - 1
        above, side, node = None, 0, root
        while type(node) is list and node[0] > bit:
            above, side = node, 1 + (value >> node[0] & 1)
            node = node[side]
        fresh = [bit, node, value] if value >> bit & 1 else [bit, value, node]
        if above is None:
            root = fresh
        else:
            above[side] = fresh
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if type(node) is list:
            todo += (node[2], node[1])
        else:
            out += places[node]
    return out


def common_prefixes(groups: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Length of each row's common prefix with the row before it; -1 at a group's first row."""
    shared = np.full(len(strings), -1, np.int64)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
        shared[1:][groups[1:] != groups[:-1]] = -1
    return shared
