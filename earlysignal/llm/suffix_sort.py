"""Order of text suffixes by deep-shallow sorting, up to a given depth.

A multikey quicksort works on eight bytes at a time, for all suffixes at once,
and leaves a suffix alone as soon as nothing else begins like it. Suffixes
still tied at the shallow depth share a long prefix; a blind trie orders each
such group with one full comparison per suffix.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the quicksort compares before the tries take over.
SHALLOW = 64


class BlindTrie:
    """Suffixes of one text with a common prefix. Inner nodes know only how deep they branch and on which byte."""

    def __init__(self, text: bytes, depth: int) -> None:
        self.text, self.depth, self.root = text, depth, None

    def _common(self, a: int, b: int) -> int:
        """Length of the common prefix of two suffixes, ``depth`` at most."""
        x, y = self.text[a : a + self.depth], self.text[b : b + self.depth]
        if x == y:
            return self.depth
        low, high = 0, min(len(x), len(y))  # equal up to low; halve the rest
        while low < high:
            middle = (low + high + 1) // 2
            if x[low:middle] == y[low:middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def add(self, suffix: int) -> None:
        if self.root is None:
            self.root = [suffix]
            return
        node = self.root
        while isinstance(node, tuple):  # blindly: only the branching bytes are looked at
            node = node[1].get(self.text[suffix + node[0]]) or next(iter(node[1].values()))
        same = self._common(suffix, node[0])
        if same == self.depth:
            node.append(suffix)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < same:
            above, node = node, node[1][self.text[suffix + node[0]]]
        byte = self.text[suffix + same]
        if isinstance(node, tuple) and node[0] == same:
            node[1][byte] = [suffix]
            return
        other = node
        while isinstance(other, tuple):
            other = next(iter(other[1].values()))
        split = (same, {self.text[other[0] + same]: node, byte: [suffix]})
        if above is None:
            self.root = split
        else:
            above[1][self.text[suffix + above[0]]] = split

    def groups(self) -> list[list[int]]:
        """Suffixes in order; those equal to the full depth stand together."""
        out, waiting = [], [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out.append(node)
        return out


def sorted_groups(data: np.ndarray, suffixes: np.ndarray, depth: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order of their first ``depth`` bytes, group number of each); equal ones share a group.

    Every suffix must have ``depth`` bytes, and ``shallow`` is a multiple of eight below ``depth``.
    """
    if not len(suffixes):
        return suffixes, np.zeros(0, np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    order, rank = np.asarray(suffixes, np.int64).copy(), np.zeros(len(suffixes), np.int64)
    tied = np.arange(len(order))  # places in the order that are not settled yet
    for at in range(0, min(shallow, depth // 8 * 8), 8):
        keys = np.ascontiguousarray(words[order[tied] + at]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((keys, rank[tied]))
        order[tied], keys = order[tied[by]], keys[by]
        old = rank[tied]
        new = np.ones(len(tied), np.bool_)
        new[1:] = (old[1:] != old[:-1]) | (keys[1:] != keys[:-1])
        heads = np.flatnonzero(new)
        rank[tied] = np.repeat(tied[heads], np.diff(np.append(heads, len(tied))))  # a group is named after its first place
        sizes = np.diff(np.append(heads, len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            return order, rank
    text = data.tobytes()
    cuts = np.append(np.flatnonzero(np.append(True, rank[tied][1:] != rank[tied][:-1])), len(tied))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        trie = BlindTrie(text, depth)
        for suffix in order[tied[a:b]].tolist():
            trie.add(suffix)
        place = int(tied[a])
        for group in trie.groups():
            order[place : place + len(group)] = group
            rank[place : place + len(group)] = place
            place += len(group)
    return order, rank
