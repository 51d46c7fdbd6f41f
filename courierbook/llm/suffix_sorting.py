"""Deep-shallow sorting of byte strings, with the length of each string's match with the one before.

Strings are rows of a matrix, filled up with zeros. A multikey quicksort orders
them by eight bytes at a time and goes on only with those that are still equal.
Past a shallow depth the groups left share long prefixes, and comparing those
again and again would be slow; they go into blind tries instead, which look at
single bytes on the way down and compare one whole string per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 8


def sort_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows, and for each place in it how many bytes equal the row before (0 for the first).

    The width must be a multiple of 8.
    """
    count, width = rows.shape
    words = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order, shared = np.arange(count), np.zeros(count, dtype=np.int64)
    tied = np.ones(count, dtype=bool)  # equal so far to the row before it in the order
    tied[:1] = False
    for depth in range(min(SHALLOW_WORDS, words.shape[1])):
        group = np.cumsum(~tied)
        active = np.flatnonzero(tied | np.r_[tied[1:], False])
        if not len(active):
            break
        keys = words[order[active], depth]
        sorting = np.lexsort((keys, group[active]))
        order[active], keys = order[active][sorting], keys[sorting]
        before = np.r_[keys[:1], keys[:-1]]
        compared, differs = tied[active], keys != before
        ends = active[compared & differs]
        shared[ends] = 8 * depth + _equal_bytes(keys[compared & differs] ^ before[compared & differs])
        tied[ends] = False
    starts = np.flatnonzero(~tied & np.r_[tied[1:], False])
    ends = np.flatnonzero(tied & ~np.r_[tied[1:], False]) + 1
    for start, end in zip(starts.tolist(), ends.tolist()):
        members = order[start:end]
        placed, matches = BlindTrie([rows[i].tobytes() for i in members]).in_order()
        order[start:end], shared[start + 1:end] = members[placed], matches[1:]
    return order, shared


def _equal_bytes(difference: np.ndarray) -> np.ndarray:
    """Leading zero bytes of 64-bit numbers other than 0."""
    return sum((difference >> np.uint64(64 - 8 * n) == 0).astype(np.int64) for n in range(1, 8))


class BlindTrie:
    """A trie whose inner nodes know only at which byte their strings part."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.width = strings, len(strings[0])
        self.root = (self.width, [0])  # a leaf: the width and the strings equal to each other; else depth and branches
        numbers = [int.from_bytes(s, "big") for s in strings]
        for i in range(1, len(strings)):
            node, string = self.root, strings[i]
            while node[0] < self.width:  # blindly down to any string that might be near
                node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
            difference = numbers[i] ^ numbers[node[1][0]]
            self._insert(i, self.width - (difference.bit_length() + 7) // 8, strings[node[1][0]])

    def _insert(self, i: int, parting: int, neighbour: bytes) -> None:
        string, above, node = self.strings[i], None, self.root
        while node[0] < parting:
            above, node = node, node[1].get(string[node[0]])
        if parting == self.width:
            node[1].append(i)
        elif node[0] == parting:
            node[1][string[parting]] = (self.width, [i])
        else:
            fork = (parting, {neighbour[parting]: node, string[parting]: (self.width, [i])})
            if above is None:
                self.root = fork
            else:
                above[1][string[above[0]]] = fork

    def in_order(self) -> tuple[list[int], list[int]]:
        """The strings' numbers in order, and how many bytes each shares with the one before."""
        placed, matches, waiting = [], [], [(self.root, 0)]
        while waiting:
            node, match = waiting.pop()
            if node[0] == self.width:
                placed += node[1]
                matches += [match] + [self.width] * (len(node[1]) - 1)
            else:
                branches = sorted(node[1].items())
                waiting += [(child, node[0]) for _, child in branches[:0:-1]]
                waiting.append((branches[0][1], match))
        return placed, matches
