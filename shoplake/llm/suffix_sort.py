"""Deep-shallow sorting of suffixes.

The shallow part is a multikey sort: suffixes are ordered by their next eight
bytes, and only groups that are still tied go on to the eight after those. What
remains tied at the shallow depth shares a long prefix; blind tries order those
groups. A blind trie keeps only the bit at which its strings part, so a new
string is compared in full with just one other.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 48


class BlindTrie:
    """Strings of one length as integers, in order; each node is [bit, zeros, ones] and each leaf a list of equal strings."""

    def __init__(self, number: int, name: int):
        self.root: list = [-1, number, [name]]

    def add(self, number: int, name: int) -> None:
        node = self.root
        while node[0] >= 0:
            node = node[2 if number >> node[0] & 1 else 1]
        parts_at = (number ^ node[1]).bit_length() - 1
        if parts_at < 0:
            node[2].append(name)
            return
        node = self.root
        while node[0] > parts_at:
            node = node[2 if number >> node[0] & 1 else 1]
        old, new = node[:], [-1, number, [name]]
        node[:] = [parts_at, old, new] if number >> parts_at & 1 else [parts_at, new, old]

    def leaves(self) -> list[list[int]]:
        """The names of equal strings, in the strings' order."""
        found, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            if node[0] < 0:
                found.append(node[2])
            else:
                waiting += [node[2], node[1]]
        return found


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(data)]
    return words


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Orders the suffixes at ``starts`` by their first ``length`` bytes.

    Returns the order, and for each place in it whether the suffix there equals
    the one before in all ``length`` bytes.
    """
    words = _words(data)
    order = np.arange(len(starts))
    begins = np.zeros(len(starts), bool)
    begins[:1] = True
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        tied = ~begins
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group, word = np.cumsum(begins)[at], words[starts[order[at]] + depth]
        by = np.lexsort((word, group))
        order[at], word = order[at][by], word[by]
        begins[at[1:]] |= word[1:] != word[:-1]
    same = np.zeros(len(starts), bool)
    edges = np.append(np.flatnonzero(begins), len(starts))
    raw = data.tobytes()
    deep = np.flatnonzero(np.diff(edges) > 1)
    for first, last in zip(edges[deep].tolist(), edges[deep + 1].tolist(), strict=True):
        names = order[first:last].tolist()
        numbers = [int.from_bytes(raw[at + shallow : at + length]) for at in starts[order[first:last]].tolist()]
        trie = BlindTrie(numbers[0], names[0])
        for number, name in zip(numbers[1:], names[1:], strict=True):
            trie.add(number, name)
        at = first
        for leaf in trie.leaves():
            order[at : at + len(leaf)] = leaf
            same[at + 1 : at + len(leaf)] = True
            at += len(leaf)
    return order, same
