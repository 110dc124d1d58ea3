"""Find similar sets among a group of sets with a signature tree.

A set's signature is a bitmap of its hashed members. Sets are ordered so that similar
ones stand together, and a tree is laid over them: a node holds the OR of the bitmaps
below it, the range of their sizes and the most members that any of them hides behind
shared bits. From these follows the largest overlap that two nodes can have. A traversal
of node pairs from the top drops every pair that cannot reach the asked similarity.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
_PAIRS_AT_ONCE = 1 << 16


class Groups:
    """Union-find over positions; the root is the smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        """All roots at once; also flattens the forest."""
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test of 100 * |a and b| >= percent * |a or b| for sorted sets."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(short) < percent * len(long):
        return False
    at = np.searchsorted(long, short)
    common = int((long[np.minimum(at, len(long) - 1)] == short).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of at least four bits per member of the largest set."""
    bits = 1 << max(9, int(4 * max(map(len, sets)) - 1).bit_length())
    flags = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, members in zip(flags, sets):
        bit = (members >> np.uint64(17)) & np.uint64(bits - 1)
        np.bitwise_or.at(row, (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
    return flags.view(np.uint64)


def _levels(bitmap: np.ndarray, size: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Bitmap, smallest size, largest size and hidden members per node, leaves first."""
    hidden = size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    levels = [(bitmap, size, size, hidden)]
    while len(levels[-1][1]) > 1:
        at = np.arange(0, len(levels[-1][1]), FANOUT)
        b, low, high, hidden = levels[-1]
        levels.append((np.bitwise_or.reduceat(b, at, axis=0), np.minimum.reduceat(low, at),
                       np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))
    return levels


def link_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sorted, non-empty sets of 64-bit hashes: sets linked by similarity share a root.

    Exact for single linkage: no pair that could connect two groups goes untested.
    """
    n = len(sets)
    order = sorted(range(n), key=lambda i: (sets[i][0], len(sets[i])))
    sets = [sets[i] for i in order]
    groups = Groups(n)
    for i in range(1, n):                        # neighbours in this order are mostly copies
        if similar(sets[i - 1], sets[i], percent):
            groups.join(i - 1, i)
    hub = 0
    for i in range(1, n):                        # what an edit moved away still resembles the first
        if groups.root(i) != groups.root(hub) and similar(sets[hub], sets[i], percent):
            groups.join(hub, i)
    if (groups.roots() != 0).any():
        levels = _levels(_signatures(sets), np.array([len(s) for s in sets]))
        top = np.zeros(1, dtype=np.int64)
        _traverse(levels, len(levels) - 1, top, top, sets, groups, percent)
    out = np.empty(n, dtype=np.int64)
    out[order] = np.array(order)[groups.roots()]
    return out


def _traverse(levels: list, depth: int, left: np.ndarray, right: np.ndarray, sets: list[np.ndarray],
              groups: Groups, percent: int) -> None:
    """Drop hopeless node pairs, then go on with the children of the others, some at a time."""
    for begin in range(0, len(left), _PAIRS_AT_ONCE):
        a, b = left[begin:begin + _PAIRS_AT_ONCE], right[begin:begin + _PAIRS_AT_ONCE]
        if depth == 0:
            apart = (a < b) & (groups.roots()[a] != groups.parent[b])
            a, b = a[apart], b[apart]
        a, b = _possible(levels[depth], a, b, percent)
        if depth == 0:
            for i, j in zip(a.tolist(), b.tolist()):
                if groups.root(i) != groups.root(j) and similar(sets[i], sets[j], percent):
                    groups.join(i, j)
        elif len(a):
            child = np.arange(FANOUT)
            below = len(levels[depth - 1][1])
            i = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
            j = (b[:, None, None] * FANOUT + child + 0 * child[:, None]).ravel()
            real = (i < below) & (j < below) & (i <= j)
            _traverse(levels, depth - 1, i[real], j[real], sets, groups, percent)


def _possible(level: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Node pairs whose size ranges and largest possible overlap allow the similarity."""
    bitmap, low, high, hidden = level
    near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
    a, b = a[near], b[near]
    keep = np.empty(len(a), dtype=bool)
    step = max(1, (4 << 20) // bitmap.shape[1])
    for k in range(0, len(a), step):
        i, j = a[k:k + step], b[k:k + step]
        shared = np.bitwise_count(bitmap[i] & bitmap[j]).sum(axis=1, dtype=np.int64)
        overlap = shared + np.minimum(hidden[i], hidden[j])
        keep[k:k + step] = (100 + percent) * overlap >= percent * (low[i] + low[j])
    return a[keep], b[keep]
