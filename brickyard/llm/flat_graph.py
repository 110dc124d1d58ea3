"""A robust-pruned neighbour graph over unit vectors, and range search in it.

Both work on all vectors of one shard at once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
SPREAD = 1.2          # a neighbour hides others that it is this much closer to
BEAM = 8
_BLOCK = 256


def build(unit: np.ndarray) -> np.ndarray:
    """Up to :data:`DEGREE` neighbours per vector, padded with -1.

    Takes the nearest vector, drops all that it hides, and goes on with the rest, so some
    neighbours are near and others lead far across the shard.
    """
    n = len(unit)
    apart = np.maximum(2 - 2 * (unit @ unit.T), 0).astype(np.float32)
    out = np.full((n, DEGREE), -1)
    for begin in range(0, n, _BLOCK):
        rows = np.arange(begin, min(begin + _BLOCK, n))
        mine = apart[rows]
        open_to = mine.copy()
        open_to[np.arange(len(rows)), rows] = np.inf
        for k in range(DEGREE):
            best = open_to.argmin(axis=1)
            found = np.isfinite(open_to[np.arange(len(rows)), best])
            if not found.any():
                break
            out[rows[found], k] = best[found]
            open_to[apart[best] * np.float32(SPREAD**2) <= mine] = np.inf
            open_to[np.arange(len(rows)), best] = np.inf
    return out


def range_search(unit: np.ndarray, neighbours: np.ndarray, least: float) -> np.ndarray:
    """Which vectors each vector reaches at cosine ``least`` or more, as a square table.

    A greedy search leads from the medoid to the surroundings of the vector. From there,
    and from the vector's own neighbours, the search expands through everything in range.
    """
    n = len(unit)
    linked = np.zeros((n, n), dtype=bool)
    medoid = int((unit @ unit.mean(axis=0)).argmax())
    for begin in range(0, n, _BLOCK):
        queries = np.arange(begin, min(begin + _BLOCK, n))
        close = _approach(unit, neighbours, queries, medoid)
        seen = close.copy()                 # what the beam dropped may be in range
        row, node = np.nonzero(close)
        row, node = np.append(row, np.arange(len(queries))), np.append(node, queries)
        while len(row):
            reached = np.zeros_like(seen)
            for part in range(0, len(row), 1 << 18):
                r, next_to = row[part:part + (1 << 18)], neighbours[node[part:part + (1 << 18)]]
                real = next_to >= 0
                reached[np.repeat(r, real.sum(axis=1)), next_to[real]] = True
            row, node = np.nonzero(reached & ~seen)
            seen |= reached
            near = _cosine(unit, queries[row], node) >= least
            row, node = row[near], node[near]
            close[row, node] = True
        row, node = np.nonzero(close)
        linked[queries[row], node] = _cosine(unit, queries[row], node) >= least
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _cosine(unit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", unit[a[k:k + (1 << 17)]], unit[b[k:k + (1 << 17)]]) for k in range(0, len(a), 1 << 17)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _approach(unit: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, medoid: int) -> np.ndarray:
    """Greedy search for all queries side by side; returns where each one's beam ended."""
    n, rows = len(queries), np.arange(len(queries))
    beam = np.full((n, BEAM), medoid)
    score = np.full((n, BEAM), -np.inf)
    score[:, 0] = unit[queries] @ unit[medoid]
    done = ~np.isfinite(score)
    seen = np.zeros((n, len(unit)), dtype=bool)
    seen[:, medoid] = True
    while True:
        ahead = np.where(done, -np.inf, score)
        at = ahead.argmax(axis=1)
        live = rows[np.isfinite(ahead[rows, at])]
        if not len(live):
            break
        done[live, at[live]] = True
        step = neighbours[beam[live, at[live]]]
        fresh = (step >= 0) & ~seen[live[:, None], step]
        near = np.full(step.shape, -np.inf)
        r, c = np.nonzero(fresh)
        near[r, c] = _cosine(unit, queries[live[r]], step[r, c])
        seen[live[r], step[r, c]] = True
        all_score = np.hstack([score[live], near])
        keep = np.argsort(-all_score, axis=1, kind="stable")[:, :BEAM]
        pick = lambda old, new: np.take_along_axis(np.hstack([old, new]), keep, axis=1)
        beam[live], done[live] = pick(beam[live], step), pick(done[live], ~np.isfinite(near))
        score[live] = np.take_along_axis(all_score, keep, axis=1)
    close = np.zeros_like(seen)
    r, c = np.nonzero(np.isfinite(score))
    close[r, beam[r, c]] = True
    return close
