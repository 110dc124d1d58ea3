"""Recompression of word sequences into symbols that equal passages share.

Each round first replaces a run of one symbol by a new symbol and then replaces
adjacent pairs, where the left symbol's name has side 0 and the right one's side 1, by
a new symbol. Both choices look only at the symbols themselves, so two equal passages
get the same symbols inside, wherever they stand. A symbol's name is a 64-bit hash of
what it replaces: every task gives equal pairs the same name without a dictionary.

Near the ends of a passage the parse also depends on the words around it. Every symbol
therefore carries its context: the word range that settles the symbol. Where the same
words recur, the same symbol recurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from brickyard.llm.words import mix

UNSETTLED = 1 << 40   # context that reaches beyond the text


@dataclass
class Symbols:
    """A parse: per symbol its name, word range, context range and whether a text begins there."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    from_word: np.ndarray
    to_word: np.ndarray
    opens: np.ndarray     # the symbol is the first of its text

    def keep(self, rows: np.ndarray) -> Symbols:
        return Symbols(self.name[rows], self.start[rows], self.end[rows],
                       self.from_word[rows], self.to_word[rows], self.opens[rows])

    @property
    def closes(self) -> np.ndarray:
        return np.append(self.opens[1:], True)


def words_as_symbols(word_hash: np.ndarray, first: np.ndarray) -> Symbols:
    """Round zero: every word is a symbol; ``first`` holds each text's first word."""
    at = np.arange(len(word_hash), dtype=np.int64)
    opens = np.zeros(len(at), dtype=bool)
    opens[first[first < len(at)]] = True
    return Symbols(word_hash, at, at + 1, at, at + 1, opens)


def _join_runs(s: Symbols, word_hash: np.ndarray) -> Symbols:
    """Replace each run of one symbol; record what shows that a run ends where it ends."""
    n = len(s.name)
    same = np.zeros(n, dtype=bool)                 # equals its left neighbour
    same[1:] = (s.name[1:] == s.name[:-1]) & ~s.opens[1:]
    head = np.flatnonzero(~same)
    tail = np.append(head[1:], n) - 1
    length = tail - head + 1
    start, end = s.start[head], s.end[tail]
    size = s.end[head] - start
    last = len(word_hash) - 1
    # A differing next word already rules out a longer run; otherwise a whole symbol does.
    right = np.where(word_hash[np.minimum(end, last)] != word_hash[start], 1, size)
    left = np.where(word_hash[np.maximum(start - 1, 0)] != word_hash[end - 1], 1, size)
    to_word = np.maximum(np.maximum.reduceat(s.to_word, head), end + right)
    from_word = np.minimum(np.minimum.reduceat(s.from_word, head), start - left)
    to_word[s.closes[tail]], from_word[s.opens[head]] = UNSETTLED, -UNSETTLED
    name = s.name[head].copy()
    runs = length > 1
    name[runs] = mix(name[runs] ^ mix(length[runs].astype(np.uint64)))
    return Symbols(name, start, end, from_word, to_word, s.opens[head])


def _join_pairs(s: Symbols, salt: int) -> Symbols:
    """Replace every pair with sides 0 and 1."""
    n = len(s.name)
    side = (mix(s.name + np.uint64(salt)) & np.uint64(1)).astype(bool)
    opens, closes = s.opens, s.closes
    joins = np.zeros(n, dtype=bool)                # merges with its right neighbour
    joins[:-1] = ~side[:-1] & side[1:] & ~opens[1:]
    taken = np.zeros(n, dtype=bool)
    taken[1:] = joins[:-1]
    name, end = s.name.copy(), s.end.copy()
    at = np.flatnonzero(joins)
    name[at] = mix(s.name[at] * np.uint64(3) + mix(s.name[at + 1] ^ np.uint64(0x5851F42D4C957F2D)))
    end[at] = s.end[at + 1]
    from_word, to_word = s.from_word.copy(), s.to_word.copy()
    from_word[at] = np.minimum(s.from_word[at], s.from_word[at + 1])
    to_word[at] = np.maximum(s.to_word[at], s.to_word[at + 1])
    # A symbol left alone owes that to its neighbour on the side where it could have merged.
    lone = ~joins & ~taken
    to_left, to_right = np.flatnonzero(lone & side), np.flatnonzero(lone & ~side)
    from_word[to_left] = np.where(opens[to_left], -UNSETTLED, np.minimum(s.from_word[to_left], s.from_word[to_left - 1]))
    to_word[to_right] = np.where(closes[to_right], UNSETTLED, np.maximum(s.to_word[to_right], s.to_word[np.minimum(to_right + 1, n - 1)]))
    return Symbols(name, s.start, end, from_word, to_word, opens).keep(np.flatnonzero(~taken))


def compress(symbols: Symbols, word_hash: np.ndarray, rounds: range) -> Symbols:
    """Run the given rounds; the round number salts the sides, so pass consecutive ranges."""
    for k in rounds:
        if len(symbols.name):
            symbols = _join_pairs(_join_runs(symbols, word_hash), salt=2 * k + 1)
    return symbols
