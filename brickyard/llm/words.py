"""Split texts into words and hash them, whole Arrow columns at a time.

A word is a maximal run of characters other than the space and ``\\t \\n \\v \\f \\r``.
All six are single bytes in UTF-8, so words are found on the raw bytes of an Arrow
string column without creating a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_TAIL = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_LONG_WORD = 128

SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of several texts: byte ranges, and where each text's words begin."""

    data: np.ndarray          # bytes of all texts, eight spare bytes at the end
    text_at: np.ndarray       # n_texts + 1 byte offsets
    start: np.ndarray         # first byte of each word
    end: np.ndarray           # byte after each word
    first: np.ndarray         # n_texts + 1 word offsets

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit content hash per word, equal in every process."""
        size = self.end - self.start
        at_byte = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        out = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        live, k = np.flatnonzero(size <= _LONG_WORD), 0
        while len(live):
            left = size[live] - 8 * k
            chunk = at_byte[self.start[live] + 8 * k] & _TAIL[np.minimum(left, 8)]
            out[live] = mix(out[live] ^ chunk) + np.uint64(k)
            live, k = live[left > 8], k + 1
        for i in np.flatnonzero(size > _LONG_WORD):
            digest = hashlib.blake2b(self.data[self.start[i]:self.end[i]].tobytes(), digest_size=8)
            out[i] = int.from_bytes(digest.digest(), "little")
        return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; null texts have none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    size = int(at[-1] - at[0]) if n else 0
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0]:at[-1]]
    at = at - at[0] if n else np.zeros(1, dtype=np.int64)
    if lower:
        data[:size] = _LOWER[data[:size]]
    inside = ~_SPACE[data[:size]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < size)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one piece stay near ``most_bytes``.

    A single longer text is a piece of its own. Bounds the working memory of a task.
    """
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(size), 0
    while begin < batch.num_rows:
        base = total[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(total, base + most_bytes, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop
