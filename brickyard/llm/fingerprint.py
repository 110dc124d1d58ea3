"""Fingerprint texts by their telling words (I-Match), and compare fingerprints.

1. A lexicon holds the words within a band of inverse document frequency: rarer words are
   often slips, commoner ones say little about a text.
2. A text keeps its distinct words that are in the lexicon, in sorted order.
3. The fingerprint hashes all of them, and those in each of many random parts of the
   lexicon, from half of it down to a thousandth. The more two texts differ, the smaller a
   part must be to miss every difference, so the number of parts whose hashes agree tells
   how many words differ, and from that how alike the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm.crf import bare_words
from brickyard.llm.words import mix, slices, split_words

SERIES, STEPS = 16, 10
PAIRS_AT_ONCE = 8_000_000      # distinct words of documents that a task counts together
_HEAD = 12                     # bytes: number of words, hash of all of them


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct word of every text, sorted; closing marks do not count."""
    words = bare_words(split_words(texts, lower=True))
    text, word = words.text_of(), words.hashes()
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))[:len(word)]
    return text[new], word[new]


def _count_words(wanted: np.ndarray | None, least_share: float):
    """Documents per word: all ``wanted`` words, or those common among the texts counted together."""
    def count(parts: list[np.ndarray], documents: int) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(parts), return_counts=True)
        often = n >= least_share * documents
        return pa.RecordBatch.from_arrays([pa.array(word[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, documents = [], 0, 0
        for batch in batches:
            for piece in slices(batch, "text"):
                _, word = _distinct_words(piece["text"])
                if wanted is not None:
                    word = word[_is_in(wanted, word)]
                parts.append(word)
                held, documents = held + len(word), documents + piece.num_rows
                if held >= PAIRS_AT_ONCE:
                    yield count(parts, documents)
                    parts, held, documents = [], 0, 0
        if parts:
            yield count(parts, documents)
    return run


def _is_in(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def choose_lexicon(documents: DataFrame, least_share: float = 0.001, most_share: float = 0.05) -> np.ndarray:
    """Hashes of the words that stand in ``least_share`` to ``most_share`` of all documents.

    In inverse document frequency that is ``-log(most_share)`` to ``-log(least_share)``.
    Counts are exact and cover every document. A first scan finds the words that can reach
    the least share: a word that does so over all documents holds half of it in parts of
    the table where it has at least half that share. Only those are counted fully. A
    document has some hundred distinct words, so at most ``2 / least_share`` times as many
    words pass the first scan, whatever the number of documents; that bounds what reaches
    the driver and the tasks. Null and empty texts count as documents without words.
    """
    texts = documents.select("text")
    total = texts.count()
    found = texts.mapInArrow(_count_words(None, least_share / 2), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    likely = found.where(F.col("n") >= least_share / 2 * total).select("word").toArrow()["word"].to_numpy()
    likely = np.sort(likely.view(np.uint64))
    counted = texts.mapInArrow(_count_words(likely, 0), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    chosen = counted.where(F.col("n").between(least_share * total, most_share * total)).select("word").toArrow()
    return np.sort(chosen["word"].to_numpy().view(np.uint64))


def _sums(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of 64-bit values per text, which come in ascending order of text."""
    running = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    at = np.searchsorted(text, np.arange(n + 1))
    return running[at[1:]] - running[at[:-1]]


def _fingerprints(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of bytes per text."""
    n = len(texts)
    text, word = _distinct_words(texts)
    telling = _is_in(lexicon, word)
    plain = np.bincount(text[telling], minlength=n) == 0      # no telling word: every word counts
    keep = telling | plain[text]
    text, word = text[keep], word[keep]
    out = np.zeros((n, _HEAD + SERIES * STEPS), dtype=np.uint8)
    out[:, :4] = np.bincount(text, minlength=n).astype("<u4").view(np.uint8).reshape(n, 4)
    out[:, 4:_HEAD] = _sums(mix(word), text, n).astype("<u8").view(np.uint8).reshape(n, 8)
    for series in range(SERIES):
        drawn = mix(word ^ np.uint64(0x9E3779B97F4A7C15 * (series + 1) % 2**64))
        for step in range(STEPS):
            # Each step looks at bits of its own, one more than the step before: half as many words pass.
            inside = (drawn >> np.uint64(step * (step + 1) // 2)) & np.uint64((2 << step) - 1) == 0
            total = _sums(mix(word[inside] + np.uint64(series)), text[inside], n)
            # An empty part has hash 0, any other at least 1.
            out[:, _HEAD + series * STEPS + step] = np.where(total > 0, 1 + mix(total) % np.uint64(255), 0)
    return out


def add_fingerprints(documents: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Add a binary fingerprint for each text column: ``columns`` maps it to the new column's name.

    Equal texts have equal fingerprints. Whole texts are read; A-Z count as lower case. A
    text without a word of the lexicon is described by all its words. Null and empty texts
    and those of white space alone share the fingerprint of no words. Existing columns of
    the new names are replaced, all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf(T.BinaryType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [_fingerprints(piece["text"], shared.value)
                 for piece in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")]
        rows = np.concatenate(found) if found else np.empty((0, 1), dtype=np.uint8)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return documents.withColumns({new: fingerprint(F.col(text)) for text, new in columns.items()})


def _different_words(agreeing: np.ndarray) -> np.ndarray:
    """How many words must differ for so many parts to agree, by inverting the expected number."""
    differ = np.append(0, np.logspace(-1, 5, 600))
    share = 0.5 ** np.arange(1, STEPS + 1)
    expected = SERIES * ((1 - share) ** differ[:, None]).sum(axis=1)
    return np.interp(agreeing, expected[::-1], differ[::-1])


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of two texts' telling words that are in both, 0 to 1, from fingerprints.

    1 for equal fingerprints; null if either is null. The number of differing words is
    estimated within about a fifth.
    """
    known = np.flatnonzero(left.is_valid().to_numpy(False) & right.is_valid().to_numpy(False))
    a, b = (np.frombuffer(b"".join(side.take(pa.array(known)).to_pylist()), dtype=np.uint8).reshape(len(known), -1)
            if len(known) else np.empty((0, _HEAD), np.uint8) for side in (left, right))
    words = [x[:, :4].copy().view("<u4").astype(np.float64)[:, 0] if len(x) else np.empty(0) for x in (a, b)]
    differ = np.maximum(_different_words((a[:, _HEAD:] == b[:, _HEAD:]).sum(axis=1)), np.abs(words[0] - words[1]))
    both = words[0] + words[1]
    share = np.clip((both - differ) / np.maximum(both + differ, 1), 0, 1)
    out = np.full(len(left), np.nan)
    out[known] = np.where((a == b).all(axis=1), 1.0, np.where(np.minimum(*words) > 0, share, 0.0))
    return pa.array(out, mask=np.isnan(out))

