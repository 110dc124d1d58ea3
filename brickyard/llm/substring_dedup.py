"""Remove passages that repeat anywhere in a corpus, word for word.

A window of ``window`` consecutive words is repeated when the same words also start at
another place, in the same text or another one. Every word of a repeated window goes.
The result is exact; recompression (see :mod:`brickyard.llm.recompression`) only keeps
the work small:

1. Each text is parsed into symbols, and symbols are counted over the corpus. A short
   symbol seen once proves every window around it unique. A long symbol seen twice is a
   repeat by itself.
2. The windows that no short symbol rules out are counted by a 96-bit hash. The windows
   inside a shared long symbol are alike in all its texts, so only one of them, the
   owner, counts them.

What travels back to a text is one row per symbol that it alone holds or owns. A passage
shared by millions of texts costs one partial count per task; no group is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm.recompression import Symbols, compress, words_as_symbols
from brickyard.llm.words import Words, mix, slices, split_words

SHORT_ROUNDS = 6                      # symbols of about six words
LONG_ROUNDS = (13, 16, 19, 22, 25)    # about 40, 100, 230, 550 and 1,300 words
SHORTEST = 3                          # words; shorter symbols are rarely unique

_KEY, _ONCE, _OWNED, _SINGLE = "__key", "__once", "__owned", "__single"


def _parse(words: Words, word_hash: np.ndarray, window: int) -> tuple[Symbols, list[Symbols]]:
    """Short symbols that can prove a window unique, and per level those that hold a window.

    The lowest bit of a name tells short (0) from long (1) symbols.
    """
    symbols = compress(words_as_symbols(word_hash, words.first[:-1]), word_hash, range(SHORT_ROUNDS))
    short = symbols.keep(np.flatnonzero(
        (symbols.to_word - symbols.from_word <= window) & (symbols.end - symbols.start >= SHORTEST)))
    short.name &= ~np.uint64(1)
    done, levels = SHORT_ROUNDS, []
    for rounds in LONG_ROUNDS:
        symbols = compress(symbols, word_hash, range(done, rounds))
        level = symbols.keep(np.flatnonzero(symbols.end - symbols.start >= window))
        level.name = mix(level.name + np.uint64(rounds)) | np.uint64(1)
        levels.append(level)
        done = rounds
    return short, levels


def _symbol_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = split_words(piece["text"])
                if not len(words.start):
                    continue
                short, levels = _parse(words, words.hashes(), window)
                parts = [short, *levels]
                owner = piece[_KEY].to_numpy()[words.text_of()[np.concatenate([p.start for p in parts])]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p.name for p in parts]).view(np.int64)), pa.array(owner)],
                    names=["name", _KEY])
    return run


def _spread(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True where at least one non-empty range [begin, end) covers the position."""
    some = end > begin
    steps = np.bincount(begin[some], minlength=n + 1)[:n + 1] - np.bincount(end[some], minlength=n + 1)[:n + 1]
    return np.cumsum(steps[:n]) > 0


def _among(values: np.ndarray, text: np.ndarray, piece: pa.RecordBatch, column: str) -> np.ndarray:
    """Which values their own text lists in ``column``."""
    lists = piece[column]
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    of = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    pair = lambda v, t: mix(v ^ mix(t.astype(np.uint64) + np.uint64(1)))
    return np.isin(pair(values.astype(np.uint64), text), pair(listed, of))


def _settle(piece: pa.RecordBatch, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words inside shared long symbols, and the first words of windows to be counted."""
    words = split_words(piece["text"])
    word_hash, n, text = words.hashes(), len(words.start), words.text_of()
    if not n:
        return words, word_hash, np.zeros(0, bool), np.zeros(0, np.int64)
    short, levels = _parse(words, word_hash, window)
    one = short.keep(np.flatnonzero(_among(short.name, text[short.start], piece, _ONCE)))
    settled = _spread(n, np.maximum(one.to_word - window, 0), one.from_word + 1)
    gone = np.zeros(n, dtype=bool)
    for level in levels:
        shared = level.keep(np.flatnonzero(~_among(level.name, text[level.start], piece, _ONCE)))
        gone |= _spread(n, shared.start, shared.end)
        lent = shared.keep(np.flatnonzero(~_among(shared.name, text[shared.start], piece, _OWNED)))
        settled |= _spread(n, lent.start, lent.end - window + 1)
    fits = _spread(n, words.first[:-1], words.first[1:] - window + 1)
    return words, word_hash, gone, np.flatnonzero(fits & ~settled)


def _window_hashes(word_hash: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    one, two = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for k in range(window):
        word = word_hash[at + k]
        one = one * np.uint64(0x9E3779B97F4A7C15) + word
        two = mix(two + word) if k % 8 == 7 else (two ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mix(one), mix(two)


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words, word_hash, _, at = _settle(piece, window)
                if not len(at):
                    continue
                one, two = _window_hashes(word_hash, at, window)
                text = words.text_of()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     pa.array(piece[_KEY].to_numpy()[text]), pa.array(at - words.first[text])],
                    names=["one", "two", _KEY, "at"])
    return run


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Per text its kept words, joined by one space."""
    n_texts = len(words.first) - 1
    data, inside = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    kept = np.flatnonzero(keep)
    text = words.text_of()[kept]
    last = np.append(text[1:] != text[:-1], True) if len(kept) else np.zeros(0, bool)
    start, end = words.start[kept], words.end[kept]
    data[end[~last]] = 0x20                                   # a space follows every other word
    inside[start] += 1
    inside[end + ~last] -= 1
    out = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    size = np.bincount(text, weights=end - start + ~last, minlength=n_texts)[:n_texts]
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(out))


def _finish(window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words, _, gone, at = _settle(piece, window)
                text = words.text_of()[at]
                repeated = at[~_among(at - words.first[text], text, piece, _SINGLE)]
                if len(repeated):
                    gone = gone | _spread(len(gone), repeated, repeated + window)
                removed = np.bincount(words.text_of()[gone], minlength=piece.num_rows).astype(np.int64)
                made = {"text": join_words(words, ~gone), "n_words": pa.array(words.counts.astype(np.int64)),
                        "n_removed": pa.array(removed)}
                yield pa.RecordBatch.from_arrays(
                    [made[c] if c in made else piece[c] for c in columns], names=columns)
    return run


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Cut every repeated window of ``window`` words out of the ``text`` of ``documents``.

    Returns all columns of ``documents`` with ``text`` reduced to the kept words, joined
    by one space, and the counts ``n_words`` and ``n_removed``; input columns of those
    two names are replaced. Null and empty texts become empty and have no words. Texts
    shorter than a window stay whole. Repeated rows count as separate texts, so they
    lose what they share. An empty table gives an empty table.
    """
    if not 8 <= window < 1024:
        raise ValueError("window must be 8 to 1023 words")
    documents = documents.drop("n_words", "n_removed")
    keyed = documents.withColumn(_KEY, F.xxhash64("doc_id", "text"))
    symbols = keyed.select(_KEY, "text").mapInArrow(_symbol_rows(window), f"name long, {_KEY} long")
    counted = symbols.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max(_KEY).alias(_KEY))
    long = F.col("name").bitwiseAND(F.lit(1)) == 1
    held = (counted.where((F.col("n") == 1) | long).groupBy(_KEY)
            .agg(F.collect_list(F.when(F.col("n") == 1, F.col("name"))).alias(_ONCE),
                 F.collect_list(F.when(F.col("n") > 1, F.col("name"))).alias(_OWNED)))
    marked = keyed.join(held, _KEY, "left")
    # Both passes over the texts read the same columns, so Spark shuffles the texts once.
    windows = marked.mapInArrow(_window_rows(window), f"one long, two int, {_KEY} long, at long")
    singles = (windows.groupBy("one", "two")
               .agg(F.count(F.lit(1)).alias("n"), F.max(_KEY).alias(_KEY), F.max("at").alias("at"))
               .where("n = 1").groupBy(_KEY).agg(F.collect_list("at").alias(_SINGLE)))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return marked.join(singles, _KEY, "left").mapInArrow(_finish(window, schema.names), schema)
