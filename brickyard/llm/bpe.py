"""Byte-level BPE: encode texts to token ids by merge ranks, and decode ids to bytes.

A text is first cut into pre-tokens by the split pattern. Inside a pre-token the adjacent
pair with the lowest rank merges first, the leftmost of equals. The pending pairs wait in
a rank queue: one bucket of positions per rank, and a hierarchy of bitmaps over the
buckets in which find-first-set leads to the lowest rank in two steps. A merge changes
two neighbouring pairs; their old entries stay behind and are skipped when they come up.
The work per merge does not depend on the length of the pre-token, so a pre-token of
millions of bytes costs what as many short ones do.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from brickyard.llm.words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

CACHED_PIECES = 400_000     # held twice: what was used since the last turnover, and before it
_CACHED_LENGTH = 24


class Encoder(dict):
    """Maps a pre-token to its ids as packed 32-bit integers; remembers short pre-tokens."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, cached: int = CACHED_PIECES):
        super().__init__()
        self._cached = cached
        self._older: dict[str, bytes] = {}
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._shift = ((max(self.ranks.values()) + 1).bit_length() + 1) // 2
        self._nodes = [0] * (1 << self._shift)
        self._of_two = [self.ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]
        # Python counts four control characters as white space that Unicode does not.
        unicode_pattern = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(unicode_pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece) or array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= _CACHED_LENGTH:
            if len(self) >= self._cached:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token.

        The queue is written out in the loop, as calls would cost more than its work:
        ``top`` has a bit for each node that is not empty, a node a bit for each of its
        ranks that has a bucket. A bucket is one position or a heap of several.
        """
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        rank_of, n, shift, nodes, buckets, top = ranks.get, len(piece), self._shift, self._nodes, {}, 0
        low_bits = (1 << shift) - 1
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        two = self._of_two
        pair = [two[a << 8 | b] for a, b in zip(piece, piece[1:])]      # by the pair's first byte
        pair.append(-1)
        fresh = [(rank, i) for i, rank in enumerate(pair) if rank >= 0]
        while fresh or top:
            for rank, i in fresh:
                bucket = buckets.get(rank)
                if bucket is None:
                    buckets[rank] = i
                    node = rank >> shift
                    top |= 1 << node
                    nodes[node] |= 1 << (rank & low_bits)
                elif bucket.__class__ is int:
                    buckets[rank] = [bucket, i] if bucket < i else [i, bucket]
                else:
                    heapq.heappush(bucket, i)
            fresh = []
            node = (top & -top).bit_length() - 1
            bits = nodes[node]
            lowest = bits & -bits
            rank = (node << shift) + lowest.bit_length() - 1
            i = bucket = buckets[rank]
            if bucket.__class__ is not int:
                i = heapq.heappop(bucket)
            if bucket.__class__ is int or not bucket:
                del buckets[rank]
                nodes[node] = bits = bits ^ lowest
                if not bits:
                    top ^= 1 << node
            if pair[i] != rank:
                continue                                                # stale
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = -1
            if end < n:
                before[end] = i
                rank = pair[i] = rank_of(piece[i:after[end]], -1)
                if rank >= 0:
                    fresh.append((rank, i))
            left = before[i]
            if left >= 0:
                rank = pair[left] = rank_of(piece[left:end], -1)
                if rank >= 0:
                    fresh.append((rank, left))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), dtype=np.int32)


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN, cached: int = CACHED_PIECES) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(rank_file, pattern, cached)


def read_ranks(folder: str | None = None, name: str = MULTILINGUAL_RANKS) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names.

    Read where the job is planned and sent to the tasks, as executors may lack the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                 cached: int = CACHED_PIECES) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text``, without special tokens.

    Null and empty texts have no ids. An input column ``token_ids`` is replaced; all
    others stay. Rows are handled one by one, so repeated rows are encoded alike. Each
    worker remembers up to twice ``cached`` pre-tokens, about 220 bytes each; fewer take
    less memory and more time.
    """
    documents = documents.drop("token_ids")
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks.value, pattern, cached)
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = [coder.encode(text or "") for text in piece["text"].to_pylist()]
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*piece.columns, lists], names=[*piece.schema.names, "token_ids"])

    schema = T.StructType([*documents.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return documents.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null lists give no bytes.

    An input column ``decoded`` is replaced; all others stay. An id that the vocabulary
    lacks is an error.
    """
    tokens = tokens.drop("decoded")
    ranks = tokens.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks_of = encoder(ranks.value).ranks
        by_id = sorted(ranks_of, key=ranks_of.get)
        size = np.zeros(max(ranks_of.values()) + 1, dtype=np.int64)
        size[sorted(ranks_of.values())] = [len(token) for token in by_id]
        start, data = np.cumsum(size) - size, np.frombuffer(b"".join(by_id), dtype=np.uint8)
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                piece = batch.slice(begin, 512)
                lists = piece["token_ids"]
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                if len(ids) and (ids.min() < 0 or not size[ids].all()):
                    raise ValueError("token id outside the vocabulary")
                end = np.cumsum(size[ids])
                source = np.repeat(start[ids] - (end - size[ids]), size[ids]) + np.arange(end[-1] if len(end) else 0)
                last = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                offsets = np.append(0, np.append(0, end)[last]).astype(np.int32)
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], names=[*piece.schema.names, "decoded"])

    schema = T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())])
    return tokens.mapInArrow(run, schema)
