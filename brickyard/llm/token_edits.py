"""Keep token counts current while texts are edited, without encoding them anew.

A document is a sequence of pre-tokens, each with its number of characters and tokens. They
lie in chunks, and a segment tree over the chunks holds the sums. An edit is found by
descending the tree. Only the pre-tokens around it are split and encoded again, starting
one context before the edit and ending where the new split meets an old boundary: from
there on both splits are the same. Then the sums on the way to the root are updated.

The two numbers of every pre-token are all that a tree is made of. They are stored beside
the text, mostly in a byte each, so the next batch of edits starts from the tables of the
last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm.bpe import Encoder, encoder
from brickyard.llm.words import slices

EDIT = "struct<at:int,removed:int,inserted:string>"
LEAVES = ["piece_chars", "piece_tokens"]
CHUNK = 32                 # pre-tokens per leaf when a tree is built
CACHED_PIECES = 500_000    # pre-tokens that a worker remembers, about 130 bytes each
CONTEXT = 2                # characters after a pre-token that its end can depend on
SHORT = 64                 # bytes up to which a pre-token is merged by scanning its pairs
NO_RANK = 1 << 31


class PieceCounts(dict):
    """Maps a pre-token to its number of tokens; remembers short ones.

    In the few bytes of a word, scanning for the lowest rank costs less than the encoder's
    rank queue, which is made for long pre-tokens and counts those.
    """

    def __init__(self, coder: Encoder):
        super().__init__()
        self.coder, self.split = coder, coder.split

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        if len(data) > SHORT:
            return len(self.coder.merge(data))
        if len(self) >= CACHED_PIECES:
            self.clear()
        count = self[piece] = 1 if data in self.coder.ranks else self._scan(data)
        return count

    def _scan(self, data: bytes) -> int:
        rank_of = self.coder.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) != NO_RANK:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], NO_RANK)
        return len(parts)


@lru_cache(maxsize=2)
def piece_counts(rank_file: bytes) -> PieceCounts:
    """One table of counts per worker process and vocabulary."""
    return PieceCounts(encoder(rank_file))


class TokenTree:
    """Token counts of one text under edits; ``encoded`` counts the characters encoded for them.

    With ``leaves``, the characters and tokens of every pre-token of ``text``, nothing is
    encoded to build the tree. Leaves that do not add up to the text are passed over.
    """

    def __init__(self, text: str, counts: PieceCounts, leaves: tuple[np.ndarray, np.ndarray] | None = None):
        self.counts, self.encoded = counts, 0
        if leaves is None or len(leaves[0]) != len(leaves[1]) or leaves[0].sum() != len(text):
            leaves = self._encode(counts.split(text))
        self._build(text, *leaves)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of each pre-token."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.encoded += int(sizes.sum())
        return sizes, np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))

    def _build(self, text: str, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Each chunk holds its text, and the characters and tokens of its pre-tokens."""
        at = np.arange(0, len(sizes), CHUNK)
        sums = [np.add.reduceat(x, at) if len(at) else np.zeros(1, np.int64) for x in (sizes, tokens)]
        self.size = 1 << (len(sums[0]) - 1).bit_length()
        self.chars, self.tokens = (self._add_up(x) for x in sums)
        edges = [0, *np.cumsum(sums[0]).tolist()]
        self.chunks = [(text[a:b], sizes[k:k + CHUNK], tokens[k:k + CHUNK])
                       for a, b, k in zip(edges, edges[1:], range(0, max(len(sizes), 1), CHUNK))]

    def _add_up(self, leaves: np.ndarray) -> list[int]:
        tree, k = np.zeros(2 * self.size, np.int64), self.size
        tree[k:k + len(leaves)] = leaves
        while k > 1:
            tree[k // 2:k] = tree[k:2 * k:2] + tree[k + 1:2 * k:2]
            k //= 2
        return tree.tolist()

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(text for text, _, _ in self.chunks)

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of every pre-token, to be stored."""
        return tuple(np.concatenate([chunk[k] for chunk in self.chunks]) for k in (1, 2))

    def _find(self, at: int) -> tuple[int, int]:
        """The chunk that holds character ``at``, and where the chunk begins."""
        k, begin = 1, 0
        while k < self.size:
            k *= 2
            if at - begin >= self.chars[k] and self.chars[k + 1]:
                begin += self.chars[k]
                k += 1
        return k - self.size, begin

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` by ``inserted``; ranges are clipped to the text."""
        at = min(max(at, 0), self.chars[1])
        end = min(at + max(removed, 0), self.chars[1])
        first, begin = self._find(max(0, at - CONTEXT))
        text, sizes, tokens = self.chunks[first]
        ends = np.cumsum(sizes)
        skip = int(np.searchsorted(ends, at - begin - CONTEXT, side="right"))       # pre-tokens that the edit cannot reach
        offset = int(ends[skip - 1]) if skip else 0
        begin += offset
        last, region, old, old_tokens = first, text[offset:], sizes[skip:], tokens[skip:]
        more = 1
        while True:
            while last + 1 < len(self.chunks) and (begin + len(region) < end + CONTEXT or more > 1):
                last += 1
                region += self.chunks[last][0]
                old, old_tokens = (np.append(a, b) for a, b in zip((old, old_tokens), self.chunks[last][1:]))
                more = max(1, more - 1)
            edited = region[:at - begin] + inserted + region[end - begin:]
            fresh = self.counts.split(edited)
            used, kept = self._meet(old, fresh, end - begin, len(inserted) - (end - at), last + 1 == len(self.chunks))
            if used is not None:
                break
            more = 2 * (last - first + 1)                       # no common boundary yet: look further
        new, new_tokens = self._encode(fresh[:used])
        self.chunks[first] = (text[:offset] + edited, np.concatenate([sizes[:skip], new, old[kept:]]),
                              np.concatenate([tokens[:skip], new_tokens, old_tokens[kept:]]))
        self.chunks[first + 1:last + 1] = [("", sizes[:0], tokens[:0])] * (last - first)
        if len(self.chunks[first][1]) > 16 * CHUNK:
            self._build(self.text(), *self.leaves())
            return
        for k in range(first, last + 1):
            leaf = k + self.size
            self.chars[leaf], self.tokens[leaf] = len(self.chunks[k][0]), int(self.chunks[k][2].sum())
            while leaf > 1:
                leaf //= 2
                for sums in (self.chars, self.tokens):
                    sums[leaf] = sums[2 * leaf] + sums[2 * leaf + 1]

    @staticmethod
    def _meet(old: np.ndarray, fresh: list[str], edited_to: int, shift: int, whole: bool) -> tuple[int | None, int]:
        """How many new pre-tokens replace how many old ones, up to the first common boundary after the edit.

        The last pre-tokens of a cut-off text may be split wrongly, so unless it is
        ``whole`` the boundary must lie before them.
        """
        ends = {e + shift: k + 1 for k, e in enumerate(np.cumsum(old).tolist()) if e >= edited_to}
        position, limit = 0, sum(map(len, fresh)) - CONTEXT
        for k, piece in enumerate(fresh):
            position += len(piece)
            if position in ends and position < limit:
                return k + 1, ends[position]
        return (len(fresh), len(old)) if whole else (None, 0)


def _pack(numbers: np.ndarray) -> bytes:
    """One byte per number below 255; larger ones have a byte 255 in front for each 255."""
    full, rest = np.divmod(numbers, 255)
    packed = np.full(len(numbers) + int(full.sum()), 255, np.uint8)
    packed[np.cumsum(full + 1) - 1] = rest
    return packed.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    last = np.flatnonzero(data < 255)
    return data[last] + 255 * (np.diff(last, prepend=-1) - 1)


def _stored_leaves(piece: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """The leaves of each row, or None where the table holds none."""
    if not set(LEAVES) <= set(piece.schema.names):
        yield from [None] * piece.num_rows
        return
    for row in zip(*(piece[c].to_pylist() for c in LEAVES)):
        yield None if None in row else tuple(map(_unpack, row))


def count_after_edits(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and count tokens before and after.

    ``edits`` is an array of :data:`EDIT`; each position refers to the text as the edits
    before it left it. Adds ``edited_text``, ``tokens_before``, ``tokens_after`` and
    ``reencoded_chars``, all characters encoded in this call, and the leaves of the edited
    text's tree: ``piece_chars`` and ``piece_tokens``. Where the input has leaves that fit
    its text, only edited places are encoded; other texts are encoded whole once. Null
    texts are empty; null edits and null fields change nothing. Input columns of the added
    names are replaced, and all others but ``edits`` stay.
    """
    totals = [T.StructField(c, T.LongType()) for c in ("tokens_before", "tokens_after", "reencoded_chars")]
    added = [T.StructField("edited_text", T.StringType()), *totals,
             *[T.StructField(c, T.BinaryType()) for c in LEAVES]]
    documents = documents.drop("edited_text", *[f.name for f in totals])
    if any(documents.schema[c].dataType != T.BinaryType() for c in LEAVES if c in documents.columns):
        documents = documents.drop(*LEAVES)
    kept = [c for c in documents.columns if c not in ("edits", *LEAVES)]
    schema = T.StructType([*[documents.schema[c] for c in kept], *added])
    ranks = documents.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(ranks.value)
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = []
                for text, edits, leaves in zip(piece["text"].to_pylist(), piece["edits"].to_pylist(), _stored_leaves(piece)):
                    tree = TokenTree(text or "", counts, leaves)
                    before = tree.n_tokens
                    for e in edits or ():
                        if e:
                            tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                    rows.append((tree.text(), before, tree.n_tokens, tree.encoded, *map(_pack, tree.leaves())))
                texts, *numbers, chars, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*[piece[c] for c in kept], pa.array(texts, pa.string()), *[pa.array(n, pa.int64()) for n in numbers],
                     *[pa.array(packed, pa.binary()) for packed in (chars, tokens)]], names=schema.names)

    return documents.mapInArrow(run, schema)


def index_tokens(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Add the leaves of each ``text``'s tree, to be stored for :func:`count_after_edits`.

    Null and empty texts have empty leaves. Takes a table without a column ``edits``.
    """
    unedited = documents.withColumn("edits", F.lit(None).cast(f"array<{EDIT}>"))
    return count_after_edits(unedited, rank_file).select(*[c for c in documents.columns if c not in LEAVES], *LEAVES)
