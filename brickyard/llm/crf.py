"""A linear-chain conditional random field with two labels, 0 (ordinary) and 1 (marked).

Words carry hashed features, so the model is one weight vector and a 2 x 2 table of
transition weights. Forward-backward runs on many texts at once: texts are cut into
blocks, each block is summed up by the product of its transition matrices, and the
blocks of a text are then chained. The result is exact, and one very long text takes no
more steps than its number of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from brickyard.llm.words import _TAIL, Words, mix

FEATURE_BITS = 18
PREFIXES = (3, 4, 5, 6)        # bytes
BLOCK = 64
_TRIM = np.zeros(256, dtype=bool)
_TRIM[np.frombuffer(b".,;:!?\"'()[]", dtype=np.uint8)] = True


def bare_words(words: Words) -> Words:
    """The same words without a closing mark."""
    end = words.end - (_TRIM[words.data[words.end - 1]] & (words.end - words.start > 1))
    return Words(words.data, words.text_at, words.start, end, words.first)


def word_features(words: Words) -> np.ndarray:
    """Feature numbers, one row per word: the word without a closing mark, and its beginnings."""
    bare = bare_words(words)
    at_byte = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))
    head, size = at_byte[words.start], bare.end - bare.start
    out = np.empty((len(size), 1 + len(PREFIXES)), dtype=np.int32)
    out[:, 0] = bare.hashes() >> np.uint64(64 - FEATURE_BITS)
    for column, k in enumerate(PREFIXES, 1):
        out[:, column] = mix((head & _TAIL[np.minimum(size, k)]) + np.uint64(k << 56)) >> np.uint64(64 - FEATURE_BITS)
    return out


@dataclass
class Model:
    weight: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, dtype=np.float32))
    transition: np.ndarray = field(default_factory=lambda: np.array([[0.0, -3.0], [-0.7, -0.7]]))
    bias: float = -4.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weight[features].sum(axis=1, dtype=np.float64) + self.bias


def marginals(score: np.ndarray, first: np.ndarray, transition: np.ndarray,
              pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per word, and the expected transition counts if ``pairs``.

    ``score`` weighs label 1 against label 0; ``first`` has each text's word offsets.
    """
    out, expected = np.zeros(len(score)), np.zeros((2, 2))
    texts = np.flatnonzero(np.diff(first) > 0)
    if not len(texts):
        return out, expected
    t, begin, size = np.exp(transition), first[texts], np.diff(first)[texts]
    blocks = -(-size // BLOCK)
    head = np.cumsum(blocks) - blocks
    n = int(blocks.sum())
    of = np.repeat(np.arange(len(texts)), blocks)
    at = (begin[of] + (np.arange(n) - head[of]) * BLOCK)[None, :] + np.arange(BLOCK)[:, None]
    live = at < (begin + size)[of][None, :]
    odds = np.exp(np.clip(score, -30, 30))[np.where(live, at, 0)]

    product = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, n)).copy()
    for k in range(BLOCK):
        zero = product[:, 0] * t[0, 0] + product[:, 1] * t[1, 0]
        one = (product[:, 0] * t[0, 1] + product[:, 1] * t[1, 1]) * odds[k]
        step = np.stack([zero, one], axis=1)
        product = np.where(live[k], step / step.sum(axis=(0, 1)), product)

    ahead, behind = np.empty((2, n)), np.empty((2, n))
    now = np.tile([[1.0], [0.0]], len(texts))                # the word before a text is ordinary
    for k in range(int(blocks.max())):
        rows = np.flatnonzero(blocks > k)
        b = head[rows] + k
        ahead[:, b] = now[:, rows]
        moved = now[0, rows] * product[0][:, b] + now[1, rows] * product[1][:, b]
        now[:, rows] = moved / moved.sum(axis=0)
    now = np.ones((2, len(texts)))
    for k in range(int(blocks.max())):
        rows = np.flatnonzero(blocks > k)
        b = head[rows] + blocks[rows] - 1 - k
        behind[:, b] = now[:, rows]
        moved = product[:, 0][:, b] * now[0, rows] + product[:, 1][:, b] * now[1, rows]
        now[:, rows] = moved / moved.sum(axis=0)

    forward = np.empty((BLOCK + 1, 2, n))
    forward[0] = ahead
    for k in range(BLOCK):
        before = forward[k]
        step = np.stack([before[0] * t[0, 0] + before[1] * t[1, 0],
                         (before[0] * t[0, 1] + before[1] * t[1, 1]) * odds[k]])
        forward[k + 1] = np.where(live[k], step / step.sum(axis=0), before)
    chance, after = np.empty((BLOCK, n)), behind
    for k in reversed(range(BLOCK)):
        both = forward[k + 1] * after
        chance[k] = both[1] / both.sum(axis=0)
        weighed = np.stack([after[0], after[1] * odds[k]])
        if pairs:
            joint = forward[k][:, None, :] * t[:, :, None] * weighed[None]
            expected += (joint / joint.sum(axis=(0, 1)) * live[k]).sum(axis=2)
        step = np.stack([t[0, 0] * weighed[0] + t[0, 1] * weighed[1], t[1, 0] * weighed[0] + t[1, 1] * weighed[1]])
        after = np.where(live[k], step / step.sum(axis=0), after)
    out[at[live]] = chance[live]
    return out, expected


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray, epochs: int = 4,
        steps: int = 16, rate: float = 0.5) -> Model:
    """Maximise the likelihood of word labels by adaptive gradient steps, ``steps`` per epoch."""
    model, order = Model(), np.random.default_rng(7)
    seen = np.full(len(model.weight), 1e-2)
    seen_t, seen_b = np.full((2, 2), 1.0), 1.0
    for _ in range(epochs):
        texts = order.permutation(len(first) - 1)
        for group in np.array_split(texts, min(steps, len(texts))):
            size = np.diff(first)[group]
            offsets = np.append(0, np.cumsum(size))
            rows = np.repeat(first[group] - offsets[:-1], size) + np.arange(offsets[-1])
            f, y = features[rows], label[rows].astype(np.int64)
            chance, expected = marginals(model.scores(f), offsets, model.transition, pairs=True)
            miss = y - chance
            slope = np.bincount(f.ravel(), weights=np.repeat(miss, f.shape[1]), minlength=len(seen))
            slope -= 1e-3 * model.weight
            seen += slope * slope
            model.weight += (rate * slope / np.sqrt(seen)).astype(np.float32)
            previous = np.append(0, y[:-1])
            previous[offsets[:-1][size > 0]] = 0
            counts = np.bincount(2 * previous + y, minlength=4).reshape(2, 2)
            seen_t += (counts - expected) ** 2
            model.transition = model.transition + 0.1 * (counts - expected) / np.sqrt(seen_t)
            seen_b += miss.sum() ** 2
            model.bias += 0.1 * miss.sum() / np.sqrt(seen_b)
    return model
