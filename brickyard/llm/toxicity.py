"""Find toxic spans in texts, and score whole texts by them.

Labels say only which texts are toxic. Words that texts labelled toxic share and others
lack become labelled words; a conditional random field learns from them and their word
beginnings, so it also marks inflected forms it never saw. The marginal probabilities of
a text's words add up to its evidence, which a logistic curve turns into a score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm import crf
from brickyard.llm.words import Words, slices, split_words

LEAST_SHARE = 0.9      # of a telling feature's places that lie in toxic texts


@dataclass
class Scorer:
    """The fitted field, and the curve from evidence to score."""

    field: crf.Model
    slope: float
    offset: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _evidence(field: crf.Model, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the summed squared marginals per text, and the marginals themselves.

    Squares mute words that are merely unusual.
    """
    chance, _ = crf.marginals(field.scores(features), first, field.transition)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.log(np.bincount(text, weights=chance * chance, minlength=len(first) - 1) + 1e-3), chance


def _label_words(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Mark the words of toxic texts that have a feature which other texts lack.

    Support is counted in different preceding words, so copies of one text count once.
    The least support is what chance would not give a single feature of the sample.
    """
    n, bad = 1 << crf.FEATURE_BITS, np.repeat(toxic, np.diff(first))
    before = np.append(0, features[:-1, 0]).astype(np.int64)
    least = np.log(1e7) / np.log(1 / np.clip(bad.mean(), 1e-3, 0.9))
    telling = np.zeros(n, dtype=bool)
    for column in features.T:
        places = [np.bincount(np.unique(column[x] * np.int64(n) + before[x]) // n, minlength=n) for x in (bad, ~bad)]
        share = places[0] / np.maximum(places[0] + places[1], 1)
        telling |= (places[0] >= least) & (share >= LEAST_SHARE)
    return bad & telling[features].any(axis=1)


def train(documents: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_clean: int = 5000) -> Scorer:
    """Fit on at most ``most_toxic`` toxic and ``most_clean`` other texts of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null in either are passed
    over). The sample is the rows with the lowest hash of the id, the same in every run. A
    text with both labels counts as toxic. One task fits the model and returns only that.
    Without a toxic or a clean text the score is the share of toxic labels for all.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    by_hash = F.xxhash64("doc_id", F.lit("toxicity sample"))
    chosen = [known.where(F.col("toxic") == c).orderBy(by_hash, "doc_id").limit(most)
              for c, most in ((0, most_clean), (1, most_toxic))]
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Both samples are bounded by the parameters, so they are safe to broadcast and to put in one task.
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
              .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic"))
    fitted = sample.mapInArrow(lambda batches: _fit_sample(batches, totals), "scorer binary").collect()
    return pickle.loads(fitted[0].scorer) if fitted else _constant(0.0)


def _constant(share: float) -> Scorer:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return Scorer(crf.Model(), 0.0, float(np.log(share / (1 - share))))


def _fit_sample(batches: Iterator[pa.RecordBatch], totals: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Fit in the task that holds the sample; of each text only its features stay in memory."""
    labels, counts, parts = [], [], []
    for batch in batches:
        for piece in slices(batch, "text"):
            words = split_words(piece["text"], lower=True)
            labels.append(piece["toxic"].to_numpy() == 1)
            counts.append(words.counts)
            parts.append(crf.word_features(words))
    if not labels:
        return
    toxic = np.concatenate(labels)
    if toxic.all() or not toxic.any():
        scorer = _constant(toxic.mean())
    else:
        first, features = np.append(0, np.cumsum(np.concatenate(counts))), np.concatenate(parts)
        del parts
        field = crf.fit(features, first, _label_words(features, first, toxic))
        evidence = np.empty(len(toxic))
        for k in range(0, len(toxic), 500):
            cut = first[k:k + 501]
            evidence[k:k + 500], _ = _evidence(field, features[cut[0]:cut[-1]], cut - cut[0])
        weight = np.where(toxic, totals.get(1, 1) / toxic.sum(), totals.get(0, 1) / (~toxic).sum())
        scorer = Scorer(field, *_logistic(evidence, toxic, weight / weight.mean()))
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(scorer)], pa.binary())], names=["scorer"])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.1 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def score_texts(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans``, the character ranges of marked words.

    Whole texts are scored from their words alone. Null and empty texts have no spans and
    the score of no evidence. Input columns of the two names are replaced; others stay.
    """
    documents = documents.drop("toxicity", "toxic_spans")
    shared = documents.sparkSession.sparkContext.broadcast(scorer)
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*documents.schema.fields, T.StructField("toxicity", T.DoubleType()),
                           T.StructField("toxic_spans", T.ArrayType(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in slices(batch, "text"):
                words = split_words(piece["text"], lower=True)
                evidence, chance = _evidence(model.field, crf.word_features(words), words.first)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(model.score(evidence)), _spans(words, chance >= 0.5)],
                    names=schema.names)

    return documents.mapInArrow(run, schema)


def _spans(words: Words, marked: np.ndarray) -> pa.Array:
    """Runs of marked words of one text, as character offsets."""
    text, before = words.text_of(), np.append(False, marked[:-1])
    opens = np.zeros(len(marked), dtype=bool)
    opens[words.first[:-1][words.counts > 0]] = True
    begin = np.flatnonzero(marked & (~before | opens))
    end = np.flatnonzero(marked & np.append(~marked[1:] | opens[1:], True)[:len(marked)])
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    base = characters[words.text_at[text[begin]]]
    ranges = pa.StructArray.from_arrays(
        [pa.array((characters[words.start[begin]] - base).astype(np.int32)),
         pa.array((characters[words.end[end]] - base).astype(np.int32))], names=["start", "end"])
    counts = np.bincount(text[begin], minlength=len(words.counts))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), ranges)
