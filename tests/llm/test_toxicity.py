import itertools
import os

import numpy as np
import pytest

from brickyard.llm import crf, toxicity
from brickyard.llm.jobs import toxicity_job


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    first = np.array([0, 0, 7, 8, 8, 18])
    score, transition = rng.normal(0, 2, 18), rng.normal(0, 1, (2, 2))
    got, pairs = crf.marginals(score, first, transition, pairs=True)
    want, counts = np.zeros(18), np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        if a == b:
            continue
        labelings = np.array(list(itertools.product([0, 1], repeat=b - a)))
        before = np.hstack([np.zeros((len(labelings), 1), int), labelings[:, :-1]])
        p = np.exp(transition[before, labelings].sum(1) + labelings @ score[a:b])
        p /= p.sum()
        want[a:b] = p @ labelings
        for i, j in itertools.product([0, 1], repeat=2):
            counts[i, j] += p @ ((before == i) & (labelings == j)).sum(1)
    assert np.allclose(got, want) and np.allclose(pairs, counts)


def test_blocks_do_not_change_long_texts():
    rng = np.random.default_rng(1)
    score, transition = rng.normal(0, 2, 1000), np.array([[0.0, -2.0], [-1.0, 0.5]])
    whole, _ = crf.marginals(score, np.array([0, 1000]), transition)
    block, crf.BLOCK = crf.BLOCK, 1000
    try:
        plain, _ = crf.marginals(score, np.array([0, 1000]), transition)
    finally:
        crf.BLOCK = block
    assert np.allclose(whole, plain)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = toxicity_job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scores.select("predicted", "toxic").collect()
    hit = sum(r.predicted and r.toxic for r in rows)
    assert hit >= 0.8 * sum(r.toxic for r in rows)       # some labels are noise
    assert hit >= 0.9 * sum(r.predicted for r in rows)


def test_spans_and_odd_rows(spark):
    # Made-up texts; "grumf" stands for an insult.
    rows = [(i, f"das schöne wort und {i} grumf{'en' * (i % 3)} hier" if i % 2 else f"das schöne wort und {i} hier")
            for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scorer = toxicity.train(table, spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, None)],
                                                         "doc_id long, toxic int"))
    odd = spark.createDataFrame([(None, None, "x"), (1, "", None), (2, "schön, grumfig! so", "y"), (2, "schön, so", "y")],
                                "doc_id long, text string, toxicity string")
    got = toxicity.score_texts(odd, scorer).collect()
    assert [r.toxicity >= 0.5 for r in got] == [False, False, True, False]
    assert [[tuple(s) for s in r.toxic_spans] for r in got] == [[], [], [(7, 15)], []]
    assert toxicity.score_texts(odd.where("doc_id = 9"), scorer).count() == 0
    nothing = toxicity.train(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_texts(odd, nothing).collect()[2].toxicity == pytest.approx(0, abs=1e-5)
