import numpy as np
import pytest
from pyspark.sql import functions as F

from brickyard.llm import fingerprint
from brickyard.llm.fingerprint import add_fingerprints, choose_lexicon, likeness


def words_in(text):
    # Closing marks are left out of the made-up texts, so that plain splitting finds the same words.
    return set((text or "").lower().split(" ")) - {""}


def made_up_texts(n=400):
    rng = np.random.default_rng(4)
    places = np.minimum(rng.zipf(1.3, (n, 60)), 3000)
    return [" ".join(f"w{k}" for k in row[:rng.integers(5, 60)]) for row in places]


def test_lexicon_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "PAIRS_AT_ONCE", 500)
    texts = made_up_texts() + [None, ""]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = choose_lexicon(table, 0.01, 0.2)
    counts = {}
    for t in texts:
        for w in words_in(t):
            counts[w] = counts.get(w, 0) + 1
    want = [w for w, n in counts.items() if 0.01 * len(texts) <= n <= 0.2 * len(texts)]
    import pyarrow as pa
    assert len(want) > 50
    assert got.tolist() == sorted(fingerprint._distinct_words(pa.array([w]))[1][0] for w in want)


def test_likeness_follows_shared_words(spark):
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(base), " ".join(base[:200 - k] + [f"x{i}" for i in range(k)])) for k in (0, 20, 60, 100, 200)]
    table = spark.createDataFrame(rows, "changed long, a string, b string")
    marked = add_fingerprints(table, np.empty(0, np.uint64), {"a": "fa", "b": "fb"})
    for row in marked.select("changed", likeness("fa", "fb").alias("near")).collect():
        assert row.near == pytest.approx((200 - row.changed) / (200 + row.changed), abs=0.15)
        assert (row.near == 1) == (row.changed == 0)


def test_odd_rows(spark):
    long = "very long text " * 100_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "  \n", "x"), (4, "One two.", "x"), (4, "two one", "x"), (5, long, None),
            (None, "text long very", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    lexicon = choose_lexicon(table)
    got = add_fingerprints(table, lexicon, {"text": "fingerprint"}).collect()
    marks = [bytes(r.fingerprint) for r in got]
    assert marks[0] == marks[1] == marks[2] != marks[3]
    assert marks[3] == marks[4] and marks[5] == marks[6]
    near = add_fingerprints(table, lexicon, {"text": "f"}).select(
        likeness("f", F.lit(marks[0])).alias("none"), likeness("f", F.lit(None).cast("binary")).alias("null")).collect()
    assert [r.none for r in near] == [1, 1, 1, 0, 0, 0, 0] and {r.null for r in near} == {None}
    empty = table.where("doc_id = 9")
    assert len(choose_lexicon(empty)) == 0 and add_fingerprints(empty, lexicon, {"text": "f"}).count() == 0
