import numpy as np
import pytest

from brickyard.llm import hard_negatives
from brickyard.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchors, scale=256):
    rows = [(i, np.floor(scale * np.float64(np.float32(v))), c) for i, v, c in rows]
    out = []
    for a, v, c in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(v @ w), i, d) for i, w, d in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == c][:5]:
            near = [(t, i) for t, i, d in scored if d != c and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(near)]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.2, 8)).tolist(), int(rng.integers(0, 3))) for i in range(900)]
    return rows + [(1000 + i, rows[4][1], i % 2) for i in range(80)] + [(2000, [0.0] * 8, 1), (2001, [1e-6] * 8, 1)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 30)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 100)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    got = mine_negatives(table, table.where("vec_id % 10 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0})


def test_bounds_hold_and_skip_far_windows():
    rng = np.random.default_rng(6)
    rows = np.array([r[1] for r in made_up_vectors()[:900]])
    rows = np.floor(256 * rows[np.argsort(np.arange(900) % 12, kind="stable")])
    directions = hard_negatives._choose_directions(rows)
    length = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ directions.T / length[:, None], -1, 1)).astype(np.float32)
    every = hard_negatives.Rows(np.arange(900), np.zeros(900), rows, length, angles)
    anchors, skipped = every.part(rng.permutation(900)[:50]), 0
    for k in range(0, 900, 75):
        window = every.part(slice(k, k + 75))
        low, high = hard_negatives.score_bounds(anchors, window)
        score = anchors.whole @ window.whole.T
        assert (score >= low[:, None]).all() and (score <= high[:, None]).all()
        skipped += (high < 0.8 * anchors.length ** 2).sum()
    assert skipped > 0.5 * 50 * 12


def test_large_components_stay_exact():
    big = np.array([[3e8, 1.0], [3e8, 2.0]])
    rows = hard_negatives.Rows(np.arange(2), np.zeros(2), big, np.linalg.norm(big, axis=1), np.zeros((2, 1), np.float32))
    assert hard_negatives._scores(rows, rows).tolist() == [[9 * 10**16 + 1, 9 * 10**16 + 2], [9 * 10**16 + 2, 9 * 10**16 + 4]]
    rows.length = rows.length * 100
    with pytest.raises(OverflowError):
        hard_negatives._scores(rows, rows)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.5], 1), (3, [0.9, 0.1], 2), (3, [0.9, 0.1], 2), (1, [1.0, 0.0], 1),
            (4, None, 2), (5, [1.0, None], 2), (6, [float("nan"), 1.0], 2), (7, [1.0], 2), (8, [], 2), (9, [1.0, 0.0], None),
            (None, [1.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in mine_negatives(table, table.where("vec_id = 1")).collect())
    assert got == [(1, 2, 1, 3, 65536, 58880), (1, 2, 2, 3, 65536, 58880)]
    assert mine_negatives(table, table.where("vec_id = 99")).count() == 0
    assert mine_negatives(table.where("vec_id = 99"), table).count() == 0
