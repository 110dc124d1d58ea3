import numpy as np

from brickyard.llm import embedding_dedup
from brickyard.llm.embedding_dedup import near_duplicates


def brute_force(rows, least):
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, label = {i: set() for i in range(len(rows))}, [r[0] for r in rows]
    for size in {len(rows[i][1]) for i in good}:
        own = [i for i in good if len(rows[i][1]) == size]
        unit = np.array([np.float64(np.float32(rows[i][1])) for i in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(unit @ unit.T >= least)):
            if a != b:
                links[own[a]].add(own[b])
    for _ in rows:
        new = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
        if new == label:
            break
        label = new
    return sorted((r[0], len(links[i]), label[i], r[0] == label[i]) for i, r in enumerate(rows))


def made_up_vectors(seed):
    """Loose vectors, groups of near copies of several sizes, and one very common vector."""
    rng = np.random.default_rng(seed)
    rows = [rng.normal(0, 1, 24) for _ in range(900)]
    for size, noise in ((2, 0.2), (5, 0.25), (30, 0.2), (400, 0.1)):
        for _ in range(max(1, 60 // size)):
            base = rng.normal(0, 1, 24)
            rows += [(base + rng.normal(0, noise, 24)) * rng.choice([1, 9]) for _ in range(size)]
    rows += [rows[5]] * 50
    order = rng.permutation(len(rows))
    table = [(int(i), np.float32(rows[k]).tolist()) for i, k in enumerate(order)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [1.0, 2.0], [2.0, 4.0]]
    return table + [(5000 + i, v) for i, v in enumerate(odd)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_CENTRE", 150)
    monkeypatch.setattr(embedding_dedup, "PART", 300)
    rows = made_up_vectors(1)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, kept string")
    got = sorted(tuple(r) for r in near_duplicates(table).collect())
    want = brute_force(rows, 0.9)
    links, found = sum(r[1] for r in want), sum(r[1] for r in got)
    assert 0.999 * links <= found <= links
    assert sum(a[2] == b[2] for a, b in zip(got, want)) >= 0.998 * len(want)
    assert all(a[:1] == b[:1] and a[1] <= b[1] for a, b in zip(got, want))


def test_pairs_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_CENTRE", 20)
    rng = np.random.default_rng(3)
    base = rng.normal(0, 1, (1200, 64))
    both = np.float32(np.vstack([base, base + rng.normal(0, 0.4, base.shape), np.repeat(base[:1], 3000, axis=0)]))
    rows = [(i, v.tolist()) for i, v in enumerate(both)]
    got = {r.vec_id: r.n_links for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = both[:2400] / np.linalg.norm(both[:2400], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    copies = np.where(np.arange(2400) == 0, 3001, 1)
    want = linked @ copies - 1
    assert sum(got[i] == want[i] for i in range(2400)) >= 0.998 * 2400


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    only = spark.createDataFrame([(None, [1.0]), (1, None)], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.n_links) for r in near_duplicates(only).collect()) == [(0, 0), (1, 0)]
