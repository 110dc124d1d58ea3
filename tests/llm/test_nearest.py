import numpy as np

from brickyard.llm import nearest
from brickyard.llm.nearest import _whole_products, nearest_neighbours


def brute_force(queries, vectors, k):
    good = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    out = []
    for i, q in queries:
        if good(q):
            near = sorted((-float(np.dot(np.float64(np.float32(q)), np.float64(np.float32(v)))), j) for j, v in vectors
                          if j != i and good(v) and len(v) == len(q))
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(near[:k])]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(0, 1, 12) * rng.choice([0.01, 1, 30])).astype(np.float32).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]         # one very common vector
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [2.0, 1.0]]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 150)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, rank string")
    got = nearest_neighbours(table.where("vec_id % 10 = 0 or vec_id > 1990"), table, 7).collect()
    want = brute_force([r for r in rows if r[0] % 10 == 0 or r[0] > 1990], rows, 7)
    got = sorted(tuple(r) for r in got)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours(table.where("vec_id = 1"), table).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 0.5), (1, 2, 2, 0.5)]
    assert nearest_neighbours(table.where("vec_id = 5"), table).count() == 0
    assert nearest_neighbours(table, table.where("vec_id = 5")).count() == 0


def test_products_of_many_dimensions_are_exact():
    a, b = (np.random.default_rng(seed).integers(-127, 128, (5, 4096)).astype(np.int8) for seed in (1, 2))
    assert (_whole_products(a, b) == a.astype(np.int64) @ b.astype(np.int64).T).all()
    most = np.full((1, 4097), 127, np.int8)
    assert _whole_products(most, most)[0, 0] == 4097 * 127 * 127
