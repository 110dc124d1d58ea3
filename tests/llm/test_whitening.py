import numpy as np
import pytest

from brickyard.llm.polar import symmetric_components
from brickyard.llm.whitening import fit_whitening, whiten


def spectra():
    rng = np.random.default_rng(0)
    turn = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    falling, clusters = 10.0 ** -np.arange(0, 12, 0.25), np.repeat([3.0, 2, 1, 0], 8)
    yield from (np.cov(rng.normal(size=(50, n)).T).reshape(n, n) for n in (1, 2, 3, 40, 70))
    yield from (np.eye(6), np.zeros((4, 4)), np.diag([5.0, 1, 1, 1]), np.diag([1, 1 + 1e-13, 1, 1e-18]))
    for values in (falling, clusters):
        q = turn(len(values))
        yield (q * values) @ q.T


@pytest.mark.parametrize("a", list(spectra()), ids=lambda a: str(len(a)))
def test_components_are_eigenvectors(a):
    a = (a + a.T) / 2
    values, vectors = symmetric_components(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.allclose(values / size, np.linalg.eigvalsh(a)[::-1] / size, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.allclose(a @ vectors / size, vectors * values / size, atol=1e-13)


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(3)
    rows = (1_000_000 + rng.normal(0, 9, (300, 6)) @ rng.normal(0, 1, (6, 6))).round().astype(int)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(900 + i, rows[0].tolist()) for i in range(200)],
                                  "vec_id long, embedding array<long>").repartition(5)
    fitted = fit_whitening(table, most=4)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = np.abs(centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = np.array([r.whitened for r in whiten(table, fitted).where("vec_id < 900").orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), want, atol=1e-8)
    assert fitted.n == 300 and fitted.sums == rows.sum(axis=0).tolist() and fitted.identity_error < 1e-10
    assert np.allclose(fitted.variance / fitted.total_variance, values[::-1][:4] / values.sum())


def test_odd_rows(spark):
    rows = [[1.0, 2.0, 0.0], [2.0, 1.0, 0.0], [0.0, 0.0, 0.0], [3.0, 3.5, 0.0], None, [], [1.0, None, 2.0],
            [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0], [1.0, 2.0, 0.0]]
    table = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<float>, whitened string")
    fitted = fit_whitening(table)
    got = [r.whitened for r in whiten(table, fitted).orderBy("vec_id").collect()]
    assert fitted.n == 4 and [len(v) if v is not None else None for v in got] == [2] * 4 + [None] * 6 + [2]
    assert got[0] == got[10]
    nothing = fit_whitening(table.where("vec_id = 4"))
    assert nothing.n == 0 and {r.whitened for r in whiten(table, nothing).collect()} == {None}
    alone = fit_whitening(table.where("vec_id = 0"))           # no variance, so no component
    assert whiten(table, alone).where("vec_id = 0").first().whitened == []


def test_equal_vectors_stay_equal_among_any_others(spark):
    others = np.random.default_rng(5).normal(size=(60, 16)).tolist()
    table = spark.createDataFrame([(i, r) for i, r in enumerate(others)], "vec_id long, embedding array<double>")
    fitted = fit_whitening(table)
    among = [whiten(table.where(f"vec_id <= {last}").coalesce(1), fitted).collect() for last in (0, 1, 6, 59)]
    got = {tuple(r.whitened) for rows in among for r in rows if r.vec_id == 0}
    assert len(got) == 1
