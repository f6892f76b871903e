"""Nearest vectors and whitening against plain NumPy on small made-up rows."""

import numpy as np
import pytest

from tripflow.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, score double, rank string"


def frame(spark, vectors, start=0):
    rows = [(i + start, None if v is None else [None if x is None else float(x) for x in v], 1.0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, [], [0.0, 0.0, 0.0, 0.0], [1.0, None, 0.0, 0.0], [float("nan"), 1.0, 1.0, 1.0], [float("inf"), 1.0, 1.0, 1.0], [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    """Vectors of many lengths with repeated ones, ties of whole numbers, a cluster and odd rows."""
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(400, 4)) * rng.uniform(0.1, 3, (400, 1))
    return [*spread.astype(np.float32), *[spread[7].astype(np.float32)] * 60, *rng.integers(-2, 3, (300, 4)), *(spread[1] + 0.01 * rng.normal(size=(200, 4))).astype(np.float32), *ODD]


def valid(v, size=4):
    return v is not None and len(v) == size and None not in list(v) and np.isfinite(np.array(v, float)).all()


def brute_nearest(vectors, k):
    good = {i: np.array(v, float) for i, v in enumerate(vectors) if valid(v) and any(v)}
    for q in good:
        if q % 20 == 0:
            found = sorted((-float((good[q] * x).sum()), i) for i, x in good.items() if i != q)[:k]
            yield from ((q, n, i) for n, (_, i) in enumerate(found, 1))


def test_nearest_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    table = frame(spark, vectors)
    got = nearest.nearest(table, table.where("vec_id % 20 = 0"), 20)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got.collect()) == sorted(brute_nearest(vectors, 20))


def test_pruning_is_exact_at_factor_one_and_saves_work_beyond(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 10)
    x = np.array([v for v in vectors if valid(v) and any(v)], float)
    ids, queries = np.arange(len(x)), x[::20]
    compared, compare = [], nearest.Search.compare
    monkeypatch.setattr(nearest.Search, "compare", lambda self, leaf, who: (compared.append(len(leaf) * len(who)), compare(self, leaf, who))[1])
    want = {(q * 20, i) for q in range(len(queries)) for i in np.lexsort((ids, -(queries[q] * x).sum(1)))[:21] if i != q * 20}
    work = []
    for relax, least in ((1.0, 1.0), (1.2, 0.9)):
        compared.clear()
        found = nearest.search_shard(ids, x, ids[::20], queries, 20, relax, np.full(len(queries), -np.inf)).to_pandas()
        assert len(want & set(zip(found.query_id, found.vec_id))) >= least * len(want)
        work.append(sum(compared))
    assert len(queries) * len(x) > work[0] > work[1]


def test_nearest_without_rows(spark, vectors):
    table = frame(spark, vectors)
    assert nearest.nearest(table, table.where("false")).count() == 0
    assert nearest.nearest(table.where("false"), table.where("vec_id = 0")).count() == 0
    two = nearest.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert len(two) == 2


@pytest.mark.parametrize("values", [[9.0, 5.0, 4.999, 1.0, 0.1], [3.0, 3.0, 3.0, 1.0, 0.0], [1e3, 1.0, 1e-3, 0.0, 0.0]])
def test_singular_values_and_vectors(values):
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    gram = axes @ np.diag(np.square(values)) @ axes.T
    got, directions = whitening.bidiagonalise(lambda v: gram @ v, 5, 3)
    np.testing.assert_allclose(got, values[:3], rtol=1e-9, atol=1e-6)
    np.testing.assert_allclose(directions @ directions.T, np.eye(3), atol=1e-12)
    np.testing.assert_allclose(np.linalg.norm(directions @ gram - np.square(got)[:, None] * directions, axis=1), 0, atol=1e-9 * values[0] ** 2)


def test_whitened_equals_eigenvectors(spark, vectors):
    x = {i: np.floor(1024 * np.array(v, float)).astype(int) + 100_000 for i, v in enumerate(vectors) if valid(v)}
    n, s = len(x), np.sum(list(x.values()), 0)
    centred = {i: r - s / n for i, r in x.items()}
    c = np.array(list(centred.values()))
    e, axes = np.linalg.eigh(c.T @ c / n)
    e, axes = e[::-1], axes[:, ::-1]
    got = whitening.whitened(frame(spark, vectors)).collect()
    assert len(got) == n * 4
    sign = {}
    for r in got:
        want = centred[r.vec_id] @ axes[:, r.component - 1] / np.sqrt(e[r.component - 1])
        sign.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(want * sign[r.component], abs=1e-8)
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - s)
        assert r.explained == pytest.approx(e[r.component - 1] / e.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whitening.whitened(frame(spark, ODD[:2])).count() == 0
    assert whitening.whitened(frame(spark, [[1.0, 2.0]] * 5)).count() == 0
    line = whitening.whitened(frame(spark, [[float(i), 2.0 * i] for i in range(6)]))
    assert {r.component for r in line.collect()} == {1}
