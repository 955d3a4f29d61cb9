"""Eigenpairs and whitened embeddings against numpy on all rows."""

import numpy as np
import pytest

from gatehouse.llm import eigen, queries, whitening


@pytest.mark.parametrize("values", [np.arange(40.0), [5.0] * 12 + [5 + 1e-9, 3, 3, 3, 0, 0], [1e-8] * 3 + [1e9] * 4, [0.0] * 6, [2.0], [1.0, 1.0]])
def test_eigenpairs(values):
    values = np.array(values)
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    for a in ((turn * values) @ turn.T, np.diag(values)):
        a = (a + a.T) / 2
        got, vectors = eigen.leading_eigenpairs(a, 16)
        n, size = min(16, len(a)), max(1.0, np.abs(values).max())
        assert np.abs(got - np.linalg.eigvalsh(a)[::-1][:n]).max() < 1e-13 * size
        assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
        assert np.abs(a @ vectors - vectors * got).max() < 1e-13 * size * len(a)


def plain(rows, k=16):
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in good], float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    centred = (n * fit - s) / n
    e, q = np.linalg.eigh(centred.T @ centred / n)
    e, q = e[::-1][:k], q[:, ::-1][:, :k]
    return [i for i, _ in good], n, [sum(int(d) ** 2 for d in n * r - s) for r in x], (n * x - s) / n @ q / np.sqrt(e), e / np.trace(centred.T @ centred / n)


def compare(rows, result):
    ids, n, deviation, whitened, explained = plain(rows)
    got = sorted(result.collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in got] == [(i, c + 1) for i in sorted(ids) for c in range(whitened.shape[1])]
    order = np.argsort(ids, kind="stable")
    mine = np.array([r.whitened for r in got]).reshape(len(ids), -1)
    flip = np.sign((mine * whitened[order]).sum(0))
    assert np.abs(mine * flip - whitened[order]).max() < 1e-7
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    assert [int(r.deviation) for r in got[:: whitened.shape[1]]] == [deviation[i] for i in order]
    assert np.allclose([r.explained for r in got[: whitened.shape[1]]], explained, rtol=1e-9)


def test_tables_equal_numpy(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        compare(rows, queries.whitened_embeddings(spark, folder))


def test_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=20) * np.arange(1, 21)).tolist()) for i in range(300)] + [(1000 + i, [3.0] * 20) for i in range(200)]
    odd = [(2000, None), (2001, [None] + [0.0] * 19), (2002, [float("nan")] * 20), (2003, [float("inf")] + [0.0] * 19)]
    table = spark.createDataFrame([(*r, b"x") for r in rows + odd + [(2004, [1.0, 2.0]), (2005, [])]], "vec_id long, embedding array<double>, grid binary")
    compare(rows, whitening.whiten(table.repartition(7)))
    assert whitening.whiten(table.where("vec_id >= 2000")).count() == 0
    assert whitening.whiten(table.where("vec_id BETWEEN 1000 AND 1999")).count() == 0
    line = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 2.0]), (2, [0.0, 1e300])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.component) for r in whitening.whiten(line).collect()) == [(1, 1), (2, 1), (2, 1)]
