"""Linked embeddings against a comparison of all pairs."""

import numpy as np

from gatehouse.llm import vectors


def compare_all(rows, least=0.9):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    ids, out = sorted(good), {i: (0, i) for i, _ in rows}
    unit = np.stack([good[i] / np.abs(good[i]).max() for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(ids))
    while True:
        new = np.minimum(label, np.where(linked, label, len(ids)).min(1))
        if (new == label).all():
            break
        label = new
    return out | {i: (int(linked[k].sum()), ids[label[k]]) for k, i in enumerate(ids)}


def test_links_equal_comparison_of_all_pairs(spark, sf001, odd, monkeypatch):
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(150, 16))
    made = [(i, (centers[i % 150 if i > 600 else 0] + draw.normal(size=16) * draw.choice([0.05, 0.2])).tolist()) for i in range(1500)]
    made += [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [1.0] * 15 + [None]), (2004, [float("nan")] * 16), (2005, [1e300] * 16)]
    monkeypatch.setattr(vectors, "BLOCK", 400)
    tables = [spark.createDataFrame(made, "vec_id long, embedding array<double>")] + [spark.read.parquet(f"{d}/embeddings.parquet") for d in (sf001, odd)]
    for table in tables:
        rows = [(r.vec_id, r.embedding) for r in table.collect()]
        want = compare_all(rows)
        got = vectors.near_vectors(table).collect()
        assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) and r.n_links <= want[r.vec_id][0] for r in got)
        assert sum(r.n_links for r in got) >= 0.9 * sum(want[r.vec_id][0] for r in got)
        assert sum(r.component_id == want[r.vec_id][1] for r in got) >= 0.95 * len(got)


def test_pairs_beside_one_large_group_are_found(spark, monkeypatch):
    # Centroids of a small part of the rows, as in a large table.
    monkeypatch.setattr(vectors, "SHARD", 15)
    monkeypatch.setattr(vectors, "CENTROID_SAMPLE", 300)
    draw = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    one = unit(draw.normal(size=(1000, 64)))
    aside = draw.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    other = 0.92 * one + np.sqrt(1 - 0.92**2) * aside
    rows = [*one, *other, *np.repeat(unit(draw.normal(size=(1, 64))), 1000, 0)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert sum(got[i + 1000].component_id == i for i in range(1000)) >= 0.95 * 1000
    assert all(got[i].n_links == 999 and got[i].component_id == 2000 for i in range(2000, 3000))


def test_rare_links_are_measured_and_found(spark, monkeypatch):
    # Three pairs among vectors that are far from each other, and an audit too small to meet one.
    monkeypatch.setattr(vectors, "AUDITED", 2)
    monkeypatch.setattr(vectors, "MOST_AUDITED", 10)
    monkeypatch.setattr(vectors, "SHARD", 20)
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(600, 64))
    rows[[1, 3, 5]] = rows[[400, 402, 404]] * 1.01 + 0.01
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vectors.near_vectors(table).collect()}
    assert got == {i: i for i in range(600)} | {400: 1, 402: 3, 404: 5}
    lone = table.where("vec_id < 300")
    assert all(r.kept and not r.n_links for r in vectors.near_vectors(lone).collect())


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
