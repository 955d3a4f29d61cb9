"""Near copies of embeddings: a robust-pruned neighbour graph, searched greedily from medoids and widened within range.

Vectors lie in the shards of their nearest centroids, which overlap. Each shard links its members to near ones, leaving
out those that a kept neighbour already leads to; a vector's lists from all its shards are united. A search walks from
the medoid to the query, then on through everything in range. Every hit is decided by its exact cosine; a sample of
queries is compared with all vectors, and the overlap grows until the recall is reached. Where it is still missed once
more overlap would cost as much as comparing all vectors with each other, they are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.graph import cut_lineage
from gatehouse.llm.ngram_join import spanning_pairs
from gatehouse.operators.groups import connected_components

SHARD, MOST_CENTROIDS, CENTROID_SAMPLE = 500, 1024, 20_000
#: Vectors with links that an audit wants, and vectors that it compares with all others to find them: at first and at most.
LINKED, AUDITED, MOST_AUDITED = 400, 1000, 20_000
#: Members of a shard that one task searches, and vectors on either side of a full comparison.
BLOCK, SIDE = 2000, 16_384
CANDIDATES, DEGREE, SLACK, BEAM = 48, 24, 1.2, 24
LEAST_RECALL = 0.95


def _centroids(sample: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """Spherical k-means of a sample of unit vectors."""
    draw = np.random.default_rng(5)
    centers = sample[draw.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centers)
    return centers


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v): packed unit vectors of all rows that have a direction."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for i, values in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                v = np.asarray(values.as_py() or [], dtype=object)
                if len(v) and not any(x is None for x in v) and np.isfinite(v := v.astype(float)).all() and (scale := np.abs(v).max()) > 0:
                    v = v / scale
                    ids.append(i)
                    packed.append((v / np.linalg.norm(v)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "v"])

    return vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL").mapInArrow(units, "vec_id long, v binary")


def _matrix(packed) -> np.ndarray:
    packed = list(packed)
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _nearest_shards(centers, overlap: int):
    """Rows (vec_id, v, cluster, home): a vector in each of its nearest clusters, the first of which is its home."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(_matrix(batch["v"].to_pylist()) @ centers.value.T), axis=1, kind="stable")[:, :overlap]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), near.shape[1])))
                home = np.tile(np.arange(near.shape[1]) == 0, len(batch))
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["v"], pa.array(near.ravel().astype(np.int64)), pa.array(home)], ["vec_id", "v", "cluster", "home"])

    return place


def pruned_neighbours(v: np.ndarray) -> list[np.ndarray]:
    """Near members of each member of a shard, without those that a nearer kept one is much closer to."""
    n, near = len(v), min(CANDIDATES, len(v) - 1)
    if near < 1:
        return [np.zeros(0, np.int64)] * n
    alike = v @ v.T
    np.fill_diagonal(alike, -2)
    found = np.argpartition(-alike, near - 1, axis=1)[:, :near]
    rows = np.arange(n)[:, None]
    found = found[rows, np.argsort(-alike[rows, found], axis=1)]
    apart = np.maximum(0, 1 - alike[rows, found])
    alive, kept = np.ones_like(found, bool), np.zeros_like(found, bool)
    for j in range(near):
        kept[:, j] = alive[:, j] & (kept.sum(1) < DEGREE)
        covered = SLACK * np.maximum(0, 1 - alike[found[:, j, None], found]) <= apart
        alive &= ~(covered & kept[:, j, None])
    return [f[k] for f, k in zip(found, kept)]


def linked_members(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a shard's graph, both ways: pruned neighbours, each member with its nearest landmark, those with the medoid."""
    near = pruned_neighbours(v)
    landmarks = np.unique(np.linspace(0, len(v) - 1, math.isqrt(len(v)) + 1).astype(int))
    everyone = np.arange(len(v))
    a = np.concatenate([np.repeat(everyone, [len(n) for n in near]), everyone, np.full(len(landmarks), _medoid(v))])
    b = np.concatenate([*near, landmarks[(v @ v[landmarks].T).argmax(1)], landmarks])
    pairs = np.unique(np.concatenate([a * len(v) + b, b * len(v) + a])[np.tile(a != b, 2)])
    return np.divmod(pairs, len(v))


def _medoid(v: np.ndarray) -> int:
    return int((v @ v.mean(0)).argmax())


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy()
    a, b = linked_members(_matrix(rows["v"]))
    ends = np.searchsorted(a, np.arange(len(ids) + 1)).tolist()
    return pd.DataFrame({"vec_id": ids, "near": [ids[b[s:e]].tolist() for s, e in zip(ends, ends[1:])]})


def range_search(v: np.ndarray, near: np.ndarray, ends: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the members found with at least that cosine. The neighbours of member i are near[ends[i]:ends[i + 1]]."""
    medoid, degrees = _medoid(v), np.diff(ends)
    for start in range(0, len(queries), 256):
        q = queries[start : start + 256]
        rows = np.arange(len(q))
        alike, expanded = np.full((len(q), len(v)), -2.0), np.zeros((len(q), len(v)), bool)
        alike[:, medoid] = q @ v[medoid]

        def visit(at: np.ndarray, nodes: np.ndarray) -> None:
            expanded[at, nodes] = True
            n = degrees[nodes]
            who, to = np.repeat(at, n), near[np.repeat(ends[nodes] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            new = alike[who, to] == -2.0
            pairs = np.unique(who[new] * len(v) + to[new])
            who, to = np.divmod(pairs, len(v))
            alike[who, to] = np.einsum("ij,ij->i", q[who], v[to])

        live = rows
        for _ in range(len(v)):
            width = min(BEAM, len(v))
            beam = np.argpartition(-alike[live], width - 1, axis=1)[:, :width]
            values = np.where(expanded[live[:, None], beam], -2.0, alike[live[:, None], beam])
            best = values.argmax(1)
            on = values[np.arange(len(live)), best] > -2.0
            if not on.any():
                break
            visit(live[on], beam[np.arange(len(live)), best][on])
            live = live[on]
        while len(open_pairs := np.argwhere((alike >= least) & ~expanded)):
            for part in range(0, len(open_pairs), 50_000):
                visit(*open_pairs[part : part + 50_000].T)
        for i in rows.tolist():
            yield start + i, np.flatnonzero(alike[i] >= least)


def _search(least: float):
    """Rows (a, b, n): links enough to connect what was found, and with b null, how many home members each query found."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        members = rows[rows["member"]].reset_index(drop=True)
        if members.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []})
        ids, home, v = members["vec_id"].to_numpy(), members["home"].to_numpy(bool), _matrix(members["v"])
        place = {i: at for at, i in enumerate(ids.tolist())}
        lists = [[place[j] for j in found if j in place and j != i] if found is not None else [] for i, found in zip(ids.tolist(), members["near"])]
        near, ends = np.array([j for found in lists for j in found], np.int64), np.cumsum([0, *map(len, lists)])
        asked, a, b, counts = rows["vec_id"].to_numpy(), [], [], []
        for q, hits in range_search(v, near, ends, _matrix(rows["v"]), least):
            hits = hits[home[hits] & (ids[hits] != asked[q])]
            counts.append((int(asked[q]), None, len(hits)))
            a += [int(asked[q])] * len(hits)
            b += ids[hits].tolist()
            if len(a) > 500_000:
                links = spanning_pairs(a, b)
                a, b = links["a"].tolist(), links["b"].tolist()
        out = pd.concat([pd.DataFrame(counts, columns=["a", "b", "n"]), spanning_pairs(a, b).assign(n=None)])
        return out.astype({"a": "int64", "b": "Int64", "n": "Int64"})

    return search


def _links(units: DataFrame, centers, overlap: int, least: float) -> DataFrame:
    placed = cut_lineage(units.mapInArrow(_nearest_shards(centers, overlap), "vec_id long, v binary, cluster long, home boolean"))
    sizes = placed.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    members = placed.join(sizes, "cluster").withColumn("block", own)
    lists = members.groupBy("cluster", "block").applyInPandas(_build, "vec_id long, near array<long>")
    lists = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    asks = members.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = asks.join(lists, "vec_id").select("cluster", "at", "vec_id", "v", "home", (F.col("at") == F.col("block")).alias("member"), "near")
    return cut_lineage(rows.groupBy("cluster", "at").applyInPandas(_search(least), "a long, b long, n long"))


def _compare(least: float):
    """Rows as those of a search, from comparing every vector of one block with every vector of another or the same."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, block, v = rows["vec_id"].to_numpy(), rows["block"].to_numpy(), _matrix(rows["v"])
        asks, others = np.flatnonzero(block == rows["i"].iloc[0]), np.flatnonzero(block == rows["j"].iloc[0])
        n, root, a, b = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], []
        for start in range(0, len(asks), 256):
            part = asks[start : start + 256]
            linked = (v[part] @ v[others].T >= least) & (ids[part, None] != ids[others])
            n[part] += linked.sum(1)
            if rows["i"].iloc[0] != rows["j"].iloc[0]:
                n[others] += linked.sum(0)
            for k in np.flatnonzero(linked.any(1)).tolist():
                joined = np.unique(root[others[linked[k]]])
                joined = joined[joined != root[part[k]]]
                if len(joined):
                    a += [ids[part[k]]] * len(joined)
                    b += ids[joined].tolist()
                    root[np.isin(root, joined)] = root[part[k]]
        out = pd.concat([pd.DataFrame({"a": ids, "b": None, "n": n}), pd.DataFrame({"a": a, "b": b, "n": None})])
        return out.astype({"a": "int64", "b": "Int64", "n": "Int64"})

    return compare


def _all_links(units: DataFrame, blocks: int, least: float) -> DataFrame:
    """Rows as those of `_links`, with nothing left out: each pair of blocks is compared in one task."""
    dealt = units.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    cells = cells.select("vec_id", "v", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return cut_lineage(cells.groupBy("i", "j").applyInPandas(_compare(least), "a long, b long, n long"))


def linked_sample(units: DataFrame, asked: DataFrame, least: float) -> pd.DataFrame:
    """Vectors sampled from `asked` that have links: vec_id and true, their number of links by a comparison with all `units`.

    The sample grows until enough of its vectors have links, or to 20,000 vectors.
    """
    rows = asked.count()
    if not rows:
        return pd.DataFrame({"vec_id": np.zeros(0, np.int64), "true": np.zeros(0, np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, q = queries.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                v, others = _matrix(batch["v"].to_pylist()), batch["vec_id"].to_numpy()
                for start in range(0, len(ids), 1000):
                    part = slice(start, start + 1000)
                    total[part] += ((q[part] @ v.T >= least) & (ids[part, None] != others)).sum(1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(total[some])], ["vec_id", "true"])

    audited = AUDITED
    while True:
        part = math.ceil(1e6 * min(1, audited / rows))
        sample = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(9)), F.lit(1_000_000)) < part).toPandas().drop_duplicates("vec_id")
        queries = units.sparkSession.sparkContext.broadcast((sample["vec_id"].to_numpy(np.int64), _matrix(sample["v"]) if len(sample) else np.zeros((0, 1))))
        found = units.mapInArrow(count, "vec_id long, true long").groupBy("vec_id").agg(F.sum("true").alias("true")).toPandas() if len(sample) else sample.assign(true=0)[["vec_id", "true"]]
        if len(found) >= LINKED or audited >= min(rows, MOST_AUDITED):
            return found
        audited = min(MOST_AUDITED, audited * 5)


def recall(true: np.ndarray, found: np.ndarray) -> float:
    """Share of their true links that vectors have found: the least of the averages by link, by vector and by group.

    A group of alike vectors counts once in the last, so that neither one large group nor many small ones decide alone.
    """
    if not len(true):
        return 1.0
    share = np.minimum(found, true) / true
    return float(min(np.average(share, weights=w) for w in (true, np.ones(len(true)), 1 / (true + 1))))


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per vector of rows (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors link where their cosine, in double precision, is at least `least`. n_links counts the linked vectors;
    component_id is the smallest vec_id reached by links, itself included, and kept marks that vector. Null and zero
    vectors and those with null or non-finite components link with nothing. All vectors have the same length.
    """
    units = cut_lineage(_unit_vectors(vectors))
    rows = units.count()
    all_ids = vectors.select("vec_id")
    if not rows:
        return all_ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    part = math.ceil(1e6 * min(1, CENTROID_SAMPLE / rows))
    sample = units.where(F.pmod(F.xxhash64("vec_id", F.lit(4)), F.lit(1_000_000)) < part).toPandas()
    sample = sample if len(sample) else units.limit(1).toPandas()
    centers = _centroids(_matrix(sample["v"]), min(MOST_CENTROIDS, math.ceil(rows / SHARD)))
    shared, overlap, blocks = units.sparkSession.sparkContext.broadcast(centers), 2, math.ceil(rows / SIDE)
    audit = linked_sample(units, units, least)
    while True:
        found = _links(units, shared, overlap, least)
        counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
        if not len(audit) and rows > MOST_AUDITED:
            # Links are so rare that the sample holds none: measure on vectors that the search itself has linked.
            audit = linked_sample(units, units.join(counts.where("n > 0"), "vec_id", "left_semi"), least)
        met = counts.join(F.broadcast(units.sparkSession.createDataFrame(audit, "vec_id long, true long")), "vec_id").toPandas()
        measured = len(audit) or rows <= MOST_AUDITED
        if measured and recall(met["true"].to_numpy(), met["n"].to_numpy()) >= LEAST_RECALL:
            break
        overlap *= 2
        if overlap >= min(blocks, len(centers)):
            found = _all_links(units, blocks, least)
            counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
            break
    classes = connected_components(found.where("b IS NOT NULL"))
    out = all_ids.join(counts, "vec_id", "left").join(classes.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
