"""Whitened embeddings: leading principal components, each scaled to variance one.

Vectors are rounded down to a fixed-point grid, and the model is fitted on each distinct grid vector once, so that copies
don't weigh. Sums over the grid are exact. Tasks add up centred products; only the covariance matrix, whose size depends
on the dimension alone, reaches the driver, and its components are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.eigen import leading_eigenpairs
from gatehouse.operators.tables import materialize

#: Grid steps to 1, and the largest distance from 0 in steps; entries beyond it are moved to it.
STEPS, REACH = 64, 2**31 - 1
#: Components with a smaller share of the total variance are rounding noise and left out.
LEAST_SHARE = 1e-10
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Centre(NamedTuple):
    """Number of distinct grid vectors and their exact sums."""

    n: int
    sums: np.ndarray

    def scaled_distance(self, grid: np.ndarray) -> np.ndarray:
        """n times the distance of grid vectors from the mean, as exact integers."""
        return self.n * grid.astype(np.int64) - self.sums


def _on_grid(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows (vec_id, grid) of the vectors without a null or non-finite entry, packed as 32-bit integers."""
    vectors = batch["embedding"]
    ends = np.asarray(vectors.offsets)
    values = vectors.values.to_numpy(zero_copy_only=False).astype(float)
    odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = (odd[ends[1:]] == odd[ends[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
    steps = np.clip(np.floor(STEPS * np.nan_to_num(values[ends[0] : ends[-1]], posinf=0, neginf=0)), -REACH, REACH).astype("<i4")
    sizes = np.diff(ends)
    offsets = np.concatenate([[0], np.cumsum(4 * sizes[good])]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), int(good.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(steps[np.repeat(good, sizes)])])
    return pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), packed], ["vec_id", "grid"])


def _matrix(packed: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, size)


def _sum_of(fit: DataFrame, size: int) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _matrix(batch["grid"], size).sum(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["dimension", "total"])

    sums = fit.mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total")).collect()
    return Centre(fit.count(), np.array([r["total"] for r in sorted(sums)], np.int64))


def _covariance(fit: DataFrame, centre: Centre, projection: np.ndarray) -> np.ndarray:
    """Covariance of the projected grid vectors: each task adds up its products, then the tasks' matrices are added by row."""
    shared = fit.sparkSession.sparkContext.broadcast(projection)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, n = shared.value.shape
        total = np.zeros((n, n))
        for batch in batches:
            points = centre.scaled_distance(_matrix(batch["grid"], size)) / centre.n @ shared.value
            total += points.T @ points
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array([row.tobytes() for row in total], pa.binary())], ["i", "products"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(row) for row in rows["products"])
        return pd.DataFrame({"i": rows["i"].iloc[:1], "products": [total.tobytes()]})

    schema = "i long, products binary"
    rows = fit.mapInArrow(multiply, schema).groupBy("i").applyInPandas(add, schema).collect()
    return np.stack([np.frombuffer(r["products"]) for r in sorted(rows)]) / centre.n


def _exact_squares(distance: np.ndarray) -> pa.Array:
    """Sum of squares of each row of integers, exact; null beyond 38 digits."""
    if len(distance) and np.square(distance.astype(float)).sum(1).max() < 2.0**62:
        return pa.array(np.square(distance).sum(1)).cast(pa.decimal128(38, 0))
    sums = [sum(x * x for x in row) for row in distance.tolist()]
    return pa.array([s if s < 10**38 else None for s in sums], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error), one for each vector and component.

    n is the number of distinct grid vectors, deviation the squared distance from their mean times n squared, explained the
    component's share of the total variance. identity_error is measured on the whitened vectors: how far their covariance
    is from the identity at most. Vectors that are null or hold a null or non-finite entry are left out, and so are those
    of another length than most; every row of a repeated vec_id is returned. Where fewer components vary, fewer are
    returned, and none for a single vector or an empty table. Other columns are not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    points = vectors.mapInArrow(lambda batches: map(_on_grid, batches), "vec_id long, grid binary")
    fit = materialize(points.select("grid").distinct(), "grid-vectors")
    lengths = fit.groupBy(F.length("grid").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    nothing = vectors.sparkSession.createDataFrame([], RESULT)
    if not lengths or not lengths["bytes"]:
        return nothing
    size = lengths["bytes"] // 4
    usual = F.length("grid") == 4 * size
    fit = fit.where(usual)

    centre = _sum_of(fit, size)
    covariance = _covariance(fit, centre, np.eye(size))
    variances, directions = leading_eigenpairs(covariance, components)
    kept = variances > LEAST_SHARE * np.trace(covariance)
    if not kept.any():
        return nothing
    projection, explained = directions[:, kept] / np.sqrt(variances[kept]), variances[kept] / np.trace(covariance)
    error = float(np.abs(_covariance(fit, centre, projection) - np.eye(len(explained))).max())
    shared = vectors.sparkSession.sparkContext.broadcast(projection)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            distance = centre.scaled_distance(_matrix(batch["grid"], size))
            rows, whole = pa.array(np.repeat(np.arange(len(batch)), k)), len(batch) * k
            columns = [batch["vec_id"].take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(whole, centre.n)),
                       _exact_squares(distance).take(rows), pa.array((distance / centre.n @ shared.value).ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(whole, error))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.where(usual).mapInArrow(project, RESULT)
