"""Whitened embeddings: uncorrelated components of unit variance, most important first.

The covariance matrix is never built. Its eigenvectors come from products of
the centred vectors with a few columns at a time: every task multiplies its own
blocks of vectors, and only the sums travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import stored
from velostat.llm.eigen import leading_eigenpairs

COMPONENTS = 32
# An entry c becomes the whole number floor(SCALE * c) + SHIFT, so that sums are exact.
SCALE, SHIFT = 64, 1_000_000
BLOCK_ROWS = 2048
# With more blocks' sums than this, tasks add them up in steps before the driver does.
DIRECT_PARTS = 128
LEAST_SHARE = 1e-12
RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``vector`` in whole numbers, less those that lack one or hold null or non-finite entries.

    Vectors of another length than most of them (of equally common ones, the greatest) are dropped as well.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    # One row per length reaches the driver.
    length = good.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length:
        good = good.where(F.size(vector) == length["length"])
    return good.withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and vectors of up to ``BLOCK_ROWS`` rows as one row each, the vectors as one matrix."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(begin, BLOCK_ROWS)
            matrix = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([matrix.tobytes()], pa.binary())],
                names=["ids", "vectors"])


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per row and component up to ``components``: the row's whitened value, and what the component explains.

    Columns: ``key``, ``component`` (from 1), ``n`` (all vectors), ``deviation``
    (squared distance from the mean, times n squared; null if it exceeds a
    long), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the covariance of the whitened values is
    from the identity). Rows without a finite vector are left out, and repeated
    rows count each. Components without variance have no values: a single
    vector, or only equal ones, give no row, like an empty table.
    """
    spark = rows.sparkSession
    result = f"{key} long, {RESULT}"
    vectors = whole_vectors(rows.select(F.col(key).cast("long").alias(key), F.col(vector).alias("_vector")), "_vector")
    blocks = stored(vectors.mapInArrow(_blocks, "ids array<long>, vectors binary"), "vectors")
    matrices = blocks.select("vectors").rdd.map(lambda row: np.frombuffer(row[0], np.int64)).persist(StorageLevel.MEMORY_AND_DISK)
    first = blocks.select((F.octet_length("vectors") / F.size("ids") / 8).cast("int")).first()
    if first is None:
        return spark.createDataFrame([], result)
    size = first[0]

    def total(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        sums = matrices.map(lambda flat: of(flat.reshape(-1, size)))
        return sums.reduce(add) if sums.getNumPartitions() <= DIRECT_PARTS else sums.treeReduce(add)

    counted = total(lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = counted[:-1], int(counted[-1])
    # Whole numbers close to the mean come off first, which is exact; a fraction below 1 is left.
    near, rest = sums // n, (sums % n) / n

    def centred_total(of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return total(lambda x: of((x - near) - rest)) / n

    variance = float(centred_total(lambda x: np.square(x).sum()))
    if not variance:
        matrices.unpersist()
        return spark.createDataFrame([], result)
    values, axes = leading_eigenpairs(lambda columns: centred_total(lambda x: x.T @ (x @ columns)),
                                      size, min(components, size))
    values, axes = values[values > LEAST_SHARE * variance], axes[:, values > LEAST_SHARE * variance]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)
    unit = axes / np.sqrt(values)
    moments = centred_total(lambda x: np.vstack([(z := x @ unit).T @ z, z.sum(axis=0)]))
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())
    matrices.unpersist()
    shares, over = values / variance, sums % n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, flat in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(flat.as_py(), np.int64).reshape(-1, size) - near
                yield _projected(ids.values, x, x - rest)

    def _projected(ids: pa.Array, x: np.ndarray, centred: np.ndarray) -> pa.RecordBatch:
        rows, each = len(x), len(values)
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(np.repeat(np.arange(rows), each))),
            pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
            pa.array(np.full(rows * each, n)),
            pa.array(squared_deviations(x, n, over), pa.int64()).take(pa.array(np.repeat(np.arange(rows), each))),
            pa.array((centred @ unit).ravel()), pa.array(np.tile(shares, rows)), pa.array(np.full(rows * each, error)),
        ], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(project, result)


def squared_deviations(x: np.ndarray, n: int, over: np.ndarray) -> list[int | None]:
    """Per row of ``x`` the sum of (n * x - over) squared, exact; None where it exceeds a long."""
    most = np.iinfo(np.int64).max
    widest = n * int(np.abs(x).max(initial=0)) + n
    if widest ** 2 * x.shape[1] > most:
        x = x.astype(object)
    return [int(d) if d <= most else None for d in np.square(n * x - over).sum(axis=1)]
