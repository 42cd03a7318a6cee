"""Exact k-means on whole-number vectors, with candidate centroids ruled out by Ptolemy's inequality.

In Euclidean space four points ``v, c, p, q`` satisfy
``d(v, c) * d(p, q) >= |d(v, p) * d(c, q) - d(v, q) * d(c, p)|``. So two fixed pivots ``p`` and
``q``, with the distances of every vector to them computed once and stored, bound the distance
of a vector to any centroid from below. A centroid whose bound exceeds the exact distance
to another one cannot be the nearest; all others are compared exactly, in whole numbers. The result
is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.llm.common import stored

#: Largest component: squared distances of 64 components then fit 64 bits.
LARGEST = 2**27
#: Vectors compared at a time; bounds a task's memory.
BLOCK = 4096
#: Stored distances are rounded to 32-bit floats; bounds give way by more than that can move them.
SLACK = 1e-6


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``dimensions`` finite components, and those rows as ``floor(scale * component)``."""
    column = column.cast(pa.large_list(pa.float64()))
    fits = np.asarray(column.value_lengths().fill_null(-1)) == dimensions
    values = column.filter(pa.array(fits)).flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    fits[fits] = finite
    whole = np.floor(values[finite] * scale)
    if whole.size and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a vector's component exceeds {LARGEST / scale:g}: squared distances would not fit 64 bits")
    return fits, whole.astype(np.int32)


def _square_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(_square_distances(vectors, p)) for p in pivots], axis=1).astype(np.float32)


class NearestCentroid:
    """Finds the nearest of ``centroids``, given each vector's distances to ``pivots``."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        to_pivots = np.stack([np.sqrt(_square_distances(pivots, c)) for c in centroids])
        between = np.stack([np.sqrt(_square_distances(pivots, p)) for p in pivots])
        pairs = [(p, q) for p, q in combinations(range(len(pivots)), 2) if between[p, q] > 0]
        # A pair's bounds for all centroids are one matrix product with the vectors' pivot distances.
        self.weights = np.zeros((len(pairs), len(pivots), len(centroids)))
        for row, (p, q) in enumerate(pairs):
            self.weights[row, p] = to_pivots[:, q] / between[p, q]
            self.weights[row, q] = -to_pivots[:, p] / between[p, q]

    def lower_bounds(self, distances: np.ndarray) -> np.ndarray:
        """A number at most the distance to each centroid, one row per vector."""
        best = np.zeros((len(distances), len(self.centroids)))
        for weights in self.weights:
            bound = np.abs(distances @ weights) - SLACK * (distances @ np.abs(weights))
            np.maximum(best, bound, out=best)
        return best

    def assign(self, vectors: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid (the first of equals) and squared distance of each vector, and how many were compared exactly."""
        bounds = self.lower_bounds(distances.astype(np.float64))
        guess = bounds.argmin(axis=1)
        nearest, least = guess.copy(), _square_distances(vectors, self.centroids[guess])
        compared = len(vectors)
        for c, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((guess != c) & (bounds[:, c] ** 2 <= least * (1 + SLACK)))
            compared += len(rows)
            found = _square_distances(vectors[rows], centroid)
            closer = (found < least[rows]) | ((found == least[rows]) & (c < nearest[rows]))
            nearest[rows[closer]], least[rows[closer]] = c, found[closer]
        return nearest, least, compared


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel()))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int, pivots: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
            yield part.column(0), vectors, part.column(2).flatten().to_numpy().reshape(-1, pivots)


def cluster(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    dimensions: int = 64,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster by ``rounds`` of k-means: rows ``(vec_id, cluster, distance)`` and the final centroids.

    Rows whose vector is null, has another length or a null or non-finite component are left out;
    the others are rounded down to multiples of ``1 / scale``, and centroids too, so the result
    depends on neither the order nor the partitions of the rows. ``distance`` is squared and
    counts in those multiples. The first centroids are the vectors with the least SHA-256 of
    ``seed:vec_id``; with fewer vectors than ``clusters``, all of them. They are the pivots too.
    An empty cluster keeps its centroid. Repeated rows count as often as they occur; a null id
    is hashed last. No vectors give no rows and no centroids.
    """
    spark = vectors.sparkSession
    id_type = dict(vectors.dtypes)[id_col]

    def prepare(batches: Iterator[pa.RecordBatch], pivots: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, whole = whole_vectors(batch.column(1), dimensions, scale)
            near = np.zeros((len(whole), 0), np.float32) if pivots is None else pivot_distances(whole, pivots)
            kept = batch.column(0).filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays([kept, _lists(whole), _lists(near)], names=["vec_id", "vector", "near"])

    raw = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = f"vec_id {id_type}, vector array<int>, near array<float>"
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = raw.mapInArrow(lambda b: prepare(b, None), schema).orderBy(order.asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.select("vector").collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance bigint"), []
    pivots = centroids
    table = stored(raw.mapInArrow(lambda b: prepare(b, pivots), schema), "vectors")

    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NearestCentroid(centroids, pivots)
        for ids, block, near in _blocks(batches, dimensions, len(pivots)):
            nearest, least, _ = finder.assign(block, near)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(least)], names=["vec_id", "cluster", "distance"])

    return table.mapInArrow(place, f"vec_id {id_type}, cluster int, distance bigint"), centroids.tolist()


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down mean of the vectors nearest to them.

    Each task adds up its vectors, so one row for each of its clusters is shuffled.
    """
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NearestCentroid(centroids, pivots)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block, near in _blocks(batches, dimensions, len(pivots)):
            nearest, _, _ = finder.assign(block, near)
            counts += np.bincount(nearest, minlength=len(centroids))
            for c in np.unique(nearest):
                sums[c] += block[nearest == c].sum(axis=0, dtype=np.int64)
        for c in np.flatnonzero(counts):
            position = np.arange(dimensions, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(dimensions, c, np.int32)), pa.array(position), pa.array(sums[c]), pa.array(np.full(dimensions, counts[c]))],
                names=["cluster", "position", "total", "vectors"],
            )

    parts = table.mapInArrow(add_up, "cluster int, position int, total bigint, vectors bigint")
    total, count = F.sum(F.col("total").cast("decimal(38,0)")), F.sum(F.col("vectors").cast("decimal(38,0)"))
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "position").agg(total.alias("total"), count.alias("vectors")).collect():
        moved[row.cluster, row.position] = int(row.total) // int(row.vectors)
    return moved
