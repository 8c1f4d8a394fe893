"""k-means on whole-number vectors, exact to the last tie.

The nearest centroid comes from the threshold algorithm: each dimension lists the centroids by value, and a vector walks every list outward
from its own value. A centroid met in any list gets its exact distance. Those not met yet are at least as far away as the
last steps of all lists together, so the walk ends once that sum exceeds the best exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.vectors import column_sums

_UNKNOWN = np.iinfo(np.int64).max
_ROWS = 2048


class SortedCentroids:
    """The centroids (a row each), listed by value in every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector; ties go to the smaller number."""
        count, dimensions = self.centroids.shape
        lists = np.arange(dimensions)
        exact = np.full((len(vectors), count), _UNKNOWN)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in lists], axis=1)
        below, rows = above - 1, np.arange(len(vectors))
        while len(rows):
            x = vectors[rows]
            down = np.where(below >= 0, x - self.values[np.maximum(below, 0), lists], _UNKNOWN)
            up = np.where(above < count, self.values[np.minimum(above, count - 1), lists] - x, _UNKNOWN)
            lower = down <= up
            met = np.zeros((len(rows), count), dtype=bool)
            met[np.arange(len(rows))[:, None], self.order[np.where(lower, below, above), lists]] = True
            met &= exact[rows] == _UNKNOWN
            for centroid in np.flatnonzero(met.any(axis=0)):
                at = rows[met[:, centroid]]
                exact[at, centroid] = ((vectors[at] - self.centroids[centroid]) ** 2).sum(axis=1)
            frontier = (np.minimum(down, up) ** 2).sum(axis=1)
            further = (frontier <= exact[rows].min(axis=1)) & (exact[rows] == _UNKNOWN).any(axis=1)
            rows, below, above = rows[further], (below - lower)[further], (above + ~lower)[further]
        best = exact.argmin(axis=1)
        return best, exact[np.arange(len(vectors)), best]


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def _totals(centroids: np.ndarray) -> Callable:
    """For each partition, how many vectors every centroid has and their sums."""
    lists = SortedCentroids(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 1 + centroids.shape[1]), dtype=np.int64)
        for _, vectors in _blocks(batches, centroids.shape[1]):
            nearest, _ = lists.nearest(vectors)
            for centroid in np.unique(nearest):
                mine = vectors[nearest == centroid]
                totals[centroid] += np.concatenate(([len(mine)], mine.sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array([totals.ravel()], pa.list_(pa.int64()))], names=["totals"])

    return run


def _assigned(centroids: np.ndarray) -> Callable:
    lists = SortedCentroids(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _blocks(batches, centroids.shape[1]):
            nearest, distance = lists.nearest(vectors)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, order: Column, dimensions: int, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``cluster`` and squared ``distance`` to its centroid, and the centroids, a row each.

    Takes ``vec_id`` and ``vector`` (whole numbers; squared distances must fit 64 bits). The vectors that come first by ``order`` are the first
    centroids; fewer vectors than ``clusters`` make fewer clusters. In every round each vector goes to the nearest centroid, then each
    centroid becomes the mean of its vectors, rounded down; a centroid without vectors stays. Vectors that are null, hold nulls or have
    another length than ``dimensions`` take no part. Rows without an id take part and come last in ``order``. Equal rows count each.
    """
    whole = F.col("vector").isNotNull() & (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    first = F.struct(order.isNull().alias("last"), order.alias("order"), F.col("vec_id").alias("id"))
    rows = stage(vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                                             first.alias("first")), "vectors")
    starts = rows.orderBy("first", "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in starts], dtype=np.int64).reshape(-1, dimensions)
    rows = rows.select("vec_id", "vector")
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        totals = column_sums(rows.mapInArrow(_totals(centroids), "totals array<long>"), "totals").reshape(len(centroids), -1)
        used = totals[:, 0] > 0
        centroids = centroids.copy()
        centroids[used] = totals[used, 1:] // totals[used, :1]
    return stage(rows.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters"), centroids
