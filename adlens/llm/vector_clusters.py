"""Exact k-means over integer vectors that skips most distances.

Each vector remembers its nearest and second-nearest centroid, an upper bound
on the distance to the first and a lower bound on that to all others.  When
the bounds leave a doubt, the search starts from the closer of the two
remembered centroids and goes through that centroid's neighbours, nearest
first.  A centroid further from the start than the vector's distance to the
start plus its second-best distance can't be among the best two, so the search
ball shrinks as better centroids are found.
All comparisons that decide are between exact integers.

Vectors and what they remember are written as a table in the shared folder
once a round.  Only centroids, whose number is fixed, reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.settings import shared_dir

# Squared distances between vectors of up to 2**12 such components fit a long.
LARGEST = 1 << 24
_STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


class Centroids:
    """Centroids with the distances and the order of neighbours that the search needs."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None) -> None:
        self.points = points
        self.apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
        # Each centroid comes first in its own row, also before its equals.
        self.neighbours = np.argsort(self.apart - np.eye(len(points)), axis=1, kind="stable")
        moved = np.zeros(len(points)) if before is None else np.sqrt(((points - before) ** 2).sum(axis=1))
        self.moved = moved
        others = np.where(np.eye(len(points), dtype=bool), 0.0, moved)
        self.others_moved = others.max(axis=1)
        self.half_gap = np.where(np.eye(len(points), dtype=bool), np.inf, self.apart).min(axis=1) / 2


def _squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    difference = vectors - points
    return np.einsum("ij,ij->i", difference, difference)


def search(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, ...]:
    """The two nearest centroids of each vector and their squared distances; of equally near ones the smaller number."""
    near = _squared(vectors, centroids.points[first])
    next_ = _squared(vectors, centroids.points[second])
    swap = (next_ < near) | ((next_ == near) & (second < first))
    first, second = np.where(swap, second, first), np.where(swap, first, second)
    near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
    start, known, from_start = first.copy(), second.copy(), np.sqrt(near)
    rows = np.arange(len(vectors))
    for step in range(1, len(centroids.points)):
        other = centroids.neighbours[start[rows], step]
        reach = from_start[rows] + np.sqrt(next_[rows])
        inside = centroids.apart[start[rows], other] <= reach * (1 + 1e-9) + 1e-6
        # Neighbours come in order of distance and the ball only shrinks.
        rows, other = rows[inside], other[inside]
        if not len(rows):
            break
        new = known[rows] != other
        at, other = rows[new], other[new]
        far = _squared(vectors[at], centroids.points[other])
        best = (far < near[at]) | ((far == near[at]) & (other < first[at]))
        better = ~best & ((far < next_[at]) | ((far == next_[at]) & (other < second[at])))
        won, changed = at[best], at[better]
        second[won], next_[won] = first[won], near[won]
        first[won], near[won] = other[best], far[best]
        second[changed], next_[changed] = other[better], far[better]
    return first, second, near, next_


def _assign(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("vector")
        vectors = values.flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
        first, second, upper, lower = (
            batch.column(name).to_numpy().copy() for name in ("cluster", "second", "upper", "lower")
        )
        upper += centroids.moved[first]
        lower -= centroids.others_moved[first]
        sure = upper * (1 + 1e-9) + 1e-6 < np.maximum(lower, centroids.half_gap[first])
        near = np.empty(len(first), dtype=np.int64)
        near[sure] = _squared(vectors[sure], centroids.points[first[sure]])
        open_ = np.flatnonzero(~sure)
        if len(centroids.points) == 1:
            near[open_] = _squared(vectors[open_], centroids.points[first[open_]])
        elif len(open_):
            first[open_], second[open_], near[open_], next_ = search(
                vectors[open_], first[open_], second[open_], centroids
            )
            lower[open_] = np.sqrt(next_)
        yield pa.record_batch(
            [batch.column("vec_id"), values, first, second, np.sqrt(near), lower, near],
            names=["vec_id", "vector", "cluster", "second", "upper", "lower", "distance"],
        )


def _sums(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Number and component sums of the vectors of each cluster in a task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            if total is None:
                total = np.zeros((k, vectors.shape[1] + 1), dtype=np.int64)
            cluster = batch.column("cluster").to_numpy()
            for i in np.unique(cluster):
                members = vectors[cluster == i]
                total[i, 0] += len(members)
                total[i, 1:] += members.sum(axis=0)
    if total is not None:
        cluster, place = np.indices(total.shape)
        yield pa.record_batch([cluster.ravel(), place.ravel(), total.ravel()], names=["cluster", "place", "total"])


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component.

    Vectors that are null, have another number of components, or hold a
    component that is null, not finite or beyond ``LARGEST`` after scaling are
    left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == components) & good).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign each vector of ``embedding`` to one of ``k`` centroids.

    Vectors become integers first (see :func:`integer_vectors`).  The first
    centroids are the vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest.
    Each round assigns all vectors and moves every centroid that has some to
    the floor of their mean; then they are assigned once more.  Ties go to the
    smaller number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors) and
    ``centroid``.  With fewer vectors than ``k`` there are fewer centroids, and
    without vectors no rows.  Repeated rows count as often as they occur.  A
    vector without an id is assigned, but is never a first centroid.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    folder = f"{shared_dir(spark)}/clusters-{uuid.uuid4()}"
    start = {"cluster": F.lit(0), "second": F.lit(min(1, k - 1)), "distance": F.lit(0).cast("long")}
    start |= {"upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    table = integer_vectors(vectors, components, scale).withColumns(start)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.where("vec_id is not null").orderBy(name, "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
        )
    centroids = Centroids(np.array([row.vector for row in first], dtype=np.int64))
    if len(first) == 1:
        table = table.withColumn("second", F.lit(0))
    for i in range(rounds + 1):
        path = f"{folder}/{i}"
        table.mapInArrow(partial(_assign, centroids=centroids), _STATE).write.parquet(path)
        table = spark.read.parquet(path)
        if i < rounds:
            sums = table.select("vector", "cluster").mapInArrow(
                partial(_sums, k=len(first)), "cluster long, place long, total long"
            )
            points = centroids.points.copy()
            found = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            totals = {(row.cluster, row.place): int(row.total) for row in found.collect()}
            for cluster, place in np.ndindex(points.shape):
                if count := totals.get((cluster, 0), 0):
                    points[cluster, place] = totals[cluster, place + 1] // count
            centroids = Centroids(points, centroids.points)
    inertia = table.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    by_cluster = {row.cluster: row.inertia for row in inertia}
    rows = [(i, by_cluster.get(i, 0), sum(by_cluster.values()), x) for i, x in enumerate(centroids.points.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return table.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
