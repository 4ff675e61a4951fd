"""Nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots.  Each shard posts
its vectors, with the pivot's place in that order, in one inverted file per
pivot.  A query reads the files of its own nearest pivots, which sums the
footrule distance between the two orders, and the best share of the shard is
ranked again by the true distance.

Queries are taken in blocks of bounded size, and every block meets all shards.
A shard returns only its best ``k`` rows for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
PREFIX = 64
SHARD_ROWS = 1 << 16
QUERY_BLOCK = 1 << 14
RERANKED_SHARE = 0.1
RERANKED_LEAST = 1000


def _usable(vector: Column) -> Column:
    return F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(vector, lambda x: x != 0)


def _matrix(rows: list) -> np.ndarray:
    return np.array(rows, dtype=np.float64).reshape(len(rows), -1)


def _pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    squares = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(squares, axis=1, kind="stable")[:, :PREFIX]


class Shard:
    """The inverted files of a part of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        nearest = _pivot_order(self.vectors, pivots)
        by_pivot = np.argsort(nearest, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(nearest.ravel(), minlength=len(pivots)))[:-1]
        self.rows = np.split(by_pivot // nearest.shape[1], ends)
        self.places = np.split((by_pivot % nearest.shape[1]).astype(np.int16), ends)

    def nearest(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the shard's best ``k`` rows, without the query's own."""
        # A pivot missing from a vector's prefix counts as if it came right after it.
        footrule = np.zeros(len(self.ids), dtype=np.int16)
        for place, pivot in enumerate(order):
            footrule[self.rows[pivot]] += np.abs(self.places[pivot] - place) - 2 * PREFIX + self.places[pivot] + place
        kept = max(RERANKED_LEAST, int(RERANKED_SHARE * len(self.ids)))
        best = np.argsort(footrule, kind="stable")[:kept]
        best = np.sort(best[self.ids[best] != query_id])
        distance = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        first = np.argsort(distance, kind="stable")[:k]
        return self.ids[best[first]], distance[first]


def _search(
    batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    orders = _pivot_order(queries, pivots)

    def answers(ids: list, vectors: list) -> pa.RecordBatch:
        shard = Shard(np.concatenate(ids), np.concatenate(vectors), pivots)
        found = [shard.nearest(*query, k) for query in zip(query_ids, queries, orders, strict=True)]
        return pa.record_batch(
            [
                np.repeat(query_ids, [len(x) for x, _ in found]),
                np.concatenate([x for x, _ in found]),
                np.concatenate([x for _, x in found]),
            ],
            names=["query_id", "vec_id", "score"],
        )

    ids, vectors, rows = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids.append(batch.column("vec_id").to_numpy())
        flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        vectors.append(flat.reshape(batch.num_rows, -1))
        rows += batch.num_rows
        if rows >= SHARD_ROWS:
            yield answers(ids, vectors)
            ids, vectors, rows = [], [], 0
    if rows:
        yield answers(ids, vectors)


_FOUND = "query_id long, vec_id long, score double"


def _answers(rows: DataFrame, k: int) -> Iterator[DataFrame]:
    """Candidates for the queries among vectors of one length, a block of queries at a time."""
    picked = rows.dropDuplicates(["embedding"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    asked = rows.where("asked")
    blocks = -(-asked.count() // QUERY_BLOCK)
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).dropDuplicates(["vec_id"]).collect()
        if block:
            search = partial(
                _search,
                query_ids=np.array([x.vec_id for x in block], dtype=np.int64),
                queries=_matrix([x.embedding for x in block]),
                pivots=_matrix([x.embedding for x in picked]),
                k=k,
            )
            yield rows.select("vec_id", "embedding").mapInArrow(search, _FOUND)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query
    rows.  ``score`` is the Euclidean distance in double precision, ties go to
    the smaller ``vec_id``, and fewer candidates than ``k`` are all returned.

    Rows without an id take no part, nor do vectors that are null, zero, or hold
    a null or a number that isn't finite.  Vectors of another length than the
    query's are no candidates; each length has an index of its own.  Repeated
    ids are separate candidates, but one query.  An index's pivots are ``PIVOTS``
    rows picked by a hash of their id; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    found = [spark.createDataFrame([], _FOUND)]
    for row in rows.where("asked").select(F.size("embedding").alias("width")).distinct().collect():
        found += _answers(rows.where(F.size("embedding") == row.width), k)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
