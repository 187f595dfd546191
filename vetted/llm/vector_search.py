"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots.  The table is split into
segments; each posts its vectors in inverted files, one per pivot, with the pivot's
place in the vector's order.  A query reads the files of its own nearest pivots, ranks
the segment by the footrule distance between the orders and computes the exact
distance for the best share.  The nearest of all segments are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Segment:
    """Inverted files of pivot places over some vectors, given in order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.vectors, self.pivots, self.prefix = vectors, pivots, prefix
        near = self._order(vectors)
        post = np.argsort(near.ravel(), kind="stable")
        self.vector, self.place = post // prefix, post % prefix
        self.ends = np.searchsorted(near.ravel()[post], np.arange(len(pivots) + 1))

    def _order(self, x: np.ndarray) -> np.ndarray:
        far = (self.pivots ** 2).sum(axis=1) - 2 * x @ self.pivots.T
        return np.argsort(far, axis=1, kind="stable")[:, : self.prefix]

    def search(self, query: np.ndarray, share: float, least: int) -> np.ndarray:
        """The vectors whose pivot orders are closest to the query's, ties to the earlier."""
        saved = np.zeros(len(self.vectors))  # footrule distance below that of disjoint orders
        for place, pivot in enumerate(self._order(query[None])[0]):
            at = slice(self.ends[pivot], self.ends[pivot + 1])
            there = self.place[at]
            saved[self.vector[at]] += 2 * self.prefix - place - there - np.abs(place - there)
        return np.argsort(-saved, kind="stable")[: max(least, math.ceil(share * len(saved)))]


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10, pivots: int = 256,
                    prefix: int = 64, share: float = 0.2, segment: int = 8192,
                    block: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Queries are the rows whose id is
    divisible by ``every``; a query is not its own neighbour.  The score is the
    Euclidean distance in double precision, ties go to the smaller id.  Vectors that
    are null, zero, of another length than most, or that hold null or non-finite
    components take no part.  Each task gets about ``segment`` vectors and at most
    about ``block`` queries; ``share`` of a segment is compared exactly.
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")) \
        .where(F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
               & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).checkpoint()
    widths = v.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    width = widths[0]["width"] if widths else 0
    v = v.where(F.size("v") == width)
    n, queries = v.count(), v.where(F.col("vec_id") % every == 0).count()
    chosen = v.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    centre = np.array([r.v for r in chosen]).reshape(len(chosen), width)
    segments, blocks = math.ceil(n / segment) or 1, math.ceil(queries / block) or 1
    hashed = F.xxhash64("vec_id", F.lit(1))
    rows = v.select(F.pmod(hashed, F.lit(segments)).alias("segment"),
                    F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                    F.lit(False).alias("asks"), "vec_id", "v")
    asked = v.where(F.col("vec_id") % every == 0).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(segments - 1).cast("bigint"))).alias("segment"),
        F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("asks"), "vec_id", "v")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        data = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        own, found = ids[~asks], []
        if len(own):
            index = Segment(data[~asks], centre, min(prefix, len(centre)))
            for query, vector in zip(ids[asks].tolist(), data[asks], strict=True):
                near = index.search(vector, share, k + 1)
                near = near[own[near] != query]
                far = np.sqrt(((index.vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((own[near], far))[:k]
                found += zip([query] * len(best), own[near[best]].tolist(), far[best].tolist(), strict=True)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    near = rows.union(asked).groupBy("segment", "block") \
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
