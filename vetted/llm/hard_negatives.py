"""Hard negatives: rows of another label that score close below a positive, found exactly.

All rows are dealt over tasks, and every anchor visits each of them.  A task looks for
pairs above a threshold as L2AP does.  Its index leaves out the dimensions whose norms
alone cannot lift a pair to the threshold.  Scores are added up over the indexed ones, and
pairs that the remaining norms cannot lift are dropped before the rest is added.  The
threshold starts high and is lowered until an anchor's windows are full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Thresholds as shares of the best score that a window allows; then its lower end.
_SHARES = (0.95, 0.9, 0.8, 0.6, 0.4, -np.inf)
_TOGETHER = 128  # anchors compared at once
_PART = 65_536  # rows of a task


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; components that one lacks are 0."""
    ends = vectors.offsets.to_numpy().astype(np.int64)
    size = np.diff(ends)
    row = np.repeat(np.arange(len(size)), size)
    out = np.zeros((len(size), width))
    out[row, np.arange(len(row)) - (ends[:-1] - ends[0])[row]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class ThresholdIndex:
    """Finds rows whose inner product with an anchor reaches a threshold, without missing any."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.argsort((vectors ** 2).sum(axis=0), kind="stable")  # the strongest dimensions last
        self.vectors = np.ascontiguousarray(vectors[:, self.order])
        self.norms = self._norms(self.vectors)
        self.most = self.norms.max(axis=0, initial=0)

    @staticmethod
    def _norms(x: np.ndarray) -> np.ndarray:
        """Norms of each row's first 0, 1, 2 ... components, with room for rounding."""
        return np.sqrt(np.cumsum(np.pad(x ** 2, ((0, 0), (1, 0))), axis=1)) * (1 + 1e-9)

    def pairs(self, anchors: np.ndarray, least: np.ndarray, allowed: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all ``allowed`` pairs with a score of ``least`` or more."""
        norms = self._norms(anchors)
        skip = max(0, int((norms * self.most < least[:, None]).sum(axis=1).min()) - 1)
        score = anchors[:, skip:] @ self.vectors[:, skip:].T
        open_ = allowed & (score + np.outer(norms[:, skip], self.norms[:, skip]) >= least[:, None])
        if skip:
            some, rows = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            score[np.ix_(some, rows)] += anchors[some, :skip] @ self.vectors[rows, :skip].T
        anchor, row = np.nonzero(open_ & (score >= least[:, None]))
        return anchor, row, score[anchor, row]

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray,
             high: np.ndarray, same: bool, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Anchor, window, row and score of the first ``k`` rows in each window of each anchor.

        A window holds the scores from ``low`` to ``high``; one that is not a number is empty.
        """
        anchors = anchors[:, self.order]
        left = np.flatnonzero(~np.isnan(high).all(axis=1))
        top = np.fmin(high, (np.sqrt((anchors ** 2).sum(axis=1)) * self.most[-1] + 1)[:, None])
        for share in _SHARES:
            if not len(left):
                return
            least = np.maximum(np.where(top[left] > 0, share * top[left], -np.inf), low[left])
            allowed = (labels[left, None] == self.labels) == same
            allowed &= ids[left, None] != self.ids
            anchor, row, score = self.pairs(anchors[left], np.nanmin(least, axis=1), allowed)
            order = np.lexsort((self.ids[row], -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            full, found = np.ones(len(left), bool), []
            for w in range(high.shape[1]):
                inside = np.flatnonzero((score <= high[left[anchor], w]) & (score >= low[left[anchor], w]))
                of = anchor[inside]
                count = np.bincount(of, minlength=len(left))
                first = inside[np.arange(len(of)) - (np.cumsum(count) - count)[of] < k]
                found.append((anchor[first], np.full(len(first), w), row[first], score[first]))
                full &= (count >= k) | np.isnan(high[left, w]) | (np.nanmin(least, axis=1) <= low[left, w])
            for of, w, at, value in found:
                done = full[of]
                yield left[of[done]], w[done], at[done], value[done]
            left = left[~full]


def _searching(width: int, same: bool, k: int) -> Callable:
    """Function for one part's rows, followed by the anchors that visit it."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, index = None, [], None
        for batch in batches:
            parts = batch.column("part").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(parts)], strict=True):
                if parts[start:end].size == 0:
                    continue
                rows = batch.slice(start, end - start)
                own = (rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(),
                       _matrix(rows.column("v"), width))
                if parts[start] != part:
                    part, held, index = parts[start], [], None
                if not asks[start]:
                    held.append(own)
                    continue
                if index is None:
                    if not held:
                        continue
                    index, held = ThresholdIndex(*(np.concatenate(x) for x in zip(*held, strict=True))), []
                low, high = (np.array(rows.column(c).to_pylist(), float).reshape(len(rows), -1) for c in ("low", "high"))
                for at in range(0, len(rows), _TOGETHER):
                    cut = slice(at, at + _TOGETHER)
                    for anchor, w, row, score in index.best(*(x[cut] for x in (*own, low, high)), same, k):
                        yield pa.record_batch([pa.array(own[0][cut][anchor]), pa.array(w.astype(np.int32)),
                                               pa.array(index.ids[row]), pa.array(score.astype(np.int64))],
                                              ["anchor_id", "w", "vec_id", "score"])

    return search


def _first_partners(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id, w, vec_id, score, rank``: the first ``k`` rows in each window of each anchor.

    ``anchors`` has the columns of ``rows`` and the windows' ends, ``low`` and ``high``.
    """
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width")).head()
    parts = max(math.ceil(size["n"] / _PART), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ends = [F.lit(None).cast("array<double>").alias(c) for c in ("low", "high")]
    held = rows.select(F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)).cast("int").alias("part"),
                       F.lit(False).alias("asks"), "vec_id", "label", "v", *ends)
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                           F.lit(True).alias("asks"), "vec_id", "label", "v", "low", "high")
    found = held.union(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks") \
        .mapInArrow(_searching(size["width"] or 0, same, k), "anchor_id bigint, w int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "w").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, k: int = 5, positives: int = 5,
                   share: tuple[int, int] = (80, 100)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``, whose components are whole
    numbers; scores are inner products, exact below 2**53.  Anchors are the rows for which
    ``anchor`` holds.  An anchor's positives are the ``positives`` rows of its label with the
    highest scores, and each positive's negatives the first ``k`` rows of other labels whose
    score is at least ``share[0] / share[1]`` of the positive's and not above it.  Ties go to the
    smaller id.  Rows with a null id, label, vector or component take no part; components that
    a shorter vector lacks count as 0.  Repeated rows are partners of their own, but never of
    their own id, and one anchor.  An anchor without positives or negatives has no row.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("label", F.xxhash64("label")).checkpoint()
    anchors = rows.where(anchor).dropDuplicates(["vec_id"])

    def ends(low: Column, high: Column) -> list[Column]:
        return [low.cast("array<double>").alias("low"), high.cast("array<double>").alias("high")]

    everything = [F.array(F.lit(x)) for x in (float("-inf"), float("inf"))]
    liked = _first_partners(rows, anchors.select("*", *ends(*everything)), True, positives).checkpoint()
    windows = liked.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("likes"))
    score = F.transform("likes", lambda x: x["score"])
    full = F.concat(score, F.array_repeat(F.lit(None).cast("bigint"), F.lit(positives) - F.size("likes")))
    lowest = F.transform(full, lambda x: F.ceil(x * share[0] / share[1]))
    asked = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select(
        "vec_id", "label", "v", *ends(lowest, full))
    found = _first_partners(rows, asked, False, k)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        liked.select("anchor_id", (F.col("rank") - 1).alias("w"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["anchor_id", "w"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
