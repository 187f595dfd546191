"""A stored type 2 history that takes in new versions, late ones included, batch by batch.

A version is found by its key and start.  A batch meets only the stored versions of the keys
that it names; what changes there, its own versions and the neighbours whose end moves, is
written as one more set of rows.  Readers take the last row written for each version.  The
result is the same however the versions are split into batches, and a batch that comes
twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.operators.dedup import SortKey, desc, first_per_key, ranked_row
from vetted.operators.history import neighbours
from vetted.operators.joblog import log_entries


class VersionHistory:
    """Versions of ``columns`` per ``key``, each from its time ``at`` to the next one's.

    Of several rows with one key and time, the first in ``order`` holds.  ``schema`` lists
    the key, the time and all columns, those of ``order`` among them.
    """

    LOG_SCHEMA = "merge int, through date, run_path string, whole boolean, merged_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, at: str, order: Sequence[SortKey]):
        self.spark, self.root, self.key, self.at, self.order = spark, root.rstrip("/"), key, at, list(order)
        self.columns = spark.createDataFrame([], schema).columns
        self.schema = f"{schema}, valid_to timestamp_ntz, _merge int"

    def merges(self) -> list:
        """The finished merges, first to last; one that stopped midway is not among them."""
        return log_entries(self.spark, f"{self.root}/_merges", self.LOG_SCHEMA, "merge")

    def merged_through(self) -> dt.date | None:
        """The last day whose batch is merged."""
        log = self.merges()
        return log[-1]["through"] if log else None

    def _written(self) -> DataFrame:
        """All rows that readers need, replaced ones included."""
        log = self.merges()
        start = max((i for i, m in enumerate(log) if m["whole"]), default=0)
        if not log:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[m["run_path"] for m in log[start:]])

    def current(self) -> DataFrame:
        """Every version with its end; the latest of a key has none."""
        return first_per_key(self._written(), [self.key, self.at], [desc("_merge")]).drop("_merge")

    def _write(self, rows: DataFrame, merge: int, through: dt.date, whole: bool) -> None:
        path = f"{self.root}/merge-{merge}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_merge", F.lit(merge)).select(*self.columns, "valid_to", "_merge") \
            .sortWithinPartitions(self.key).write.parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(merge, through, path, whole, now)], self.LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_merges")

    def merge(self, batch: DataFrame, through: dt.date) -> None:
        """Take in the rows of one or more days, the last of which is ``through``."""
        batch = first_per_key(batch.select(*self.columns), [self.key, self.at], self.order)
        log = self.merges()
        rows = batch.withColumn("_was", F.lit(None).cast(self._state_type()))
        if log:
            named = batch.select(self.key).distinct()
            ends = named.agg(F.min(self.key), F.max(self.key)).head()
            # The range reaches the scan; stored files are sorted by key.
            near = self._written().where(F.col(self.key).between(*ends)).join(named, self.key, "left_semi")
            stored = first_per_key(near, [self.key, self.at], [desc("_merge")])
            rows = rows.unionByName(stored.withColumn("_was", self._state()).select(*self.columns, "_was"))
        rows = rows.groupBy(self.key, self.at).agg(
            F.min(ranked_row(rows, self.order, self.columns)).alias("_w"), F.max("_was").alias("_was")) \
            .select("_w.row.*", "_was")
        placed = neighbours(rows, self.key, self.at, []).withColumn("valid_to", F.col("_next_ts"))
        changed = placed.where(~self._state().eqNullSafe(F.col("_was")))
        self._write(changed, log[-1]["merge"] + 1 if log else 1, through, False)

    def _state(self) -> Column:
        return F.struct(*[F.col(c) for c in self.columns], F.col("valid_to"))

    def _state_type(self):
        return self.spark.createDataFrame([], self.schema).select(self._state().alias("s")).schema["s"].dataType

    def compact(self) -> None:
        """Write the current versions as one set of rows, so that readers skip all earlier ones."""
        log = self.merges()
        if log:
            self._write(self.current(), log[-1]["merge"] + 1, log[-1]["through"], True)
