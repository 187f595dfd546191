"""Shared machinery of the stream jobs: the source, the epoch log and versions."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vetted.operators.joblog import log_entries


def file_stream(spark: SparkSession, source_dir: str, schema: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over Parquet files landing in ``source_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


class EpochLog:
    """Committed micro-batches and the table versions they produced."""

    SCHEMA = "epoch bigint, kind string, path string, committed_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_epochs"

    def entries(self) -> list:
        return log_entries(self.spark, self.path, self.SCHEMA, "epoch", "committed_at")

    def committed(self, epoch: int) -> bool:
        return any(e["epoch"] == epoch for e in self.entries())

    def latest(self, kind: str) -> str | None:
        paths = [e["path"] for e in self.entries() if e["kind"] == kind]
        return paths[-1] if paths else None

    def all_paths(self, kind: str) -> list[str]:
        return [e["path"] for e in self.entries() if e["kind"] == kind]

    def commit(self, epoch: int, paths: dict[str, str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(epoch, k, v, now) for k, v in paths.items()]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.path)


def new_path(root: str, kind: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{kind}/e{epoch:08d}-{uuid.uuid4().hex[:8]}"


def run_available(stream: DataFrame, checkpoint: str,
                  batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop (resumable via the checkpoint)."""
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def stream_refresh(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None],
                   checkpoint: str) -> None:
    """Feed an incremental model from a stream: ``apply_batch(batch, epoch)`` runs for
    each micro-batch of what is available now; it must be idempotent per epoch."""
    run_available(stream, checkpoint, apply_batch)
