"""Customer attribute history from the change feed: by time, by column, and
replayed batch by batch as the scheduled job applies it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.operators import audits as A
from vetted.operators.dedup import asc, first_per_key
from vetted.operators.history import replay_by_column, scd2_by_column, scd2_by_time
from vetted.operators.joblog import log_entries
from vetted.operators.publish import new_version_path, write_table
from vetted.plans.common import raw
from vetted.operators.audits import AuditFailed
from vetted.session import new_workspace

BY_TIME_COLUMNS = ("customer_tier", "region", "email", "is_active")
TRACKED = ("customer_tier", "region")
HISTORY_SCHEMA = ("customer_id bigint, customer_tier string, region string, "
                  "valid_from timestamp_ntz, valid_to timestamp_ntz")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the table at ``path`` and read it back."""
    version = write_table(df, new_version_path(path))
    return spark.read.parquet(version)


def assert_one_open_version(history: DataFrame, entity: str = "customer_id") -> DataFrame:
    """Blocking audit of a written history: at most one open version per entity."""
    report = A.run_audits(history.where(F.col("valid_to").isNull()),
                          [A.unique_values("one_open_version", entity)]).first()
    if not report["passed"]:
        raise AuditFailed(f"{report['violations']} entities have more than one open version")
    return history


def customer_history_by_time(spark: SparkSession, base: str,
                             workspace: str | None = None) -> DataFrame:
    """Type 2 history opening a version at every newer update time; written and read back."""
    feed = raw(spark, base, "customer_updates")
    hist = scd2_by_time(feed, "customer_id", "updated_at", BY_TIME_COLUMNS)
    ws = workspace or new_workspace(spark, "history")
    return assert_one_open_version(_write_and_read(spark, hist, f"{ws}/customer_history_by_time"))


def customer_history_by_column(spark: SparkSession, base: str,
                               workspace: str | None = None) -> DataFrame:
    """Type 2 history of tier and region, opening a version only on a change."""
    feed = raw(spark, base, "customer_updates")
    hist = scd2_by_column(feed, "customer_id", "updated_at", TRACKED)
    ws = workspace or new_workspace(spark, "history")
    return assert_one_open_version(_write_and_read(spark, hist, f"{ws}/customer_history_by_column"))


class ReplayLog:
    """Applied batch windows with the folders holding their results."""

    SCHEMA = "last_batch date, open_path string, closed_path string, applied_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/_applied"

    def entries(self) -> list:
        return log_entries(self.spark, self.path, self.SCHEMA, "last_batch")

    def record(self, last_batch: dt.date, open_path: str, closed_path: str) -> None:
        row = [(last_batch, open_path, closed_path,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.path)


def replay_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as batches deliver them: exact copies once; per batch, customer and
    update time the smallest (tier, region)."""
    rows = feed.select("batch_date", "customer_id", "updated_at", *TRACKED).dropDuplicates()
    return first_per_key(rows, ["batch_date", "customer_id", "updated_at"],
                         [asc(c) for c in TRACKED])


def customer_history_replay(spark: SparkSession, base: str, workspace: str | None = None,
                            batches_per_step: int = 31, stop_after: int | None = None) -> DataFrame:
    """Apply the change feed batch by batch, in load-day order, to a by-column history.

    Each step applies up to ``batches_per_step`` consecutive batches (one when
    run on schedule) in batch order, persists the versions it closed and the
    new open versions, and logs the last batch applied; a stopped job resumes
    after the last logged batch.
    """
    ws = workspace or new_workspace(spark, "replay")
    log = ReplayLog(spark, ws)
    # Stage the deduplicated feed once per run, clustered by batch so each
    # step's range filter skips the other row groups.
    staged = f"{ws}/staged-{uuid.uuid4().hex[:8]}"
    (replay_rows(raw(spark, base, "customer_updates")).withColumnRenamed("updated_at", "valid_from")
     .repartitionByRange("batch_date").sortWithinPartitions("batch_date").write.parquet(staged))
    rows = spark.read.parquet(staged)
    days = [r[0] for r in rows.select("batch_date").distinct().orderBy("batch_date").collect()]
    entries = log.entries()
    done_until = entries[-1]["last_batch"] if entries else None
    open_path = entries[-1]["open_path"] if entries else None
    pending = [d for d in days if done_until is None or d > done_until]
    empty_open = spark.createDataFrame([], "customer_id bigint, customer_tier string, "
                                           "region string, valid_from timestamp_ntz")
    steps = 0
    for i in range(0, len(pending), batches_per_step):
        if stop_after is not None and steps >= stop_after:
            break
        window = pending[i:i + batches_per_step]
        opened = spark.read.parquet(open_path) if open_path else empty_open
        batch = rows.where(F.col("batch_date").between(window[0], window[-1])) \
            .withColumn("_order", F.unix_date("batch_date").cast("bigint"))
        applied = replay_by_column(opened, batch, "customer_id", TRACKED, HISTORY_SCHEMA)
        step = f"{ws}/steps/{window[-1].isoformat()}-{uuid.uuid4().hex[:8]}"
        applied = _write_and_read(spark, applied, f"{step}/applied")
        closed_path = f"{step}/closed"
        write_table(applied.where(F.col("valid_to").isNotNull()), closed_path)
        new_open = applied.where(F.col("valid_to").isNull()).drop("valid_to")
        untouched = opened.join(new_open.select("customer_id"), "customer_id", "left_anti")
        open_path = f"{step}/open"
        write_table(untouched.unionByName(new_open), open_path)
        log.record(window[-1], open_path, closed_path)
        steps += 1
    entries = log.entries()
    if not entries:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    closed = spark.read.schema(HISTORY_SCHEMA).parquet(*[e["closed_path"] for e in entries])
    current = spark.read.parquet(entries[-1]["open_path"]).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz"))
    return closed.unionByName(current)
