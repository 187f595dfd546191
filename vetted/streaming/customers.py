"""Stream job over the landed customer change feed: by-time history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetted.operators.history import dedupe_feed, scd2_by_time
from vetted.plans.history import BY_TIME_COLUMNS
from vetted.sources.tables import RAW_TABLES
from vetted.streaming.engine import EpochLog, file_stream, new_path, run_available

FEED_SCHEMA = RAW_TABLES["customer_updates"]
STATE_SCHEMA = ("customer_id bigint, updated_at timestamp_ntz, customer_tier string, "
                "region string, email string, is_active boolean")


def customer_history_stream(spark: SparkSession, source_dir: str, root: str,
                            max_files_per_trigger: int = 1) -> DataFrame:
    """Maintain the by-time customer history from the feed read as a stream.

    The state is the deduplicated feed (one row per customer and update
    time, smallest values winning); a late change simply takes its place in
    the state and splits the version that covered it when that customer's
    history is rebuilt from the state.  Only customers present in a batch are
    rebuilt; both tables are written as new versions per batch.
    """
    log = EpochLog(spark, root)
    cols = ["customer_id", "updated_at", *BY_TIME_COLUMNS]

    def process(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        prev = log.latest("state")
        rows = batch.select(*cols)
        if prev:
            rows = spark.read.schema(STATE_SCHEMA).parquet(prev).select(*cols).unionByName(rows)
        state_path = new_path(root, "state", epoch)
        dedupe_feed(rows, "customer_id", "updated_at", BY_TIME_COLUMNS).write.parquet(state_path)
        state = spark.read.schema(STATE_SCHEMA).parquet(state_path)
        # Only customers in this batch can change; the others keep their versions.
        touched = batch.select("customer_id").distinct()
        revised = scd2_by_time(state.join(touched, "customer_id", "left_semi"),
                               "customer_id", "updated_at", BY_TIME_COLUMNS)
        prev_history = log.latest("history")
        if prev_history:
            kept = spark.read.parquet(prev_history).join(touched, "customer_id", "left_anti")
            revised = kept.unionByName(revised)
        hist_path = new_path(root, "history", epoch)
        revised.write.parquet(hist_path)
        log.commit(epoch, {"state": state_path, "history": hist_path})

    run_available(file_stream(spark, source_dir, FEED_SCHEMA, max_files_per_trigger),
                  f"{root}/_checkpoint", process)
    latest = log.latest("history")
    if latest is None:
        return spark.createDataFrame(
            [], "customer_id bigint, customer_tier string, region string, email string, "
                "is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                "is_current boolean")
    return spark.read.parquet(latest)
