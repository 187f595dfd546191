"""Daily order facts built incrementally, restated and backfilled; the current
orders table kept by upserts; and the audit reconciling them with daily sales."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, order_day
from vetted.operators import audits as A
from vetted.operators.dedup import ORDER_VERSION_ORDER, desc, first_per_key
from vetted.operators.incremental import (
    IntervalLog, LoadedTable, PartitionedTable, month_intervals, range_filter, run_intervals,
)
from vetted.plans.common import orders, raw
from vetted.plans.sales import daily_sales_model
from vetted.session import new_workspace
from vetted.sources.tables import RAW_TABLES

FACT_COLUMNS = ("fact_date", "channel", "orders", "revenue", "units")
FACT_SCHEMA = "channel string, orders bigint, revenue decimal(18,2), units bigint, fact_date date"


def order_facts(cur: DataFrame) -> DataFrame:
    """Daily order facts per channel from current orders."""
    return cur.groupBy(order_day().alias("fact_date"), clean_code("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))


def facts_for(spark: SparkSession, base: str):
    """A function computing the facts of ``[start, end)`` from the raw source."""
    def compute(start, end) -> DataFrame:
        facts = order_facts(orders(spark, base))
        return facts.where(range_filter(F.col("fact_date"), start, end))
    return compute


def fact_table(spark: SparkSession, workspace: str, name: str = "daily_order_facts") -> PartitionedTable:
    # One catalog database per workspace, named from a digest of its path.
    db = "facts_" + hashlib.sha1(workspace.encode()).hexdigest()[:12]
    return PartitionedTable(spark, f"{db}.{name}", f"{workspace}/{name}", FACT_SCHEMA,
                            "fact_date").create()


def source_day_bounds(spark: SparkSession, base: str) -> tuple[dt.date, dt.date]:
    """Earliest and latest order day in the source (one small aggregate)."""
    r = raw(spark, base, "raw_orders").agg(F.min(order_day()).alias("lo"),
                                           F.max(order_day()).alias("hi")).first()
    return r["lo"], r["hi"]


def restate(spark: SparkSession, base: str, table: PartitionedTable, start=None,
            end=None) -> DataFrame:
    """Recompute ``[start, end)`` into the stored table; missing bounds span the source."""
    if start is None or end is None:
        lo, hi = source_day_bounds(spark, base)
        start = start or lo
        end = end or (hi + dt.timedelta(days=1))
    table.replace_range(facts_for(spark, base)(start, end), start, end)
    return table.read().select(*FACT_COLUMNS)


def order_restatement(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Restate daily order facts; with no bounds, the full history from the earliest day."""
    table = fact_table(spark, new_workspace(spark, "restate"))
    return restate(spark, base, table, start, end)


def order_facts_by_time_range(spark: SparkSession, base: str, start="2025-06-01",
                              end="2025-07-01") -> DataFrame:
    """Build the stored facts, then recompute one interval and replace only that interval."""
    table = fact_table(spark, new_workspace(spark, "facts"))
    restate(spark, base, table)
    table.replace_range(facts_for(spark, base)(start, end), start, end)
    return table.read().select(*FACT_COLUMNS)


def backfill_by_interval(spark: SparkSession, base: str, workspace: str | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """Backfill the facts month by month from the earliest source day, resumably."""
    ws = workspace or new_workspace(spark, "backfill")
    table = fact_table(spark, ws)
    log = IntervalLog(spark, f"{ws}/_intervals")
    for r in log.completed():  # re-register what a stopped run already wrote
        table.register_run(r["run_path"], r["interval_start"].isoformat(),
                           r["interval_end"].isoformat())
    lo, hi = source_day_bounds(spark, base)
    # The run stages the source facts once (a lineage cut in the shared
    # folder), clustered by day; every interval then reads only its slice.
    staged = f"{ws}/_staged/{uuid.uuid4().hex[:8]}"
    (order_facts(orders(spark, base)).repartitionByRange("fact_date")
     .sortWithinPartitions("fact_date").write.parquet(staged))
    facts = spark.read.parquet(staged)

    def compute(start, end) -> DataFrame:
        return facts.where(range_filter(F.col("fact_date"), start, end))

    run_intervals(table, log, compute, month_intervals(lo, hi), stop_after)
    return table.read().select(*FACT_COLUMNS)


# ---------------------------------------------------------------- upserts

ORDER_COLUMNS = RAW_TABLES["raw_orders"]


def current_by_last_load(raw_orders: DataFrame) -> DataFrame:
    """The state reached by applying every load day's batch in order, in one pass:
    per order, its version from the last load day, resolved inside that day."""
    d = raw_orders.withColumn("_load_day", F.to_date("loaded_at"))
    return first_per_key(d, ["order_id"], [desc("_load_day"), *ORDER_VERSION_ORDER]) \
        .drop("_load_day")


def orders_current_upsert(spark: SparkSession, base: str, workspace: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Merge each load day's order versions into the current orders table, in day order.

    Every load day is a version of the table, and the previous one stays readable
    until the day is complete.  A stopped run continues with the first day not
    applied; ``stop_after`` ends a run after so many days.
    """
    ws = workspace or new_workspace(spark, "upsert")
    table = LoadedTable(spark, f"{ws}/orders_current", ORDER_COLUMNS, ["order_id"])
    rows, last = raw(spark, base, "raw_orders"), table.last_day()
    if last is not None:  # a range on the stored column, which reaches the Parquet scan
        rows = rows.where(F.col("loaded_at") >= F.lit(f"{last} 00:00:00").cast("timestamp_ntz"))
    table.apply(rows, F.to_date("loaded_at"), ORDER_VERSION_ORDER, stop_after)
    return table.current()


def audit_revenue_reconcile(spark: SparkSession, base: str, tolerance: float = 0.01) -> DataFrame:
    """Dates where daily sales revenue disagrees with the upserted current orders."""
    model = daily_sales_model(spark, base).groupBy("date").agg(
        F.sum("total_revenue").alias("revenue"))
    target = current_by_last_load(raw(spark, base, "raw_orders"))
    source = target.groupBy(order_day().cast("timestamp_ntz").alias("date")).agg(
        F.sum("amount").alias("revenue"))
    out = A.audit_reconcile(model, source, ["date"], "revenue", tolerance,
                            names=("model_revenue", "source_revenue"))
    return out.select("date", F.col("model_revenue").cast(MONEY), F.col("source_revenue").cast(MONEY),
                      F.col("difference").cast(MONEY))
