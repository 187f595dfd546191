"""What late and revised order rows change: the history of orders and restated revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, month_start
from vetted.operators.dedup import ORDER_VERSION_ORDER, asc, desc, ranked_row
from vetted.operators.version_history import VersionHistory
from vetted.plans.common import raw
from vetted.session import new_workspace

_VERSION = "order_id bigint, status string, amount decimal(18,2), updated_at timestamp_ntz, loaded_at timestamp_ntz"


def order_history_merge(spark: SparkSession, base: str, workspace: str | None = None,
                        days_at_once: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Type 2 history of orders, kept current by merging the load days that it does not hold yet.

    A run takes in all waiting days together, or ``days_at_once``, and goes on where an earlier
    one stopped; ``stop_after`` ends it after so many merges.  The last merged day is merged
    again, since more of its rows may have arrived.
    """
    history = VersionHistory(spark, f"{workspace or new_workspace(spark, 'order-history')}/orders", _VERSION,
                             "order_id", "updated_at", [desc("loaded_at"), asc("status"), asc("amount")])
    rows, last = raw(spark, base, "raw_orders"), history.merged_through()
    if last is not None:
        rows = rows.where(F.col("loaded_at") >= F.lit(f"{last} 00:00:00").cast("timestamp_ntz"))
    days = [r[0] for r in rows.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").collect()]
    size = days_at_once or max(len(days), 1)
    for start in range(0, len(days), size)[:stop_after]:
        first, through = days[start], days[start: start + size][-1]
        after = through + dt.timedelta(days=1)
        history.merge(rows.where((F.col("loaded_at") >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz"))
                                 & (F.col("loaded_at") < F.lit(f"{after} 00:00:00").cast("timestamp_ntz"))), through)
    return history.current().select("order_id", "status", "amount", F.col("updated_at").alias("valid_from"), "valid_to")


def revenue_restatement_report(spark: SparkSession, base: str) -> DataFrame:
    """Each month's revenue as known at its close and as known now.

    An order's rows are first reduced to the best of each load month.  A running minimum
    then gives the row that held from one load month to the next, so every order has a few
    states with a span, and the one that spans its own month's close is what was reported.
    """
    rows = raw(spark, base, "raw_orders")
    # The columns before order_ts may decide which of two tied rows holds.
    best = F.min(ranked_row(rows, ORDER_VERSION_ORDER, ["customer_id", "product_id", "order_date", "order_ts", "amount"]))
    loads = rows.groupBy("order_id", month_start("loaded_at").alias("loaded")).agg(best.alias("best"))
    order = Window.partitionBy("order_id").orderBy("loaded")
    states = loads.select(
        "order_id", "loaded", F.lead("loaded").over(order).alias("next"),
        F.min("best").over(order.rowsBetween(Window.unboundedPreceding, 0))["row"].alias("row")) \
        .select("order_id", month_start("row.order_ts").alias("month"), "row.amount", "loaded", "next")
    states = states.select(
        "order_id", "month", "amount", F.col("next").isNull().alias("now"),
        ((F.col("loaded") <= F.col("month")) & (F.col("next").isNull() | (F.col("next") > F.col("month")))).alias("closed"))

    def then(flag: str) -> Column:
        return F.max(F.when(F.col(flag), F.struct("amount"))).alias(flag)

    both = states.where("now OR closed").groupBy("order_id", "month").agg(then("now"), then("closed"))
    revised = F.col("now").isNotNull() & F.col("closed").isNotNull() & ~F.col("now.amount").eqNullSafe(F.col("closed.amount"))
    reported, current = (F.coalesce(F.sum(f"{c}.amount"), F.lit(0)).cast(MONEY) for c in ("closed", "now"))
    return both.groupBy("month").agg(
        reported.alias("reported_revenue"), current.alias("current_revenue"),
        (current - reported).cast(MONEY).alias("restated"),
        F.count_if(F.col("now").isNotNull() & F.col("closed").isNull()).alias("late_orders"),
        F.count_if(revised).alias("revised_orders"))


def order_snapshot_changes(spark: SparkSession, base: str, before: str = "2026-06-01", after: str = "2026-07-01") -> DataFrame:
    """Orders that are new or changed between the snapshots at two moments.

    Both snapshots of an order come out of one aggregate over its rows, so the table is read
    once and the snapshots are neither stored nor joined.
    """
    arrived = raw(spark, base, "raw_orders").where(F.col("loaded_at") < F.lit(after).cast("timestamp_ntz"))
    columns = arrived.columns
    version = ranked_row(arrived, ORDER_VERSION_ORDER, columns)
    known = F.col("loaded_at") < F.lit(before).cast("timestamp_ntz")
    both = arrived.groupBy("order_id").agg(F.min(version).alias("new"), F.min(F.when(known, version)).alias("old")) \
        .select("new.row", F.col("old.row").alias("old"))
    differing = F.concat_ws(",", *[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in columns])
    is_new = F.col("old").isNull()
    return both.select(F.when(is_new, "new").otherwise("changed").alias("change"),
                       F.when(~is_new, differing).alias("changed_columns"), "row.*") \
        .where("change = 'new' or changed_columns <> ''")
