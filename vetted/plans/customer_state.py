"""Orders seen with what was true when they were placed, not with today's master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, month_start
from vetted.operators.asof import as_of_join
from vetted.operators.dedup import asc, desc, first_per_key
from vetted.operators.history import dedupe_feed, neighbours
from vetted.operators.publish import materialize_full
from vetted.operators.windows import running_by_entity
from vetted.plans.common import orders, raw
from vetted.session import new_workspace


def orders_with_customer_as_of(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Fact table of current orders with the customer tier and region at the time of the order."""
    changes = dedupe_feed(raw(spark, base, "customer_updates").select(
        "customer_id", "updated_at", "customer_tier", "region"), "customer_id", "updated_at", ["customer_tier", "region"])
    versions = changes.select("customer_id", F.col("updated_at").alias("customer_valid_from"),
                              clean_code("customer_tier").alias("customer_tier"), clean_code("region").alias("region"))
    facts = as_of_join(orders(spark, base, "order_id", "customer_id", "order_ts", "amount"), versions, "customer_id",
                       "order_ts", "customer_valid_from", ["customer_tier", "region", "customer_valid_from"])
    return materialize_full(facts, f"{workspace or new_workspace(spark, 'order-facts')}/orders_with_customer")


def subscriber_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue, orders and buyers, apart for customers with an active subscription at the order.

    A customer's accounts are one timeline: every change of an account's state adds to or takes
    from the number of active accounts, so an order looks up one number however many accounts
    its customer has.
    """
    state = first_per_key(raw(spark, base, "subscriptions").select("account_id", "snapshot_ts", "seats", "arr", "status"),
                          ["account_id", "snapshot_ts"],
                          [desc("seats", nulls_first=True), desc("arr", nulls_first=True), asc("status")])
    state = state.join(raw(spark, base, "accounts").select("account_id", "customer_id"), "account_id") \
        .where("customer_id IS NOT NULL")
    active = F.coalesce(clean_code("status") == "active", F.lit(False)).cast("int")
    steps = neighbours(state.select("account_id", "customer_id", "snapshot_ts", active.alias("active")),
                       "account_id", "snapshot_ts", ["active"])
    steps = steps.select("customer_id", "snapshot_ts", (F.col("active") - F.coalesce("_prev_active", F.lit(0))).alias("step")) \
        .groupBy("customer_id", "snapshot_ts").agg(F.sum("step").alias("step")).where("step <> 0")
    counts = running_by_entity(steps.withColumn("tie", F.lit(0)), "customer_id", "snapshot_ts", "tie", "step") \
        .select("customer_id", "snapshot_ts", F.col("running").alias("active_accounts"))
    placed = as_of_join(orders(spark, base, "order_id", "customer_id", "order_ts", "amount"), counts, "customer_id",
                        "order_ts", "snapshot_ts", ["active_accounts"])
    return placed.groupBy(month_start("order_ts").alias("month"),
                          F.coalesce(F.col("active_accounts") > 0, F.lit(False)).alias("subscribed")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"))
