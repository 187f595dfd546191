"""Buyer activity over trailing windows, and how buyers of each month come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, decimal_ratio, month_start
from vetted.operators.dedup import asc
from vetted.operators.incremental import LoadedTable
from vetted.operators.rolling import SUMMARY_SCHEMA, summarise_days, trailing_windows
from vetted.plans.common import orders, raw
from vetted.session import new_workspace


def trailing_buyer_activity(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Active buyers of 7 and 28 days and the median order amount of 28, for every day.

    Load days that ``root`` does not hold yet are summarised from their own rows; all windows
    come from the stored summaries.  Late rows count on the day of their order.
    """
    stored = LoadedTable(spark, root or new_workspace(spark, "activity"), SUMMARY_SCHEMA, ["loaded_on", "day"])
    loaded, last = raw(spark, base, "raw_orders"), stored.last_day()
    if last is not None:
        loaded = loaded.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz"))
    days = summarise_days(loaded, F.to_date("loaded_at"), F.to_date("order_ts"), "customer_id", "amount")
    stored.apply(days, F.col("loaded_on"), [asc("rows")])
    windows = trailing_windows(stored.current(), (7, 28))

    def of(days: int, column: str):
        return F.max(F.when(F.col("days") == days, F.col(column)))

    return windows.groupBy("day").agg(
        of(28, "rows").alias("rows_28d"), of(7, "members").alias("buyers_7d"),
        of(28, "members").alias("buyers_28d"), of(28, "median").alias("median_amount_28d"))


def buyer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Retention and revenue per buyer, by month of first order and months since.

    Orders are reduced to one row per customer and month before anything else, so a customer
    with many orders weighs no more than others.
    """
    monthly = orders(spark, base, "customer_id", "order_ts", "amount").where("customer_id is not null") \
        .groupBy("customer_id", month_start("order_ts").alias("month")).agg(F.sum("amount").alias("revenue"))
    per_buyer = monthly.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    active = per_buyer.select("cohort_month", F.inline("months")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_buyers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    # From here on there is one row per pair of months.
    last = active.agg(F.max("month").alias("last"))
    start = active.where("month = cohort_month").select("cohort_month", F.col("active_buyers").alias("cohort_buyers"))
    every = start.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_buyers", F.posexplode(F.sequence("cohort_month", "last", F.expr("interval 1 month")))
        .alias("month_number", "month"))
    filled = every.join(active, ["cohort_month", "month"], "left").fillna(0, ["active_buyers", "revenue"])
    so_far = F.expr("sum(revenue) over (partition by cohort_month order by month_number)")
    return filled.select(
        "cohort_month", "month_number", "cohort_buyers", "active_buyers",
        decimal_ratio("active_buyers", "cohort_buyers").alias("retention"), F.col("revenue").cast(MONEY).alias("revenue"),
        decimal_ratio(so_far, "cohort_buyers", 2, 18, "decimal(24,2)", "decimal(12,0)").alias("lifetime_value"))
