"""Customer scoring and window models over current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, micros_between
from vetted.operators.joins import threshold_bucket
from vetted.operators.windows import ntile_score, preview, running_by_entity
from vetted.plans.common import orders, raw


def customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Spend and current-order count per non-null customer."""
    cur = orders(spark, base).where(F.col("customer_id").isNotNull())
    return cur.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("spend"),
                                          F.count(F.lit(1)).alias("orders"))


def customer_spend_quintile(spark: SparkSession, base: str) -> DataFrame:
    """Spend quintile over all customers (1 = top), repeatable through a unique tie-break."""
    spend = customer_spend(spark, base).where(F.col("spend").isNotNull()).drop("orders")
    return ntile_score(spend, 5, [F.col("spend").desc(), F.col("customer_id").asc()],
                       name="spend_quintile").select("customer_id", "spend", "spend_quintile")


def customer_spend_band(spark: SparkSession, base: str) -> DataFrame:
    """Spend band of each customer from the score band lookup."""
    spend = customer_spend(spark, base).drop("orders")
    bands = raw(spark, base, "score_bands")
    scored = threshold_bucket(spend, "spend", bands, "lo", "hi",
                              prefer=[F.col("lo").desc(), F.col("band_id").asc()])
    return scored.select("customer_id", "spend", "band_id", "band_name")


def customer_order_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each order's position in its customer's history, gap to the previous order
    and running spend."""
    cur = orders(spark, base).where(F.col("customer_id").isNotNull()) \
        .select("order_id", "customer_id", "order_ts", "amount")
    seq = running_by_entity(cur, "customer_id", "order_ts", "order_id", "amount")
    gap = micros_between(F.col("prev_ts"), F.col("order_ts")) / F.lit(8.64e10)
    return seq.select("order_id", "customer_id", "order_ts", F.col("seq").alias("order_seq"),
                      F.col("prev_ts").alias("prev_order_ts"),
                      gap.cast("double").alias("days_since_prev"),
                      F.col("running").cast(MONEY).alias("running_spend"))


def top_customers_by_revenue(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The top ``k`` customers by revenue (ties to the smaller id), ranked."""
    spend = customer_spend(spark, base).where(F.col("spend").isNotNull())
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    top = preview(spend, k, order)
    # The ranking window sees only the k rows of the preview.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", F.col("spend").alias("revenue"), "orders")
