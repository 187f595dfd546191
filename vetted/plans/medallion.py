"""Sales and installs built from raw through staging to analytics, audited at each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, day_of, decimal_ratio
from vetted.operators import audits as A
from vetted.operators.dedup import current_orders
from vetted.operators.publish import Layer, build_layers
from vetted.plans.common import customer_attributes, raw
from vetted.session import new_workspace

SALES_KEY = ("date", "customer_tier", "region")
REPORT = "product string, layer string, status string, table_rows bigint, violations bigint"


def daily_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and order count per day, customer tier and region; orders meet customers pre-summed."""
    per_customer = orders.groupBy(day_of("order_ts").alias("date"), "customer_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return per_customer.join(customers.select("customer_id", "customer_tier", "region"), "customer_id", "left") \
        .groupBy(*SALES_KEY).agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").alias("orders"))


def success_by_release(installs: DataFrame) -> DataFrame:
    """Install successes, attempts and success rate per device type, region and release."""
    sums = installs.groupBy(clean_code("device_type").alias("device_type"), clean_code("region").alias("region"),
                            "release_version").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("successful_installs", "total_installs")])
    return sums.withColumn("success_rate", decimal_ratio(F.col("successful_installs"), F.col("total_installs")))


def audited_medallion_build(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Build both products layer by layer and report which layer blocked; one never stops the other."""
    ws = workspace or new_workspace(spark, "medallion")
    customers = customer_attributes(spark, base)
    within = F.col("successful_installs") <= F.col("total_installs")
    sales = [Layer("raw", lambda orders: orders, A.not_null("keys_given", ["order_id", "order_ts"])),
             Layer("staging", current_orders, A.unique_values("one_row_per_order", "order_id")),
             Layer("analytics", lambda orders: daily_revenue(orders, customers),
                   A.unique_combination("one_row_per_key", SALES_KEY))]
    installs = [Layer("raw", lambda rows: rows, A.not_null("keys_given", ["device_id", "install_ts"])),
                Layer("staging", DataFrame.dropDuplicates, A.forall("successes_within_attempts", within)),
                Layer("analytics", success_by_release, A.forall("successes_within_attempts", within))]
    return spark.createDataFrame(
        build_layers(raw(spark, base, "raw_orders"), sales, ws, "sales")
        + build_layers(raw(spark, base, "installs"), installs, ws, "installs"), REPORT)
