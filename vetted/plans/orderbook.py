"""Models over the order book tables (orders, line items, customers, events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, decimal_ratio, time_bucket
from vetted.operators import audits as A
from vetted.operators.joins import entity_join, semantic_join
from vetted.operators.semantic import Measure, SemanticModel, measure_count, semantic_query
from vetted.operators.audits import AuditFailed
from vetted.sources.tables import read_external

ORDERS = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
          "o_orderdate timestamp_ntz, o_orderpriority string")
CUSTOMERS = ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
             "c_mktsegment string")


def segment_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and order count per customer market segment.

    Orders are checked on their grain (``o_orderkey`` not NULL and unique)
    before anything is aggregated; prices are summed as decimals.
    """
    orders = read_external(spark, base, "orders", ORDERS)
    report = A.run_audits(orders, [A.not_null("key_not_null", ["o_orderkey"]),
                                   A.unique_values("key_unique", "o_orderkey")]).collect()
    if not all(r["passed"] for r in report):
        raise AuditFailed(f"orders grain audit failed: {report}")
    per_customer = orders.groupBy(time_bucket("o_orderdate", "month").alias("month"), "o_custkey") \
        .agg(F.sum(F.col("o_totalprice").cast(MONEY)).alias("revenue"),
             F.count(F.lit(1)).alias("orders"))
    customers = read_external(spark, base, "customer", CUSTOMERS).select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_mktsegment").alias("segment"))
    joined = entity_join(per_customer, customers, "o_custkey", "left")
    return joined.groupBy("month", "segment").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))


def order_line_flag_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Order revenue by the return flags of its line items, each order once per flag.

    Orders without line items fall in the NULL flag.  A plain join would
    count an order once per matching line.
    """
    orders = read_external(spark, base, "orders", ORDERS).select(
        F.col("o_orderkey").alias("orderkey"), F.col("o_totalprice").cast(MONEY).alias("price"))
    lines = spark.read.parquet(f"{base.rstrip('/')}/lineitem.parquet").select(
        F.col("l_orderkey").alias("orderkey"), F.col("l_returnflag").alias("returnflag"))
    return semantic_join(orders, lines, "orderkey", ["returnflag"],
                         measures={"revenue": F.sum("price").cast(MONEY),
                                   "orders": F.count(F.lit(1))})


def event_purchase_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of events that are purchases: a filtered measure over a count."""
    events = spark.read.parquet(f"{base.rstrip('/')}/events.parquet")
    model = SemanticModel(
        df=events, dimensions={"event_type": "event_type"}, time_dimensions={"ts": "ts"},
        measures={"purchases": measure_count("purchases", filters=(F.col("event_type") == "purchase",)),
                  "events": measure_count("events"),
                  "purchase_value": Measure("purchase_value", "sum", F.col("value"),
                                            filters=(F.col("event_type") == "purchase",))})
    q = semantic_query(model, ["purchases", "events", "purchase_value"],
                       time=("ts", "day", None, None))
    return q.select("day", "purchases", "events",
                    decimal_ratio(F.col("purchases"), F.col("events")).alias("purchase_rate"),
                    "purchase_value")
