"""Profiles of the product's raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import day_of, decimal_ratio
from vetted.operators import profiling as P
from vetted.operators.grain import smallest_keys
from vetted.plans.common import raw
from vetted.sources.tables import RAW_TABLES


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per table and column: type, nulls, distinct share, minimum and maximum."""
    out = None
    for name in RAW_TABLES:
        part = P.profile_table(raw(spark, base, name), name)
        out = part if out is None else out.unionByName(part)
    return out


ORDER_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def column_distribution_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top values of status and channel; histogram and quantiles of amount."""
    o = raw(spark, base, "raw_orders")
    return (P.profile_top_values(o, "status").unionByName(P.profile_top_values(o, "channel"))
            .unionByName(P.profile_histogram(o, "amount", 10))
            .unionByName(P.profile_quantiles(o, "amount", ORDER_QUANTILES)))


GRAIN_CANDIDATES = (("order_id",), ("order_id", "updated_at"), ("order_id", "loaded_at"),
                    ("customer_id", "order_ts"), ("order_id", "updated_at", "loaded_at"))


def grain_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Candidate keys of raw orders ranked by distinct share."""
    return P.profile_grain(raw(spark, base, "raw_orders"), GRAIN_CANDIDATES)


JOINS = (("orders_customers", "raw_orders", "customer_id", "raw_customers", "customer_id"),
         ("orders_products", "raw_orders", "product_id", "raw_products", "product_id"),
         ("accounts_subscriptions", "accounts", "account_id", "subscriptions", "account_id"))


def join_profile(spark: SparkSession, base: str) -> DataFrame:
    """Match rates, cardinality and output size of the product's main joins."""
    out = None
    for name, lt, lk, rt, rk in JOINS:
        part = P.profile_join(raw(spark, base, lt), raw(spark, base, rt), lk, rk, name)
        out = part if out is None else out.unionByName(part)
    return out


INFERENCE_TABLES = ("raw_orders", "raw_customers", "customer_updates", "raw_products",
                    "accounts", "subscriptions", "installs", "model_runs")


def join_key_inference(spark: SparkSession, base: str) -> DataFrame:
    """Proposed join keys between the raw tables, confirmed by value containment."""
    return P.infer_join_keys({t: raw(spark, base, t) for t in INFERENCE_TABLES})


CALIBRATION_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def threshold_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Quantile thresholds for order amount and quantity, seats and install attempts."""
    o = raw(spark, base, "raw_orders")
    return P.calibrate_thresholds({
        "raw_orders.amount": o.select("amount"),
        "raw_orders.quantity": o.select("quantity"),
        "subscriptions.seats": raw(spark, base, "subscriptions").select("seats"),
        "installs.total_installs": raw(spark, base, "installs").select("total_installs"),
    }, CALIBRATION_QUANTILES)


def approx_daily_buyers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per day (HyperLogLog), with exact row counts."""
    o = raw(spark, base, "raw_orders").where(F.col("customer_id").isNotNull())
    return o.groupBy(day_of("order_ts").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"),
        F.count(F.lit(1)).alias("rows"))


def grain_search(spark: SparkSession, base: str, share: str = "0.99") -> DataFrame:
    """Every smallest set of columns that identifies the rows of each raw table.

    Raw tables repeat some keys, so distinct combinations of ``share`` of the rows suffice.
    """
    found = smallest_keys({t: raw(spark, base, t) for t in INFERENCE_TABLES}, share)
    return found.select("table_name", "key_columns", decimal_ratio(F.col("distinct_rows"), F.col("rows"))
                        .alias("distinct_share"), "null_rows")
