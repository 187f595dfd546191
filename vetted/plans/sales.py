"""Sales models: current orders, the enriched staging view, daily sales and
the order metrics of the semantic layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, month_start, order_day
from vetted.functions.macros import register_wall_micros
from vetted.operators import audits as A
from vetted.operators.audits import AuditFailed
from vetted.operators.joins import entity_join, lookup_join, semantic_join, skew_safe_join
from vetted.operators.publish import materialize_full, publish_audited
from vetted.operators.subtotals import all_subtotals
from vetted.plans.common import customer_attributes, orders, product_categories, raw, whole_orders
from vetted.plans.models import product_models
from vetted.session import new_workspace
from vetted.sources.tables import table_path

DAILY_SALES_GRAIN = ("date", "customer_tier", "region")


def latest_order_versions(spark: SparkSession, base: str) -> DataFrame:
    """One row per order_id: its latest version, all export columns unchanged."""
    return whole_orders(spark, base)


def enrich_orders(cur: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders with cleaned codes, customer tier and region, and category."""
    o = cur.select(
        "order_id", "customer_id", "product_id",
        order_day().cast("timestamp_ntz").alias("order_date"), "order_ts",
        clean_code("status").alias("status"), clean_code("channel").alias("channel"),
        clean_code("currency").alias("currency"), "quantity", "amount")
    # Order-grain join to customers: a customer holding a large share of the
    # orders is spread over several tasks.
    o = skew_safe_join(o, customers.select("customer_id", "customer_tier", "region"),
                       "customer_id", "left", spread_by="order_id")
    o = lookup_join(o, products.select("product_id", "category"), "product_id", "left")
    return o.select("order_id", "customer_id", "product_id", "order_date", "order_ts",
                    "status", "channel", "currency", "quantity", "amount",
                    "customer_tier", "region", "category")


# The staging view in Spark SQL.  It is re-resolved from the raw files each
# time it is read, so it always reflects the inputs at read time.
# The latest version per order is the minimum of (newest update, newest load,
# then the smallest status and amount with NULLs first, then the whole row):
# a grouped aggregate that combines map-side, like the DataFrame model.
# ``wall_micros`` is registered by ``register_wall_micros``.
ORDERS_ENRICHED_VIEW_SQL = """
WITH versions AS (
  SELECT order_id, min(named_struct(
      'no_update', updated_at IS NULL, 'update_age', -wall_micros(updated_at),
      'no_load', loaded_at IS NULL, 'load_age', -wall_micros(loaded_at),
      'has_status', status IS NOT NULL, 'status', status,
      'has_amount', amount IS NOT NULL, 'amount', amount,
      'row', struct(*))) AS latest
  FROM parquet.`{raw_orders}`
  GROUP BY order_id
),
current_orders AS (SELECT latest.row.* FROM versions)
SELECT o.order_id, o.customer_id, o.product_id,
       CAST(coalesce(o.order_date, to_date(o.order_ts)) AS timestamp_ntz) AS order_date,
       o.order_ts, lower(trim(o.status)) AS status, lower(trim(o.channel)) AS channel,
       lower(trim(o.currency)) AS currency, o.quantity, o.amount,
       lower(trim(c.customer_tier)) AS customer_tier, lower(trim(c.region)) AS region,
       lower(trim(p.category)) AS category
FROM current_orders o
LEFT JOIN parquet.`{raw_customers}` c ON o.customer_id = c.customer_id
LEFT JOIN parquet.`{raw_products}` p ON o.product_id = p.product_id
"""


def orders_enriched_view(spark: SparkSession, base: str,
                         name: str = "stg_orders_enriched") -> DataFrame:
    """Register the enriched current-orders staging view and read it."""
    register_wall_micros(spark)
    sql = ORDERS_ENRICHED_VIEW_SQL.format(
        raw_orders=table_path(base, "raw_orders"),
        raw_customers=table_path(base, "raw_customers"),
        raw_products=table_path(base, "raw_products"))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


def daily_sales_frame(enriched: DataFrame) -> DataFrame:
    """Revenue and order count per day, customer tier and region."""
    return (enriched.groupBy(F.col("order_date").alias("date"), "customer_tier", "region")
            .agg(F.sum("amount").cast(MONEY).alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def daily_sales_audits() -> list[A.Audit]:
    return [A.not_null("date_not_null", ["date"]),
            A.unique_combination("grain_unique", DAILY_SALES_GRAIN),
            A.accepted_range("order_count_positive", F.col("order_count"), lo=1),
            A.number_of_rows("has_rows", 1)]


def daily_sales_model(spark: SparkSession, base: str, cur: DataFrame | None = None) -> DataFrame:
    """The daily sales result as a lazy plan (no tables written).

    ``cur`` replaces the current orders (a changed model or a test input).
    """
    cur = orders(spark, base) if cur is None else cur
    return daily_sales_frame(enrich_orders(cur, customer_attributes(spark, base),
                                           product_categories(spark, base)))


def build_daily_sales(spark: SparkSession, base: str, workspace: str,
                      env: str = "prod") -> tuple[bool, DataFrame, DataFrame]:
    """Staging table, then the gold table, audited before it is published.

    Returns ``(passed, audit_report, published)``.
    """
    enriched = enrich_orders(orders(spark, base), customer_attributes(spark, base),
                             product_categories(spark, base))
    staging = materialize_full(enriched, f"{workspace}/staging/stg_orders_enriched")
    gold = daily_sales_frame(staging)
    return publish_audited(gold, "analytics.daily_sales", daily_sales_audits(), workspace, env)


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Build, audit and publish the gold daily sales table; return it read back."""
    passed, report, published = build_daily_sales(spark, base, new_workspace(spark, "daily-sales"))
    if not passed:
        raise AuditFailed(f"daily_sales audits failed: {report.collect()}")
    return published


def publish_daily_sales(spark: SparkSession, base: str, env: str = "dev") -> DataFrame:
    """Build daily sales into a new table and publish it under its env name if audits pass."""
    passed, report, published = build_daily_sales(
        spark, base, new_workspace(spark, "publish"), env)
    if not passed:
        raise AuditFailed(f"daily_sales audits failed: {report.collect()}")
    return published


def _month_of_order() -> F.Column:
    return month_start(order_day())


def monthly_revenue_by_tier(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and order count per customer tier.

    Orders are first reduced to one row per (month, customer); only that much
    smaller set meets the customer table, so a customer holding a large share
    of the orders no longer skews the join.
    """
    cur = orders(spark, base, "customer_id", "order_date", "order_ts", "amount")
    per_customer = (cur.groupBy(_month_of_order().alias("month"), "customer_id")
                    .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    tiers = customer_attributes(spark, base).select("customer_id", "customer_tier")
    joined = entity_join(per_customer, tiers, "customer_id", "left")
    return (joined.groupBy("month", "customer_tier")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("order_count").alias("order_count")))


def active_buyers_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct buyers per month and customer region (not additive)."""
    return product_models(spark, base).query(["orders.buyers"], ["orders.order_month", "customers.region"],
                                             segments=["orders.known_buyer"]) \
        .withColumnRenamed("order_month", "month")


def average_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Mean order amount per month and channel, over orders (never a mean of means)."""
    q = product_models(spark, base).query(["orders.order_count", "orders.priced_orders", "orders.avg_amount"],
                                          ["orders.order_month", "orders.channel"])
    return q.select(F.col("order_month").alias("month"), "channel", F.col("order_count").alias("orders"),
                    "priced_orders", "avg_amount")


def order_value_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest order amount per product category."""
    q = product_models(spark, base).query(["orders.min_amount", "orders.max_amount", "orders.order_count"],
                                          ["products.category"])
    return q.select("category", "min_amount", "max_amount", F.col("order_count").alias("orders"))


def revenue_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Revenue over distinct buyers per month and region, each side aggregated first."""
    q = product_models(spark, base).query(["orders.revenue", "orders.buyers"], ["orders.order_month", "customers.region"])
    rpb = F.round(F.try_divide(F.col("revenue"), F.col("buyers").cast("decimal(20,0)")), 2)
    return q.select(F.col("order_month").alias("month"), "region", F.col("revenue").cast(MONEY).alias("revenue"), "buyers",
                    rpb.cast(MONEY).alias("revenue_per_buyer"))


def last_order_time_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """First and latest order time per customer (time measures)."""
    cur = orders(spark, base).where(F.col("customer_id").isNotNull())
    return cur.groupBy("customer_id").agg(
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"))


def refund_flag_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Whether a customer had any refund, and whether all their orders completed."""
    cur = orders(spark, base).where(F.col("customer_id").isNotNull())
    return cur.groupBy("customer_id").agg(
        F.coalesce(F.bool_or(F.col("amount") < 0), F.lit(False)).alias("has_refund"),
        F.bool_and(F.coalesce(clean_code("status") == "completed", F.lit(False)))
        .alias("all_completed"))


def segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue inside the active-customer and high-tier segments (ANDed)."""
    q = product_models(spark, base).query(["orders.revenue", "orders.order_count"], ["orders.order_month"],
                                          segments=["customers.active", "customers.high_tier"])
    return q.select(F.col("order_month").alias("month"), F.col("revenue").cast(MONEY).alias("revenue"),
                    F.col("order_count").alias("orders"))


def semantic_measure_query(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and buyers by quarter, region and tier, for active customers'
    online orders placed in the second half of 2025."""
    q = product_models(spark, base).query(
        ["orders.revenue", "orders.order_count", "orders.buyers"], ["customers.region", "customers.customer_tier"],
        "quarter", ["customers.active", "orders.online"], "2025-07-01", "2026-01-01")
    return q.select("quarter", "region", "customer_tier",
                    F.col("revenue").cast(MONEY).alias("revenue"), "order_count", "buyers")


def top_channel_per_region(spark: SparkSession, base: str) -> DataFrame:
    """For each customer region, the channel with the highest revenue (text measure)."""
    cur = orders(spark, base).select("customer_id", clean_code("channel").alias("channel"),
                                     "amount")
    regions = customer_attributes(spark, base).select("customer_id", "region")
    # Reduce to (customer, channel) before meeting the customer table.
    per_customer = cur.groupBy("customer_id", "channel").agg(F.sum("amount").alias("revenue"))
    joined = entity_join(per_customer, regions, "customer_id", "left")
    per_channel = joined.groupBy("region", "channel").agg(F.sum("revenue").alias("revenue"))
    # Largest revenue first, ties to the smallest channel; NULL channels or
    # revenues are no candidates, so a region without one gets NULL.
    candidate = F.when(F.col("channel").isNotNull() & F.col("revenue").isNotNull(),
                       F.struct((-F.col("revenue")).alias("neg_revenue"), F.col("channel")))
    top = per_channel.groupBy("region").agg(F.min(candidate).alias("_top"))
    return top.select("region", F.col("_top.channel").alias("top_channel"),
                      (-F.col("_top.neg_revenue")).cast(MONEY).alias("top_revenue"))


def fiscal_quarter_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders by fiscal quarter of a fiscal year starting 1 February."""
    from vetted.functions.columns import fiscal_quarter
    cur = orders(spark, base)
    fy, fq, qs = fiscal_quarter(order_day(), start_month=2)
    return (cur.groupBy(fy.alias("fiscal_year"), fq.alias("fiscal_quarter"), qs.alias("quarter_start"))
            .agg(F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")))


def revenue_by_account_channel(spark: SparkSession, base: str) -> DataFrame:
    """Order revenue by the channels of the buyer's accounts, once per channel.

    The bridge (customer, channel) is made distinct before the join, so an
    order meets each of its customer's channels exactly once; orders are
    reduced to one row per customer first, so the join stays small.
    """
    bridge = raw(spark, base, "accounts").select("customer_id", clean_code("channel").alias("channel"))
    return semantic_join(
        orders(spark, base), bridge, "customer_id", ["channel"],
        measures={"revenue": F.sum("revenue").cast(MONEY), "orders": F.sum("orders")},
        pre_aggregate={"revenue": F.sum("amount"), "orders": F.count(F.lit(1))})


def weekly_revenue_metric(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and order count per ISO week (starting Monday) of the order time and tier."""
    q = product_models(spark, base).query(["orders.revenue", "orders.order_count"], ["customers.customer_tier"], "week")
    return q.select("week", "customer_tier", F.col("revenue").cast(MONEY).alias("revenue"),
                    "order_count")


TASK_ORDERS = 250_000  # order versions in one task


def sales_aggregates(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Monthly revenue, orders and exact buyers for every subset of region, tier, category and channel."""
    # A task's memory follows its rows, so the tasks grow in number with the orders.
    tasks = raw(spark, base, "raw_orders").count() // TASK_ORDERS + 1
    cur = orders(spark, base, "order_id", "customer_id", "product_id", "order_ts", "channel", "amount")
    per_buyer = cur.join(product_categories(spark, base).select("product_id", "category"), "product_id", "left") \
        .select(month_start("order_ts").alias("month"), "customer_id", "category", clean_code("channel").alias("channel"), "amount") \
        .repartition(tasks, "month", "customer_id").groupBy("month", "customer_id", "category", "channel") \
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    buyers = customer_attributes(spark, base).select("customer_id", "region", "customer_tier")
    rows = per_buyer.repartition(tasks, "customer_id").join(buyers.repartition(tasks, "customer_id"), "customer_id", "left")
    out = all_subtotals(rows, "month", "customer_id", ["region", "customer_tier"], ["category", "channel"],
                        ["revenue", "orders"], "buyers")
    return materialize_full(out.withColumn("revenue", F.col("revenue").cast(MONEY)),
                            f"{workspace or new_workspace(spark, 'aggregates')}/sales_aggregates")


def region_revenue_and_arr(spark: SparkSession, base: str) -> DataFrame:
    """Monthly order revenue beside recurring revenue at month end, per customer region."""
    q = product_models(spark, base).query(["orders.revenue", "subscriptions.total_arr"], ["customers.region"], "month")
    return q.select("month", "region", F.col("revenue").cast(MONEY), F.col("total_arr").cast(MONEY))
