"""Star schema, calendar and partitioned layouts of the sales product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, order_day
from vetted.operators.publish import (
    materialize_managed, new_version_path, write_partitioned, write_table,
)
from vetted.plans.common import orders, raw, whole_orders
from vetted.session import new_workspace


def calendar_frame(days: DataFrame) -> DataFrame:
    """Calendar attributes of each ``day`` (ISO weeks, Monday-based week starts)."""
    d = F.col("day")
    dow = F.weekday(d) + 1  # 1 = Monday ... 7 = Sunday
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), dow.cast("int").alias("day_of_week"),
        F.weekofyear(d).alias("iso_week"), F.date_sub(d, F.weekday(d)).alias("week_start"),
        F.trunc(d, "month").alias("month_start"), (dow >= 6).alias("is_weekend"))


def order_day_span(spark: SparkSession, base: str) -> DataFrame:
    """Every day from the earliest to the latest order day, gaps included."""
    o = raw(spark, base, "raw_orders")
    bounds = o.agg(F.min(order_day()).alias("lo"), F.max(order_day()).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))


def calendar_dimension(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Managed calendar table over the span of order days."""
    ws = workspace or new_workspace(spark, "calendar")
    return materialize_managed(calendar_frame(order_day_span(spark, base)), f"{ws}/managed", "calendar")


def date_key(day) -> F.Column:
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def sales_star_schema(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Order fact table at order grain, with customer, product, date and channel dimensions.

    The dimension tables are written beside the fact table, with a report of
    fact keys missing from their dimension; the fact table is returned.
    """
    ws = workspace or new_workspace(spark, "star")
    fact = orders(spark, base).select(
        "order_id", "customer_id", "product_id", date_key(order_day()).alias("date_key"),
        clean_code("channel").alias("channel"), clean_code("status").alias("status"),
        "quantity", "amount")
    fact_path = write_table(fact, new_version_path(f"{ws}/fact_orders"))
    fact = spark.read.parquet(fact_path)
    customers = raw(spark, base, "raw_customers").dropDuplicates(["customer_id"])
    products = raw(spark, base, "raw_products").dropDuplicates(["product_id"])
    span = fact.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).select(
        F.to_date(F.col("lo").cast("string"), "yyyyMMdd").alias("lo"),
        F.to_date(F.col("hi").cast("string"), "yyyyMMdd").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dates = calendar_frame(days).withColumn("date_key", date_key(F.col("day")))
    channels = fact.select("channel").where(F.col("channel").isNotNull()).distinct()
    dims = {"dim_customers": (customers, "customer_id"), "dim_products": (products, "product_id"),
            "dim_dates": (dates, "date_key"), "dim_channels": (channels, "channel")}
    report = None
    for name, (dim, key) in dims.items():
        path = write_table(dim, new_version_path(f"{ws}/{name}"))
        keys = spark.read.parquet(path).select(key)
        missing = (fact.where(F.col(key).isNotNull()).select(key).distinct()
                   .join(keys, key, "left_anti")
                   .agg(F.lit(name).alias("dimension"), F.count(F.lit(1)).alias("missing_keys")))
        report = missing if report is None else report.unionByName(missing)
    write_table(report, new_version_path(f"{ws}/missing_dimension_keys"))
    return fact


ORDER_DESCRIPTIONS = {
    "order_id": "Natural key of the order",
    "customer_id": "Buyer, refers to the customer master",
    "product_id": "Product bought, refers to the product catalogue",
    "order_date": "Calendar day of the order",
    "order_ts": "When the order was placed (UTC wall clock)",
    "status": "Order status as exported",
    "channel": "Sales channel as exported",
    "currency": "Currency code as exported",
    "quantity": "Units ordered",
    "amount": "Order value; negative for refunds",
    "notes": "Free-text remarks",
    "updated_at": "Time of this version of the order",
    "loaded_at": "Time this version arrived",
    "order_month": "First day of the order's month; the partition of the row",
}


def partitioned_order_write(spark: SparkSession, base: str, workspace: str | None = None,
                            partitions: int | None = None) -> DataFrame:
    """Current orders written partitioned by order month and clustered by customer.

    Rows are range-partitioned on (order_month, customer_id, order_id), so a busy
    month or customer is split over several tasks, and sorted inside each file.
    Every column carries its description in the schema metadata.
    """
    ws = workspace or new_workspace(spark, "orders-by-month")
    cur = whole_orders(spark, base).withColumn("order_month", F.trunc(order_day(), "month"))
    return write_partitioned(cur, new_version_path(f"{ws}/orders_by_month"), ["order_month"],
                             ["customer_id", "order_id"], ORDER_DESCRIPTIONS, partitions)
