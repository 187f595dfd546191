"""Inputs shared by the product's models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code
from vetted.operators.dedup import current_orders
from vetted.sources.tables import read_external


def raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_external(spark, base, name)


#: Order columns that reports use; the free-text notes are read only where they are returned.
REPORT_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "order_ts", "status", "channel",
                  "currency", "quantity", "amount", "updated_at", "loaded_at")


def orders(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Current orders: ``columns`` of each order's latest version, all but the notes by default."""
    return current_orders(raw(spark, base, "raw_orders"), columns or REPORT_COLUMNS)


def whole_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current orders with every column of the export."""
    return current_orders(raw(spark, base, "raw_orders"))


def customer_attributes(spark: SparkSession, base: str) -> DataFrame:
    """customer_id with cleaned tier and region, plus the active flag."""
    return raw(spark, base, "raw_customers").select(
        "customer_id",
        clean_code("customer_tier").alias("customer_tier"),
        clean_code("region").alias("region"),
        F.col("is_active"))


def product_categories(spark: SparkSession, base: str) -> DataFrame:
    return raw(spark, base, "raw_products").select(
        "product_id", clean_code("category").alias("category"), "list_price")
