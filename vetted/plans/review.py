"""Change review of the sales models: model tests, dev/prod diffs and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code
from vetted.operators.compare import check_contract, compare_to_expected, diff_tables
from vetted.plans.common import orders, raw
from vetted.plans.sales import DAILY_SALES_GRAIN, daily_sales_model
from vetted.sources.tables import table_path


def dev_prod_diff(spark: SparkSession, base: str) -> DataFrame:
    """Impact of leaving cancelled orders out of daily sales, by grain."""
    prod = daily_sales_model(spark, base)
    dev_orders = orders(spark, base).where(
        F.coalesce(clean_code("status") != "cancelled", F.lit(True)))
    dev = daily_sales_model(spark, base, dev_orders)
    d = diff_tables(dev, prod, DAILY_SALES_GRAIN, ["total_revenue", "order_count"])
    return d.select("change", *DAILY_SALES_GRAIN, "prod_total_revenue", "dev_total_revenue",
                    "prod_order_count", "dev_order_count")


def model_unit_test(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales run on every stored order row, compared with the real model."""
    expected = daily_sales_model(spark, base)
    actual = daily_sales_model(spark, base, raw(spark, base, "raw_orders"))
    return compare_to_expected(actual, expected)


ORDER_CONTRACT = (
    ("order_id", "bigint", True), ("customer_id", "bigint", True), ("order_date", "date", True),
    ("status", "string", True), ("quantity", "bigint", False), ("amount", "decimal(18,2)", True),
    ("channel", "string", False), ("discount", "decimal(18,2)", False),
)


def contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Raw orders as stored against their declared column contract."""
    stored = spark.read.parquet(table_path(base, "raw_orders"))
    return check_contract(stored, ORDER_CONTRACT)
