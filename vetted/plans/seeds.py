"""Seeded region targets and the revenue-versus-target report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, decimal_ratio, order_day
from vetted.operators.dedup import desc, first_per_key
from vetted.plans.common import customer_attributes, orders, raw
from vetted.operators.publish import new_version_path
from vetted.session import new_workspace
from vetted.sources.seeds import SeedColumn, read_seed, write_seed_file

REGION_TARGETS = "region_targets.csv"
REGION_TARGET_COLUMNS = [
    SeedColumn("region", "string", None),
    SeedColumn("month", "date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    SeedColumn("target_revenue", "decimal(18,2)", r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"),
]


def seed_load(spark: SparkSession, base: str, file_name: str = REGION_TARGETS,
              workspace: str | None = None) -> DataFrame:
    """Write the region targets seed as a CSV file, check its header and load it typed."""
    ws = workspace or new_workspace(spark, "seeds")
    lines = (raw(spark, base, "seed_lines").where(F.col("file_name") == file_name)
             .dropDuplicates(["file_name", "line_no"]))
    path = write_seed_file(lines, new_version_path(f"{ws}/seeds/{file_name}"))
    return read_seed(spark, path, REGION_TARGET_COLUMNS,
                     new_version_path(f"{ws}/quarantine/{file_name}"))


def revenue_vs_target(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per region against the seeded targets (last line wins)."""
    targets = seed_load(spark, base).withColumn("region", clean_code("region"))
    targets = first_per_key(targets, ["region", "month"], [desc("line_no")]) \
        .select("region", "month", "target_revenue")
    cur = orders(spark, base)
    per_customer = cur.groupBy(F.trunc(order_day(), "month").alias("month"), "customer_id") \
        .agg(F.sum("amount").alias("revenue"))
    regions = customer_attributes(spark, base).select("customer_id", "region")
    revenue = (per_customer.join(regions, "customer_id", "inner").where(F.col("region").isNotNull())
               .groupBy("region", "month").agg(F.sum("revenue").alias("revenue")))
    j = revenue.join(targets, ["region", "month"], "full")
    attainment = decimal_ratio(F.col("revenue"), F.col("target_revenue"), 4, 10, "decimal(28,2)")
    return j.select("region", "month", F.col("revenue").cast(MONEY).alias("revenue"),
                    "target_revenue", attainment.alias("attainment"),
                    F.when(attainment.isNotNull(), F.col("revenue") >= F.col("target_revenue"))
                    .alias("met"))
