"""The shared code-normalisation rule and its report over every code column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.macros import call, register_normalize_code
from vetted.plans.common import raw

CODE_COLUMNS = {
    "raw_orders": ("status", "channel", "currency"),
    "raw_customers": ("customer_tier", "region"),
    "accounts": ("status", "channel"),
    "subscriptions": ("plan_type",),
    "installs": ("device_type",),
}


def code_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Each raw code value with its normalised form and how many rows hold it."""
    register_normalize_code(spark)
    out = None
    for table, cols in CODE_COLUMNS.items():
        df = raw(spark, base, table)
        for c in cols:
            part = (df.groupBy(F.col(c).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                            "raw_value", call("normalize_code", "raw_value").alias("normalized_value"),
                            "rows"))
            out = part if out is None else out.unionByName(part)
    return out
