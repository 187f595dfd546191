"""External tables: read a table owned elsewhere with its declared column types.

A model never writes an external table.  Its columns are either declared
(``columns``) or captured from the table as stored.  Reading through the
declared schema keeps the column order and types stable for every consumer
while Spark still prunes columns and pushes filters to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of the raw inputs of the sales and subscription product.
RAW_TABLES: dict[str, str] = {
    "raw_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, order_date date, "
        "order_ts timestamp_ntz, status string, channel string, currency string, "
        "quantity int, amount decimal(18,2), notes string, updated_at timestamp_ntz, "
        "loaded_at timestamp_ntz"),
    "raw_customers": (
        "customer_id bigint, customer_name string, email string, customer_tier string, "
        "region string, country string, signup_date date, is_active boolean, "
        "updated_at timestamp_ntz"),
    "customer_updates": (
        "customer_id bigint, customer_tier string, region string, email string, "
        "is_active boolean, updated_at timestamp_ntz, batch_date date"),
    "raw_products": (
        "product_id bigint, sku string, product_name string, category string, "
        "subcategory string, list_price decimal(18,2), is_active boolean, "
        "launched_at timestamp_ntz"),
    "accounts": (
        "account_id bigint, site string, customer_no string, status string, "
        "order_flag string, channel string, customer_id bigint, opened_at timestamp_ntz"),
    "subscriptions": (
        "account_id bigint, snapshot_ts timestamp_ntz, plan_type string, status string, "
        "seats int, arr decimal(18,2), start_date timestamp_ntz"),
    "installs": (
        "device_id bigint, device_type string, region string, release_version string, "
        "install_ts timestamp_ntz, successful_installs bigint, total_installs bigint"),
    "model_runs": (
        "run_id bigint, model_name string, interval_start date, scheduled_at timestamp_ntz, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "rows_written bigint, audit_failures int"),
    "score_bands": "band_id bigint, band_name string, lo double, hi double",
    "seed_lines": "file_name string, line_no int, line string",
}

# Tables whose size does not grow with the business; safe to broadcast after a check.
LOOKUP_TABLES = ("raw_products", "score_bands", "seed_lines")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def read_external(spark: SparkSession, base: str, name: str,
                  columns: str | StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` and conform it to its declared columns.

    ``columns`` is a DDL string or a ``StructType``; when omitted the library's
    declaration for a known raw table is used, and otherwise the stored schema
    is captured as is.  Declared columns are selected in order and cast to the
    declared type, so a stored ``int`` read as ``bigint`` widens without loss.
    """
    df = spark.read.parquet(table_path(base, name))
    if columns is None:
        columns = RAW_TABLES.get(name)
    if columns is None:
        return df
    schema = schema_of(columns) if isinstance(columns, str) else columns
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{name}: declared columns missing from the table: {missing}")
    return df.select([
        F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_raw(spark: SparkSession, base: str, *names: str) -> list[DataFrame] | DataFrame:
    """Read one or more raw tables through their declarations."""
    frames = [read_external(spark, base, n) for n in names]
    return frames[0] if len(frames) == 1 else frames
