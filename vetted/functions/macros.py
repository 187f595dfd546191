"""Business rules defined once and registered for both SQL and DataFrame code."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MICROS_BETWEEN_SQL, NORMALIZE_CODE_SQL


def sql_macro(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL function (inlined by the optimizer, so it stays JVM-side)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS {returns} RETURN {body}")


def register_normalize_code(spark: SparkSession) -> None:
    """``normalize_code(x)``: strip white space, lower-case, empty becomes NULL."""
    sql_macro(spark, "normalize_code", "x STRING", "STRING", NORMALIZE_CODE_SQL)


def register_wall_micros(spark: SparkSession) -> None:
    """``wall_micros(ts)``: microseconds of a wall-clock timestamp since 1970-01-01 00:00,
    computed without the session time zone."""
    body = MICROS_BETWEEN_SQL.format(a="TIMESTAMP_NTZ'1970-01-01 00:00:00'", b="ts")
    sql_macro(spark, "wall_micros", "ts TIMESTAMP_NTZ", "BIGINT", body)


def call(name: str, *cols) -> Column:
    """Use a registered SQL function from DataFrame code."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
