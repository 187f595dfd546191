"""Column expressions shared by many models (all JVM-side built-ins)."""

from vetted.functions.columns import (
    clean_code, day_of, decimal_ratio, fiscal_quarter, hash_key, month_start, normalize_code,
    order_day, padded_key, time_bucket, to_money,
)

__all__ = ["clean_code", "day_of", "decimal_ratio", "fiscal_quarter", "hash_key", "month_start",
           "normalize_code", "order_day", "padded_key", "time_bucket", "to_money"]
