"""Readiness of inputs: signals per interval and the intervals still to build.

Not ready means wait, never fail: both operators return data, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_grid(spark, start: str, end: str) -> DataFrame:
    """Every day in ``[start, end)`` as column ``day``."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("day"))


def signal_ready(counts: DataFrame, intervals: DataFrame, as_of: str, min_rows: int = 1,
                 key: str = "day", value: str = "rows_loaded") -> DataFrame:
    """Join per-interval input counts to the interval grid and decide readiness.

    An interval is elapsed when its end is at or before ``as_of``; it is
    ready when elapsed and at least ``min_rows`` input rows have arrived.
    """
    j = intervals.join(counts, key, "left").select(
        key, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
    elapsed = F.date_add(F.col(key), 1).cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz")
    return j.select(key, value, elapsed.alias("elapsed"),
                    (elapsed & (F.col(value) >= min_rows)).alias("ready"))


def missing_intervals(runs: DataFrame, key: str, interval: str, built: Column,
                      as_of: str) -> DataFrame:
    """Elapsed daily intervals of each ``key`` without a built run.

    Candidates run from the key's earliest interval to the last day whose end
    is at or before ``as_of``; they are generated per key on the executors and
    anti-joined with the built intervals.
    """
    # d + 1 day <= as_of  <=>  d <= date(as_of) - 1
    last_day = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp_ntz")), 1)
    first = runs.groupBy(key).agg(F.min(interval).alias("_first"))
    candidates = first.where(F.col("_first") <= last_day).select(
        key, F.explode(F.sequence(F.col("_first"), last_day)).alias(interval))
    done = runs.where(built).select(key, interval).distinct()
    return candidates.join(done, [key, interval], "left_anti")
