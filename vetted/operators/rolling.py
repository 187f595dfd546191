"""Trailing windows answered from stored summaries of single days.

A summary holds a day's row count, a sketch of its distinct members and a sketch of its
values.  Sketches of several days add up to the sketch of all of them, so any window comes
from a few small rows per day, and the rows of earlier loads are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY

#: Columns of a summary: rows of one load, placed on the day that they belong to.
SUMMARY_SCHEMA = "loaded_on date, day date, rows bigint, members binary, amounts binary"
_MEMBER_BITS = 12  # an estimate is off by 1.6% in one case of three
_RANK_SIZE = 800  # ranks are off by at most 0.4% in 99 of 100 cases


def summarise_days(rows: DataFrame, loaded_on: Column, day: Column, member: str, amount: str) -> DataFrame:
    """One summary per load day and ``day``: null members and amounts are left out of the sketches."""
    cents = (F.col(amount).cast(MONEY) * 100).cast("bigint")
    return rows.groupBy(loaded_on.alias("loaded_on"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(member, F.lit(_MEMBER_BITS)).alias("members"),
        F.kll_sketch_agg_bigint(cents, F.lit(_RANK_SIZE)).alias("amounts"))


def trailing_windows(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Per calendar day and window length: rows, distinct members and the median amount.

    A window is the day and those before it, ``days`` in all.  Every day from the first to the
    last one is there, also without rows.  The median is one of the window's amounts, or null.
    """
    days = summaries.groupBy("day").agg(F.sum("rows").alias("rows"), F.hll_union_agg("members").alias("members"),
                                        F.kll_merge_agg_bigint("amounts").alias("amounts")).where("day is not null")
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("rows"),
                           F.lit(None).cast("binary").alias("members"), F.lit(None).cast("binary").alias("amounts"))
    # Each day goes into the windows that end on it or soon after; the calendar adds the days without rows.
    reached = days.crossJoin(F.broadcast(span)).select(
        F.explode(F.sequence("day", F.least("last", F.date_add("day", max(lengths) - 1)))).alias("end"),
        "day", "rows", "members", "amounts")
    reached = reached.union(calendar.select("day", "day", "rows", "members", "amounts"))
    windows = reached.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))) \
        .where(F.date_diff("end", "day") < F.col("days"))
    merged = windows.groupBy(F.col("end").alias("day"), "days").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("members").alias("members"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"))
    median = F.when(F.kll_sketch_get_n_bigint("amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return merged.select("day", "days", "rows", F.coalesce(F.hll_sketch_estimate("members"), F.lit(0)).alias("members"),
                         (median.cast("decimal(20,0)") / 100).cast(MONEY).alias("median"))
