"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetted.sources.tables import table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def spread(key: Column, pieces: int, seed: int = 0) -> Column:
    """A bucket from 0 to ``pieces`` - 1, even whatever the values of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(pieces)).cast("int")


def running_total(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str],
                  value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows with equal ``by`` columns.

    Rows are ordered by (``bucket``, ``order``).  The window runs inside one
    bucket and is shifted by the sums of the earlier buckets, which come from
    one row per key and bucket, so a key that holds most rows is spread over
    as many tasks as it has buckets.  The ``by`` columns must not be null.
    """
    keys = [*by, bucket]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shift = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (local.join(shift, keys)
            .withColumn(name, (F.col("_shift") + F.col("_within")).cast("bigint"))
            .drop("_shift", "_within"))
