"""Window operators that stay distributed when a window would not.

* ``global_row_number`` - a rank over the whole table without an
  unpartitioned window (which Spark runs in a single task): rows are range
  partitioned by the sort key, numbered inside each partition, and shifted
  by the sizes of the partitions before them.
* ``ntile_score``       - NTILE over the whole table, derived from that rank.
* ``running_by_entity`` - per-entity sequence numbers, previous values and
  running sums, computed inside range partitions and stitched together with
  per-partition offsets, so one very active entity is spread over many tasks
  instead of one.
* ``preview``           - the first rows of a model, repeatable when ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetted.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                      name: str = "row_number") -> DataFrame:
    """1-based position of each row in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end with a unique tie-break) so the
    numbering is repeatable.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Checkpointed: the sizes and the rows below must see the same partitions.
    ids = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    ids = ids.withColumn("_pid", F.shiftright("_id", _LOCAL_BITS)) \
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the offset is the size of all earlier partitions.
    offsets = sizes.select("_pid", (F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    out = ids.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                          .cast("bigint")).drop("_id", "_pid", "_local", "_offset")


def ntile_from_rank(rank: Column, total: Column, n: int) -> Column:
    """NTILE(n) of a 1-based rank among ``total`` rows: earlier tiles take the extra rows."""
    base = F.floor(total / n)
    extra = total - base * n
    big = base + 1
    head = extra * big
    return F.when(rank <= head, F.floor((rank - 1) / big) + 1) \
        .otherwise(extra + F.floor((rank - head - 1) / F.greatest(base, F.lit(1))) + 1).cast("int")


def ntile_score(df: DataFrame, n: int, order: Sequence[Column], name: str = "tile") -> DataFrame:
    """NTILE over the whole table with a unique tie-break, without a single-task window."""
    ranked = global_row_number(df, order, name="_rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    j = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.withColumn(name, ntile_from_rank(F.col("_rank"), F.col("_total"), n)) \
        .drop("_k", "_total", "_rank")


def range_buckets(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None,
                  name: str = "_b") -> DataFrame:
    """Range-partition ``df`` by ``order`` and number the partitions.

    Consecutive buckets hold consecutive stretches of the order, and no bucket
    holds more than about one partition's share of the rows, however many of
    them belong to a single entity.  Range bounds come from a sample of the
    input, so the result is checkpointed to the shared folder: every later use
    sees the same buckets, and the lineage is cut there.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(n, *cols).withColumn(name, F.spark_partition_id()).checkpoint()


def running_by_entity(df: DataFrame, entity: str, ts: str, tie: str, value: str,
                      bucket: Column | None = None) -> DataFrame:
    """Sequence number, previous timestamp and running sum of ``value`` per entity.

    Rows are ordered by (``ts``, ``tie``) within an entity.  The window runs
    per (entity, bucket) and each bucket is shifted by the count, sum and
    last timestamp of the entity's earlier buckets, which come from a small
    per-bucket aggregate.  By default the buckets are range partitions of
    (entity, ts, tie), so even an entity holding a third of all rows is split
    into partition-sized pieces; ``bucket`` may name a column expression that
    increases with ``ts`` instead.  NULL values add nothing to the sum; it
    stays NULL while every value so far is NULL.  Adds ``seq``, ``prev_ts``
    and ``running``.
    """
    if bucket is None:
        d = range_buckets(df, [entity, ts, tie], name="_bucket")
    else:
        d = df.withColumn("_bucket", bucket)
    per_bucket = d.groupBy(entity, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"), F.max(ts).alias("_last"))
    wb = Window.partitionBy(entity).orderBy("_bucket")
    before = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        entity, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.sum("_s").over(before).alias("_s0"), F.lag("_last").over(wb).alias("_last0"))
    w = Window.partitionBy(entity, "_bucket").orderBy(ts, tie)
    wrun = w.rowsBetween(Window.unboundedPreceding, 0)
    local = d.select("*", F.row_number().over(w).alias("_seq"),
                     F.lag(ts).over(w).alias("_prev"), F.sum(value).over(wrun).alias("_run"))
    j = local.join(offsets, [entity, "_bucket"])
    run = F.when(F.col("_run").isNull() & F.col("_s0").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_s0"), F.lit(0)))
    return j.select(*df.columns, (F.col("_seq") + F.col("_n0")).cast("int").alias("seq"),
                    F.coalesce(F.col("_prev"), F.col("_last0")).alias("prev_ts"),
                    run.alias("running"))


def preview(df: DataFrame, limit: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``limit`` rows; with ``order_by`` a repeatable distributed top-k."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def window_model(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add window-function columns (``rank``, ``lag``, framed sums...) to a model.

    The windows must be partitioned; an unpartitioned window runs in one task,
    use ``global_row_number`` or ``ntile_score`` for whole-table ranks.
    """
    return df.select("*", *[e.alias(n) for n, e in exprs.items()])
