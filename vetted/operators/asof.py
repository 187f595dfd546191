"""As-of join: each row meets the version of its entity that held at its time.

Rows and versions are brought into one order of (entity, time) and cut into range
partitions.  Inside a partition a running window carries the last version forward.  Only a
partition's first entity can have started earlier, so one small row per partition carries
its version across the cut.  An entity with a third of all rows fills many partitions, and no
row is paired with more than one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetted.operators.windows import range_buckets


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str,
               columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the version with the latest ``valid_from`` not after ``at``.

    ``versions`` has at most one row per ``key`` and ``valid_from``; neither is null where a
    version counts.  Every row of ``rows`` appears once.  The added columns are null where
    the row's key or time is null, or where no version is that early.
    """
    row_type, version = rows.schema, F.struct(*[F.col(c) for c in columns])
    known = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("_key"), F.col(valid_from).alias("_at"), F.lit(0).alias("_turn"),
        F.lit(None).cast(row_type).alias("_row"), version.alias("_version"))
    version_type = known.schema["_version"].dataType
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_turn"),
                        F.struct(*[F.col(c) for c in rows.columns]).alias("_row"),
                        F.lit(None).cast(version_type).alias("_version"))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    cut = range_buckets(known.unionByName(asked.where(timed)), ["_key", "_at", "_turn"])

    # One row per partition: its first entity, and the last version that it holds.
    ends = cut.groupBy("_b").agg(F.min("_key").alias("first"), F.max(
        F.when(F.col("_turn") == 0, F.struct("_key", "_at", "_version"))).alias("last"))
    earlier = ends.select(F.col("_b").alias("from"), F.col("last._key").alias("first"), "last._version")
    carried = ends.select("_b", "first").join(earlier, "first").where(F.col("from") < F.col("_b")) \
        .groupBy("_b", F.col("first").alias("_key")).agg(F.max_by("_version", "from").alias("_before"))

    so_far = Window.partitionBy("_b", "_key").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    met = cut.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_turn = 1") \
        .join(F.broadcast(carried), ["_b", "_key"], "left") \
        .select("_row", F.coalesce("_version", "_before").alias("_version"))
    return met.union(asked.where(~timed).select("_row", "_version")).select("_row.*", "_version.*")
