"""Type 2 history (slowly changing dimensions) from change feeds.

Versions cover ``[valid_from, valid_to)``; the open version has a NULL
``valid_to``.  Per-entity neighbours (previous row, next row) are found
inside range partitions of (entity, time) and stitched across partitions
through a small per-partition aggregate, so an entity with a very long or
very busy history is spread over many tasks.

* ``scd2_by_time``    - every newer update time opens a version.
* ``scd2_by_column``  - a version opens only when a tracked column changes.
* ``replay_by_column``- batch-by-batch application with late changes ignored,
  as a scheduled job sees them (per-entity state machine on executors).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetted.operators.dedup import asc, first_per_key
from vetted.operators.windows import range_buckets


def neighbours(df: DataFrame, entity: str, ts: str, carry: Sequence[str],
               bucket: Column | None = None) -> DataFrame:
    """Adds, per entity ordered by ``ts`` (unique within an entity):

    ``_has_prev``, ``_prev_<c>`` for each carried column, and ``_next_ts``.
    Buckets are range partitions of (entity, ts) unless ``bucket`` gives an
    expression increasing with ``ts``.
    """
    d = range_buckets(df, [entity, ts]) if bucket is None else df.withColumn("_b", bucket)
    per = d.groupBy(entity, "_b").agg(
        F.min(ts).alias("_first_ts"),
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(ts)).alias("_last"))
    wb = Window.partitionBy(entity).orderBy("_b")
    per = per.select(entity, "_b", F.lag("_last").over(wb).alias("_pb"),
                     F.lead("_first_ts").over(wb).alias("_nb"))
    w = Window.partitionBy(entity, "_b").orderBy(ts)
    local = d.select("*", F.row_number().over(w).alias("_rn"), F.lead(ts).over(w).alias("_lead"),
                     *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    j = local.join(per, [entity, "_b"])
    first = F.col("_rn") == 1
    out = j.select(
        *df.columns,
        (~first | F.col("_pb").isNotNull()).alias("_has_prev"),
        *[F.when(first, F.col(f"_pb.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}")
          for c in carry],
        F.coalesce(F.col("_lead"), F.col("_nb")).alias("_next_ts"))
    return out


def dedupe_feed(feed: DataFrame, entity: str, ts: str, prefer: Sequence[str]) -> DataFrame:
    """One row per (entity, ts): exact copies once, then the smallest ``prefer`` values
    (NULLs first)."""
    return first_per_key(feed, [entity, ts], [asc(c) for c in prefer])


def scd2_by_time(feed: DataFrame, entity: str, ts: str, columns: Sequence[str]) -> DataFrame:
    """One version per (entity, ts) row: ``valid_to`` is the next version's start."""
    rows = dedupe_feed(feed.select(entity, ts, *columns), entity, ts, columns)
    n = neighbours(rows, entity, ts, [])
    return n.select(entity, *columns, F.col(ts).alias("valid_from"),
                    F.col("_next_ts").alias("valid_to"),
                    F.col("_next_ts").isNull().alias("is_current"))


def scd2_by_column(feed: DataFrame, entity: str, ts: str, tracked: Sequence[str]) -> DataFrame:
    """A version opens when a tracked column changes (NULL equals NULL)."""
    rows = dedupe_feed(feed.select(entity, ts, *tracked), entity, ts, tracked)
    n = neighbours(rows, entity, ts, tracked)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    opens = n.where(~F.col("_has_prev") | ~same).select(entity, ts, *tracked)
    v = neighbours(opens, entity, ts, [])
    return v.select(entity, *tracked, F.col(ts).alias("valid_from"),
                    F.col("_next_ts").alias("valid_to"))


def _replay_partitions(entity: str, tracked: Sequence[str]):
    """Scan rows sorted by (entity, _order, valid_from) and run each entity's state machine.

    The open version of an entity (``_is_open``) sorts first.  State is kept
    across Arrow batches of the partition, so an entity may span batches.
    """
    out_cols = [entity, *tracked, "valid_from", "valid_to"]

    def run(batches):
        key, state = None, None
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                k = getattr(r, entity)
                if k != key:
                    if key is not None and state is not None:
                        rows.append((key, *state[0], state[1], None))
                    key, state = k, None
                vals = tuple(None if _null(getattr(r, c)) else getattr(r, c) for c in tracked)
                if state is None:
                    state = (vals, r.valid_from)
                elif r.valid_from <= state[1]:
                    continue  # a late change: not after the open version's start
                elif vals != state[0]:
                    rows.append((key, *state[0], state[1], r.valid_from))
                    state = (vals, r.valid_from)
            if rows:
                yield pd.DataFrame(rows, columns=out_cols)
        if key is not None and state is not None:
            yield pd.DataFrame([(key, *state[0], state[1], None)], columns=out_cols)
    return run


def _null(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v))


def replay_by_column(open_versions: DataFrame, rows: DataFrame, entity: str,
                     tracked: Sequence[str], schema: str) -> DataFrame:
    """Apply ordered feed rows to each entity's open version.

    ``open_versions``: (entity, tracked..., valid_from) - at most one per entity.
    ``rows``: (entity, tracked..., valid_from, _order) where ``_order`` is the
    batch position; inside a batch rows go by ``valid_from``.  Returns the
    versions closed by these rows and the new open versions of the entities
    they touch.  Rows are hash-partitioned by entity and sorted, then one
    pass per partition runs the state machine (a small per-row helper); an
    entity only brings the rows of the batches being applied.
    """
    cols = [entity, *tracked, "valid_from"]
    touched = rows.select(entity).distinct()
    o = open_versions.join(touched, entity, "left_semi").select(
        *cols, F.lit(-1).cast("bigint").alias("_order"))
    r = rows.select(*cols, F.col("_order").cast("bigint"))
    both = o.unionByName(r)
    ordered = both.repartition(entity).sortWithinPartitions(entity, "_order", "valid_from")
    return ordered.mapInPandas(_replay_partitions(entity, tracked), schema)
