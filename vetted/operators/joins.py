"""Joins of the data product: entity joins, lookup joins and band scoring.

Broadcasting is only used for a side whose size is checked first: a lookup is
broadcast when it holds at most ``max_rows`` rows, and joined by an ordinary
shuffle otherwise.  Large-to-large joins are left to Catalyst and adaptive
execution, which picks sort-merge or broadcast from runtime sizes and splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task (rows).  Lookups of the product are a
# few thousand rows; anything beyond this bound is joined by a shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to a bounded lookup table, broadcasting it when small."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return fact.join(side, on, how)


def entity_join(left: DataFrame, right: DataFrame, on, how: str = "left") -> DataFrame:
    """Enrich a fact with an entity along an equi-join key; Spark picks the strategy."""
    return left.join(right, on, how)


def semantic_join(fact: DataFrame, bridge: DataFrame, key: str, dimensions: list[str],
                  measures: dict[str, Column], pre_aggregate: dict[str, Column] | None = None
                  ) -> DataFrame:
    """Slice fact measures by a many-to-many dimension without counting a row twice.

    The bridge is reduced to distinct (key, dimensions) first, so a fact row
    meets each dimension value once however many bridge rows repeat it; fact
    rows without a bridge match fall in the NULL group.  ``pre_aggregate``
    reduces the fact to one row per key before the join (additive measures
    only), which keeps the join small when a key holds many fact rows.
    """
    b = bridge.select(key, *dimensions).where(F.col(key).isNotNull()).distinct()
    f = fact.groupBy(key).agg(*[v.alias(k) for k, v in pre_aggregate.items()]) \
        if pre_aggregate else fact
    return f.join(b, key, "left").groupBy(*dimensions).agg(
        *[v.alias(k) for k, v in measures.items()])


def disjoint_bands(bands: DataFrame, lo: str = "lo", hi: str = "hi",
                   prefer: list[Column] | None = None) -> DataFrame:
    """Resolve possibly overlapping ``[lo, hi)`` bands into disjoint intervals.

    The boundaries of all bands cut the line into elementary intervals
    ``[start, end)`` (the last one open).  Each interval takes the matching band
    that comes first in ``prefer`` (default: largest ``lo``).  The work runs on
    the small band table only, so the fact table later meets at most one
    interval per row and needs no shuffle or de-duplication.
    """
    from pyspark.sql import Window
    points = (bands.select(F.col(lo).alias("p"))
              .union(bands.select(F.col(hi).alias("p")))
              .where(F.col("p").isNotNull()).distinct())
    w = Window.orderBy("p")
    cuts = points.select(F.col("p").alias("_start"), F.lead("p").over(w).alias("_end"))
    match = (F.col(lo) <= F.col("_start")) & (
        F.col(hi).isNull() | (F.col("_end").isNotNull() & (F.col("_end") <= F.col(hi))))
    order = prefer or [F.col(lo).desc()]
    pick = Window.partitionBy("_start").orderBy(*order, *[F.col(c) for c in bands.columns])
    return (cuts.join(bands, match, "inner")
            .withColumn("_pick", F.row_number().over(pick)).where("_pick = 1").drop("_pick"))


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01,
             seed: int = 7) -> DataFrame:
    """Keys that hold at least ``share`` of the rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("_n") >= F.col("_total") * share).select(key))


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   salts: int = 16, spread_by: str | None = None, share: float = 0.01) -> DataFrame:
    """Equi-join a large fact to a dimension, splitting the fact's hot keys.

    Keys holding at least ``share`` of the fact rows (estimated from a
    sample) are spread over ``salts`` join partitions: each fact row of a hot
    key gets a salt from a hash of ``spread_by`` (a column unique per row,
    such as the fact's own key), and the matching dimension rows are copied
    once per salt.  Rows with a null key match nothing and are spread too.  Other keys join unsalted.  The result equals
    ``fact.join(dim, key, how)``.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports left and inner joins")
    # Read once, so that both sides split the same keys; at most 1 / share keys qualify.
    keys = [r[0] for r in hot_keys(fact, key, share).collect()]
    hot = F.col(key).isin(keys) if keys else F.lit(False)
    spread = F.col(spread_by) if spread_by else F.monotonically_increasing_id()
    f = fact.withColumn("_salt", F.when(F.col(key).isNull() | hot, F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
                        .otherwise(0))
    d = dim.withColumn("_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                                          .otherwise(F.array(F.lit(0)))))
    return f.join(d, [key, "_salt"], how).drop("_salt")


def threshold_bucket(df: DataFrame, value: str, bands: DataFrame,
                     lo: str = "lo", hi: str = "hi", prefer: list[Column] | None = None,
                     max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Score rows against ``[lo, hi)`` bands held in a lookup table.

    A NULL ``hi`` is an open top band.  Overlaps are resolved on the band table
    (see ``disjoint_bands``); the result is broadcast after a size check and
    met by a range condition inside each task, without shuffling ``df``.
    Rows matching no band, or with a NULL value, keep NULL band columns.
    """
    if not fits_broadcast(bands, max_rows):
        raise ValueError("band table is larger than the broadcast bound")
    intervals = disjoint_bands(bands, lo, hi, prefer)
    keep = [c for c in bands.columns if c not in df.columns]
    right = intervals.select("_start", "_end", *keep)
    v = F.col(value)
    cond = (v >= F.col("_start")) & (F.col("_end").isNull() | (v < F.col("_end")))
    return df.join(F.broadcast(right), cond, "left").drop("_start", "_end")
