"""Non-blocking quality checks.

A rule measures one value (an aggregate over the model, or a one-row
DataFrame for values that need their own join or grouping), tagged with one
of eight quality dimensions.  ``warn`` and ``fail`` are predicates on the
value; ``fail`` wins, and a NULL value reports ``no_data``.  Checks report and
never raise.

The default measurement of each dimension is available as a helper:
completeness, validity, accuracy, consistency, uniqueness, timeliness,
conformity and coverage, plus row-count change, trend and distribution drift.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("completeness", "validity", "accuracy", "consistency", "uniqueness",
              "timeliness", "conformity", "coverage")


@dataclass(frozen=True)
class Rule:
    """A named measurement with warn and fail thresholds.

    ``value`` is an aggregate ``Column`` over the checked table, or a function
    of the table returning a one-row DataFrame with a ``value`` column.
    ``warn`` and ``fail`` map the value ``Column`` to a boolean ``Column``.
    """
    name: str
    dimension: str
    value: object
    warn: Callable[[Column], Column] | None = None
    fail: Callable[[Column], Column] | None = None
    severity: str = "medium"
    description: str = ""

    def __post_init__(self):
        if self.dimension not in DIMENSIONS:
            raise ValueError(f"unknown quality dimension {self.dimension!r}; "
                             f"expected one of {DIMENSIONS}")


def status_of(value: Column, rule: Rule) -> Column:
    fail = rule.fail(value) if rule.fail else F.lit(False)
    warn = rule.warn(value) if rule.warn else F.lit(False)
    return (F.when(value.isNull(), F.lit("no_data"))
            .when(fail, F.lit("fail")).when(warn, F.lit("warn")).otherwise(F.lit("pass")))


def run_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules: ``(name, dimension, value, status, severity)`` per rule.

    Every aggregate rule is computed in one pass over ``df``; rules that need
    their own plan contribute one small row each.
    """
    agg_rules = [r for r in rules if isinstance(r.value, Column)]
    values = None
    if agg_rules:
        one = df.agg(*[r.value.cast("double").alias(f"_v{i}") for i, r in enumerate(agg_rules)])
        values = one.select(F.inline(F.array(*[
            F.struct(F.lit(r.name).alias("name"), F.col(f"_v{i}").alias("value"))
            for i, r in enumerate(agg_rules)])))
    for r in rules:
        if not isinstance(r.value, Column):
            v = r.value(df).select(F.lit(r.name).alias("name"),
                                   F.col("value").cast("double").alias("value"))
            values = v if values is None else values.unionByName(v)
    name, value = F.col("name"), F.col("value")

    def by_rule(fn):
        out = None
        for r in rules:
            out = (F.when(name == r.name, fn(r)) if out is None
                   else out.when(name == r.name, fn(r)))
        return out

    return values.select(
        "name", by_rule(lambda r: F.lit(r.dimension)).alias("dimension"), "value",
        by_rule(lambda r: status_of(value, r)).alias("status"),
        by_rule(lambda r: F.lit(r.severity)).alias("severity"))


def share(cond: Column, of: Column | None = None) -> Column:
    """Share of rows meeting ``cond`` among rows meeting ``of`` (all rows by default)."""
    den = F.count(F.lit(1)) if of is None else F.count_if(of)
    return F.try_divide(F.count_if(cond).cast("double"), den.cast("double"))


def check_completeness(df: DataFrame, columns: Sequence[str] | None = None,
                       blank_is_missing: bool = True) -> DataFrame:
    """Count and share of missing values per column (NULL, or blank text)."""
    types = dict(df.dtypes)
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        miss = F.col(c).isNull()
        if blank_is_missing and types[c] == "string":
            miss = miss | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)]
    return (one.select(F.inline(F.array(*rows)))
            .withColumn("missing_share", F.try_divide(F.col("missing").cast("double"),
                                                      F.col("rows").cast("double"))))


def check_uniqueness(df: DataFrame, keys: dict[str, Sequence[str]]) -> DataFrame:
    """Surplus rows per candidate key (NULLs equal): ``rows - distinct keys``.

    One grouped count per key gives both numbers: the groups are the distinct
    keys and their sizes add up to the rows.
    """
    out = None
    for name, cols in keys.items():
        part = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.lit(name).alias("key_name"), F.sum("_n").cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_keys")))
        out = part if out is None else out.unionByName(part)
    return (out.withColumn("surplus", F.col("rows") - F.col("distinct_keys"))
            .withColumn("surplus_share", F.try_divide(F.col("surplus").cast("double"),
                                                      F.col("rows").cast("double"))))


def check_referential(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      name: str) -> DataFrame:
    """Checked, orphan rows and distinct orphan keys of a foreign key (NULL keys unchecked)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()) \
        .distinct().withColumn("_found", F.lit(True))
    c = child.select(F.col(child_key).alias("_ck")).where(F.col("_ck").isNotNull())
    j = c.join(parents, c["_ck"] == parents["_pk"], "left")
    orphan = F.col("_found").isNull()
    return j.agg(F.lit(name).alias("relationship"), F.count(F.lit(1)).alias("checked"),
                 F.count_if(orphan).alias("orphans"),
                 F.count_distinct(F.when(orphan, F.col("_ck"))).alias("orphan_keys"))


def day_series(df: DataFrame, day_col: str) -> DataFrame:
    """Every day from the first to the last day present in ``df`` (one column ``day``)."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))


def check_row_count_change(counts: DataFrame, day_col: str, value_col: str,
                           max_drop: float) -> DataFrame:
    """Flag periods whose count fell by ``max_drop`` or more from the previous one.

    ``counts`` holds one row per day (empty days may be absent; they count 0).
    The previous day is found by an equi-join on ``day - 1``, so no step moves
    the whole series into one task.
    """
    days = day_series(counts, day_col)
    full = days.join(counts.withColumnRenamed(day_col, "day"), "day", "left") \
        .select("day", F.coalesce(F.col(value_col), F.lit(0)).cast("bigint").alias("rows"))
    prev = full.select(F.date_add("day", 1).alias("day"), F.col("rows").alias("prev_rows"))
    j = full.join(prev, "day", "left")
    drop = F.when(F.col("prev_rows") > 0, (F.col("prev_rows") - F.col("rows")).cast("double")
                  / F.col("prev_rows").cast("double"))
    return j.select("day", "rows", "prev_rows", drop.alias("drop_share")).withColumn(
        "status", F.when(F.col("drop_share").isNull(), F.lit("no_data"))
        .when(F.col("drop_share") >= max_drop, F.lit("flag")).otherwise(F.lit("ok")))


def check_trend(series: DataFrame, day_col: str, value_col: str, lookback: int = 28,
                z: float = 3.0, min_points: int = 2) -> DataFrame:
    """Flag values far from the mean of their own preceding ``lookback`` days.

    Each day's value is copied to the ``lookback`` days that follow it, and the
    copies are aggregated per target day; the series never needs to sit in
    one task as an unpartitioned window would require.
    """
    s = series.select(F.col(day_col).alias("day"), F.col(value_col).cast("double").alias("v"))
    offsets = F.sequence(F.lit(1), F.lit(lookback))
    fan = s.select(F.explode(offsets).alias("k"), "v", "day") \
        .select(F.date_add("day", F.col("k")).alias("day"), "v")
    hist = fan.groupBy("day").agg(F.count("v").alias("_n"), F.avg("v").alias("_mean"),
                                  F.stddev_samp("v").alias("_std"))
    j = s.join(hist, "day", "left")
    enough = F.col("_n") >= min_points
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    zs = F.when(std.isNotNull() & (std != 0), (F.col("v") - mean) / std)
    return j.select("day", F.col("v").alias(value_col), mean.alias("prev_mean"),
                    std.alias("prev_std"), zs.alias("z_score"),
                    F.coalesce(F.abs(zs) > z, F.lit(False)).alias("flagged"))


def check_distribution(shares: DataFrame, period: str, category: str, p: str,
                       next_period: Callable[[Column], Column],
                       max_distance: float) -> DataFrame:
    """Total variation distance between each period's mix and the previous period's.

    ``shares`` has one row per (period, category) with share ``p``; NULL is a
    category of its own.  Each period's shares are shifted to the period that
    follows it and matched by a full outer join, so categories missing on one
    side count with share 0.  The distance is NULL when the previous period
    has no data; ``drifted`` is the distance above ``max_distance``.
    """
    cur = shares.select(F.col(period).alias("_t"), F.col(category).alias("_c"),
                        F.col(p).alias("_p"))
    prev = shares.select(next_period(F.col(period)).alias("_t2"), F.col(category).alias("_c2"),
                         F.col(p).alias("_q"))
    j = cur.join(prev, (cur["_t"] == prev["_t2"]) & cur["_c"].eqNullSafe(prev["_c2"]), "full")
    t = F.coalesce(F.col("_t"), F.col("_t2"))
    diff = F.abs(F.coalesce(F.col("_p"), F.lit(0.0)) - F.coalesce(F.col("_q"), F.lit(0.0)))
    g = j.groupBy(t.alias(period)).agg(
        (F.sum(diff) / 2).alias("tvd"), F.bool_or(F.col("_p").isNotNull()).alias("_has_cur"),
        F.bool_or(F.col("_q").isNotNull()).alias("_has_prev"))
    tvd = F.when(F.col("_has_prev"), F.col("tvd"))
    return g.where("_has_cur").select(period, tvd.alias("tvd"),
                                      F.when(tvd.isNotNull(), tvd > max_distance).alias("drifted"))


def check_validity(df: DataFrame, predicate: Column) -> Column:
    """Share of rows meeting a constraint (a NULL result counts as not valid)."""
    return share(F.coalesce(predicate, F.lit(False)))


def check_accuracy(df: DataFrame, truth: DataFrame, key: str, column: str,
                   tolerance: float) -> DataFrame:
    """Share of values within ``tolerance`` of a trusted table, over matched keys."""
    t = truth.select(key, F.col(column).alias("_truth"))
    j = df.select(key, column).join(t, key, "inner")
    ok = F.abs(F.col(column) - F.col("_truth")) <= F.lit(tolerance)
    return j.agg(F.count(F.lit(1)).alias("checked"), F.count_if(ok).alias("accurate")) \
        .withColumn("value", F.try_divide(F.col("accurate").cast("double"), F.col("checked").cast("double")))


def check_consistency(df: DataFrame, other: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Entities present in both tables, and those for which ``predicate`` (over the
    joined columns) does not hold."""
    j = df.join(other, key, "inner")
    bad = ~F.coalesce(predicate, F.lit(False))
    return j.agg(F.count(F.lit(1)).alias("compared"), F.count_if(bad).alias("inconsistent")) \
        .withColumn("value", F.try_divide(F.col("inconsistent").cast("double"), F.col("compared").cast("double")))


def check_timeliness(df: DataFrame, ts: str, as_of: str, max_age_hours: float) -> DataFrame:
    """Age in hours of the newest row against a limit."""
    from vetted.functions.columns import micros_between
    age = micros_between(F.max(ts), F.lit(as_of).cast("timestamp_ntz")) / F.lit(3.6e9)
    return df.agg(age.alias("value")).withColumn("stale", F.col("value") > max_age_hours)


def check_conformity(df: DataFrame, column: str, pattern: str) -> Column:
    """Share of non-NULL values matching ``pattern``."""
    return share(F.col(column).rlike(pattern), F.col(column).isNotNull())


def check_coverage(df: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """Share of expected key combinations present in ``df``."""
    present = df.select(*keys).distinct().withColumn("_present", F.lit(True))
    j = expected.select(*keys).distinct().join(present, keys, "left")
    return j.agg(F.count(F.lit(1)).alias("expected"),
                 F.count_if(F.col("_present").isNotNull()).alias("covered")) \
        .withColumn("value", F.col("covered") / F.col("expected"))


def slo_attainment(results: DataFrame, group: list[str], met: Column) -> DataFrame:
    """Share of runs (or intervals) meeting a target, per group."""
    return results.groupBy(*group).agg(F.count(F.lit(1)).alias("runs"),
                                       F.count_if(F.coalesce(met, F.lit(False))).alias("met")) \
        .withColumn("attainment", F.col("met") / F.col("runs"))
