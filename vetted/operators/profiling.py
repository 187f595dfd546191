"""Profiling of sources: table profiles, value distributions, grain candidates,
join profiles, join-key inference and threshold calibration.

Profiles are single aggregates per table wherever possible (one scan, all
columns at once).  Distinct counts are HyperLogLog estimates unless asked to
be exact: exact counts of many columns in one pass would make Spark expand
every row once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegralType, StringType, TimestampNTZType, TimestampType,
)


def value_text(col, dtype) -> F.Column:
    """A value as text: dates yyyy-mm-dd, timestamps without trailing fraction zeros,
    decimals with every scale digit, booleans true/false."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Row count and, per column, type, nulls, distinct share, minimum and maximum.

    One aggregate over the table computes everything; the result is one row
    per column.  ``distinct_count`` is a HyperLogLog estimate with relative
    standard deviation ``rsd``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.approx_count_distinct(c, rsd).alias(f"_d{i}"),
                 F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_d{i}").alias("distinct_count"),
            value_text(F.col(f"_min{i}"), f.dataType).alias("min_value"),
            value_text(F.col(f"_max{i}"), f.dataType).alias("max_value")))
    out = one.select(F.inline(F.array(*rows)))
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count",
        "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
        .alias("null_rate"),
        "distinct_count",
        F.try_divide(F.col("distinct_count").cast("double"), F.col("non_null").cast("double"))
        .alias("distinct_share"),
        "min_value", "max_value")


def profile_top_values(df: DataFrame, column: str, k: int = 10,
                       null_label: str = "(null)") -> DataFrame:
    """The ``k`` most frequent values of a column, NULL included; ties to the smaller label.

    Counting is a grouped aggregate; only the per-value counts reach the
    ranking window, partitioned by nothing but bounded by the column's
    number of distinct values.
    """
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("count"))
    labelled = counts.select(F.coalesce(F.col("_v").cast("string"), F.lit(null_label)).alias("label"),
                             "count")
    top = labelled.orderBy(F.col("count").desc(), F.col("label").asc()).limit(k)
    return top.select(F.lit(column).alias("column_name"), F.lit("top").alias("kind"), "label",
                      "count", F.lit(None).cast("double").alias("value"))


def profile_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from the column's minimum to maximum; the maximum is in the last bin.

    Bin numbers are computed with exact integer arithmetic on the decimal
    values (scaled to whole units of their last digit), so edges never move
    by floating-point error; floating-point columns are binned as they are, without NaN.  Empty bins are reported with count 0.
    """
    dtype = dict(df.dtypes)[column]
    fraction = dtype in ("float", "double")
    scale = int(dtype.split(",")[1].rstrip(")")) if dtype.startswith("decimal") else 0
    unit = 10 ** scale
    v = (F.col(column) * unit).cast("bigint") if scale else F.col(column).cast(
        "double" if fraction else "bigint")
    vals = df.select(v.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan(F.col("_x").cast("double")))
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).withColumn("_k", F.lit(1))
    span = F.col("_hi") - F.col("_lo")
    b = F.when(span == 0, F.lit(bins)).otherwise(
        F.least(F.expr(f"bigint(floor((_x - _lo) / (_hi - _lo) * {bins}))" if fraction else
                      f"(_x - _lo) * {bins} div (_hi - _lo)") + 1, F.lit(bins)))
    binned = vals.withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k") \
        .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = all_bins.join(binned, "bin", "left")
    return full.select(F.lit(column).alias("column_name"), F.lit("bin").alias("kind"),
                       F.col("bin").cast("string").alias("label"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                       F.lit(None).cast("double").alias("value"))


def profile_quantiles(df: DataFrame, column: str, quantiles: dict[str, float],
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/``accuracy`` of the rows)."""
    labels = list(quantiles)
    q = df.agg(F.percentile_approx(F.col(column), [quantiles[x] for x in labels], accuracy)
               .alias("_q"))
    rows = [F.struct(F.lit(lbl).alias("label"), F.col("_q")[i].cast("double").alias("value"))
            for i, lbl in enumerate(labels)]
    return q.select(F.inline(F.array(*rows))).select(
        F.lit(column).alias("column_name"), F.lit("quantile").alias("kind"), "label",
        F.lit(None).cast("bigint").alias("count"), "value")


def profile_grain(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Rank candidate keys by distinct share (NULLs equal within a candidate)."""
    out = None
    for cols in candidates:
        name = ",".join(cols)
        part = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_n").alias("_rows"))
                .select(F.lit(name).alias("candidate"), F.lit(len(cols)).alias("column_count"),
                        (F.col("_distinct") / F.col("_rows")).alias("distinct_share")))
        out = part if out is None else out.unionByName(part)
    # The ranking sees one row per candidate only.
    w = Window.orderBy(F.col("distinct_share").desc(), F.col("column_count"), F.col("candidate"))
    return out.select("candidate", "column_count", "distinct_share",
                      (F.col("distinct_share") == 1).alias("is_unique"),
                      F.row_number().over(w).alias("rank"))


def profile_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 name: str) -> DataFrame:
    """Match rates, cardinality and inner-join size of a join, without running it.

    Each side is reduced to (key, rows) first; the key counts are then joined,
    so a hot key costs one row, not the product of its rows.
    """
    lk = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l"))
    rk = right.groupBy(F.col(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    j = lk.where(F.col("_k").isNotNull()).join(rk.where(F.col("_k").isNotNull()), "_k", "full")
    stats = j.agg(
        F.coalesce(F.sum(F.when(F.col("_r").isNotNull(), F.col("_l"))), F.lit(0)).alias("left_matched"),
        F.coalesce(F.sum(F.when(F.col("_l").isNotNull(), F.col("_r"))), F.lit(0)).alias("right_matched"),
        F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.max("_l"), F.lit(0)).alias("_lmax"),
        F.coalesce(F.max("_r"), F.lit(0)).alias("_rmax"))
    totals = lk.agg(F.sum("_l").alias("left_rows")).withColumn("_one", F.lit(1)).join(
        rk.agg(F.sum("_r").alias("right_rows")).withColumn("_one", F.lit(1)), "_one").join(
        stats.withColumn("_one", F.lit(1)), "_one")

    def side(c):
        return F.when(F.col(c) <= 1, F.lit("one")).otherwise(F.lit("many"))

    return totals.select(
        F.lit(name).alias("join_name"),
        F.coalesce(F.col("left_rows"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.col("right_rows"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.col("left_matched").cast("bigint"), F.col("right_matched").cast("bigint"),
        F.col("joined_rows").cast("bigint"),
        F.try_divide(F.col("left_matched").cast("double"), F.col("left_rows").cast("double"))
        .alias("left_match_rate"),
        F.concat(side("_lmax"), F.lit("-to-"), side("_rmax")).alias("cardinality"))


def key_kind(dtype) -> str | None:
    if isinstance(dtype, IntegralType):
        return "integer"
    if isinstance(dtype, StringType):
        return "text"
    return None


def infer_join_keys(tables: dict[str, DataFrame], min_containment: float = 0.9) -> DataFrame:
    """Propose join keys: same-named columns of like type, confirmed by value containment.

    Candidates are ordered pairs of tables sharing a column name with both
    sides integer or both text.  All candidate columns of all tables are
    unpivoted into one (table, column, value) set of distinct values, which
    is joined with itself on (column, value) once: the join yields, for every
    candidate at the same time, how many distinct left values the right side
    contains.  The right side must also be unique to serve as the parent.
    """
    owners: dict[tuple[str, str], list[str]] = {}
    for t, df in tables.items():
        for f in df.schema.fields:
            kind = key_kind(f.dataType)
            if kind:
                owners.setdefault((f.name, kind), []).append(t)
    shared = {k: ts for k, ts in owners.items() if len(ts) > 1}
    spark = next(iter(tables.values())).sparkSession
    cand_schema = "left_table string, left_column string, right_table string, kind string"
    candidates = spark.createDataFrame(
        [(lt, c, rt, kind) for (c, kind), ts in sorted(shared.items()) for lt in ts for rt in ts
         if lt != rt], cand_schema)
    parts = []
    for t, df in tables.items():
        cols = [(c, kind) for (c, kind), ts in shared.items() if t in ts]
        if not cols:
            continue
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(kind).alias("kind"),
                     F.col(c).cast("string").alias("value")) for c, kind in cols]))
        parts.append(df.select(cells.alias("p")).select(F.lit(t).alias("table"), "p.*"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    values = (cells.where(F.col("value").isNotNull())
              .groupBy("table", "column", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    per_column = values.groupBy("table", "column", "kind").agg(
        F.count(F.lit(1)).alias("distinct_values"), (F.max("n") <= 1).alias("unique"))
    left = values.select(F.col("table").alias("left_table"), F.col("column").alias("left_column"),
                         "kind", "value")
    right = values.select(F.col("table").alias("right_table"), F.col("column").alias("left_column"),
                          "kind", "value")
    contained = (left.join(right, ["left_column", "kind", "value"])
                 .where(F.col("left_table") != F.col("right_table"))
                 .groupBy("left_table", "left_column", "right_table", "kind")
                 .agg(F.count(F.lit(1)).alias("contained")))
    ld = per_column.select(F.col("table").alias("left_table"), F.col("column").alias("left_column"),
                           "kind", F.col("distinct_values").alias("left_distinct"))
    ru = per_column.select(F.col("table").alias("right_table"), F.col("column").alias("left_column"),
                           "kind", F.col("unique").alias("_ru"))
    out = (candidates.join(ld, ["left_table", "left_column", "kind"], "left")
           .join(contained, ["left_table", "left_column", "right_table", "kind"], "left")
           .join(ru, ["right_table", "left_column", "kind"], "left"))
    left_distinct = F.coalesce(F.col("left_distinct"), F.lit(0)).cast("bigint")
    contained_n = F.coalesce(F.col("contained"), F.lit(0)).cast("bigint")
    containment = F.try_divide(contained_n.cast("double"), left_distinct.cast("double"))
    return out.select("left_table", "left_column", "right_table",
                      F.col("left_column").alias("right_column"),
                      left_distinct.alias("left_distinct"), contained_n.alias("contained"),
                      containment.alias("containment"),
                      (F.coalesce(containment >= min_containment, F.lit(False))
                       & F.coalesce(F.col("_ru"), F.lit(True))).alias("proposed"))


def calibrate_thresholds(columns: dict[str, DataFrame], quantiles: Sequence[float],
                         accuracy: int = 10000) -> DataFrame:
    """Quantiles of each column's non-null values drawn from the data, with exact counts.

    ``columns`` maps a label to a one-column DataFrame.
    """
    out = None
    for label, df in columns.items():
        c = df.columns[0]
        agg = df.where(F.col(c).isNotNull()).agg(
            F.percentile_approx(F.col(c), list(quantiles), accuracy).alias("_q"),
            F.count(F.lit(1)).alias("n"))
        rows = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].cast("double").alias("value"))
                for i, q in enumerate(quantiles)]
        part = agg.select(F.lit(label).alias("column_name"), F.inline(F.array(*rows)), "n")
        out = part if out is None else out.unionByName(part)
    return out.select("column_name", "quantile", "value", "n")


def profile_distribution(df: DataFrame, categorical: Sequence[str] = (), numeric: Sequence[str] = (),
                         k: int = 10, bins: int = 10,
                         quantiles: dict[str, float] | None = None) -> DataFrame:
    """Frequent values of categorical columns; histograms and quantiles of numeric ones."""
    parts = [profile_top_values(df, c, k) for c in categorical]
    for c in numeric:
        parts.append(profile_histogram(df, c, bins))
        parts.append(profile_quantiles(df, c, quantiles or {"p50": 0.5}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
