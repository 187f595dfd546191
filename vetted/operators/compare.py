"""Comparison of tables: model tests, dev/prod impact review and contract checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def compare_to_expected(actual: DataFrame, expected: DataFrame,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between ``actual`` and ``expected``.

    Rows compare on ``columns`` (all of ``expected``'s by default, which makes
    a partial comparison when ``actual`` has more), NULL equal to NULL.
    Returns ``kind`` (``extra`` or ``missing``), the row, and ``copies``.
    Each side is reduced to (row, count) before the join.
    """
    cols = list(columns or expected.columns)
    a = actual.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    e = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    j = a.join(e, [a[c].eqNullSafe(e[c]) for c in cols], "full")
    diff = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_e"), F.lit(0))
    out = j.select(*[F.coalesce(a[c], e[c]).alias(c) for c in cols], diff.alias("_d"))
    return out.where(F.col("_d") != 0).select(
        F.when(F.col("_d") > 0, F.lit("extra")).otherwise(F.lit("missing")).alias("kind"),
        *cols, F.abs(F.col("_d")).cast("bigint").alias("copies"))


def diff_tables(dev: DataFrame, prod: DataFrame, grain: Sequence[str],
                values: Sequence[str]) -> DataFrame:
    """Added, removed and changed rows between two builds, matched on the grain.

    Returns ``change``, the grain, and ``prod_<v>``/``dev_<v>`` per value column;
    identical rows are absent.
    """
    d = dev.select(*grain, *[F.col(v).alias(f"dev_{v}") for v in values]).withColumn("_in_dev", F.lit(True))
    p = prod.select(*grain, *[F.col(v).alias(f"prod_{v}") for v in values]).withColumn("_in_prod", F.lit(True))
    j = p.join(d, [p[g].eqNullSafe(d[g]) for g in grain], "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"prod_{v}").eqNullSafe(F.col(f"dev_{v}"))
    change = (F.when(F.col("_in_prod").isNull(), F.lit("added"))
              .when(F.col("_in_dev").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    out = j.select(change.alias("change"), *[F.coalesce(p[g], d[g]).alias(g) for g in grain],
                   *[c for v in values for c in (f"prod_{v}", f"dev_{v}")])
    return out.where(F.col("change").isNotNull())


def _lossless(col: str, actual: str, expected: str) -> F.Column:
    """True when a non-NULL value converts to ``expected`` and back unchanged."""
    c = F.col(col)
    converted = c.try_cast(expected)
    back = converted.try_cast(actual)
    return converted.isNotNull() & back.eqNullSafe(c)


def check_contract(df: DataFrame, contract: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Check a table against a column contract ``(name, type, not_null)``.

    One row per contract column and per extra table column: expected and
    actual type, presence, whether the type is acceptable (equal, or every
    non-NULL value converts without loss), NULLs in not-NULL columns, and
    values that fail to convert.  All counts come from one aggregate.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for i, (name, typ, not_null) in enumerate(contract):
        if name not in actual:
            specs.append((name, typ, None, False, None, None, None))
            continue
        ok = F.lit(True) if actual[name] == typ else _lossless(name, actual[name], typ)
        aggs.append(F.count_if(F.col(name).isNotNull() & ~ok).alias(f"_bad{i}"))
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"_null{i}"))
        specs.append((name, typ, actual[name], True, f"_bad{i}", f"_null{i}", not_null))
    one = df.agg(*aggs)
    rows = []
    for name, typ, act, present, bad, null, not_null in specs:
        if not present:
            rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(typ).alias("expected_type"),
                                 F.lit(None).cast("string").alias("actual_type"),
                                 F.lit(False).alias("present"), F.lit(False).alias("type_ok"),
                                 F.lit(None).cast("bigint").alias("null_violations"),
                                 F.lit(None).cast("bigint").alias("bad_values")))
            continue
        rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(typ).alias("expected_type"),
                             F.lit(act).alias("actual_type"), F.lit(True).alias("present"),
                             (F.col(bad) == 0).alias("type_ok"),
                             (F.col(null) if not_null else F.lit(0)).cast("bigint").alias("null_violations"),
                             F.col(bad).cast("bigint").alias("bad_values")))
    contracted = {c[0] for c in contract}
    for name, act in actual.items():
        if name not in contracted:
            rows.append(F.struct(F.lit(name).alias("column_name"),
                                 F.lit(None).cast("string").alias("expected_type"),
                                 F.lit(act).alias("actual_type"), F.lit(True).alias("present"),
                                 F.lit(None).cast("boolean").alias("type_ok"),
                                 F.lit(0).cast("bigint").alias("null_violations"),
                                 F.lit(0).cast("bigint").alias("bad_values")))
    return one.select(F.inline(F.array(*rows)))


def schema_changes(old: StructType, new: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Dropped, added and retyped columns between two schemas."""
    o = {f.name: f.dataType.simpleString() for f in old.fields}
    n = {f.name: f.dataType.simpleString() for f in new.fields}
    out = [(c, "dropped", t, None) for c, t in o.items() if c not in n]
    out += [(c, "added", None, t) for c, t in n.items() if c not in o]
    out += [(c, "retyped", o[c], n[c]) for c in o if c in n and o[c] != n[c]]
    return out
