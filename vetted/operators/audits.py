"""Blocking audits.  Each audit is a query for the failing rows: no rows, pass.

Row rules (not-null, accepted range, for-all, custom predicates) can also be
counted together: ``run_audits`` evaluates all of them in one aggregate over
the model, adds one grouped count per uniqueness rule, and returns one
``(audit, violations, passed)`` row per audit for the publisher.

NULL handling: ranges are inclusive and a NULL value passes ``accepted_range``,
``forall`` and ``unique_values``; ``not_null`` is the audit that catches NULLs.
In a composite key NULLs are equal to each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class AuditFailed(RuntimeError):
    """A blocking audit failed; the published table was left as it was."""


def _any(preds: Sequence[Column]) -> Column:
    out = None
    for p in preds:
        out = p if out is None else (out | p)
    return out


def audit_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any listed column (copies kept)."""
    return df.where(_any([F.col(c).isNull() for c in columns]))


def audit_unique_values(df: DataFrame, column: str, extra: dict | None = None) -> DataFrame:
    """Values of ``column`` held by more than one row; NULL never fails."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in (extra or {}).items()]
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(*aggs)
            .where(F.col("rows") > 1))


def audit_unique_combination(df: DataFrame, columns: Sequence[str],
                             extra: dict | None = None) -> DataFrame:
    """Composite keys held by more than one row; NULLs equal each other."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in (extra or {}).items()]
    return df.groupBy(*columns).agg(*aggs).where(F.col("rows") > 1)


def range_predicate(value: Column, lo=None, hi=None) -> Column:
    """True when inside ``[lo, hi]``; NULL (passing) when the value is NULL."""
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (value >= F.lit(lo))
    if hi is not None:
        ok = ok & (value <= F.lit(hi))
    return ok


def audit_accepted_range(df: DataFrame, value: Column | str, lo=None, hi=None) -> DataFrame:
    """Rows whose value falls outside ``[lo, hi]``; NULL passes."""
    v = F.col(value) if isinstance(value, str) else value
    return df.where(~range_predicate(v, lo, hi))


def failed_rule_names(predicates: dict[str, Column]) -> Column:
    """Comma-joined names of the predicates that are false (NULL passes)."""
    return F.concat_ws(",", *[F.when(~p, F.lit(n)) for n, p in predicates.items()])


def audit_forall(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Rows that break any predicate, with ``failed_rules`` listing them in order."""
    broken = _any([F.coalesce(~p, F.lit(False)) for p in predicates.values()])
    return df.where(broken).withColumn("failed_rules", failed_rule_names(predicates))


def audit_number_of_rows(df: DataFrame, min_rows: int) -> DataFrame:
    """One row ``(row_count)`` when the table has fewer than ``min_rows`` rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") < min_rows)


def audit_custom(spark: SparkSession, df: DataFrame, sql: str, **params) -> DataFrame:
    """A user query selecting failing rows from ``{this_model}``."""
    return spark.sql(sql, this_model=df, **params)


def audit_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Violations of a declared grain: NULL key parts and repeated keys.

    Returns ``(reason, <grain>, rows)``: one row per repeated key and one row
    per key with a NULL part.
    """
    counted = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("rows"))
    null_key = _any([F.col(c).isNull() for c in grain])
    return (counted.where(null_key | (F.col("rows") > 1))
            .select(F.when(null_key, F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("reason"),
                    *grain, "rows"))


def audit_reconcile(model: DataFrame, source: DataFrame, keys: Sequence[str],
                    measure: str, tolerance: float,
                    names: tuple[str, str] = ("model_value", "source_value")) -> DataFrame:
    """Keys where two aggregated sides disagree by more than ``tolerance``.

    Both inputs are already aggregated to ``keys``.  A key present on one side
    only, or with a NULL value on either side, fails.
    """
    m = model.select(*keys, F.col(measure).alias(names[0]))
    s = source.select(*keys, F.col(measure).alias(names[1]))
    j = m.join(s, [m[k].eqNullSafe(s[k]) for k in keys], "full")
    out = j.select(*[F.coalesce(m[k], s[k]).alias(k) for k in keys],
                   F.col(names[0]), F.col(names[1]),
                   (F.col(names[0]) - F.col(names[1])).alias("difference"))
    return out.where(F.col(names[0]).isNull() | F.col(names[1]).isNull()
                     | (F.abs(F.col("difference")) > F.lit(tolerance)))


@dataclass(frozen=True)
class Audit:
    """A blocking rule on a model.

    kind ``row``: ``predicate`` is true for a passing row (NULL passes).
    kind ``unique``: ``columns`` must not repeat (``skip_nulls`` for unique_values).
    kind ``min_rows``: the model holds at least ``min_rows`` rows.
    kind ``query``: ``query(df)`` returns the failing rows.
    """
    name: str
    kind: str
    predicate: Column | None = None
    columns: tuple = ()
    skip_nulls: bool = False
    min_rows: int = 1
    query: object = field(default=None, compare=False)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        if self.kind == "row":
            return df.where(F.coalesce(~self.predicate, F.lit(False)))
        if self.kind == "unique":
            base = df.where(~_any([F.col(c).isNull() for c in self.columns])) \
                if self.skip_nulls else df
            return audit_unique_combination(base, self.columns)
        if self.kind == "min_rows":
            return audit_number_of_rows(df, self.min_rows)
        if self.kind == "query":
            return self.query(df)
        raise ValueError(f"unknown audit kind {self.kind!r}")


def not_null(name: str, columns: Sequence[str]) -> Audit:
    return Audit(name, "row", predicate=~_any([F.col(c).isNull() for c in columns]))


def accepted_range(name: str, value: Column, lo=None, hi=None) -> Audit:
    return Audit(name, "row", predicate=range_predicate(value, lo, hi))


def forall(name: str, predicate: Column) -> Audit:
    return Audit(name, "row", predicate=predicate)


def unique_values(name: str, column: str) -> Audit:
    return Audit(name, "unique", columns=(column,), skip_nulls=True)


def unique_combination(name: str, columns: Sequence[str]) -> Audit:
    return Audit(name, "unique", columns=tuple(columns))


def number_of_rows(name: str, min_rows: int = 1) -> Audit:
    return Audit(name, "min_rows", min_rows=min_rows)


def run_audits(df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Evaluate audits; one ``(audit, violations, passed)`` row per audit.

    All row rules and row-count rules share one aggregate over ``df``; each
    uniqueness rule is one grouped count (violations = repeated keys).
    """
    parts: list[DataFrame] = []
    single = [a for a in audits if a.kind in ("row", "min_rows")]
    if single:
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, a in enumerate(single):
            if a.kind == "row":
                aggs.append(F.count_if(F.coalesce(~a.predicate, F.lit(False))).alias(f"_a{i}"))
        counted = df.agg(*aggs)
        rows = []
        for i, a in enumerate(single):
            v = F.col(f"_a{i}") if a.kind == "row" else \
                F.when(F.col("_n") < a.min_rows, F.lit(1)).otherwise(F.lit(0))
            rows.append(F.struct(F.lit(a.name).alias("audit"), v.cast("bigint").alias("violations")))
        parts.append(counted.select(F.inline(F.array(*rows))))
    for a in audits:
        if a.kind in ("unique", "query"):
            parts.append(a.failing_rows(df).agg(F.count(F.lit(1)).alias("violations"))
                         .select(F.lit(a.name).alias("audit"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("audit", "violations", (F.col("violations") == 0).alias("passed"))


def audit_report_rows(report: DataFrame) -> list[tuple[str, int, bool]]:
    """The small report as Python tuples (one row per audit)."""
    return [(r["audit"], r["violations"], r["passed"]) for r in report.collect()]
