"""Semantic layer: dimensions, measures, segments and metrics over one model.

A ``SemanticModel`` wraps a DataFrame with named ``Column`` expressions.
``semantic_query`` turns a request for measures by dimensions into one plan:
filter (segments, ad-hoc predicates and a raw time range that reaches the
scan), bucket time, aggregate every measure in a single ``groupBy``, then
divide ratio measures after aggregation.  Stock measures take each entity's
last row of the last period in each bucket instead of summing over time.

Measure types: count, count_distinct, sum, avg, min, max, number, string, time
and boolean.  Behaviours: simple (additive), flow (a total per period), stock
(point in time) and ratio (numerator over denominator after aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.functions.columns import decimal_ratio, ratio_operand_type, time_bucket
from vetted.operators.dedup import desc, first_per_key

MEASURE_TYPES = ("count", "count_distinct", "sum", "avg", "min", "max",
                 "number", "string", "time", "boolean")
BEHAVIOURS = ("simple", "flow", "stock", "ratio")


@dataclass(frozen=True)
class Measure:
    """A named aggregation.

    ``expr`` is the row expression (optional for ``count``); for ``number``,
    ``string``, ``time`` and ``boolean`` it is an aggregate expression.
    ``filters`` apply to this measure only.
    """
    name: str
    type: str = "sum"
    expr: Column | None = None
    filters: tuple = ()
    behaviour: str = "simple"
    # ratio
    numerator: str | None = None
    denominator: str | None = None
    scale: int = 4
    # stock
    time_dimension: str | None = None
    period_grain: str | None = None
    period_treatment: str = "last"
    entity: tuple = ()
    entity_order: tuple = ()

    def __post_init__(self):
        if self.name == "count":
            raise ValueError("a measure may not be named 'count'")
        if self.behaviour not in BEHAVIOURS:
            raise ValueError(f"unknown behaviour {self.behaviour!r}")
        if self.behaviour == "ratio":
            if not (self.numerator and self.denominator) or self.expr is not None:
                raise ValueError("a ratio needs numerator and denominator and no expression")
            return
        if self.type not in MEASURE_TYPES:
            raise ValueError(f"unknown measure type {self.type!r}")
        if self.type != "count" and self.expr is None:
            raise ValueError(f"measure {self.name!r} of type {self.type} needs an expression")
        if self.filters and self.type in ("number", "string", "time", "boolean"):
            raise ValueError(f"measure {self.name!r}: put the filter inside its aggregate expression")
        if self.behaviour == "stock":
            if not (self.time_dimension and self.period_grain):
                raise ValueError("a stock needs time_dimension, period_treatment and period_grain")
            if self.period_treatment != "last":
                raise ValueError("only the 'last' period treatment is supported")

    def aggregate(self) -> Column:
        """The aggregate ``Column`` of this measure (filters applied inside)."""
        cond = None
        for f in self.filters:
            cond = f if cond is None else (cond & f)
        e = self.expr
        if cond is not None and e is not None:
            e = F.when(cond, e)
        t = self.type
        if t == "count":
            if e is None:
                return F.count_if(cond) if cond is not None else F.count(F.lit(1))
            return F.count(e)
        if t == "count_distinct":
            return F.count_distinct(e)
        if t == "sum":
            return F.sum(e)
        if t == "avg":
            return F.avg(e)
        if t == "min":
            return F.min(e)
        if t == "max":
            return F.max(e)
        return e  # number, string, time, boolean: already aggregate expressions


def measure_count(name: str, expr: Column | None = None, **kw) -> Measure:
    return Measure(name, "count", expr, **kw)


def measure_count_distinct(name: str, expr: Column, **kw) -> Measure:
    return Measure(name, "count_distinct", expr, **kw)


def measure_sum(name: str, expr: Column, **kw) -> Measure:
    return Measure(name, "sum", expr, **kw)


def measure_avg(name: str, expr: Column, **kw) -> Measure:
    return Measure(name, "avg", expr, **kw)


def measure_min(name: str, expr: Column, **kw) -> Measure:
    return Measure(name, "min", expr, **kw)


def measure_max(name: str, expr: Column, **kw) -> Measure:
    return Measure(name, "max", expr, **kw)


def measure_ratio(name: str, numerator: str, denominator: str, scale: int = 4) -> Measure:
    return Measure(name, behaviour="ratio", numerator=numerator, denominator=denominator,
                   scale=scale)


@dataclass
class SemanticModel:
    """One model with its dimensions, measures and segments."""
    df: DataFrame
    dimensions: dict = field(default_factory=dict)
    measures: dict = field(default_factory=dict)
    segments: dict = field(default_factory=dict)
    time_dimensions: dict = field(default_factory=dict)

    def __post_init__(self):
        if not self.dimensions and not self.time_dimensions:
            raise ValueError("a semantic model needs at least one dimension")
        clash = set(self.measures) & (set(self.segments) | set(self.df.columns))
        if clash:
            raise ValueError(f"measure names must differ from segments and columns: {clash}")

    def dimension(self, name: str) -> Column:
        d = self.dimensions.get(name)
        if d is None:
            return F.col(name)
        return F.col(d) if isinstance(d, str) else d


def apply_segment(model: SemanticModel, segments: Sequence[str]) -> DataFrame:
    """Rows inside every named segment (segments are ANDed)."""
    df = model.df
    for s in segments:
        df = df.where(model.segments[s])
    return df


def semantic_query(model: SemanticModel, measures: Sequence[str],
                   dimensions: Sequence[str] = (), segments: Sequence[str] = (),
                   where: Sequence[Column] = (), time: tuple | None = None) -> DataFrame:
    """Evaluate named measures by dimensions.

    ``time`` is ``(time_dimension, granularity, start, end)``; ``start`` and
    ``end`` may be None.  The range ``[start, end)`` filters the raw time
    column, so it reaches the scan; the bucket is ``date_trunc(granularity)``
    and is output as the column named ``granularity``.
    """
    df = apply_segment(model, segments)
    for w in where:
        df = df.where(w)
    keys: list[Column] = []
    names: list[str] = []
    if time is not None:
        tdim, grain, start, end = time
        ts = F.col(model.time_dimensions.get(tdim, tdim))
        if start is not None:
            df = df.where(ts >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            df = df.where(ts < F.lit(end).cast("timestamp_ntz"))
        keys.append(time_bucket(ts, grain).alias(grain))
        names.append(grain)
    for d in dimensions:
        keys.append(model.dimension(d).alias(d))
        names.append(d)
    wanted = [model.measures[m] for m in measures]
    base_names = []
    for m in wanted:
        if m.behaviour == "ratio":
            base_names += [m.numerator, m.denominator]
        else:
            base_names.append(m.name)
    base = [model.measures[n] for n in dict.fromkeys(base_names)]
    plain = [m for m in base if m.behaviour != "stock"]
    stocks = [m for m in base if m.behaviour == "stock"]
    keyed = df.select(*keys, *[c for c in df.columns if c not in names])
    out = None
    if plain:
        out = keyed.groupBy(*names).agg(*[m.aggregate().alias(m.name) for m in plain])
    # Stock measures sharing a time dimension, grain and entity share one pass.
    by_signature: dict = {}
    for m in stocks:
        sig = (m.time_dimension, m.period_grain, m.entity, m.entity_order)
        by_signature.setdefault(sig, []).append(m)
    for group_measures in by_signature.values():
        s = stock_aggregate(keyed, group_measures, names)
        if out is None:
            out = s
        else:
            cond = [out[n].eqNullSafe(s[n]) for n in names]
            out = out.join(s, cond, "full").select(
                *[F.coalesce(out[n], s[n]).alias(n) for n in names],
                *[out[c] for c in out.columns if c not in names],
                *[s[m.name] for m in group_measures])
    cols = [F.col(n) for n in names]
    types = {f.name: f.dataType for f in out.schema.fields}
    for m in wanted:
        if m.behaviour == "ratio":
            cols.append(decimal_ratio(
                F.col(m.numerator), F.col(m.denominator), m.scale,
                operand_type=ratio_operand_type(types[m.numerator]),
                denominator_type=ratio_operand_type(types[m.denominator])).alias(m.name))
        else:
            cols.append(F.col(m.name))
    return out.select(*cols)


def stock_aggregate(df: DataFrame, measures: Sequence[Measure], group: Sequence[str]) -> DataFrame:
    """Point-in-time measures per group (all of one time dimension, grain and entity).

    Within each output bucket, the last ``period_grain`` period with data is
    found across all groups (so groups add up to the total); in that period
    each entity's last row is taken (map-side reduced, so a hot entity never
    lands whole in one task), and the measures aggregate those rows.
    Nothing is carried forward.
    """
    m = measures[0]
    period = time_bucket(F.col(m.time_dimension), m.period_grain)
    time_keys = [g for g in group if g in ("hour", "day", "week", "month", "quarter", "year")]
    d = df.withColumn("_period", period)
    # The last period with data in each bucket; one small row per bucket.
    last = d.groupBy(*time_keys).agg(F.max("_period").alias("_last"))
    if not time_keys:
        d, last = d.withColumn("_all", F.lit(1)), last.withColumn("_all", F.lit(1))
        time_keys = ["_all"]
    d = d.join(last, time_keys, "inner").where(F.col("_period") == F.col("_last"))
    order = list(m.entity_order) or [desc(m.time_dimension)]
    d = first_per_key(d, [*time_keys, *m.entity], order)
    flats = [Measure(x.name, x.type, x.expr, x.filters) for x in measures]
    return d.groupBy(*group).agg(*[f.aggregate().alias(f.name) for f in flats])


def slice_by(model: SemanticModel, measures: Sequence[str], dimensions: Sequence[str]) -> DataFrame:
    """Measures grouped by identifier or categorical dimensions."""
    return semantic_query(model, measures, dimensions)


def metric_series(model: SemanticModel, measure: str, ts: str, granularity: str,
                  dimensions: Sequence[str] = ()) -> DataFrame:
    """A measure over time: one row per (period, dimensions) with data; empty periods
    are not filled."""
    return semantic_query(model, [measure], dimensions, time=(ts, granularity, None, None))
