"""Measures of several models by shared dimensions, along declared joins.

Each model declares its columns, its measures and how its rows refer to other models.  A
query finds the joins that lead from a measure's model to every dimension it is asked for,
reads no other model, and refuses a join that would repeat rows.  Sums, counts and extremes
are first added up per key, so that only small rows meet the next model.  Measures of
different models are computed apart and laid side by side, so none repeats or drops rows of
another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from vetted.functions.columns import time_bucket
from vetted.operators.dedup import first_per_key
from vetted.operators.joins import skew_safe_join
from vetted.operators.semantic import Measure, SemanticModel, semantic_query

_AGAIN = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}  # adds up measures of parts
CARDINALITIES = ("many_to_one", "one_to_one", "one_to_many", "many_to_many")


@dataclass(frozen=True)
class Join:
    """Rows refer to the model ``to`` by ``key``, a column that both declare."""
    to: str
    key: str
    cardinality: str = "many_to_one"

    def __post_init__(self):
        if self.cardinality not in CARDINALITIES:
            raise ValueError(f"unknown cardinality {self.cardinality!r}; expected one of {CARDINALITIES}")


@dataclass(frozen=True)
class Model:
    """Rows with declared columns; measures and segments may use these columns only."""
    rows: DataFrame
    columns: Mapping[str, Column]
    measures: Mapping[str, Measure] = field(default_factory=dict)
    segments: Mapping[str, Column] = field(default_factory=dict)
    time: str | None = None
    joins: tuple[Join, ...] = ()

    def declared(self) -> DataFrame:
        return self.rows.select(*[c.alias(name) for name, c in self.columns.items()])


class ModelGraph:
    """Models that refer to each other; checked when it is made, without running a job."""

    def __init__(self, models: Mapping[str, Model]):
        self.models = dict(models)
        for name, model in self.models.items():
            frame = model.declared()
            if model.time is not None:
                kind = frame.schema[model.time].dataType if model.time in frame.columns else None
                if not isinstance(kind, (TimestampType, TimestampNTZType)):
                    raise ValueError(f"{name}: time column {model.time!r} is not a declared timestamp")
            for measure in model.measures.values():
                if measure.behaviour != "ratio":
                    self._check(name, frame, measure, model.time)
            for segment, rule in model.segments.items():
                if not _resolves(frame, rule):
                    raise ValueError(f"{name}.{segment} uses a column that {name} does not declare")
            for join in model.joins:
                if join.key not in model.columns or join.key not in self.models[join.to].columns:
                    raise ValueError(f"{name} and {join.to} must both declare {join.key!r}")

    @staticmethod
    def _check(name: str, frame: DataFrame, measure: Measure, time: str | None) -> None:
        if not _resolves(frame, measure.aggregate()):
            raise ValueError(f"{name}.{measure.name} uses a column that {name} does not declare")
        if time is not None and measure.name == time:
            raise ValueError(f"{name}.{measure.name} is the time column of its own metric")

    def path(self, start: str, end: str) -> list[tuple[str, Join]]:
        """The shortest chain of joins from a model to another; none of them repeats rows."""
        found, blocked = {start: []}, None
        queue = [start]
        for name in queue:
            if name == end:
                return found[name]
            for join in self.models[name].joins:
                if join.cardinality not in ("many_to_one", "one_to_one"):
                    blocked = blocked or f"{name} to {join.to} is {join.cardinality}"
                elif join.to not in found:
                    found[join.to] = [*found[name], (name, join)]
                    queue.append(join.to)
        raise ValueError(f"no join leads from {start} to {end} without repeating rows" + (f"; {blocked}" if blocked else ""))

    def _split(self, name: str, kind: str) -> tuple[str, str]:
        model, _, item = name.partition(".")
        if model not in self.models or item not in getattr(self.models[model], kind):
            raise ValueError(f"{name!r} is not among the declared {kind}")
        return model, item

    def query(self, measures: Sequence[str], by: Sequence[str] = (), grain: str | None = None,
              segments: Sequence[str] = (), start: str | None = None, end: str | None = None) -> DataFrame:
        """``measures`` per period of ``grain`` and combination of the dimensions ``by``.

        Names are written ``model.name``; result columns carry the second part.  ``start`` and
        ``end`` bound each model's time column, the end exclusive.  A group is present if any
        measure's model has rows in it; nulls form a group of their own.
        """
        dims, rules = [self._split(d, "columns") for d in by], [self._split(s, "segments") for s in segments]
        asked: dict[str, list[str]] = {}
        for name in measures:
            model, measure = self._split(name, "measures")
            asked.setdefault(model, []).append(measure)
        keys = [*([grain] if grain else []), *[d for _, d in dims]]
        names = [m for found in asked.values() for m in found]
        if len({*keys, *names}) < len(keys) + len(names):
            raise ValueError("two columns of the result have one name")
        parts = [self._measured(model, found, dims, rules, grain, start, end) for model, found in asked.items()]
        if len(parts) == 1:
            return parts[0].select(*keys, *names)
        side = parts[0]
        for part in parts[1:]:
            side = side.unionByName(part, allowMissingColumns=True)
        return side.groupBy(*keys).agg(*[F.first(m, ignorenulls=True).alias(m) for m in names])

    def _measured(self, name: str, measures: Sequence[str], dims: Sequence[tuple[str, str]],
                  rules: Sequence[tuple[str, str]], grain: str | None, start: str | None, end: str | None) -> DataFrame:
        model, wanted = self.models[name], [self.models[name].measures[m] for m in measures]
        rows = model.declared()
        if (grain or start or end) and model.time is None:
            raise ValueError(f"{name} has no time column")
        if start is not None:
            rows = rows.where(F.col(model.time) >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            rows = rows.where(F.col(model.time) < F.lit(end).cast("timestamp_ntz"))
        for owner, rule in rules:
            rows = rows.where(model.segments[rule]) if owner == name else rows
        steps: dict[str, tuple[str, Join]] = {}
        for other in dict.fromkeys(m for m, _ in [*dims, *rules] if m != name):
            steps |= {join.to: (source, join) for source, join in self.path(name, other)}
        keys = ([grain] if grain else []) + [d for _, d in dims]

        if all(m.type in _AGAIN and m.behaviour != "ratio" for m in wanted):
            own = {d for m, d in dims if m == name} | {j.key for source, j in steps.values() if source == name}
            parts = []
            for stock in {(m.entity, m.entity_order) if m.behaviour == "stock" else None for m in wanted}:
                some = [m for m in wanted if stock == ((m.entity, m.entity_order) if m.behaviour == "stock" else None)]
                held = rows.withColumn("_period", time_bucket(model.time, grain) if grain else F.lit(None))
                if stock:  # each entity's last row of a period
                    held = first_per_key(held, ["_period", *stock[0]], stock[1])
                parts.append(held.groupBy("_period", *sorted(own)).agg(*[m.aggregate().alias(m.name) for m in some]))
            side = parts[0]
            for part in parts[1:]:
                side = side.unionByName(part, allowMissingColumns=True)
            side = self._joined(side.withColumnRenamed("_period", grain or "_period"), steps, dims, rules, False)
            return side.groupBy(*keys).agg(*[_AGAIN[m.type](m.name).alias(m.name) for m in wanted])

        side = self._joined(rows, steps, dims, rules, True)
        out = semantic_query(
            SemanticModel(side, {c: c for c in side.columns}, dict(model.measures)), measures,
            [d for _, d in dims], time=(model.time, grain, None, None) if grain else None)
        return out.select(*keys, *measures)

    def _joined(self, side: DataFrame, steps: Mapping[str, tuple[str, Join]], dims: Sequence[tuple[str, str]],
                rules: Sequence[tuple[str, str]], whole_rows: bool) -> DataFrame:
        """Add the wanted columns of the other models, and keep the rows inside their segments."""
        for to, (_, join) in steps.items():
            other = self.models[to]
            frame = other.declared()
            here = [rule for owner, rule in rules if owner == to]
            flags = [other.segments[rule].alias(f"_in_{to}_{rule}") for rule in here]
            needed = {d for m, d in dims if m == to} | {j.key for source, j in steps.values() if source == to}
            needed -= {join.key}
            if needed & set(side.columns):
                raise ValueError(f"both {to} and the measure's side have {sorted(needed & set(side.columns))}")
            frame = frame.select(join.key, *sorted(needed), *flags)
            # Rows may pile up on few keys; sums per key do not.
            side = skew_safe_join(side, frame, join.key) if whole_rows else side.join(frame, join.key, "left")
            for rule in here:
                side = side.where(F.col(f"_in_{to}_{rule}")).drop(f"_in_{to}_{rule}")
        return side


def _resolves(frame: DataFrame, column: Column) -> bool:
    """True if ``column`` needs no columns but those of ``frame``."""
    try:
        return bool(frame.select(column).columns)
    except AnalysisException as error:
        if (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            return False
        raise
