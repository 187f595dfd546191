"""Keep one row per key (versioned exports, change feeds, re-delivered copies).

The winning row of each key is found with a two-phase aggregate: every task
first reduces its own rows per key (map-side combine), and only one candidate
per key and task crosses the shuffle.  A key that holds a large share of the
rows - one order re-delivered millions of times - is therefore collapsed
before the exchange instead of landing whole in one task, which a
``row_number()`` window would do.

The order is total: after the caller's sort keys the remaining columns break
ties, so the choice is repeatable between runs and engines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from vetted.functions.columns import micros_between
from pyspark.sql.types import (
    DateType, NumericType, TimestampNTZType, TimestampType,
)


@dataclass(frozen=True)
class SortKey:
    """One sort key: a column, its direction and where NULLs go."""
    column: str
    descending: bool = False
    nulls_first: bool = True


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def _descending_value(col: Column, dtype) -> Column:
    if isinstance(dtype, TimestampNTZType):
        # Wall-clock arithmetic only, so the order never depends on the session time zone.
        return micros_between(col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, DateType):
        return -F.unix_date(col)
    if isinstance(dtype, NumericType):
        return -col
    raise TypeError(f"descending order is supported for numbers and times, not {dtype}")


def _rank_fields(df: DataFrame, keys: Sequence[SortKey]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, k in enumerate(keys):
        c = F.col(k.column)
        # The flag puts NULLs first (flag false for NULL) or last (true for NULL).
        flag = c.isNotNull() if k.nulls_first else c.isNull()
        value = _descending_value(c, types[k.column]) if k.descending else c
        fields += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return fields


def ranked_row(df: DataFrame, order: Sequence[SortKey], columns: Sequence[str]) -> Column:
    """A struct whose minimum holds the first row in ``order``, as its field ``row``.

    The row is the last field, so its ``columns`` break any remaining tie.
    """
    return F.struct(*_rank_fields(df, order), F.struct(*columns).alias("row"))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[SortKey],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the first in ``order``, then by all other columns.

    With ``columns`` only those are returned, and columns that cannot change their
    values are never read: a column behind the last one wanted decides only between
    rows that are equal in all of them.
    """
    used = df.columns
    if columns is not None:
        equal = {*key, *(k.column for k in order)}  # the same in all tied rows
        last = max((i for i, c in enumerate(used) if c in columns and c not in equal), default=-1)
        used = [c for i, c in enumerate(used) if c in columns or (i < last and c not in equal)]
    out = df.groupBy(*key).agg(F.min(ranked_row(df, order, used)).alias("_w"))
    return out.select("_w.row.*") if columns is None else out.select(*[f"_w.row.{c}" for c in columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies count once."""
    return df.dropDuplicates()


# Tie-break rules of the order export: the latest version, then the latest
# arrival, then the smallest (status, amount) with NULLs first.
ORDER_VERSION_ORDER = (desc("updated_at"), desc("loaded_at"), asc("status"), asc("amount"))


def current_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The shared embedded model of current orders: one row per order_id.

    It is inlined into each consumer (a function, not a catalog object), and
    applying it to its own output changes nothing.
    """
    return first_per_key(raw_orders, ["order_id"], ORDER_VERSION_ORDER, columns)


def deduplicate(df: DataFrame, key: Sequence[str], order_by: Sequence[SortKey]) -> DataFrame:
    """Keep one row per key before aggregation: the first by ``order_by`` (a total
    order is completed with the remaining columns)."""
    return first_per_key(df, key, order_by)
