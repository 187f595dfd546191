"""Search for the smallest sets of columns that identify the rows of a table.

A set identifies the rows when its distinct combinations are at least ``share`` times the
rows.  Adding a column never lowers the number of combinations, so one set that falls short
rules out all sets inside it.  The keys are the smallest sets outside all that fall short.

Counting a set over all rows moves every row once, so few sets are counted whole.  The
search runs on a slice of each set's combinations, which shows how the set does without
bias.  Then only what proves its outcome is counted over all rows: the keys, and the widest
sets that fall short.  Where a count contradicts the slice, the search goes on with the count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnSet = frozenset[str]
_SLICE = 50_000  # rows of a slice


def smallest_outside(columns: Iterable[str], short: Iterable[ColumnSet]) -> set[ColumnSet]:
    """The smallest non-empty sets of ``columns`` that lie inside none of ``short``."""
    found = {frozenset([c]) for c in columns}
    for known in short:
        outside = {s for s in found if not s <= known}
        grown = {s | {c} for s in found - outside for c in set(columns) - known}
        found = outside | {g for g in grown if not any(s < g for s in outside | grown)}
    return found


@dataclass
class _Search:
    """What is known about the sets of one table."""
    columns: list[str]
    stored: int  # rows with exact copies
    rows: int
    surplus: int  # most rows beyond the distinct combinations that a key may have
    slices: int
    beyond: dict[ColumnSet, float] = field(default_factory=dict)  # rows beyond the combinations, by a slice
    counted: dict[ColumnSet, int] = field(default_factory=dict)  # distinct combinations in all rows
    values: dict[str, int] = field(default_factory=dict)  # distinct values of single columns in their slice

    def add(self, columns: ColumnSet, distinct: int, met: int, slices: int) -> None:
        """Take in ``distinct`` combinations among the ``met`` rows of one of ``slices``."""
        if slices == 1:
            self.counted[columns] = distinct
        # Few combinations may all miss the slice.
        met = max(met * self.rows / self.stored, 0.9 * self.rows / slices)
        self.beyond[columns] = (met - distinct) * slices
        if len(columns) == 1:
            self.values.update(dict.fromkeys(columns, distinct))

    def falls_short(self, columns: ColumnSet) -> bool:
        if columns in self.counted:
            return self.rows - self.counted[columns] > self.surplus
        return self.beyond[columns] > self.surplus

    def short(self) -> set[ColumnSet]:
        """The widest sets that fall short, as far as known."""
        keys = [s for s in self.counted if not self.falls_short(s)]
        widest: list[ColumnSet] = []
        for s in sorted(filter(self.falls_short, self.beyond), key=len, reverse=True):
            if not any(s <= w for w in widest) and not any(k <= s for k in keys):
                widest.append(s)
        return set(widest)

    def keys(self) -> set[ColumnSet]:
        """The smallest sets that may be keys, as far as known."""
        return smallest_outside(self.columns, self.short())

    def wider(self, columns: ColumnSet) -> list[ColumnSet]:
        """The set widened column by column: the widest that still falls short rules out most."""
        rest = sorted(set(self.columns) - columns, key=lambda c: (self.values[c], c))
        return [columns | set(rest[:i + 1]) for i in range(len(rest))]


def _hashes(df: DataFrame, copy: int) -> list[Column]:
    """One of two independent 64-bit hashes per value; 0 stands for null."""
    return [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(2 * i + copy), c))
            for i, c in enumerate(df.columns)]


def _null_patterns(tables: dict[str, DataFrame]) -> dict[str, list]:
    """Per table, its rows by the columns that are null in them: ``nulls, rows, stored``."""
    def rows(name: str, df: DataFrame) -> DataFrame:
        nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
        return df.select(F.lit(name).alias("t"), nulls.alias("nulls"),
                         *[reduce(Column.bitwiseXOR, _hashes(df, copy)).alias("hg"[copy]) for copy in (0, 1)])

    found = reduce(DataFrame.union, [rows(name, df) for name, df in tables.items()]) \
        .groupBy("t", "nulls", "h", "g").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("t", "nulls").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("stored")).collect()
    return {name: [r for r in found if r["t"] == name] for name in tables}


def _combined(asked: dict[int, tuple[int, list[tuple[int, list[int]]]]]):
    """For Arrow batches of hashed values, the combinations of each set of columns in its slice."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            slices, sets = asked[batch["t"][0].as_py()]
            v, w = (batch[c].flatten().to_numpy().reshape(batch.num_rows, -1).T.copy() for c in "vw")
            for number, places in sets:
                h = np.bitwise_xor.reduce(v[places], axis=0)
                inside = np.flatnonzero(h % slices == 0) if slices > 1 else slice(None)
                h, g = h[inside], np.bitwise_xor.reduce(w[places][:, inside], axis=0)
                yield pa.RecordBatch.from_pydict({"i": np.full(len(h), number, np.int32), "h": h, "g": g})
    return combine


def _count(tables: dict[str, DataFrame], searches: dict[str, _Search], asked: list[tuple[str, ColumnSet]],
           whole: bool) -> None:
    """Count the distinct combinations of each set asked for, in one job."""
    parts = []
    for t, name in enumerate(dict.fromkeys(name for name, _ in asked)):
        sets = [(i, s) for i, (n, s) in enumerate(asked) if n == name]
        df, slices = tables[name], 1 if whole else searches[name].slices
        used = [i for i, c in enumerate(df.columns) if any(c in s for _, s in sets)]
        places = [(i, [at for at, c in enumerate(used) if df.columns[c] in s]) for i, s in sets]
        parts.append(df.select(F.lit(t).alias("t"), *[F.array(*[_hashes(df, copy)[c] for c in used]).alias("vw"[copy])
                                                      for copy in (0, 1)])
                     .mapInArrow(_combined({t: (slices, places)}), "i int, h bigint, g bigint"))
    found = reduce(DataFrame.union, parts).groupBy("i", "h", "g").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("i").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("met")).collect()
    counts = {r["i"]: (r["distinct"], r["met"]) for r in found}
    for i, (name, columns) in enumerate(asked):
        searches[name].add(columns, *counts.get(i, (0, 0)), 1 if whole else searches[name].slices)


def _settle(tables: dict[str, DataFrame], searches: dict[str, _Search]) -> None:
    """Ask until the keys and the widest sets that fall short are counted over all rows."""
    def ask(sets: Iterable[tuple[str, ColumnSet]], whole: bool = False) -> list[tuple[str, ColumnSet]]:
        asked = sorted({(n, s) for n, s in sets if s not in (searches[n].counted if whole else searches[n].beyond)},
                       key=lambda a: (-searches[a[0]].rows, a[0], sorted(a[1])))
        # Jobs that move about as many rows as the largest table has, so that disk stays bounded.
        most, job, rows = max((s.rows for s in searches.values()), default=0), [], 0
        for name, columns in asked:
            moved = searches[name].rows if whole else searches[name].rows // searches[name].slices
            if job and rows + moved > max(most, 100 * _SLICE):
                _count(tables, searches, job, whole)
                job, rows = [], 0
            job, rows = [*job, (name, columns)], rows + moved
        if job:
            _count(tables, searches, job, whole)
        return asked

    while True:
        while asked := ask((n, key) for n, s in searches.items() for key in s.keys()):
            ask((n, wide) for n, key in asked if searches[n].falls_short(key) for wide in searches[n].wider(key))
        if not ask(((n, each) for n, s in searches.items() for each in s.keys() | s.short()), whole=True):
            return


def smallest_keys(tables: dict[str, DataFrame], share: str = "1", slice_rows: int = _SLICE) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each table.

    Exact copies count once and null equals null.  ``share`` is a decimal number as text, so
    that the bound is exact; the search runs on slices of about ``slice_rows`` rows.  Returns
    ``table_name``, ``key_columns`` (in table order), ``distinct_rows``, ``rows`` and
    ``null_rows`` (rows with a null in any of the columns).  An empty table gives no row.
    """
    spark = next(iter(tables.values())).sparkSession
    patterns = {name: found for name, found in _null_patterns(tables).items() if found}
    searches = {}
    for name, found in patterns.items():
        rows = sum(r["rows"] for r in found)
        searches[name] = _Search(tables[name].columns, sum(r["stored"] for r in found), rows,
                                 floor(rows * (1 - Fraction(share))), max(1, rows // slice_rows))
        searches[name].add(frozenset(tables[name].columns), rows, searches[name].stored, 1)  # exact copies count once
    _settle(tables, searches)
    out = []
    for name, s in searches.items():
        for key in s.keys():
            gaps = sum(r["rows"] for r in patterns[name]
                       if any(null == "1" and c in key for c, null in zip(s.columns, r["nulls"])))
            out.append((name, ",".join(c for c in s.columns if c in key), s.counted[key], s.rows, gaps))
    return spark.createDataFrame(out, "table_name string, key_columns string, distinct_rows bigint, rows bigint, null_rows bigint")
