"""The search for keys finds what trying every set of columns finds."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vetted.operators import grain
from vetted.operators.grain import smallest_keys, smallest_outside
from vetted.plans.common import raw


def tried_out(columns: list[str], rows: list[tuple], share: float) -> dict[str, tuple[int, int]]:
    rows, keys = list(set(rows)), {}
    for size in range(1, len(columns) + 1):
        for by in combinations(range(len(columns)), size):
            if any(set(k) <= set(by) for k in keys):
                continue
            values = [tuple(r[i] for i in by) for r in rows]
            if rows and 1000 * len(set(values)) >= round(1000 * share) * len(rows):
                keys[by] = (len(set(values)), sum(None in v for v in values))
    return {",".join(columns[i] for i in by): v for by, v in keys.items()}


def searched(tables, share: str) -> dict:
    out = {name: {} for name in tables}
    for r in smallest_keys(tables, share).collect():
        out[r["table_name"]][r["key_columns"]] = (r["distinct_rows"], r["null_rows"])
    return out


def test_built_tables(spark):
    rng = random.Random(11)
    columns = list("abcde")
    schema = "a int, b string, c int, d string, e int"

    def rows(n: int) -> list[tuple]:
        return [(i // 3, rng.choice(["x", " x", "", None]), i % 7, rng.choice([None, "1"]), rng.choice([None, i]))
                for i in range(n)]

    built = {"many": rows(400), "few": rows(5), "one": rows(1), "none": [], "swapped": [(1, None, None, "1", 0), (None, None, 1, "1", 0)]}
    built["many"] += built["many"][:90]  # exact copies count once
    tables = {n: spark.createDataFrame(r, schema) for n, r in built.items()}
    for share in ("1", "0.9"):
        assert searched(tables, share) == {n: tried_out(columns, r, float(share)) for n, r in built.items()}


@pytest.mark.parametrize("name", ["raw_customers", "subscriptions", "installs"])
def test_raw_tables(spark, name):
    df = raw(spark, f"{data_dir()}/odd", name)
    rows = [tuple(r) for r in df.select([F.col(c).cast("string") for c in df.columns]).collect()]
    assert searched({name: df}, "0.99")[name] == tried_out(df.columns, rows, 0.99)


def test_sets_outside_known_ones():
    known = [frozenset("ab"), frozenset("bc"), frozenset("d")]
    found = smallest_outside("abcd", known)
    assert found == {frozenset("ac"), frozenset("ad"), frozenset("bd"), frozenset("cd")}


def test_slices_guide_and_counts_decide(spark):
    """Slices far too small to judge a set still lead to the exact keys."""
    rng = random.Random(5)
    rows = [(i // 2, rng.randrange(40), rng.choice([None, i]), rng.randrange(900)) for i in range(3000)]
    rows += rows[:200]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    for share in ("1", "0.97"):
        found = {r["key_columns"]: (r["distinct_rows"], r["null_rows"])
                 for r in smallest_keys({"t": df}, share, slice_rows=60).collect()}
        assert found == tried_out(df.columns, rows, float(share))


def test_few_sets_are_counted_over_all_rows(spark, monkeypatch):
    """Counting a set moves all rows, so only the keys and the widest other sets are counted."""
    counted = []
    count = grain._count

    def noted(tables, searches, asked, whole):
        counted.extend(asked if whole else [])
        count(tables, searches, asked, whole)

    monkeypatch.setattr(grain, "_count", noted)
    df = spark.range(40000).select("id", *[F.expr(f"hash(id, {i}) % 3").alias(f"c{i}") for i in range(7)])
    assert [r["key_columns"] for r in smallest_keys({"t": df}, "0.99", slice_rows=2000).collect()] == ["id"]
    assert len(counted) == 2
