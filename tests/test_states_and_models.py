"""As-of joins, merged histories, subtotals and declared joins on small built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_plans import _plan
from vetted.operators.asof import as_of_join
from vetted.operators.dedup import asc, desc
from vetted.operators.model_graph import Join, Model, ModelGraph
from vetted.operators.semantic import measure_count, measure_count_distinct, measure_sum
from vetted.operators.version_history import VersionHistory
from vetted.plans import activity, revisions, sales
from vetted.session import new_workspace


def _time(minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def test_as_of_join_carries_versions_across_partitions(spark):
    rng = random.Random(3)
    versions = {(k, m): f"v{m}" for k in range(4) for m in rng.sample(range(1000), 6)}
    versions[9, 5] = None  # a version whose value is null still holds
    # Key 0 has most rows, so that it fills several partitions, some without a version.
    rows = [(i, 0 if i < 900 else rng.randrange(12), rng.randrange(1000)) for i in range(1000)]
    rows += [(2000, None, 3), (2001, 9, 5), (2002, 9, 4), (2003, 0, None)]
    left = spark.createDataFrame([(i, k, None if m is None else _time(m)) for i, k, m in rows],
                                 "id int, k int, ts timestamp_ntz")
    right = spark.createDataFrame([(k, _time(m), v) for (k, m), v in versions.items()],
                                  "k int, since timestamp_ntz, value string")
    found = {r.id: (r.value, r.since) for r in as_of_join(left, right, "k", "ts", "since", ["value", "since"]).collect()}
    assert len(found) == len(rows)
    for i, k, m in rows:
        before = [at for (key, at) in versions if key == k and m is not None and at <= m]
        assert found[i] == ((versions[k, max(before)], _time(max(before))) if before else (None, None))


def test_history_does_not_depend_on_the_batches(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(12), rng.choice([None, "a", "b"]), _time(rng.randrange(8)), _time(5000 + i // 4)) for i in range(80)]
    schema = "id int, status string, at timestamp_ntz, loaded timestamp_ntz"

    def built(cuts: list[int], twice: bool = False) -> set:
        history = VersionHistory(spark, new_workspace(spark, "merge-test"), schema, "id", "at", [desc("loaded"), asc("status")])
        for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
            for _ in range(1 + twice):
                history.merge(spark.createDataFrame(rows[a:b], schema), dt.date(2025, 1, 1 + n))
            if n == 1 and not twice:
                history.compact()
        assert history.merged_through() == dt.date(2025, 1, 1 + len(cuts))
        if twice:  # the repeated batch wrote nothing
            assert spark.read.parquet(history.merges()[-1]["run_path"]).isEmpty()
        return {tuple(r) for r in history.current().collect()}

    whole = built([])
    assert whole == built([20, 50]) == built([33], twice=True)
    ends = {(r[0], r[2]): r[4] for r in whole}
    for (key, at), end in ends.items():
        assert end == min((t for k, t in ends if k == key and t > at), default=None)


def test_late_version_is_placed_between_its_neighbours(spark):
    history = VersionHistory(spark, new_workspace(spark, "late"), "id int, at timestamp_ntz", "id", "at", [])
    for day, minutes in ((1, [1, 3]), (2, [2])):
        history.merge(spark.createDataFrame([(7, _time(m)) for m in minutes], "id int, at timestamp_ntz"), dt.date(2025, 1, day))
    assert {(r["at"], r["valid_to"]) for r in history.current().collect()} == {
        (_time(1), _time(2)), (_time(2), _time(3)), (_time(3), None)}
    # Only the new version and the one that it shortens are written.
    assert spark.read.parquet(history.merges()[-1]["run_path"]).count() == 2


def test_order_history_resumes(spark, odd):
    ws = new_workspace(spark, "resumed")
    part = revisions.order_history_merge(spark, odd, ws, days_at_once=200, stop_after=1).count()
    assert revisions.order_history_merge(spark, odd, ws).exceptAll(revisions.order_history_merge(spark, odd)).isEmpty()
    assert 0 < part < revisions.order_history_merge(spark, odd, ws).count()


@pytest.fixture()
def models(spark):
    """Sales refer to shops, shops to towns; visits to shops."""
    sales_rows = spark.createDataFrame([(1, _time(1), 5), (1, _time(2), 7), (2, _time(3), 1), (None, _time(4), 2)],
                                       "shop int, at timestamp_ntz, amount int")
    shops = spark.createDataFrame([(1, 10, "big"), (2, 20, "small"), (3, 20, "big")], "shop int, town int, size string")
    towns = spark.createDataFrame([(10, "north"), (20, "south")], "town int, area string")
    visits = spark.createDataFrame([(3, _time(1), 8), (3, _time(2), 9), (1, _time(3), 9)],
                                   "shop int, at timestamp_ntz, guest int")

    def columns(df):
        return {c: F.col(c) for c in df.columns}

    return {
        "sales": Model(sales_rows, columns(sales_rows), {"revenue": measure_sum("revenue", F.col("amount"))}, time="at",
                       joins=(Join("shops", "shop"),)),
        "shops": Model(shops, columns(shops), {"shops": measure_count("shops")}, {"big": F.col("size") == "big"},
                       joins=(Join("towns", "town"), Join("sales", "shop", "one_to_many"))),
        "towns": Model(towns, columns(towns)),
        "visits": Model(visits, columns(visits), {"guests": measure_count_distinct("guests", F.col("guest"))}, time="at",
                        joins=(Join("shops", "shop"),)),
    }


def test_measures_of_several_models(models):
    graph = ModelGraph(models)
    both = graph.query(["sales.revenue", "visits.guests"], ["towns.area"])
    assert {tuple(r) for r in both.collect()} == {("north", 12, 1), ("south", 1, 2), (None, 2, None)}
    big = graph.query(["sales.revenue"], ["shops.size"], "month", ["shops.big"])
    assert [tuple(r) for r in big.collect()] == [(dt.datetime(2025, 1, 1), "big", 12)]


def test_declarations_are_checked(models):
    graph = ModelGraph(models)
    with pytest.raises(ValueError, match="one_to_many"):
        graph.query(["shops.shops"], ["sales.amount"])
    with pytest.raises(ValueError, match="not among the declared columns"):
        graph.query(["sales.revenue"], ["shops.colour"])
    sold = models["sales"]
    for change, reason in (({"columns": {"shop": F.col("shop"), "at": F.col("at")}}, "does not declare"),
                           ({"time": "amount"}, "not a declared timestamp"),
                           ({"measures": {"at": measure_count("at", F.col("at"))}}, "its own metric")):
        broken = Model(**{**{f: getattr(sold, f) for f in sold.__dataclass_fields__}, **change})
        with pytest.raises(ValueError, match=reason):
            ModelGraph({**models, "sales": broken})


def test_unused_models_are_not_read(spark):
    base = f"{data_dir()}/sf0.01"
    plan = _plan(sales.average_order_value(spark, base))
    assert "raw_orders" in plan and "raw_customers" not in plan and "raw_products" not in plan
    plan = _plan(revisions.revenue_restatement_report(spark, base))
    assert plan.count("(1) Scan parquet") == 1 and "(2) Scan parquet" not in plan


def _check_windows(found: list, rows: list[tuple]) -> None:
    """Every window against a plain count over ``rows`` of (day, customer, amount)."""
    first, last = min(r[0] for r in rows), max(r[0] for r in rows)
    assert sorted(r["day"] for r in found) == [first + dt.timedelta(d) for d in range((last - first).days + 1)]
    for r in found:
        inside = {n: [x for x in rows if 0 <= (r["day"] - x[0]).days < n] for n in (7, 28)}
        assert r["rows_28d"] == len(inside[28])
        for n, estimate in ((7, r["buyers_7d"]), (28, r["buyers_28d"])):
            exact = len({x[1] for x in inside[n]} - {None})
            assert abs(estimate - exact) <= max(1, 0.08 * exact)
        amounts = sorted(x[2] for x in inside[28] if x[2] is not None)
        if not amounts:
            assert r["median_amount_28d"] is None
            continue
        places = [i for i, a in enumerate(amounts) if a == r["median_amount_28d"]]
        assert min(abs(i - (len(amounts) - 1) / 2) for i in places) <= max(1, 0.02 * len(amounts))


def test_windows_come_from_stored_summaries(spark, odd, tmp_path):
    whole = spark.read.parquet(f"{odd}/raw_orders.parquet")
    rows = [(r[0].date(), r[1], r[2]) for r in whole.select("order_ts", "customer_id", "amount").collect()]
    root = new_workspace(spark, "windows")
    early = str(tmp_path)
    whole.where("loaded_at < timestamp_ntz'2026-01-10 12:00:00'").write.parquet(f"{early}/raw_orders.parquet")
    activity.trailing_buyer_activity(spark, early, root).collect()
    # The rest of the last load day and all later ones come in; late rows change earlier windows.
    _check_windows(activity.trailing_buyer_activity(spark, odd, root).collect(), rows)
