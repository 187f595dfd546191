"""Jobs keep their tables whole when a log is damaged or the batch size changes."""

import os

import pytest
from pyspark.sql import functions as F

from vetted.functions.columns import padded_key
from vetted.operators.dedup import asc
from vetted.operators.incremental import LoadedTable
from vetted.operators.profiling import profile_histogram
from vetted.operators.semantic import Measure
from vetted.plans import facts, subscriptions
from vetted.plans.quality import EMAIL_PATTERN


def test_unreadable_log_stops_the_job(spark, tmp_path):
    def table():
        return LoadedTable(spark, str(tmp_path), "id bigint", ["id"])

    assert table().current().count() == 0  # never written
    day = F.lit("2024-01-01").cast("date")
    table().apply(spark.range(5), day, [asc("id")])
    # Made up for the test: a damaged file among the log's.
    (tmp_path / "_loads" / "part-99999-damaged.parquet").write_text("not a table")
    with pytest.raises(Exception):
        table().current()
    with pytest.raises(Exception):
        table().apply(spark.range(9), day, [asc("id")])
    os.unlink(tmp_path / "_loads" / "part-99999-damaged.parquet")
    assert table().current().count() == 5


def test_rows_that_arrive_later_on_an_applied_day_count(spark, tmp_path):
    schema, day = "id int, value string", F.lit("2024-01-01").cast("date")
    table = LoadedTable(spark, str(tmp_path), schema, ["id"])
    morning = [(1, "b"), (2, "b"), (3, "b")]
    evening = spark.createDataFrame([*morning, (1, "a"), (4, "b")], schema)
    assert table.apply(spark.createDataFrame(morning, schema), day, [asc("value")]) == 1
    table.merge()
    assert table.apply(evening, day, [asc("value")]) == 1
    assert table.apply(evening, day, [asc("value")]) == 0
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a"), (2, "b"), (3, "b"), (4, "b")]


def test_active_accounts_break_ties_by_status(spark, tmp_path):
    # Two snapshots at one moment: "active" comes before "paused", whatever their plans.
    spark.sql("""SELECT 1L AS account_id, timestamp_ntz'2025-01-05 02:00:00' AS snapshot_ts, plan AS plan_type, status, 3 AS seats,
                 CAST(9 AS DECIMAL(18,2)) AS arr, timestamp_ntz'2025-01-01 00:00:00' AS start_date
                 FROM VALUES ('pro', 'Active'), ('enterprise', 'paused') AS t(plan, status)""") \
        .write.parquet(f"{tmp_path}/subscriptions.parquet")
    row = subscriptions.active_accounts_by_month(spark, str(tmp_path)).head()
    assert (row.active_accounts, row.snapshot_accounts) == (1, 1)


def test_runs_of_other_lengths_never_bring_back_old_versions(spark, sf0001, tmp_path):
    whole = facts.orders_current_upsert(spark, sf0001, str(tmp_path))
    before = {tuple(r) for r in whole.select("order_id", "updated_at").collect()}
    again = facts.orders_current_upsert(spark, sf0001, str(tmp_path), stop_after=2)
    assert {tuple(r) for r in again.select("order_id", "updated_at").collect()} == before


def test_line_breaks_do_not_pass_patterns(spark):
    df = spark.createDataFrame([("12\n", "a@b.cd\n"), ("12", "a@b.cd")], "part string, email string")
    rows = df.select(padded_key([(F.rtrim("part", F.lit(" ")), 4)]).alias("key"),
                     F.col("email").rlike(EMAIL_PATTERN).alias("ok")).collect()
    assert [(r.key, r.ok) for r in rows] == [(None, False), ("0012", True)]


def test_histogram_of_fractions(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.9,), (float("nan"),), (None,)], "x double")
    found = {int(r["label"]): r["count"] for r in profile_histogram(df, "x", 2).collect()}
    assert found == {1: 1, 2: 2}


def test_aggregate_measures_refuse_outer_filters():
    with pytest.raises(ValueError):
        Measure("n", "number", F.sum("x"), filters=(F.col("x") > 0,))
