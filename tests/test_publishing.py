"""Layered builds, managed tables, column descriptions, schema drift and narrow scans."""

import datetime as dt

from pyspark.sql import functions as F

from vetted.operators import audits as A
from vetted.operators.dedup import asc, desc, first_per_key
from vetted.operators.publish import Layer, build_layers, materialize_managed
from vetted.plans import exports, sales, warehouse


def test_blocked_layer_leaves_published_tables_alone(spark, tmp_path):
    layers = [Layer("bronze_try", lambda rows: rows, A.not_null("given", ["x"])),
              Layer("silver_try", lambda rows: rows.where("x < 10"), A.forall("positive", F.col("x") > 0)),
              Layer("gold_try", lambda rows: rows.groupBy().count(), A.number_of_rows("some"))]

    def build(*xs):
        report = build_layers(spark.createDataFrame([(x,) for x in xs], "x int"), layers, str(tmp_path), "p")
        return [r[2:] for r in report]

    assert build(1, 2, 30) == [("passed", 3, 0), ("passed", 2, 0), ("passed", 1, 0)]
    assert build(-1, 5) == [("passed", 2, 0), ("blocked", 2, 1), ("skipped", None, None)]
    assert build(30) == [("passed", 1, 0), ("blocked", 0, 1), ("skipped", None, None)]
    assert spark.table("bronze_try.p").count() == 3 and spark.table("gold_try.p").first()[0] == 2


def test_managed_table_can_be_built_again(spark, tmp_path):
    assert materialize_managed(spark.range(3), str(tmp_path), "numbers").count() == 3
    assert materialize_managed(spark.range(5), str(tmp_path), "numbers").count() == 5


def test_every_written_order_column_is_described(spark, sf0001):
    out = warehouse.partitioned_order_write(spark, sf0001)
    assert all(f.metadata.get("comment") for f in out.schema.fields), out.schema


def test_revenue_report_does_not_read_the_notes(spark, sf0001):
    plan = sales.monthly_revenue_by_tier(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "notes" in line and "parquet" not in line]
    assert not scan, scan


def test_narrow_rows_resolve_ties_like_whole_rows(spark):
    df = spark.createDataFrame([(1, 5, "b", 2, "x"), (1, 5, "a", 9, "z"), (1, 5, "a", 9, "y"), (1, 4, "a", 0, "w"),
                                (2, 1, None, 3, "v"), (2, 1, "a", 1, "u")],
                               "k int, t int, a string, b int, note string")
    order = [desc("t")]
    whole = first_per_key(df, ["k"], order)
    for columns in (["k", "b"], ["b"], ["a", "t"], ["t"], ["note", "k"]):
        narrow = first_per_key(df, ["k"], order, columns)
        assert sorted(narrow.collect(), key=str) == sorted(whole.select(columns).collect(), key=str)
    assert first_per_key(df, ["k"], [asc("t"), asc("a")], ["t"]).count() == 2


def test_schema_drift_of_small_loads(spark, tmp_path):
    # Made-up records for the test, two of them damaged.
    loads = [(1, '{"a": 1, "b": 2, "c": "x", "d": 1}'), (1, ' {"a": 3, "b": null} '), (1, '{"a": 1'), (1, ""),
             (1, '{"a": 1}, {"z": 1}'), (1, '{"a": 1} {"z": 1}'),
             (2, '{"a": 1.5, "b": null, "C": null, "d": 12345678901234567890}'),
             (3, '{"a": 2.0, "b": true, "C": [1], "d": 1}'), (3, '{"a": 1e3}')]
    spark.createDataFrame([(i, "e", dt.date(2024, 1, day), r) for i, (day, r) in enumerate(loads)],
                          "record_id bigint, export_name string, load_date date, record string") \
        .write.parquet(str(tmp_path / "raw_exports.parquet"))
    out = exports.schema_drift_report(spark, str(tmp_path), str(tmp_path / "ws"))
    assert sorted((r.load_date.day, *r[2:]) for r in out.collect()) == [
        (2, "C", "added", None, None), (2, "a", "retyped", "integer", "decimal"),
        (2, "c", "dropped", "string", None), (3, "b", "retyped", "integer", "boolean")]
    assert spark.read.parquet(str(tmp_path / "ws" / "unreadable" / "*")).count() == 4
