"""Operators on small inputs built here, including NULLs, ties and repeated keys."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vetted.functions.columns import decimal_ratio, fiscal_quarter, hash_key, normalize_code, padded_key
from vetted.operators import audits as A
from vetted.operators import checks as C
from vetted.operators.compare import compare_to_expected, diff_tables
from vetted.operators.dedup import asc, desc, first_per_key
from vetted.operators.history import scd2_by_column, scd2_by_time
from vetted.operators.incremental import LoadedTable, PartitionedTable, upsert
from vetted.operators.joins import semantic_join, threshold_bucket
from vetted.operators.models import python_model, sql_model
from vetted.operators.semantic import Measure, SemanticModel, measure_ratio, measure_sum, semantic_query
from vetted.operators.windows import global_row_number, ntile_score, running_by_entity

D = dt.date
T = dt.datetime


def _key(row):
    return tuple((v is not None, v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_first_per_key_breaks_ties_and_keeps_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, T(2024, 1, 2), "b", 5), (1, T(2024, 1, 2), None, 9), (1, T(2024, 1, 1), "a", 1),
         (None, T(2024, 1, 1), "x", 1), (None, T(2024, 1, 3), "y", 2), (2, T(2024, 1, 1), "c", 3),
         (2, T(2024, 1, 1), "c", 3)],
        "k int, ts timestamp_ntz, s string, v int")
    out = first_per_key(df, ["k"], [desc("ts"), asc("s")])
    assert rows(out, "k", "s", "v") == sorted([(1, None, 9), (None, "y", 2), (2, "c", 3)], key=_key)


def test_stock_takes_last_rows_never_sums_over_days(spark):
    # Made-up snapshots: (account, day, arr)
    df = spark.createDataFrame(
        [("a", T(2024, 1, 30), 100), ("a", T(2024, 1, 31), 120), ("b", T(2024, 1, 30), 50),
         ("c", T(2024, 1, 31), 10), ("a", T(2024, 2, 1), 140)],
        "account string, ts timestamp_ntz, arr int")

    def model(grain):
        return SemanticModel(df, dimensions={"account": "account"},
                             measures={"total_arr": Measure("total_arr", "sum", F.col("arr"), behaviour="stock",
                                                      time_dimension="ts", period_grain=grain,
                                                      entity=("account",))})
    by_day = semantic_query(model("day"), ["total_arr"], time=("ts", "month", None, None))
    by_month = semantic_query(model("month"), ["total_arr"], time=("ts", "month", None, None))
    assert rows(by_day, "month", "total_arr") == [(T(2024, 1, 1), 130), (T(2024, 2, 1), 140)]
    assert rows(by_month, "month", "total_arr") == [(T(2024, 1, 1), 180), (T(2024, 2, 1), 140)]


def test_ratio_divides_after_aggregation(spark):
    df = spark.createDataFrame([("n", 1, 1), ("n", 1, 9), ("s", 0, 0)], "region string, ok int, total int")
    m = SemanticModel(df, dimensions={"region": "region"},
                      measures={"oks": measure_sum("oks", F.col("ok")),
                                "totals": measure_sum("totals", F.col("total")),
                                "rate": measure_ratio("rate", "oks", "totals")})
    out = semantic_query(m, ["rate"], ["region"])
    assert rows(out, "region", "rate") == [("n", Decimal("0.2000")), ("s", None)]


def test_measure_declarations_are_checked():
    with pytest.raises(ValueError):
        Measure("count", "count")
    with pytest.raises(ValueError):
        Measure("x", "sum")
    with pytest.raises(ValueError):
        Measure("x", behaviour="ratio", numerator="a")


def test_semantic_join_counts_each_row_once_per_dimension(spark):
    fact = spark.createDataFrame([(1, 100), (2, 100), (3, 50)], "id int, amount int")
    lines = spark.createDataFrame([(1, "A"), (1, "A"), (1, "R"), (2, "A")], "id int, flag string")
    out = semantic_join(fact, lines, "id", ["flag"], {"amount": F.sum("amount")})
    assert rows(out, "flag", "amount") == sorted([("A", 200), ("R", 100), (None, 50)], key=_key)


def test_partitioned_table_replaces_only_the_interval(spark, tmp_path):
    t = PartitionedTable(spark, "optest.facts", str(tmp_path / "facts"), "v int, d date", "d").create()
    stored = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 2)), (3, D(2024, 1, 3))], "v int, d date")
    t.replace_range(stored, "2024-01-01", "2024-01-04")
    new = spark.createDataFrame([(20, D(2024, 1, 2)), (99, D(2024, 1, 9))], "v int, d date")
    t.replace_range(new, "2024-01-02", "2024-01-04")
    assert rows(t.read(), "d", "v") == [(D(2024, 1, 1), 1), (D(2024, 1, 2), 20)]
    t.replace_range(new, "2024-01-02", "2024-01-04")  # replaying changes nothing
    assert rows(t.read(), "d", "v") == [(D(2024, 1, 1), 1), (D(2024, 1, 2), 20)]


def test_upsert_replaces_whole_rows_and_resolves_batch_duplicates(spark, tmp_path):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    batch = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 1)], "key int, value string, seq int")
    out = upsert(target, batch.select("key", "value", "seq"), ["key"], [desc("seq")])
    assert rows(out, "key", "value") == [(1, "a"), (2, "d"), (3, "e")]


def test_loaded_table_has_a_version_per_day(spark, tmp_path):
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 4)]
    loads = spark.createDataFrame(
        [(1, "a", days[0]), (2, "b", days[0]), (2, "d", days[1]), (2, "c", days[1]), (3, "e", days[2])],
        "key int, value string, day date")
    table = LoadedTable(spark, str(tmp_path / "t"), "key int, value string, day date", ["key"])
    assert table.current().count() == 0
    assert table.apply(loads, F.col("day"), [asc("value")], stop_after=1) == 1
    assert rows(table.current(), "key", "value") == [(1, "a"), (2, "b")]
    assert table.apply(loads, F.col("day"), [asc("value")]) == 2
    assert table.apply(loads, F.col("day"), [asc("value")]) == 0  # nothing is left to apply
    final = [(1, "a"), (2, "c"), (3, "e")]
    assert rows(table.current(), "key", "value") == final
    assert rows(table.current(days[0]), "key", "value") == [(1, "a"), (2, "b")]
    assert rows(table.current(days[1]), "key", "value") == [(1, "a"), (2, "c")]
    table.merge()
    assert rows(table.current(), "key", "value") == final
    assert rows(table.current(days[0]), "key", "value") == [(1, "a"), (2, "b")]
    later = spark.createDataFrame([(1, "z", D(2024, 1, 5))], loads.schema)
    table.apply(later, F.col("day"), [asc("value")])
    assert rows(table.current(), "key", "value") == [(1, "z"), (2, "c"), (3, "e")]


def test_history_by_time_and_by_column(spark):
    feed = spark.createDataFrame(
        [(1, "gold", T(2024, 1, 1)), (1, "gold", T(2024, 1, 5)), (1, None, T(2024, 1, 9)),
         (1, "gold", T(2024, 1, 12)), (1, "gold", T(2024, 1, 12))],
        "k int, tier string, ts timestamp_ntz")
    by_time = scd2_by_time(feed, "k", "ts", ["tier"])
    assert by_time.count() == 4
    assert by_time.where("is_current").count() == 1
    by_col = scd2_by_column(feed, "k", "ts", ["tier"])
    assert rows(by_col, "valid_from", "tier", "valid_to") == [
        (T(2024, 1, 1), "gold", T(2024, 1, 9)), (T(2024, 1, 9), None, T(2024, 1, 12)),
        (T(2024, 1, 12), "gold", None)]


def test_audits_and_null_handling(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (2, 1.5), (None, None)], "id int, rate double")
    assert A.audit_not_null(df, ["id"]).count() == 1
    assert rows(A.audit_unique_values(df, "id"), "id", "rows") == [(2, 2)]
    assert rows(A.audit_accepted_range(df, "rate", 0, 1), "rate") == [(1.5,)]
    report = A.run_audits(df, [A.not_null("nn", ["id"]), A.unique_values("uq", "id"),
                               A.accepted_range("rng", F.col("rate"), 0, 1), A.number_of_rows("n", 5)])
    assert rows(report, "audit", "violations", "passed") == [
        ("n", 1, False), ("nn", 1, False), ("rng", 1, False), ("uq", 1, False)]
    forall = A.audit_forall(df, {"small": F.col("rate") < 1.2, "pos": F.col("id") > 1})
    assert rows(forall, "id", "failed_rules") == [(1, "pos"), (2, "small")]


def test_row_count_drop_counts_empty_days_as_zero(spark):
    counts = spark.createDataFrame([(D(2024, 1, 1), 100), (D(2024, 1, 2), 60), (D(2024, 1, 4), 50)],
                                   "day date, rows bigint")
    out = C.check_row_count_change(counts, "day", "rows", 0.4)
    assert [r["status"] for r in out.orderBy("day").collect()] == ["no_data", "flag", "flag", "no_data"]


def test_run_checks_statuses(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    rules = [C.Rule("nulls", "completeness", C.share(F.col("x").isNull()), lambda v: v > 0.1, lambda v: v > 0.5),
             C.Rule("big", "validity", F.max("x"), lambda v: v > 5, lambda v: v > 10, "high"),
             C.Rule("empty", "coverage", F.max(F.when(F.col("x") > 99, 1)), lambda v: v < 1, None)]
    out = {r["name"]: r for r in C.run_checks(df, rules).collect()}
    assert out["nulls"]["status"] == "warn" and out["big"]["status"] == "pass"
    assert out["empty"]["status"] == "no_data" and out["big"]["severity"] == "high"
    with pytest.raises(ValueError):
        C.Rule("bad", "integrity", F.lit(1))


def test_ntile_matches_window_and_splits_ties_by_id(spark):
    df = spark.createDataFrame([(i, 10) for i in range(1, 8)], "id int, v int")
    out = ntile_score(df, 5, [F.col("v").desc(), F.col("id")], "tile")
    assert [r["tile"] for r in out.orderBy("id").collect()] == [1, 1, 2, 2, 3, 4, 5]
    out3 = ntile_score(df, 3, [F.col("v").desc(), F.col("id")], "tile")
    assert [r["tile"] for r in out3.orderBy("id").collect()] == [1, 1, 1, 2, 2, 3, 3]
    big = spark.range(0, 5003).select(F.col("id"), (F.col("id") % 37).alias("v"))
    got = global_row_number(big, [F.col("v"), F.col("id").desc()], partitions=7)
    ref = big.withColumn("row_number", F.row_number().over(Window.orderBy(F.col("v"), F.col("id").desc())))
    assert got.exceptAll(ref.select(*got.columns)).count() == 0


def test_running_by_entity_matches_a_plain_window(spark):
    data = [(i, i % 3, T(2024, 1, 1 + (i * 7) % 5, i % 24), None if i % 4 == 0 else i) for i in range(60)]
    df = spark.createDataFrame(data, "id int, k int, ts timestamp_ntz, v int")
    got = running_by_entity(df, "k", "ts", "id", "v")
    w = Window.partitionBy("k").orderBy("ts", "id")
    ref = df.select("*", F.row_number().over(w).cast("int").alias("seq"), F.lag("ts").over(w).alias("prev_ts"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    assert got.select(*ref.columns).exceptAll(ref).count() == 0


def test_threshold_bucket_with_overlapping_and_open_bands(spark):
    bands = spark.createDataFrame([(1, "low", 0.0, 100.0), (2, "mid", 50.0, 200.0), (3, "top", 200.0, None),
                                   (4, "dup", 50.0, 200.0)], "band_id bigint, band_name string, lo double, hi double")
    vals = spark.createDataFrame([(1, 10.0), (2, 60.0), (3, 200.0), (4, -5.0), (5, None)], "id int, x double")
    out = threshold_bucket(vals, "x", bands, prefer=[F.col("lo").desc(), F.col("band_id")])
    assert rows(out, "id", "band_id") == [(1, 1), (2, 2), (3, 3), (4, None), (5, None)]


def test_keys_and_codes(spark):
    df = spark.createDataFrame([("12", "345"), ("12345", "1"), (" 7", "12 "), ("1", "23"), ("12", "3"),
                                (None, "1"), ("", "1")], "site string, cust string")
    out = df.select(padded_key([(F.col("site"), 4), (F.col("cust"), 7)]).alias("k"),
                    hash_key([F.col("site"), F.col("cust")]).alias("h"), "site", "cust").collect()
    assert out[0]["k"] == "00120000345" and out[1]["k"] is None and out[2]["k"] == "00070000012"

    def expected(site, cust):
        enc = [("~" if v is None else f"{len(v.encode())}:{v}") for v in (site, cust)]
        return hashlib.sha256("|".join(enc).encode()).hexdigest()
    for r in out:
        assert r["h"] == expected(r["site"], r["cust"])
    assert out[3]["h"] != out[4]["h"] and out[5]["h"] != out[6]["h"]
    codes = spark.createDataFrame([(" Online\t",), ("ONLINE",), ("  ",), (None,)], "c string")
    assert [r[0] for r in codes.select(normalize_code("c")).collect()] == ["online", "online", None, None]


def test_decimal_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (5, 0), (None, 3), (2, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(decimal_ratio("n", "d")).collect()]
    assert got == [Decimal("0.1250"), None, None, Decimal("0.6667")]


def test_fiscal_quarter_starting_february(spark):
    df = spark.createDataFrame([(D(2025, 2, 1),), (D(2026, 1, 31),), (D(2025, 1, 15),), (D(2025, 11, 30),)], "d date")
    fy, fq, qs = fiscal_quarter(F.col("d"), 2)
    got = [tuple(r) for r in df.select(fy, fq, qs).collect()]
    assert got == [(2026, 1, D(2025, 2, 1)), (2026, 4, D(2025, 11, 1)), (2025, 4, D(2024, 11, 1)),
                   (2026, 4, D(2025, 11, 1))]


def test_compare_and_diff(spark):
    actual = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    expected = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert rows(compare_to_expected(actual, expected), "kind", "x", "copies") == [("extra", 1, 1), ("missing", 3, 1)]
    swapped = compare_to_expected(expected, actual)
    assert rows(swapped, "kind", "x") == [("extra", 3), ("missing", 1)]
    prod = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "g string, v int")
    dev = spark.createDataFrame([("a", 1), ("b", 5), ("c", 1), (None, 3)], "g string, v int")
    d = diff_tables(dev, prod, ["g"], ["v"])
    assert rows(d, "change", "g") == [("added", "c"), ("changed", "b")]


def test_sql_and_python_models(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id int, x double")
    out = sql_model(spark, "SELECT id, x * :k AS y FROM {t}", {"t": df}, {"k": 10})
    assert rows(out, "id", "y") == [(1, 20.0), (2, 30.0)]
    scored = python_model(df, lambda p: p.assign(y=p.x ** 2)[["id", "y"]], "id int, y double")
    assert rows(scored, "id", "y") == [(1, 4.0), (2, 9.0)]


def test_check_contract_types_nulls_and_extra_columns(spark):
    from vetted.operators.compare import check_contract
    df = spark.createDataFrame([(1, "10", None, 1.5), (2, "x", "a", 2.0), (None, "12", "b", 2.25)],
                               "id int, qty string, name string, price double")
    contract = [("id", "bigint", True), ("qty", "bigint", False), ("name", "string", True),
                ("price", "decimal(18,1)", False), ("missing", "date", True)]
    got = {r["column_name"]: r.asDict() for r in check_contract(df, contract).collect()}
    assert got["id"] == dict(column_name="id", expected_type="bigint", actual_type="int", present=True,
                             type_ok=True, null_violations=1, bad_values=0)
    assert got["qty"]["type_ok"] is False and got["qty"]["bad_values"] == 1 and got["qty"]["null_violations"] == 0
    assert got["name"]["null_violations"] == 1 and got["name"]["type_ok"] is True
    assert got["price"]["bad_values"] == 1  # 2.25 does not fit one decimal place
    assert got["missing"]["present"] is False and got["missing"]["bad_values"] is None
    assert set(got) == {"id", "qty", "name", "price", "missing"}


def test_ratio_of_money_keeps_cents(spark):
    df = spark.createDataFrame([("a", Decimal("0.50"), 3), ("a", Decimal("0.49"), 0)],
                               "g string, amount decimal(18,2), n int")
    m = SemanticModel(df, dimensions={"g": "g"},
                      measures={"money": measure_sum("money", F.col("amount")),
                                "count_n": measure_sum("count_n", F.col("n")),
                                "per_n": measure_ratio("per_n", "money", "count_n")})
    assert semantic_query(m, ["per_n"], ["g"]).first()["per_n"] == Decimal("0.3300")


def test_skew_safe_join_equals_plain_join(spark):
    from vetted.operators.joins import skew_safe_join
    fact = spark.range(0, 20000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1001)).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).cast("bigint").alias("customer_id"))
    dim = spark.range(0, 400).select(F.col("id").alias("customer_id"), (F.col("id") % 5).alias("tier")) \
        .union(spark.createDataFrame([(1001, 9)], "customer_id bigint, tier bigint"))
    got = skew_safe_join(fact, dim, "customer_id", "left", salts=8, spread_by="order_id")
    ref = fact.join(dim, "customer_id", "left")
    assert got.count() == 20000
    assert got.select(*ref.columns).exceptAll(ref).count() == 0


def test_view_reflects_inputs_at_read_time(spark, tmp_path):
    from vetted.operators.publish import materialize_view
    path = str(tmp_path / "landing")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{path}/a")
    view = materialize_view(spark, "test_live_view", f"SELECT * FROM parquet.`{path}/*`")
    assert view.count() == 1
    spark.createDataFrame([(2,), (3,)], "x int").write.parquet(f"{path}/b")
    assert spark.table("test_live_view").count() == 3


def test_named_building_blocks(spark, tmp_path):
    from vetted.functions.columns import conform_types, custom_granularity, population_filter
    from vetted.operators.checks import check_accuracy, check_coverage
    from vetted.operators.incremental import incremental_by_time_range, restate
    from vetted.operators.profiling import profile_distribution
    from vetted.operators.publish import build_medallion, write_partitioned
    ts = spark.createDataFrame([(T(2024, 1, 1, 5),), (T(2024, 1, 1, 13),), (T(2024, 1, 2, 1),)], "ts timestamp_ntz")
    got = [r[0] for r in ts.select(custom_granularity("ts", 12 * 3600 * 10**6, "2024-01-01 02:00:00")).collect()]
    assert got == [T(2024, 1, 1, 2), T(2024, 1, 1, 2), T(2024, 1, 1, 14)]
    raw = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "n string, s string")
    conformed, bad = conform_types(raw, {"n": "int"})
    assert [r["n"] for r in conformed.collect()] == [1, None, None] and bad.first()["n"] == 1
    assert population_filter(raw, [F.col("s") != "a", F.col("n").isNotNull()]).count() == 1
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 31.0)], "k int, v double")
    truth = spark.createDataFrame([(1, 10.5), (2, 25.0), (4, 1.0)], "k int, v double")
    acc = check_accuracy(df, truth, "k", "v", 1.0).first()
    assert (acc["checked"], acc["accurate"]) == (2, 1)
    cov = check_coverage(df, spark.createDataFrame([(1,), (5,)], "k int"), ["k"]).first()
    assert cov["value"] == 0.5
    prof = profile_distribution(df, ["k"], ["v"], k=2, bins=2)
    assert {r["kind"] for r in prof.collect()} == {"top", "bin", "quantile"}
    ws = str(tmp_path / "medallion")
    ok, _, gold = build_medallion(df, lambda d: d.where("v > 0"),
                                  lambda d: d.groupBy("k").agg(F.sum("v").alias("v")), ["k"], ws, "m")
    assert ok and gold.count() == 3
    laid = write_partitioned(df.withColumn("p", F.col("k") % 2), str(tmp_path / "laid"), ["p"], ["k"],
                             {"v": "a value"})
    assert laid.schema["v"].metadata == {"comment": "a value"} and laid.count() == 3
    t = PartitionedTable(spark, "optest.named", str(tmp_path / "named"), "v int, d date", "d").create()
    rows_ = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 2))], "v int, d date")
    assert incremental_by_time_range(rows_, t, "2024-01-01", "2024-01-03").count() == 2
    assert restate(lambda s, e: rows_.where("v = 1"), t, "2024-01-01", "2024-01-03").count() == 1


def test_hot_keys_find_the_large_customer(spark, sf001):
    from vetted.operators.joins import hot_keys
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    hot = {r["customer_id"] for r in hot_keys(raw, "customer_id", share=0.05, fraction=0.2).collect()}
    assert 1001 in hot and len(hot) <= 20


def test_first_per_key_with_a_key_holding_a_third_of_the_rows(spark):
    big = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("v"))
    out = first_per_key(big, ["k"], [desc("v")])
    # 20,000 ids not divisible by 3 are their own keys; id 7 shares the hot key 7.
    assert out.count() == 20000
    assert out.where("k = 7").first()["v"] == 29997
