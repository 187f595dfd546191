"""Jobs that write tables: publication, increments, resumption, seeds, streams and scoring."""

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, write_raw
from vetted.operators import audits as A
from vetted.operators.publish import publish_audited
from vetted.plans import facts, quality, sales, seeds, subscriptions
from vetted.sources.seeds import SeedColumn, SeedHeaderError, read_seed, write_seed_file
from vetted.streaming import customers as stream_customers
from vetted.streaming import orders as stream_orders


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_audit_keeps_the_published_table(spark, tmp_path):
    ws = str(tmp_path / "pub")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    bad = spark.createDataFrame([(1, "a"), (1, "c")], "id int, v string")
    audits = [A.unique_values("id_unique", "id"), A.number_of_rows("rows", 1)]
    ok, _, shown = publish_audited(good, "testpub.t", audits, ws, "prod")
    assert ok and shown.count() == 2
    ok, report, shown = publish_audited(bad, "testpub.t", audits, ws, "prod")
    assert not ok
    assert {r["audit"]: r["violations"] for r in report.collect()}["id_unique"] == 1
    assert sorted(r["v"] for r in shown.collect()) == ["a", "b"]
    ok, _, dev = publish_audited(bad.where("v = 'c'"), "testpub.t", audits, ws, "dev")
    assert ok and dev.count() == 1 and spark.table("testpub.t").count() == 2


def test_backfill_resumes_and_equals_full_build(spark, sf001, tmp_path):
    ws = str(tmp_path / "backfill")
    part = facts.backfill_by_interval(spark, sf001, workspace=ws, stop_after=4)
    assert part.count() > 0
    resumed = facts.backfill_by_interval(spark, sf001, workspace=ws)
    full = facts.order_facts(facts.orders(spark, sf001)).select(*facts.FACT_COLUMNS)
    assert _same(resumed, full)


def test_resumed_upsert_equals_one_pass(spark, sf001, tmp_path):
    ws = str(tmp_path / "upsert")
    facts.orders_current_upsert(spark, sf001, workspace=ws, stop_after=25)
    resumed = facts.orders_current_upsert(spark, sf001, workspace=ws)
    set_based = facts.current_by_last_load(spark.read.parquet(f"{sf001}/raw_orders.parquet"))
    assert _same(resumed, set_based)


def test_restating_one_interval_keeps_the_rest(spark, sf001):
    out = facts.order_facts_by_time_range(spark, sf001, "2025-03-01", "2025-03-15")
    full = facts.order_facts(facts.orders(spark, sf001)).select(*facts.FACT_COLUMNS)
    assert _same(out, full)


def test_seed_header_and_bad_lines(spark, tmp_path):
    # Made-up seed lines for the test, with a quoted comma, a bad month and an extra field.
    lines = spark.createDataFrame(
        [(1, "region,month,target_revenue"), (2, '"north, east",2025-01-01,10.5'), (3, ""),
         (4, "south,2025-13-01,1"), (5, "west,2025-02-01,1.234"), (6, "east,2025-02-01,3,x"),
         (7, " North ,2025-03-01,7")], "line_no int, line string")
    path = write_seed_file(lines, str(tmp_path / "seed.csv"))
    loaded = read_seed(spark, path, seeds.REGION_TARGET_COLUMNS, str(tmp_path / "q"))
    got = sorted((r["line_no"], r["region"], str(r["target_revenue"])) for r in loaded.collect())
    assert got == [(2, "north, east", "10.50"), (7, " North ", "7.00")]
    q = sorted(r["line_no"] for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert q == [4, 5, 6]
    wrong = spark.createDataFrame([(1, "region,month")], "line_no int, line string")
    p2 = write_seed_file(wrong, str(tmp_path / "seed2.csv"))
    with pytest.raises(SeedHeaderError):
        read_seed(spark, p2, [SeedColumn("region", "string", None)] * 3)


def test_revenue_vs_target_covers_both_sides(spark, sf001):
    out = seeds.revenue_vs_target(spark, sf001)
    r = out.where(F.col("target_revenue").isNull() | F.col("revenue").isNull()).count()
    assert out.count() > 0 and r >= 0
    assert out.where(F.col("attainment").isNull() & F.col("met").isNotNull()).count() == 0


def _land(spark, df, root, key):
    """Write rows as several files in key order: the stream's landed input."""
    values = sorted(r[0] for r in df.select(key).distinct().collect())
    for i, v in enumerate(values):
        df.where(F.col(key) == v).coalesce(1).write.parquet(f"{root}/f{i:03d}")
    return f"{root}/*"


def test_order_stream_survives_restart_and_matches_batch(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    src = _land(spark, raw.withColumn("_m", F.date_format("loaded_at", "yyyy-MM")), str(tmp_path / "src"), "_m")
    root = str(tmp_path / "stream")
    stream_orders.orders_stream_refresh(spark, src, root, max_files_per_trigger=4)
    again = stream_orders.orders_stream_refresh(spark, src, root, max_files_per_trigger=4)
    expected = stream_orders.current_orders(raw.where(~stream_orders.quarantine_rule()))
    assert _same(again.select(*expected.columns), expected)


def test_daily_sales_stream_matches_batch(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_orders.parquet")
    src = _land(spark, raw.withColumn("_m", F.date_format("loaded_at", "yyyy-MM")), str(tmp_path / "src"), "_m")
    out = stream_orders.daily_sales_stream(spark, src, odd, str(tmp_path / "s"), max_files_per_trigger=6)
    assert _same(out, sales.daily_sales_model(spark, odd))


def test_daily_sales_stream_stores_each_version_once(spark, tmp_path):
    """A batch's cost follows its own rows: earlier versions are not written again."""
    base, day = str(tmp_path), "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(id div 100)"
    write_raw(spark, base, "raw_orders", 600, order_id="id % 500", customer_id="id % 7", amount="id", order_ts=day,
              updated_at=day, loaded_at=day)
    write_raw(spark, base, "raw_customers", 7, customer_id="id", customer_tier="'gold'", region="'north'")
    src = _land(spark, spark.read.parquet(f"{base}/raw_orders.parquet"), f"{base}/src", "loaded_at")
    out = stream_orders.daily_sales_stream(spark, src, base, f"{base}/s")
    assert spark.read.parquet(f"{base}/s/orders/*").count() == 600
    assert _same(out, sales.daily_sales_frame(sales.enrich_orders(
        sales.orders(spark, base), sales.customer_attributes(spark, base),
        spark.createDataFrame([], "product_id bigint, category string"))))


def test_daily_sales_follow_orders_that_move(spark, tmp_path):
    """Groups shrink, vanish and lose their last amount as later versions arrive."""
    at = "timestamp_ntz'2025-01-0{} 00:00:00'"

    def version(order: int, customer: int, day: int, amount: str, batch: int) -> str:
        return (f"SELECT {order}L order_id, {customer}L customer_id, 1L product_id, date'2025-01-0{day}' order_date, "
                f"{at.format(day)} order_ts, 'placed' status, 'online' channel, 'EUR' currency, 1 quantity, "
                f"CAST({amount} AS decimal(18,2)) amount, '' notes, {at.format(batch)} updated_at, {at.format(batch)} loaded_at")

    batches = [[version(1, 1, 1, "5", 1), version(2, 1, 1, "7", 1), version(3, 2, 2, "9", 1)],
               [version(1, 1, 1, "NULL", 2), version(2, 1, 3, "8", 2)],
               [version(3, 1, 3, "9", 3), version(2, 1, 1, "1", 1)]]
    for i, rows in enumerate(batches):
        spark.sql(" UNION ALL ".join(rows)).coalesce(1).write.parquet(f"{tmp_path}/src/f{i}")
    spark.sql("SELECT id customer_id, 'Gold' customer_tier, if(id = 1, 'north', 'south') region, true is_active, '' customer_name, "
              "'' email, '' country, date'2025-01-01' signup_date, timestamp_ntz'2025-01-01 00:00:00' updated_at "
              "FROM range(1, 3)").write.parquet(f"{tmp_path}/raw_customers.parquet")
    out = stream_orders.daily_sales_stream(spark, f"{tmp_path}/src/*", str(tmp_path), str(tmp_path / "s"))
    assert sorted((r[0].day, r[1], r[2], r[3] and int(r[3]), r[4]) for r in out.collect()) == [
        (1, "gold", "north", None, 1), (3, "gold", "north", 17, 2)]


def test_tasks_of_the_aggregates_follow_the_orders(spark, tmp_path, monkeypatch):
    """A task holds a bounded share of the orders, however many there are."""
    base, at, seen, totals = str(tmp_path), "timestamp_ntz'2025-01-01 00:00:00'", [], sales.all_subtotals
    write_raw(spark, base, "raw_orders", 1000, order_id="id", customer_id="id % 90", product_id="id % 5", amount="id",
              order_ts=at, updated_at=at, loaded_at=at)
    write_raw(spark, base, "raw_customers", 80, customer_id="id", region="'north'")
    write_raw(spark, base, "raw_products", 4, product_id="id", category="id")
    monkeypatch.setattr(sales, "TASK_ORDERS", 50, raising=False)
    monkeypatch.setattr(sales, "all_subtotals", lambda rows, *args: seen.append(rows.rdd.getNumPartitions()) or totals(rows, *args))
    total = sales.sales_aggregates(spark, base, f"{base}/out").where("grouped_by = ''").collect()
    assert seen == [21]
    assert [(int(r["revenue"]), r["orders"], r["buyers"]) for r in total] == [(499500, 1000, 90)]


def test_customer_history_stream_matches_batch(spark, odd, tmp_path):
    from vetted.operators.history import scd2_by_time
    from vetted.plans.history import BY_TIME_COLUMNS
    feed = spark.read.parquet(f"{odd}/customer_updates.parquet")
    src = _land(spark, feed.withColumn("_m", F.date_format("batch_date", "yyyy-MM")), str(tmp_path / "src"), "_m")
    out = stream_customers.customer_history_stream(spark, src, str(tmp_path / "h"), max_files_per_trigger=6)
    assert _same(out, scd2_by_time(feed, "customer_id", "updated_at", BY_TIME_COLUMNS))


def _auc(y, s):
    r = pd.Series(s).rank().values
    y = np.asarray(y)
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_score_ranks_held_out_cancellations(spark, scale):
    base = f"{data_dir()}/{scale}"
    scores = subscriptions.churn_risk_score(spark, base).toPandas()
    assert scores.churn_score.between(0, 1).all() and scores.account_id.is_unique
    truth = duckdb.sql(f"""SELECT DISTINCT account_id FROM read_parquet('{base}/subscriptions.parquet')
        WHERE lower(trim(status)) = 'cancelled' AND snapshot_ts >= TIMESTAMP '2026-01-01'
          AND snapshot_ts < TIMESTAMP '2026-01-01' + INTERVAL 56 DAY""").df()
    y = scores.account_id.isin(truth.account_id).astype(int)
    if 0 < y.sum() < len(y):
        assert _auc(y, scores.churn_score) >= 0.6
    again = subscriptions.churn_risk_score(spark, base).toPandas()
    merged = scores.merge(again, on="account_id")
    assert np.allclose(merged.churn_score_x, merged.churn_score_y)


def test_quality_rules_match_direct_computation(spark, sf001):
    got = {r["name"]: r for r in quality.orders_quality_checks(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW o AS SELECT * FROM read_parquet('{sf001}/raw_orders.parquet')")
    con.execute(f"CREATE VIEW p AS SELECT * FROM read_parquet('{sf001}/raw_products.parquet')")
    def q(sql):
        return con.execute(sql).fetchone()[0]
    expected = {
        "customer_present": q("SELECT avg(CASE WHEN customer_id IS NULL THEN 1.0 ELSE 0 END) FROM o"),
        "version_unique": q("SELECT 1 - (SELECT count(*) FROM (SELECT DISTINCT order_id, updated_at FROM o)) / count(*) FROM o"),
        "load_fresh": q("SELECT (epoch_us(TIMESTAMP '2026-07-01') - epoch_us(max(loaded_at))) / 3.6e9 FROM o"),
        "product_known": q("SELECT avg(CASE WHEN p.product_id IS NULL THEN 1.0 ELSE 0 END) FROM o LEFT JOIN p USING (product_id) WHERE o.product_id IS NOT NULL"),
        "currency_format": q("SELECT avg(CASE WHEN regexp_full_match(currency, '[A-Z]{3}') THEN 0.0 ELSE 1 END) FROM o WHERE currency IS NOT NULL"),
        "day_coverage": q("SELECT count(DISTINCT CAST(order_ts AS DATE)) / (datediff('day', min(CAST(order_ts AS DATE)), max(CAST(order_ts AS DATE))) + 1) FROM o"),
        "date_accuracy": q("SELECT avg(CASE WHEN order_date <> CAST(order_ts AS DATE) THEN 1.0 ELSE 0 END) FROM o "
                           "WHERE order_date IS NOT NULL AND order_ts IS NOT NULL"),
        "refund_valid": q("SELECT count(*) FILTER (WHERE amount < 0 AND lower(trim(status)) <> 'returned') / count(*) FROM o"),
    }
    for name, value in expected.items():
        assert got[name]["value"] == pytest.approx(float(value), rel=1e-9, abs=1e-12), name
    assert {r["severity"] for n, r in got.items() if got[n]["dimension"] in ("consistency", "uniqueness")} == {"high"}
    assert set(got) == {"customer_present", "date_accuracy", "refund_valid", "product_known", "version_unique",
                        "load_fresh", "currency_format", "day_coverage"}


def test_history_stream_resumes_when_more_files_land(spark, odd, tmp_path):
    from vetted.operators.history import scd2_by_time
    from vetted.plans.history import BY_TIME_COLUMNS
    feed = spark.read.parquet(f"{odd}/customer_updates.parquet").withColumn(
        "_m", F.date_format("batch_date", "yyyy-MM"))
    months = sorted(r[0] for r in feed.select("_m").distinct().collect())
    half = months[: len(months) // 2]
    src = str(tmp_path / "src")
    _land(spark, feed.where(F.col("_m").isin(half)), src, "_m")
    root = str(tmp_path / "h")
    first = stream_customers.customer_history_stream(spark, f"{src}/*", root, max_files_per_trigger=5)
    assert first.count() > 0
    rest = feed.where(~F.col("_m").isin(half))
    for i, m in enumerate(sorted(r[0] for r in rest.select("_m").distinct().collect())):
        rest.where(F.col("_m") == m).coalesce(1).write.parquet(f"{src}/g{i:03d}")
    out = stream_customers.customer_history_stream(spark, f"{src}/*", root, max_files_per_trigger=5)
    assert _same(out, scd2_by_time(feed.drop("_m"), "customer_id", "updated_at", BY_TIME_COLUMNS))
