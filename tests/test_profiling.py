"""Profiles that estimate: exact parts match DuckDB, estimates stay within their bounds."""

import datetime as dt
import decimal

import duckdb
import pytest

from tests.conftest import data_dir
from vetted.plans import profiling


def _db(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["raw_orders", "raw_customers", "customer_updates", "raw_products", "accounts",
              "subscriptions", "installs", "model_runs", "score_bands", "seed_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
        return s
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, decimal.Decimal):
        return str(v)
    return str(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_profile(spark, scale):
    base = f"{data_dir()}/{scale}"
    got = {(r.table_name, r.column_name): r for r in profiling.source_profile(spark, base).collect()}
    con = _db(base)
    assert len(got) > 60
    for (t, c), r in got.items():
        n, nn, d, lo, hi = con.execute(
            f'SELECT count(*), count("{c}"), count(DISTINCT "{c}"), min("{c}"), max("{c}") FROM {t}'
        ).fetchone()
        assert r.row_count == n and r.null_count == n - nn, (t, c)
        assert abs(r.distinct_count - d) <= max(1, 0.05 * d), (t, c, r.distinct_count, d)
        if isinstance(lo, (str, dt.date, decimal.Decimal, bool, int)):
            assert r.min_value == _text(lo) and r.max_value == _text(hi), (t, c, r.min_value, lo)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_distribution_profile(spark, scale):
    base = f"{data_dir()}/{scale}"
    rows = profiling.column_distribution_profile(spark, base).collect()
    con = _db(base)
    n = con.execute("SELECT count(*) FROM raw_orders").fetchone()[0]
    for col in ["status", "channel"]:
        exp = con.execute(f"""SELECT coalesce({col}, '(null)') AS label, count(*) AS c FROM raw_orders
                              GROUP BY 1 ORDER BY c DESC, label LIMIT 10""").fetchall()
        got = [(r.label, r["count"]) for r in rows if r.column_name == col and r.kind == "top"]
        assert sorted(got) == sorted(exp)
    bins = sorted((int(r.label), r["count"]) for r in rows if r.kind == "bin")
    assert [b for b, _ in bins] == list(range(1, 11))
    assert sum(c for _, c in bins) == con.execute("SELECT count(amount) FROM raw_orders").fetchone()[0]
    exp_bins = dict(con.execute("""
        WITH b AS (SELECT min(amount) lo, max(amount) hi FROM raw_orders)
        SELECT least(CAST(floor((amount - lo) * 10 / (hi - lo)) AS INT) + 1, 10) AS k, count(*)
        FROM raw_orders, b WHERE amount IS NOT NULL GROUP BY 1""").fetchall())
    assert dict(bins) == {k: exp_bins.get(k, 0) for k in range(1, 11)}
    vals = [v[0] for v in con.execute(
        "SELECT CAST(amount AS DOUBLE) FROM raw_orders WHERE amount IS NOT NULL ORDER BY 1").fetchall()]
    for r in rows:
        if r.kind == "quantile":
            q = int(r.label[1:]) / 100
            lo_rank = sum(1 for v in vals if v < r.value)
            hi_rank = sum(1 for v in vals if v <= r.value)
            target = q * len(vals)
            assert lo_rank - 0.01 * n <= target <= hi_rank + 0.01 * n, (r.label, r.value)


def test_threshold_calibration(spark, sf001):
    rows = profiling.threshold_calibration(spark, sf001).collect()
    con = _db(sf001)
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    assert set(by_col) == {"raw_orders.amount", "raw_orders.quantity", "subscriptions.seats",
                           "installs.total_installs"}
    for name, rs in by_col.items():
        t, c = name.split(".")
        vals = [v[0] for v in con.execute(
            f"SELECT CAST({c} AS DOUBLE) FROM {t} WHERE {c} IS NOT NULL ORDER BY 1").fetchall()]
        rs = sorted(rs, key=lambda r: r.quantile)
        assert [r.value for r in rs] == sorted(r.value for r in rs)
        for r in rs:
            assert r.n == len(vals)
            lo = sum(1 for v in vals if v < r.value)
            hi = sum(1 for v in vals if v <= r.value)
            assert lo - 0.005 * len(vals) <= r.quantile * len(vals) <= hi + 0.005 * len(vals)


def test_approx_daily_buyers(spark, sf001):
    got = {r.day: (r.buyers, r.rows) for r in profiling.approx_daily_buyers(spark, sf001).collect()}
    con = _db(sf001)
    exp = con.execute("""SELECT CAST(order_ts AS DATE), count(DISTINCT customer_id), count(*)
                         FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exp)
    for day, d, n in exp:
        b, rows = got[day]
        assert rows == n
        assert abs(b - d) <= 0.08 * d
