"""Results do not depend on the session time zone: the tables hold wall-clock times."""

from pathlib import Path

import pytest

import vetted.plans as plans_pkg
from tests.conftest import data_dir
from tests.sqlcheck import assert_same
from vetted.plans import history, operations, sales, scoring, subscriptions

SQL_DIR = Path(plans_pkg.__file__).parent
CASES = [
    ("latest_order_versions", sales.latest_order_versions),
    ("monthly_revenue_by_tier", sales.monthly_revenue_by_tier),
    ("semantic_measure_query", sales.semantic_measure_query),
    ("arr_by_month", subscriptions.arr_by_month),
    ("customer_history_by_column", history.customer_history_by_column),
    ("customer_order_sequence", scoring.customer_order_sequence),
    ("model_run_slo", operations.model_run_slo),
]


@pytest.mark.parametrize("name", ["customer_order_sequence", "audit_late_orders", "order_timeliness",
                                  "install_daily_facts"])
def test_durations_ignore_daylight_saving(spark, name):
    from vetted.plans import installs, quality
    fn = {"customer_order_sequence": scoring.customer_order_sequence,
          "audit_late_orders": quality.audit_late_orders,
          "order_timeliness": quality.order_timeliness,
          "install_daily_facts": installs.install_daily_facts}[name]
    base = f"{data_dir()}/sf0.01"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(fn(spark, base), base, (SQL_DIR / f"{name}.sql").read_text())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
