"""Blocking audits and non-blocking checks of the sales product's inputs and models."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import (
    MICROS_BETWEEN_SQL, clean_code, day_of, micros_between, order_day,
)
from vetted.operators import audits as A
from vetted.operators import checks as C
from vetted.operators.dedup import asc, desc, first_per_key
from vetted.operators.joins import lookup_join
from vetted.operators.publish import materialize_full, write_table
from vetted.plans.common import orders, raw, whole_orders
from vetted.session import new_workspace
from vetted.sources.tables import RAW_TABLES

ACCEPTED_STATUSES = ("placed", "shipped", "completed", "cancelled", "returned")
KNOWN_CURRENCIES = ("USD", "EUR", "GBP")


# ---------------------------------------------------------------- audits

def audit_order_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Raw order rows missing a customer, product or amount (copies kept)."""
    failing = A.audit_not_null(raw(spark, base, "raw_orders"),
                               ["customer_id", "product_id", "amount"])
    return failing.select("order_id", "customer_id", "product_id", "amount", "updated_at")


def audit_unique_order_id(spark: SparkSession, base: str) -> DataFrame:
    """order_id values held by more than one raw row, with their distinct versions."""
    return A.audit_unique_values(raw(spark, base, "raw_orders"), "order_id",
                                 extra={"versions": F.count_distinct("updated_at")})


def audit_unique_customer_change(spark: SparkSession, base: str) -> DataFrame:
    """Repeated (customer_id, updated_at) pairs of the change feed.

    ``distinct_rows`` is 1 when the repeats are exact copies and more when
    they carry conflicting values.
    """
    feed = raw(spark, base, "customer_updates")
    return A.audit_unique_combination(
        feed, ["customer_id", "updated_at"],
        extra={"distinct_rows": F.count_distinct(F.struct(*feed.columns))})


def install_rate() -> F.Column:
    s, t = F.col("successful_installs"), F.col("total_installs")
    return F.when(t != 0, s.cast("double") / t.cast("double"))


def audit_install_rate_range(spark: SparkSession, base: str) -> DataFrame:
    """Install rows whose success rate lies outside [0, 1]; a NULL rate passes."""
    inst = raw(spark, base, "installs").withColumn("rate", install_rate())
    return A.audit_accepted_range(inst, "rate", 0, 1).select(
        "device_id", "release_version", "install_ts", "successful_installs",
        "total_installs", "rate")


def order_row_rules() -> dict[str, F.Column]:
    return {
        "positive_quantity": F.col("quantity") > 0,
        "known_currency": F.upper(F.trim("currency")).isin(*KNOWN_CURRENCIES),
        "date_matches": F.col("order_date") == day_of("order_ts"),
    }


def audit_order_rules(spark: SparkSession, base: str) -> DataFrame:
    """Raw order rows breaking any row-level business predicate, naming the rules broken."""
    failing = A.audit_forall(raw(spark, base, "raw_orders"), order_row_rules())
    return failing.select("order_id", "updated_at", "failed_rules")


def audit_row_counts(spark: SparkSession, base: str, min_rows: int = 1) -> DataFrame:
    """Each raw table must hold at least ``min_rows`` rows."""
    out = None
    for name in RAW_TABLES:
        part = raw(spark, base, name).agg(F.lit(name).alias("table_name"),
                                          F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("row_count") >= min_rows)


# A custom audit is a user query selecting the failing rows of the model.
LATE_ORDERS_AUDIT_SQL = f"""
SELECT order_id, updated_at, loaded_at,
       {MICROS_BETWEEN_SQL.format(a="updated_at", b="loaded_at")} / 3600000000.0 AS delay_hours
FROM {{this_model}}
WHERE loaded_at > updated_at + INTERVAL 24 HOURS
"""


def audit_late_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order versions that arrived more than a day after they happened."""
    failing = A.audit_custom(spark, raw(spark, base, "raw_orders"), LATE_ORDERS_AUDIT_SQL)
    return failing.select("order_id", "updated_at", "loaded_at",
                          F.col("delay_hours").cast("double").alias("delay_hours"))


def current_order_audits() -> list[A.Audit]:
    return [
        A.not_null("not_null_keys", ["order_id", "customer_id", "order_ts"]),
        A.unique_values("unique_order_id", "order_id"),
        A.accepted_range("quantity_range", F.col("quantity"), 1, 1000),
        A.forall("refund_rule", ~((F.col("amount") < 0) & (clean_code("status") != "returned"))),
        A.number_of_rows("min_rows", 1),
    ]


def order_audit_summary(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Blocking audits of the current-orders model: violations and pass per audit.

    Row rules share one pass over the model.  The report is written, and the
    failing rows of every failed audit are written beside it for review.
    """
    ws = workspace or new_workspace(spark, "order-audits")
    model = materialize_full(whole_orders(spark, base), f"{ws}/model")  # read by every audit
    audits = current_order_audits()
    path = write_table(A.run_audits(model, audits), f"{ws}/report")
    report = spark.read.parquet(path)
    failed = {r["audit"] for r in report.collect() if not r["passed"]}
    for a in audits:
        if a.name in failed:
            write_table(a.failing_rows(model), f"{ws}/failing_rows/{a.name}")
    return report


# ---------------------------------------------------------------- checks

def customer_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of missing values per column of the customer export."""
    return C.check_completeness(raw(spark, base, "raw_customers"))


def order_status_validity(spark: SparkSession, base: str) -> DataFrame:
    """Share of raw order rows whose status is an accepted value, as stored and cleaned."""
    o = raw(spark, base, "raw_orders")
    return o.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status").isin(*ACCEPTED_STATUSES)).alias("exact_valid"),
        F.count_if(clean_code("status").isin(*ACCEPTED_STATUSES)).alias("normalized_valid"),
    ).select("rows", "exact_valid", "normalized_valid",
             F.try_divide(F.col("exact_valid").cast("double"), F.col("rows")).alias("exact_share"),
             F.try_divide(F.col("normalized_valid").cast("double"), F.col("rows"))
             .alias("normalized_share"))


EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def email_conformity(spark: SparkSession, base: str) -> DataFrame:
    """Share of customer e-mail addresses of the form local@domain.tld."""
    c = raw(spark, base, "raw_customers")
    return c.agg(
        F.count(F.lit(1)).alias("rows"), F.count("email").alias("non_null"),
        F.count_if(F.col("email").rlike(EMAIL_PATTERN)).alias("conforming"),
    ).withColumn("conforming_share", F.try_divide(F.col("conforming").cast("double"),
                                                  F.col("non_null").cast("double")))


def order_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Surplus rows per candidate key of raw orders."""
    o = raw(spark, base, "raw_orders")
    return C.check_uniqueness(o, {"order_id": ["order_id"],
                                  "order_version": ["order_id", "updated_at"],
                                  "whole_row": o.columns})


def order_timeliness(spark: SparkSession, base: str, as_of: str = "2026-07-01 00:00:00",
                     max_age_hours: float = 24.0) -> DataFrame:
    """Age of the newest order per channel against a freshness limit."""
    o = raw(spark, base, "raw_orders")
    newest = o.groupBy(clean_code("channel").alias("channel")).agg(
        F.max("order_ts").alias("newest_order_ts"))
    age = micros_between(F.col("newest_order_ts"), F.lit(as_of).cast("timestamp_ntz")) / F.lit(3.6e9)
    return newest.select("channel", "newest_order_ts", age.cast("double").alias("age_hours")) \
        .withColumn("stale", F.col("age_hours") > max_age_hours)


COVERAGE_REGIONS = ("north", "south", "east", "west", "central")


def install_coverage(spark: SparkSession, base: str, start: str = "2025-01-01",
                     end: str = "2026-07-01", regions=COVERAGE_REGIONS) -> DataFrame:
    """Share of expected (region, day) slots with install data."""
    # A range on the raw timestamp, so the scan skips row groups outside it.
    inst = raw(spark, base, "installs").where(
        (F.col("install_ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("install_ts") < F.lit(end).cast("timestamp_ntz")))
    present = (inst.select(clean_code("region").alias("region"), day_of("install_ts").alias("day"))
               .where(F.col("region").isin(*regions)).distinct())
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    expected_days = F.size(days)
    per_region = present.groupBy("region").agg(F.count(F.lit(1)).alias("covered_days"))
    slots = spark.createDataFrame([(r,) for r in regions], "region string")
    out = slots.join(per_region, "region", "left")
    return out.select("region", expected_days.cast("bigint").alias("expected_days"),
                      F.coalesce(F.col("covered_days"), F.lit(0)).cast("bigint").alias("covered_days")) \
        .withColumn("coverage", F.col("covered_days") / F.col("expected_days"))


def order_referential(spark: SparkSession, base: str) -> DataFrame:
    """Current orders whose customer or product is unknown to its master table."""
    cur = orders(spark, base)
    return C.check_referential(cur, raw(spark, base, "raw_customers"), "customer_id",
                               "customer_id", "customer").unionByName(
        C.check_referential(cur, raw(spark, base, "raw_products"), "product_id",
                            "product_id", "product"))


def daily_row_count_drop(spark: SparkSession, base: str, max_drop: float = 0.4) -> DataFrame:
    """Days whose raw order row count fell by ``max_drop`` or more from the day before."""
    o = raw(spark, base, "raw_orders")
    counts = o.groupBy(day_of("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return C.check_row_count_change(counts, "day", "rows", max_drop)


def revenue_trend_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Days whose revenue lies more than 3 deviations from the previous 28 days."""
    cur = orders(spark, base)
    daily = cur.groupBy(order_day().alias("day")).agg(F.sum("amount").alias("revenue"))
    series = C.day_series(daily, "day").join(daily, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"))
    return C.check_trend(series, "day", "revenue", lookback=28, z=3.0)


def channel_distribution_drift(spark: SparkSession, base: str,
                               max_distance: float = 0.1) -> DataFrame:
    """Month-over-month total variation distance of the order channel mix."""
    cur = orders(spark, base)
    per = cur.groupBy(F.trunc(day_of("order_ts"), "month").alias("month"),
                      clean_code("channel").alias("channel")).agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("month").agg(F.sum("n").alias("orders"))
    shares = per.join(totals, "month").withColumn("p", F.col("n") / F.col("orders"))
    drift = C.check_distribution(shares, "month", "channel", "p",
                                 lambda m: F.add_months(m, 1), max_distance)
    return totals.join(drift, "month").select("month", F.col("orders").cast("bigint"),
                                              "tvd", "drifted")


def order_price_accuracy(spark: SparkSession, base: str, tolerance: float = 0.10) -> DataFrame:
    """Share of orders whose unit price is within ``tolerance`` of the list price."""
    cur = orders(spark, base)
    prods = raw(spark, base, "raw_products").select(
        "product_id", "list_price", clean_code("category").alias("category"))
    j = lookup_join(cur, prods, "product_id", "inner")
    checked = j.where(F.col("list_price").isNotNull() & (F.col("quantity") > 0)
                      & F.col("amount").isNotNull())
    # |amount / quantity - list| <= tol * list, multiplied through by quantity > 0.
    diff = F.abs(F.col("amount") - F.col("list_price") * F.col("quantity"))
    ok = diff <= F.lit(tolerance).cast("decimal(10,4)") * F.col("list_price") * F.col("quantity")
    return checked.groupBy("category").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(ok).alias("accurate")
    ).withColumn("accuracy_share", F.col("accurate") / F.col("checked"))


def customer_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Whether the customer master agrees with the latest change-feed state."""
    feed = raw(spark, base, "customer_updates")
    state = first_per_key(feed, ["customer_id"],
                          [desc("updated_at"), asc("customer_tier"), asc("region")])
    master = raw(spark, base, "raw_customers").select(
        "customer_id", clean_code("customer_tier").alias("m_tier"),
        clean_code("region").alias("m_region"))
    j = master.join(state.select("customer_id", clean_code("customer_tier").alias("f_tier"),
                                 clean_code("region").alias("f_region")), "customer_id", "inner")
    one = j.agg(F.count(F.lit(1)).alias("compared"),
                F.count_if(~F.col("m_tier").eqNullSafe(F.col("f_tier"))).alias("tier_bad"),
                F.count_if(~F.col("m_region").eqNullSafe(F.col("f_region"))).alias("region_bad"))
    rows = F.array(
        F.struct(F.lit("customer_tier").alias("attribute"), F.col("compared"),
                 F.col("tier_bad").alias("inconsistent")),
        F.struct(F.lit("region").alias("attribute"), F.col("compared"),
                 F.col("region_bad").alias("inconsistent")))
    return one.select(F.inline(rows)).withColumn(
        "inconsistent_share", F.try_divide(F.col("inconsistent").cast("double"),
                                           F.col("compared").cast("double")))


def orders_quality_rules(products: DataFrame, as_of: str) -> list[C.Rule]:
    """The eight rules over raw orders, one per quality dimension."""
    def gt(x):
        return lambda v: v > x

    def lt(x):
        return lambda v: v < x

    both = F.col("order_date").isNotNull() & F.col("order_ts").isNotNull()
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")

    def version_unique(df: DataFrame) -> DataFrame:
        return (df.groupBy("order_id", "updated_at").agg(F.count(F.lit(1)).alias("_n"))
                .agg((1 - F.count(F.lit(1)) / F.sum("_n")).alias("value")))

    def day_coverage(df: DataFrame) -> DataFrame:
        days = df.groupBy(day_of("order_ts").alias("d")).agg(F.lit(1).alias("_x"))
        return days.agg((F.count(F.lit(1)) / (F.datediff(F.max("d"), F.min("d")) + 1))
                        .alias("value"))

    def product_known(df: DataFrame) -> DataFrame:
        keys = products.select("product_id").distinct().withColumn("_found", F.lit(True))
        j = lookup_join(df.select("product_id").where(F.col("product_id").isNotNull()),
                        keys, "product_id", "left")
        return j.agg(C.share(F.col("_found").isNull()).alias("value"))

    return [
        C.Rule("customer_present", "completeness", C.share(F.col("customer_id").isNull()),
               gt(0.001), gt(0.01)),
        C.Rule("date_accuracy", "accuracy",
               C.share(both & (F.col("order_date") != day_of("order_ts")), both), gt(0), gt(0.01)),
        C.Rule("refund_valid", "validity",
               C.share((F.col("amount") < 0) & (clean_code("status") != "returned")),
               gt(0.01), gt(0.05)),
        C.Rule("product_known", "consistency", product_known, gt(0), gt(0.02), "high"),
        C.Rule("version_unique", "uniqueness", version_unique, gt(0), gt(0.05), "high"),
        C.Rule("load_fresh", "timeliness",
               micros_between(F.max("loaded_at"), as_of_ts) / F.lit(3.6e9),
               gt(24), gt(72)),
        C.Rule("currency_format", "conformity",
               C.share(~F.col("currency").rlike(r"^[A-Z]{3}\z"), F.col("currency").isNotNull()),
               gt(0), gt(0.05)),
        C.Rule("day_coverage", "coverage", day_coverage, lt(1), lt(0.95)),
    ]


def orders_quality_checks(spark: SparkSession, base: str,
                          as_of: str = "2026-07-01 00:00:00",
                          history_root: str | None = None) -> DataFrame:
    """Run the eight quality rules over raw orders and append them to a history table.

    Checks never block: a warn or fail status is reported, not raised.
    """
    o = raw(spark, base, "raw_orders")
    results = C.run_checks(o, orders_quality_rules(raw(spark, base, "raw_products"), as_of))
    root = history_root or f"{new_workspace(spark, 'checks')}/check_history"
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    run_id = uuid.uuid4().hex
    stamped = results.withColumn("run_id", F.lit(run_id)) \
        .withColumn("run_at", F.lit(run_at).cast("timestamp_ntz"))
    write_table(stamped, root, mode="append")
    return (spark.read.parquet(root).where(F.col("run_id") == run_id)
            .drop("run_id", "run_at"))
