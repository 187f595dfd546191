"""Operations of the product itself: run SLOs, intervals to backfill, input readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, decimal_ratio, day_of
from vetted.operators.readiness import day_grid, missing_intervals, signal_ready
from vetted.plans.common import raw


def model_run_slo(spark: SparkSession, base: str, deadline_hour: int = 6) -> DataFrame:
    """Share of each model's daily intervals built on time, and built without audit failures."""
    runs = raw(spark, base, "model_runs")
    ok = clean_code("status") == "success"
    deadline = (F.date_add("interval_start", 1).cast("timestamp_ntz")
                + F.expr(f"INTERVAL {deadline_hour} HOURS"))
    fresh = ok & (F.col("finished_at") <= deadline)
    quality = ok & (F.col("audit_failures") == 0)
    per_interval = runs.groupBy("model_name", "interval_start").agg(
        F.coalesce(F.bool_or(fresh), F.lit(False)).alias("fresh"),
        F.coalesce(F.bool_or(quality), F.lit(False)).alias("quality"))
    per_model = per_interval.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("intervals"), F.count_if("fresh").alias("fresh_met"),
        F.count_if("quality").alias("quality_met"))
    rows = F.array(
        F.struct(F.lit("freshness").alias("slo"), F.col("fresh_met").alias("met_intervals")),
        F.struct(F.lit("quality").alias("slo"), F.col("quality_met").alias("met_intervals")))
    out = per_model.select("model_name", "intervals", F.inline(rows))
    return out.select("model_name", "slo", "intervals", "met_intervals",
                      decimal_ratio(F.col("met_intervals"), F.col("intervals")).alias("attainment"))


def unbuilt_intervals(spark: SparkSession, base: str,
                      as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Elapsed daily intervals of each model that have no successful run."""
    runs = raw(spark, base, "model_runs")
    return missing_intervals(runs, "model_name", "interval_start",
                             clean_code("status") == "success", as_of)


def interval_readiness(spark: SparkSession, base: str, start: str = "2025-01-01",
                       end: str = "2026-07-01", as_of: str = "2026-03-01 00:00:00",
                       min_rows: int = 1) -> DataFrame:
    """For each daily interval, whether its order input has arrived by ``as_of``."""
    o = raw(spark, base, "raw_orders")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    counts = (o.where((F.col("loaded_at") <= as_of_ts)
                      & (F.col("order_ts") >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col("order_ts") < F.lit(end).cast("timestamp_ntz")))
              .groupBy(day_of("order_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows_loaded")))
    return signal_ready(counts, day_grid(spark, start, end), as_of, min_rows)


#: Models built from orders, by the start of their name behind the layer.
ORDER_MODELS = ("daily_sales", "orders_enriched", "order_facts", "tier_revenue")


def stale_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Daily intervals of order models whose orders arrived after the last successful build.

    An order row learns how many of its day's builds it came too late for.  Rows are then
    counted per day and that number, so no row is repeated for every model.
    """
    runs = raw(spark, base, "model_runs").where(
        (F.lower(F.trim("status")) == "success") & F.col("model_name").rlike(rf"^[^.]*\.({'|'.join(ORDER_MODELS)})"))
    built = runs.groupBy("model_name", F.col("interval_start").alias("day")).agg(
        F.max(F.coalesce("started_at", "scheduled_at")).alias("built_at"))
    builds = built.groupBy("day").agg(F.sort_array(F.collect_set("built_at")).alias("builds"))
    late = raw(spark, base, "raw_orders").withColumn("day", F.to_date("order_ts")).join(builds, "day") \
        .withColumn("missed", F.size(F.filter("builds", lambda b: b < F.col("loaded_at")))) \
        .where("missed > 0").drop("builds").distinct()
    per_order = late.groupBy("day", "order_id", "missed").agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last")) \
        .withColumn("most", F.expr("max(missed) over (partition by day, order_id)"))
    counts = per_order.groupBy("day", "missed").agg(
        F.sum("n").alias("n"), F.count_if(F.col("missed") == F.col("most")).alias("orders"), F.max("last").alias("last"))
    # A row that missed the first k builds of its day is late for each of those k.
    return built.join(builds, "day").join(counts, "day") \
        .where(F.array_position("builds", F.col("built_at")) <= F.col("missed")) \
        .groupBy("model_name", F.col("day").alias("interval_start"), "built_at") \
        .agg(F.sum("n").alias("late_rows"), F.sum("orders").alias("late_orders"), F.max("last").alias("last_arrival"))
