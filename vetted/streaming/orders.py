"""Stream jobs over landed order exports: current orders and daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, order_day
from vetted.operators.dedup import ORDER_VERSION_ORDER, current_orders, ranked_row
from vetted.operators.joins import entity_join
from vetted.plans.common import customer_attributes
from vetted.sources.tables import RAW_TABLES
from vetted.streaming.engine import EpochLog, file_stream, new_path, run_available

ORDER_SCHEMA = RAW_TABLES["raw_orders"]
SALES_SCHEMA = ("order_id bigint, customer_id bigint, product_id bigint, order_date date, order_ts timestamp_ntz, "
                "status string, amount decimal(18,2), updated_at timestamp_ntz, loaded_at timestamp_ntz")
DAILY_SCHEMA = ("date timestamp_ntz, customer_tier string, region string, revenue decimal(38,2), "
                "amounts bigint, orders bigint")


def quarantine_rule() -> F.Column:
    """True for rows that must not reach the current orders table."""
    refund_not_returned = (F.col("amount") < 0) & F.coalesce(
        clean_code("status") != "returned", F.lit(True))
    return (F.col("order_id").isNull() | F.col("updated_at").isNull()
            | F.coalesce(refund_not_returned, F.lit(False)))


def merge_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep the latest version per order across the state and a batch.

    The rule depends only on the rows, not on their arrival, so batch
    boundaries, restarts and replays cannot change the result.
    """
    if state is None:
        return current_orders(batch)
    # Orders absent from the batch keep their state row; only the touched
    # orders are re-decided, from their state row and their new versions.
    touched = batch.select(F.col("order_id").alias("_id")).distinct()
    hit = state["order_id"].eqNullSafe(touched["_id"])
    kept = state.join(touched, hit, "left_anti")
    changed = current_orders(state.join(touched, hit, "left_semi").unionByName(batch))
    return kept.unionByName(changed)


def orders_stream_refresh(spark: SparkSession, source_dir: str, root: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Audit each micro-batch of landed orders and upsert passing rows.

    Failing rows go to a quarantine folder per batch; the current orders
    table is rewritten as a new version per batch.  Returns the table after
    everything available has been processed.
    """
    log = EpochLog(spark, root)

    def process(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        flagged = batch.withColumn("_bad", quarantine_rule())
        bad_path = new_path(root, "quarantine", epoch)
        flagged.where("_bad").drop("_bad").write.parquet(bad_path)
        prev = log.latest("current")
        state = spark.read.schema(ORDER_SCHEMA).parquet(prev) if prev else None
        merged = merge_latest(state, flagged.where(~F.col("_bad")).drop("_bad"))
        cur_path = new_path(root, "current", epoch)
        merged.write.parquet(cur_path)
        log.commit(epoch, {"current": cur_path, "quarantine": bad_path})

    run_available(file_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger),
                  f"{root}/_checkpoint", process)
    latest = log.latest("current")
    if latest is None:
        return spark.createDataFrame([], ORDER_SCHEMA)
    return spark.read.schema(ORDER_SCHEMA).parquet(latest)


#: What decides an order's latest version and its place in daily sales.
SALES_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "order_ts", "status", "amount",
                 "updated_at", "loaded_at")


def sales_movements(before: DataFrame | None, batch: DataFrame) -> DataFrame:
    """What ``batch`` adds to and takes from the sales of each day and customer.

    An order whose latest version changes leaves its old group and joins the new one.
    ``before`` holds the versions of earlier batches.
    """
    seen = batch.select(*SALES_COLUMNS, F.lit(True).alias("_new"))
    if before is not None:
        seen = seen.unionByName(before.select(*SALES_COLUMNS, F.lit(False).alias("_new")))
    version = ranked_row(seen, ORDER_VERSION_ORDER, SALES_COLUMNS)
    orders = seen.groupBy("order_id").agg(
        F.min(version).alias("now"), F.min(F.when(~F.col("_new"), version)).alias("was"), F.bool_or("_new").alias("_new")) \
        .where(F.col("_new") & ~F.col("now").eqNullSafe(F.col("was")))
    moved = orders.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now.row").alias("row")),
        F.struct(F.lit(-1).alias("sign"), F.col("was.row").alias("row")))).alias("m")) \
        .where("m.row IS NOT NULL").select("m.sign", "m.row.*")
    return moved.groupBy(order_day().cast("timestamp_ntz").alias("date"), "customer_id").agg(
        F.sum(F.col("sign") * F.col("amount")).alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.sum("sign").alias("orders"))


def daily_sales_stream(spark: SparkSession, source_dir: str, base: str, root: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Keep daily sales current from landed order versions.

    Each micro-batch stores its own order versions and revises the days whose
    sales they change: an order with a later version moves its amount out of
    its old group.  Stored versions are never written again.  ``base`` holds the
    static customer table.
    """
    log = EpochLog(spark, root)
    customers = customer_attributes(spark, base).select("customer_id", "customer_tier", "region")
    group, sums = ["date", "customer_tier", "region"], ["revenue", "amounts", "orders"]

    def process(batch: DataFrame, epoch: int) -> None:
        if log.committed(epoch):
            return
        earlier, prev_sales = log.all_paths("orders"), log.latest("daily_sales")
        orders_path = new_path(root, "orders", epoch)
        current_orders(batch, SALES_COLUMNS).write.parquet(orders_path)
        before = spark.read.schema(SALES_SCHEMA).parquet(*earlier) if earlier else None
        moved = sales_movements(before, spark.read.schema(SALES_SCHEMA).parquet(orders_path))
        revised = entity_join(moved, customers, "customer_id", "left").select(*group, *sums)
        if prev_sales:
            revised = revised.unionByName(spark.read.schema(DAILY_SCHEMA).parquet(prev_sales))
        sales_path = new_path(root, "daily_sales", epoch)
        revised.groupBy(*group).agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                                    *[F.sum(c).alias(c) for c in sums[1:]]) \
            .where("orders > 0").write.parquet(sales_path)
        log.commit(epoch, {"orders": orders_path, "daily_sales": sales_path})

    run_available(file_stream(spark, source_dir, ORDER_SCHEMA, max_files_per_trigger),
                  f"{root}/_checkpoint", process)
    latest = log.latest("daily_sales")
    sales = spark.createDataFrame([], DAILY_SCHEMA) if latest is None else spark.read.schema(DAILY_SCHEMA).parquet(latest)
    return sales.select(*group, F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(18,2)").alias("total_revenue"),
                        F.col("orders").alias("order_count"))
