"""App install models: the daily facts table, success-rate ratio and failure-rate metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, day_of, decimal_ratio, micros_between
from vetted.operators import audits as A
from vetted.operators.publish import new_version_path, publish_audited
from vetted.plans.common import raw
from vetted.operators.audits import AuditFailed
from vetted.session import new_workspace

INSTALL_GRAIN = ("device_id", "release_version", "install_date")


def release_success_rate(spark: SparkSession, base: str) -> DataFrame:
    """Success rate per device type, region and release: a ratio of sums."""
    inst = raw(spark, base, "installs").dropDuplicates()
    g = inst.groupBy(clean_code("device_type").alias("device_type"),
                     clean_code("region").alias("region"), "release_version").agg(
        F.coalesce(F.sum("successful_installs"), F.lit(0)).cast("bigint").alias("successful"),
        F.coalesce(F.sum("total_installs"), F.lit(0)).cast("bigint").alias("attempted"))
    return g.withColumn("success_rate", decimal_ratio(F.col("successful"), F.col("attempted")))


def install_failure_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily failure rate per device type over rows with both counts present."""
    inst = (raw(spark, base, "installs").dropDuplicates()
            .where(F.col("successful_installs").isNotNull() & F.col("total_installs").isNotNull()))
    g = inst.groupBy(day_of("install_ts").cast("timestamp_ntz").alias("day"),
                     clean_code("device_type").alias("device_type")).agg(
        F.sum(F.col("total_installs") - F.col("successful_installs")).cast("bigint").alias("failed"),
        F.sum("total_installs").cast("bigint").alias("attempted"))
    return g.withColumn("failure_rate", decimal_ratio(F.col("failed"), F.col("attempted")))


def install_daily_frame(installs: DataFrame) -> DataFrame:
    """Installs at the grain of device, release and day."""
    inst = installs.dropDuplicates()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    latest = F.min(F.struct(micros_between(F.col("install_ts"), epoch).alias("t"),
                            clean_code("device_type").alias("device_type"),
                            clean_code("region").alias("region")))
    g = inst.groupBy("device_id", "release_version",
                     day_of("install_ts").cast("timestamp_ntz").alias("install_date")).agg(
        latest.alias("_latest"),
        F.sum("successful_installs").alias("successful_installs"),
        F.sum("total_installs").alias("total_installs"),
        F.count(F.lit(1)).alias("installs"))
    return g.select(*INSTALL_GRAIN, F.col("_latest.device_type").alias("device_type"),
                    F.col("_latest.region").alias("region"),
                    F.col("successful_installs").cast("bigint"),
                    F.col("total_installs").cast("bigint"), "installs")


def install_audits() -> list[A.Audit]:
    return [A.not_null("grain_not_null", INSTALL_GRAIN),
            A.unique_combination("grain_unique", INSTALL_GRAIN),
            A.forall("successes_within_attempts",
                     F.col("successful_installs") <= F.col("total_installs"))]


def install_daily_facts(spark: SparkSession, base: str, workspace: str | None = None,
                        block_on: tuple = ("grain_not_null", "grain_unique")) -> DataFrame:
    """Write the installs model, audit it, and publish it when the grain audits pass.

    The successes-within-attempts audit reports its failing rows (written
    beside the table) but, like the raw data it describes, does not block.
    """
    ws = workspace or new_workspace(spark, "installs")
    facts = install_daily_frame(raw(spark, base, "installs"))
    passed, report, published = publish_audited(facts, "analytics.install_daily_facts",
                                                install_audits(), ws, "prod",
                                                blocking=block_on)
    failing = install_audits()[2].failing_rows(published)
    failing.write.parquet(new_version_path(f"{ws}/audit_failures/successes_within_attempts"))
    if not passed:
        raise AuditFailed(f"install_daily_facts audits failed: {report.collect()}")
    return published


def sessionized_installs(spark: SparkSession, base: str, gap_days: int = 7) -> DataFrame:
    """Install attempts of a device, grouped into sessions that a quiet gap separates.

    A row more than ``gap_days`` after the device's previous one opens a session.
    Rows in one fixed slot of that length always share a session, so rows are first
    added up per slot; only a device's slots, which no volume multiplies, are put in order.
    """
    gap = gap_days * 24 * 3600 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = micros_between(epoch, F.col("install_ts"))
    slots = raw(spark, base, "installs").dropDuplicates() \
        .groupBy("device_id", (at - F.pmod(at, F.lit(gap))).alias("slot")).agg(
            F.min("install_ts").alias("first"), F.max("install_ts").alias("last"),
            F.count(F.lit(1)).alias("installs"), F.collect_set("release_version").alias("releases"),
            F.sum("total_installs").alias("attempted"), F.sum("successful_installs").alias("successful"))
    device = Window.partitionBy("device_id").orderBy("slot")
    opens = F.coalesce(micros_between(F.lag("last").over(device), F.col("first")) > gap, F.lit(True))
    sessions = slots.withColumn("opens", opens.cast("int")) \
        .withColumn("session", F.sum("opens").over(device)).groupBy("device_id", "session").agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"),
            F.sum("installs").alias("installs"),
            F.size(F.array_distinct(F.flatten(F.collect_list("releases")))).cast("bigint").alias("releases"),
            F.coalesce(F.sum("attempted"), F.lit(0)).cast("bigint").alias("attempted"),
            F.coalesce(F.sum("successful"), F.lit(0)).cast("bigint").alias("successful"))
    return sessions.drop("session").withColumn(
        "success_rate", decimal_ratio(F.col("successful"), F.col("attempted")))
