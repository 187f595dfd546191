"""Subscription models: stock measures at month end, flows, and churn scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import MONEY, clean_code, decimal_ratio, month_start
from vetted.operators.dedup import asc, desc, first_per_key
from vetted.operators.semantic import Measure, SemanticModel, semantic_query
from vetted.plans.common import raw

# Last snapshot of an account in a period: latest snapshot_ts, then the
# largest (seats, arr) with NULLs first.
LAST_SNAPSHOT = (desc("snapshot_ts"), desc("seats", nulls_first=True), desc("arr", nulls_first=True))


def subscription_model(spark: SparkSession, base: str) -> SemanticModel:
    """Weekly snapshots with stock measures taken at each account's last snapshot."""
    subs = raw(spark, base, "subscriptions").dropDuplicates()
    subs = subs.withColumn("plan_type", clean_code("plan_type")) \
        .withColumn("status_clean", clean_code("status"))

    def stock(name, type_, expr, *ties):
        return Measure(name, type_, expr, behaviour="stock", time_dimension="snapshot_ts",
                       period_grain="month", entity=("account_id",), entity_order=(*LAST_SNAPSHOT, *ties))

    return SemanticModel(
        df=subs,
        dimensions={"plan_type": "plan_type"},
        time_dimensions={"snapshot_ts": "snapshot_ts"},
        measures={
            "total_arr": stock("total_arr", "sum", F.col("arr")),
            "accounts": stock("accounts", "count", None),
            "active_accounts": stock("active_accounts", "count",
                                     F.when(F.col("status_clean") == "active", F.lit(1)), asc("status_clean")),
            "snapshot_accounts": stock("snapshot_accounts", "count", None, asc("status_clean")),
            "active_share": Measure("active_share", behaviour="ratio",
                                    numerator="active_accounts", denominator="snapshot_accounts"),
        })


def arr_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Annual recurring revenue at month end per plan type (never summed across days)."""
    q = semantic_query(subscription_model(spark, base), ["total_arr", "accounts"], ["plan_type"],
                       time=("snapshot_ts", "month", None, None))
    return q.select("month", "plan_type", F.col("total_arr").cast(MONEY).alias("total_arr"),
                    "accounts")


def arr_latest_by_plan(spark: SparkSession, base: str) -> DataFrame:
    """ARR per plan type as of the last month with snapshots, over the whole history.

    With no time bucket the stock takes the single last month that has data
    across all plans, so plans add up to the total; older months are not summed.
    """
    q = semantic_query(subscription_model(spark, base), ["total_arr", "accounts"], ["plan_type"])
    return q.select("plan_type", F.col("total_arr").cast(MONEY).alias("total_arr"), "accounts")


def active_accounts_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts at month end, from each account's last snapshot in the month."""
    q = semantic_query(subscription_model(spark, base),
                       ["active_accounts", "snapshot_accounts", "active_share"],
                       time=("snapshot_ts", "month", None, None))
    return q.select("month", "active_accounts", "snapshot_accounts", "active_share")


def new_subscriptions_flow(spark: SparkSession, base: str) -> DataFrame:
    """New and cancelled subscriptions per month and plan (a flow: months add up)."""
    subs = raw(spark, base, "subscriptions")
    cancelled = clean_code("status") == "cancelled"
    per_account = subs.groupBy("account_id").agg(
        F.min(F.struct("snapshot_ts", clean_code("plan_type").alias("plan"))).alias("_first"),
        F.min("start_date").alias("start"),
        F.min(F.when(cancelled, F.col("snapshot_ts"))).alias("cancel"))
    plan = F.col("_first.plan")
    events = per_account.select(
        F.explode(F.array(
            F.struct(month_start("start").alias("month"), F.lit(1).alias("n"), F.lit(0).alias("c")),
            F.struct(month_start("cancel").alias("month"), F.lit(0).alias("n"), F.lit(1).alias("c")),
        )).alias("e"), plan.alias("plan_type")).where(F.col("e.month").isNotNull())
    return (events.groupBy(F.col("e.month").alias("month"), "plan_type")
            .agg(F.sum("e.n").cast("bigint").alias("new_accounts"),
                 F.sum("e.c").cast("bigint").alias("cancelled_accounts"))
            .where((F.col("new_accounts") > 0) | (F.col("cancelled_accounts") > 0)))


CHURN_CUTOFF = "2026-01-01 00:00:00"
CHURN_HORIZON_DAYS = 56


def snapshot_features(subs: DataFrame) -> DataFrame:
    """Per-snapshot features: size (seats, ARR), plan, status and tenure.

    A same-day correction replaces the day's earlier snapshot first.  Size and
    plan carry the signal that holds across scales; week-to-week seat trends
    were tried and found unstable on small samples.
    """
    subs = first_per_key(subs.withColumn("_day", F.to_date("snapshot_ts")),
                         ["account_id", "_day"], [desc("snapshot_ts")]).drop("_day")
    status = clean_code("status")
    plan = clean_code("plan_type")
    return subs.select(
        "account_id", "snapshot_ts", status.alias("status_clean"),
        F.col("seats").cast("double").alias("seats"),
        F.coalesce(F.col("arr").cast("double"), F.lit(0.0)).alias("arr"),
        (plan == "starter").cast("double").alias("starter"),
        (plan == "enterprise").cast("double").alias("enterprise"),
        (F.datediff("snapshot_ts", "start_date") / 7.0).alias("tenure_weeks"),
        (status == "paused").cast("double").alias("paused"),
        (status == "trial").cast("double").alias("trial"),
    )


FEATURES = ["seats", "arr", "starter", "enterprise", "tenure_weeks", "paused", "trial"]


def churn_risk_score(spark: SparkSession, base: str, cutoff: str = CHURN_CUTOFF,
                     horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Risk that each active subscription cancels within the horizon after the cutoff.

    A logistic regression is trained with Spark ML on snapshots before the
    cutoff, labelled by a cancellation in the following ``horizon_days`` (also
    before the cutoff).  Scoring runs on the executors via ``transform``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cut = F.lit(cutoff).cast("timestamp_ntz")
    subs = raw(spark, base, "subscriptions").dropDuplicates().where(F.col("snapshot_ts") < cut)
    feats = snapshot_features(subs).where(F.col("status_clean") != "cancelled")
    first_cancel = (subs.where(clean_code("status") == "cancelled")
                    .groupBy("account_id").agg(F.min("snapshot_ts").alias("cancel_ts")))
    labelled = feats.join(first_cancel, "account_id", "left")
    horizon_end = F.col("snapshot_ts") + F.expr(f"INTERVAL {horizon_days} DAYS")
    train = labelled.where(horizon_end <= cut).withColumn(
        "label", (F.col("cancel_ts").isNotNull() & (F.col("cancel_ts") > F.col("snapshot_ts"))
                  & (F.col("cancel_ts") <= horizon_end)).cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label"),
    ]).fit(train.na.fill(0.0, FEATURES))

    # Score each account's latest snapshot in the 28 days before the cutoff,
    # unless it was cancelled before the cutoff.
    window_start = cut - F.expr("INTERVAL 28 DAYS")
    latest = (snapshot_features(subs).where(F.col("snapshot_ts") >= window_start)
              .withColumn("_r", F.struct(F.col("snapshot_ts"), F.col("seats")))
              .groupBy("account_id").agg(F.max_by(F.struct(*FEATURES), F.col("_r")).alias("f"))
              .select("account_id", "f.*"))
    scored_accounts = latest.join(first_cancel, "account_id", "left_anti")
    from pyspark.ml.functions import vector_to_array
    scores = model.transform(scored_accounts.na.fill(0.0, FEATURES))
    return scores.select("account_id",
                         vector_to_array("probability")[1].cast("double").alias("churn_score"))


def arr_movement(spark: SparkSession, base: str) -> DataFrame:
    """What changed recurring revenue each month, per account channel, with the churn rate.

    An account's revenue in a month is that of its last snapshot with a value.  It is
    the month's closing and the next month's opening figure; their difference is new,
    expansion, contraction or churn.
    """
    subs = raw(spark, base, "subscriptions").withColumn("month", month_start("snapshot_ts"))
    latest = subs.agg(F.max("month").alias("latest"))
    last = first_per_key(subs.where(F.col("arr").isNotNull()), ["account_id", "month"],
                         [desc("snapshot_ts"), desc("seats"), desc("arr")], ["account_id", "month", "arr"])
    none = F.lit(0).cast(MONEY)
    after = F.add_months("month", 1).cast("timestamp_ntz").alias("month")
    accounts = last.select("account_id", "month", none.alias("opening"), F.col("arr").alias("closing")) \
        .unionByName(last.select("account_id", after, F.col("arr").alias("opening"), none.alias("closing"))
                     .join(F.broadcast(latest), F.col("month") <= F.col("latest")).drop("latest")) \
        .groupBy("account_id", "month").agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
    change = F.col("closing") - F.col("opening")
    kind = F.when(F.col("opening") == 0, "new").when(F.col("closing") == 0, "churned") \
        .when(change > 0, "expansion").otherwise("contraction")
    channels = raw(spark, base, "accounts").select("account_id", clean_code("channel").alias("channel"))

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    out = accounts.withColumn("kind", kind).withColumn("change", change) \
        .join(channels, "account_id", "left").groupBy("month", "channel").agg(
            total("opening").alias("opening_arr"),
            *[total(F.when(F.col("kind") == k, F.col("change"))).alias(f"{k}_arr")
              for k in ("new", "expansion", "contraction", "churned")],
            total("closing").alias("closing_arr"))
    return out.withColumn("churn_rate", decimal_ratio(-F.col("churned_arr"), F.col("opening_arr"),
                                                      operand_type=MONEY.simpleString()))
