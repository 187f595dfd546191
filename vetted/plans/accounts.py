"""Account models: the composite-key dimension and the hashed surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, hash_key, padded_key
from vetted.operators import audits as A
from vetted.operators.dedup import asc, first_per_key
from vetted.operators.publish import new_version_path, write_table
from vetted.plans.common import raw
from vetted.operators.audits import AuditFailed
from vetted.session import new_workspace

SITE_WIDTH, CUSTOMER_NO_WIDTH = 4, 7


def account_population(accounts: DataFrame) -> DataFrame:
    """Population filters: active status, order flag Y, and not the national channel."""
    return accounts.where((clean_code("status") == "active") & (clean_code("order_flag") == "y")
                          & (clean_code("channel") != "national"))


def account_keys(accounts: DataFrame) -> DataFrame:
    """Adds ``account_key`` (NULL when a part is missing or invalid) and ``reject_reason``."""
    site, cust = F.trim("site"), F.trim("customer_no")
    ok_site = site.rlike(f"^[0-9]{{1,{SITE_WIDTH}}}\\z")
    ok_cust = cust.rlike(f"^[0-9]{{1,{CUSTOMER_NO_WIDTH}}}\\z")
    reason = (F.when(site.isNull(), F.lit("site is null"))
              .when(~ok_site, F.lit("site is not 1 to 4 digits"))
              .when(cust.isNull(), F.lit("customer_no is null"))
              .when(~ok_cust, F.lit("customer_no is not 1 to 7 digits")))
    return accounts.withColumn("account_key", padded_key(
        [(F.col("site"), SITE_WIDTH), (F.col("customer_no"), CUSTOMER_NO_WIDTH)])) \
        .withColumn("reject_reason", reason)


def account_dimension(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """One row per padded (site, customer_no) key after the population filters.

    Accounts with a missing or invalid key part go to a quarantine table with
    the reason; duplicates of a key keep the earliest opened account.
    """
    ws = workspace or new_workspace(spark, "accounts")
    keyed = account_keys(account_population(raw(spark, base, "accounts")))
    write_table(keyed.where(F.col("reject_reason").isNotNull()),
                new_version_path(f"{ws}/quarantine/accounts"))
    valid = keyed.where(F.col("reject_reason").isNull())
    counts = valid.groupBy("account_key").agg(F.count(F.lit(1)).alias("accounts"))
    chosen = first_per_key(valid.select("account_key", "account_id", "customer_id",
                                        clean_code("channel").alias("channel"), "opened_at"),
                           ["account_key"], [asc("opened_at"), asc("account_id")])
    dim = chosen.join(counts, "account_key").select(
        "account_key", "account_id", "customer_id", "channel", "opened_at", "accounts")
    path = write_table(dim, new_version_path(f"{ws}/analytics/account_dimension"))
    out = spark.read.parquet(path)
    report = A.run_audits(out, [A.not_null("key_not_null", ["account_key"]),
                                A.unique_values("key_unique", "account_key")]).collect()
    if not all(r["passed"] for r in report):
        raise AuditFailed(f"account_dimension grain audit failed: {report}")
    return out


def account_hash_key(spark: SparkSession, base: str) -> DataFrame:
    """Surrogate SHA-256 key of each account's trimmed (site, customer_no)."""
    acc = raw(spark, base, "accounts")
    return acc.select("account_id", hash_key([F.trim("site"), F.trim("customer_no")])
                      .alias("hash_key"))
