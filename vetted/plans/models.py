"""The product's models as the semantic layer knows them, with their declared joins."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vetted.functions.columns import clean_code, month_start, order_day
from vetted.operators.dedup import desc
from vetted.operators.model_graph import Join, Model, ModelGraph
from vetted.operators.semantic import (
    Measure, measure_avg, measure_count, measure_count_distinct, measure_max, measure_min, measure_sum,
)
from vetted.plans.common import orders, raw

#: An account's last snapshot: the latest, then the most seats, then a null amount before the largest.
LAST_SNAPSHOT = (desc("snapshot_ts"), desc("seats", nulls_first=True), desc("arr", nulls_first=True))


def product_models(spark: SparkSession, base: str) -> ModelGraph:
    """Orders, customers, products, accounts and subscriptions."""
    amount = F.col("amount")
    measures = [
        measure_sum("revenue", amount), measure_count("order_count"), measure_count("priced_orders", amount),
        measure_count_distinct("buyers", F.col("customer_id")), measure_avg("avg_amount", amount.cast("double")),
        measure_min("min_amount", amount), measure_max("max_amount", amount)]
    code = {c: clean_code(c) for c in ("channel", "region", "customer_tier", "category")}
    return ModelGraph({
        "orders": Model(
            orders(spark, base, "order_id", "customer_id", "product_id", "order_date", "order_ts", "channel", "amount"),
            {"customer_id": F.col("customer_id"), "product_id": F.col("product_id"), "order_ts": F.col("order_ts"),
             "order_month": month_start(order_day()), "channel": code["channel"], "amount": amount},
            {m.name: m for m in measures},
            {"known_buyer": F.col("customer_id").isNotNull(), "online": F.col("channel") == "online"},
            "order_ts", (Join("customers", "customer_id"), Join("products", "product_id"))),
        "customers": Model(
            raw(spark, base, "raw_customers"),
            {"customer_id": F.col("customer_id"), "region": code["region"], "customer_tier": code["customer_tier"],
             "is_active": F.col("is_active")},
            segments={"active": F.col("is_active"), "high_tier": F.col("customer_tier").isin("gold", "platinum")}),
        "products": Model(raw(spark, base, "raw_products"), {"product_id": F.col("product_id"), "category": code["category"]}),
        "accounts": Model(
            raw(spark, base, "accounts"), {"account_id": F.col("account_id"), "customer_id": F.col("customer_id")},
            joins=(Join("customers", "customer_id"),)),
        "subscriptions": Model(
            raw(spark, base, "subscriptions"), {c: F.col(c) for c in ("account_id", "snapshot_ts", "seats", "arr")},
            {"total_arr": Measure("total_arr", "sum", F.col("arr"), behaviour="stock", time_dimension="snapshot_ts",
                                  period_grain="month", entity=("account_id",), entity_order=LAST_SNAPSHOT)},
            time="snapshot_ts", joins=(Join("accounts", "account_id"),)),
    })
