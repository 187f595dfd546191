"""Raw table exports as delivered: JSON records whose columns change between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetted.operators.publish import new_version_path, write_table
from vetted.plans.common import raw
from vetted.session import new_workspace

LOAD = ("export_name", "load_date")


def load_columns(records: DataFrame) -> DataFrame:
    """The columns of each load and their types, from ``export_name, load_date, fields``.

    ``fields`` maps a record's top-level names to their values.  A type is null if
    the load has no value in the column.
    """
    stored = F.schema_of_variant("value")
    # Whole numbers too long for 64 bits are stored as decimals without fraction.
    kind = F.when(stored == "VOID", None) \
        .when(stored.rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"), "integer") \
        .when(stored.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal").when(stored == "BOOLEAN", "boolean") \
        .when(stored.startswith("OBJECT"), "object").when(stored.startswith("ARRAY"), "array") \
        .otherwise("string")
    kinds = records.select(*LOAD, F.explode("fields").alias("column_name", "value")) \
        .select(*LOAD, "column_name", kind.alias("kind")) \
        .groupBy(*LOAD, "column_name").agg(F.collect_set("kind").alias("kinds"))
    numbers = F.size(F.array_except("kinds", F.array(F.lit("integer"), F.lit("decimal")))) == 0
    return kinds.select(*LOAD, "column_name", F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
                        .when(F.size("kinds") > 1, F.when(numbers, "decimal").otherwise("string")).alias("type"))


def schema_drift_report(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Columns added, dropped or retyped between consecutive loads of each export.

    Records that are no single JSON object are written to ``unreadable`` in the
    workspace, with their load.  A column without values keeps its last known type
    for as long as it is delivered.
    """
    ws = workspace or new_workspace(spark, "exports")
    # Inside an array, a second value behind the first shows up as an element or an error.
    parsed = F.try_parse_json(F.concat(F.lit("["), "record", F.lit("]")))
    given = raw(spark, base, "raw_exports").withColumn("parsed", parsed)
    whole = F.schema_of_variant(F.try_variant_get("parsed", "$[0]", "variant")).startswith("OBJECT") \
        & F.try_variant_get("parsed", "$[1]", "variant").isNull()
    good = F.coalesce(whole, F.lit(False))
    write_table(given.where(~good).drop("parsed"), new_version_path(f"{ws}/unreadable"))
    records = given.where(good).select(
        *LOAD, F.try_variant_get("parsed", "$[0]", "map<string,variant>").alias("fields"))
    loads = records.select(*LOAD).distinct().withColumn(
        "load", F.row_number().over(Window.partitionBy("export_name").orderBy("load_date")))
    # One row per load and column from here on.
    column = Window.partitionBy("export_name", "column_name").orderBy("load")
    known = load_columns(records).join(loads, [*LOAD]) \
        .withColumn("unbroken", F.col("load") - F.row_number().over(column)) \
        .withColumn("type", F.last("type", ignorenulls=True).over(
            Window.partitionBy("export_name", "column_name", "unbroken").orderBy("load"))) \
        .select("export_name", "load", "column_name", "type")
    before = known.select("export_name", (F.col("load") + 1).alias("load"), "column_name",
                          F.col("type").alias("old_type"), F.lit(True).alias("was"))
    now = known.select("export_name", "load", "column_name", F.col("type").alias("new_type"),
                       F.lit(True).alias("is"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "dropped") \
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    return now.join(before, ["export_name", "load", "column_name"], "full") \
        .join(loads.where("load > 1"), ["export_name", "load"]).withColumn("change", change) \
        .where("change IS NOT NULL") \
        .select(*LOAD, "column_name", "change", "old_type", "new_type")
