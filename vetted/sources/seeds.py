"""Seeds: small CSV files shipped with the product, loaded as typed tables.

A seed is written as a CSV file and read back through Spark's CSV parser.
The header must equal the declared columns; blank lines are skipped; a line
with the wrong number of fields, or a value that does not convert to its
declared type, is set aside in a quarantine with its line number and
reason - a line is loaded whole or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SeedHeaderError(ValueError):
    """The seed's header does not match its declared columns."""


@dataclass(frozen=True)
class SeedColumn:
    name: str
    type: str            # Spark type of the loaded column
    pattern: str | None  # the whole field must match, before conversion


def write_seed_file(lines: DataFrame, path: str) -> str:
    """Write ``(line_no, line)`` rows as one text file in line order.

    A seed is a fixed-size lookup file, so a single task writes it.
    """
    (lines.select("line_no", "line").repartition(1).sortWithinPartitions("line_no")
     .select("line").write.text(path))
    return path


def read_seed(spark: SparkSession, path: str, columns: list[SeedColumn],
              quarantine_path: str | None = None) -> DataFrame:
    """Load a written seed file; returns ``line_no`` plus the declared columns."""
    text = spark.read.text(path).coalesce(1)
    numbered = text.select((F.monotonically_increasing_id() + 1).cast("int").alias("line_no"),
                           F.col("value").alias("line"))
    header = numbered.where(F.col("line_no") == 1).select("line").first()
    expected = ",".join(c.name for c in columns)
    if header is None or header["line"] != expected:
        raise SeedHeaderError(f"seed header {header['line'] if header else None!r} "
                              f"does not match {expected!r}")
    body = numbered.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    schema = ", ".join(f"`{c.name}` string" for c in columns) + ", _corrupt string"
    parsed = body.select("line_no", "line", F.from_csv(
        "line", schema, {"mode": "PERMISSIVE", "escape": '"', "nullValue": "\0", "columnNameOfCorruptRecord": "_corrupt"}).alias("p"))
    reason = F.when(F.col("p._corrupt").isNotNull(), F.lit("wrong number of fields"))
    typed = []
    for c in columns:
        raw = F.col(f"p.`{c.name}`")
        value = raw.try_cast(c.type)
        ok = value.isNotNull()
        if c.pattern:
            ok = ok & raw.rlike(c.pattern)
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(f"bad {c.name}"))
        typed.append(value.alias(c.name))
    checked = parsed.select("line_no", "line", reason.alias("reason"), *typed)
    if quarantine_path:
        (checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
         .write.parquet(quarantine_path))
    return checked.where(F.col("reason").isNull()).select("line_no", *[c.name for c in columns])
