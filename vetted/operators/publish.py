"""Materialisation kinds and audited publication.

* ``materialize_full``    - FULL: rebuild the whole table on each run.
* ``materialize_view``    - VIEW: a named query evaluated when read.
* ``embed_model``         - EMBEDDED: shared logic inlined in its consumers.
* ``materialize_managed`` - a table the product owns, with no external source.
* ``publish_audited``     - write a new table version, audit it, and only then
  repoint the published name; a failed audit leaves the old version readable.

Tables are written as Parquet folders under a workspace; every write goes to
a fresh version folder, so readers of the previous version are never broken by
a half-written table and a failed run leaves no partial data behind the name.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vetted.operators.audits import Audit, run_audits


def new_version_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write Parquet to ``path``; by default the path must not exist yet."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize_full(df: DataFrame, table_root: str) -> DataFrame:
    """FULL kind: write the whole result as a new version and read it back."""
    path = write_table(df, new_version_path(table_root))
    return df.sparkSession.read.parquet(path)


def materialize_managed(df: DataFrame, table_root: str, name: str) -> DataFrame:
    """Managed model: a catalog table the product owns, with no external source.

    Each run saves a new table in a database whose location is ``table_root``, so the
    catalog owns the files, and then points the view ``name`` at it.
    """
    spark = df.sparkSession
    db = "managed_" + hashlib.sha1(table_root.encode()).hexdigest()[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{table_root.rstrip('/')}'")
    version = f"{db}.{name}_{uuid.uuid4().hex[:12]}"
    df.write.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS SELECT * FROM {version}")
    return spark.table(f"{db}.{name}")


def embed_model(fn: Callable[..., DataFrame], *inputs: DataFrame, **kw) -> DataFrame:
    """EMBEDDED kind: inline shared logic into the consumer's plan (no catalog object)."""
    return fn(*inputs, **kw)


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """VIEW kind: register ``name`` as a SQL view, re-resolved on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


def published_name(name: str, env: str) -> tuple[str, str]:
    """(database, table) of a model in an environment: ``<schema>__dev`` in dev."""
    schema, table = name.split(".", 1)
    if env == "prod":
        return schema, table
    if env == "dev":
        return f"{schema}__dev", table
    raise ValueError(f"env must be dev or prod, not {env!r}")


def publish_audited(df: DataFrame, name: str, audits: Sequence[Audit], workspace: str,
                    env: str = "prod", blocking: Sequence[str] | None = None
                    ) -> tuple[bool, DataFrame, DataFrame]:
    """Write a candidate table, audit it, and repoint ``name`` only if all pass.

    Returns ``(passed, report, published)`` where ``report`` has one
    ``(audit, violations, passed)`` row per audit and ``published`` is what
    the published name shows after the run (the candidate on success, the
    previous version on failure; empty on a failed first run).  ``blocking``
    names the audits that block publication (all of them by default); the
    others are reported only.
    """
    spark = df.sparkSession
    db, table = published_name(name, env)
    root = f"{workspace.rstrip('/')}/{db}/{table}"
    candidate_path = write_table(df, new_version_path(root))
    candidate = spark.read.parquet(candidate_path)
    report_path = write_table(run_audits(candidate, audits), f"{candidate_path}_audits")
    report = spark.read.parquet(report_path)
    rows = report.collect()
    passed = all(r["passed"] for r in rows if blocking is None or r["audit"] in blocking)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{workspace.rstrip('/')}/{db}.db'")
    if passed:
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{table} AS "
                  f"SELECT * FROM parquet.`{candidate_path}`")
    if spark.catalog.tableExists(f"{db}.{table}"):
        published = spark.table(f"{db}.{table}")
    else:
        published = spark.createDataFrame([], df.schema)
    return passed, report, published


def build_medallion(raw: DataFrame, clean: Callable[[DataFrame], DataFrame],
                    aggregate: Callable[[DataFrame], DataFrame], grain: Sequence[str],
                    workspace: str, name: str) -> tuple[bool, DataFrame, DataFrame]:
    """Raw, then a cleaned staging table, then an aggregated gold table audited on its
    grain before it is published as ``analytics.<name>``."""
    from vetted.operators.audits import not_null, unique_combination
    staging = materialize_full(clean(raw), f"{workspace.rstrip('/')}/staging/{name}")
    gold = aggregate(staging)
    return publish_audited(gold, f"analytics.{name}",
                           [not_null("grain_not_null", list(grain)),
                            unique_combination("grain_unique", grain)], workspace)


@dataclass(frozen=True)
class Layer:
    """A table of a product: how it follows from the layer before, and the rule it must keep."""
    name: str
    build: Callable[[DataFrame], DataFrame]
    audit: Audit


def build_layers(source: DataFrame, layers: Sequence[Layer], workspace: str, product: str
                 ) -> list[tuple[str, str, str, int | None, int | None]]:
    """Build a product's layers in order, each from the one before once that has passed its audit.

    Returns ``(product, layer, status, rows, violations)`` per layer: passed, blocked or
    skipped.  An empty layer is one violation.  Failing rows are written beside their layer.
    The tables ``<layer>.<product>`` change only if every layer has passed.
    """
    spark, root = source.sparkSession, workspace.rstrip("/")
    report, written, table, status = [], {}, source, "passed"
    for layer in layers:
        if status != "passed":
            report.append((product, layer.name, "skipped", None, None))
            continue
        path = write_table(layer.build(table), new_version_path(f"{root}/{layer.name}/{product}"))
        table = spark.read.parquet(path)
        failing = write_table(layer.audit.failing_rows(table), f"{path}_failing")
        rows, violations = table.count(), spark.read.parquet(failing).count()
        if rows == 0:
            violations = 1
        written[layer.name] = path
        status = "blocked" if violations else "passed"
        report.append((product, layer.name, status, rows, violations))
    if status == "passed":
        for name, path in written.items():
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/{name}.db'")
            spark.sql(f"CREATE OR REPLACE VIEW {name}.{product} AS SELECT * FROM parquet.`{path}`")
    return report


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      cluster_by: Sequence[str] = (), descriptions: dict[str, str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Write with a partition and clustering layout, keeping column descriptions.

    Rows are range-partitioned on (partition, cluster) columns, so a large
    partition value is split over several tasks, then sorted by the cluster
    columns inside each file.
    """
    def described(frame: DataFrame) -> DataFrame:
        for c, text in (descriptions or {}).items():
            frame = frame.withMetadata(c, {"comment": text})
        return frame

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_by, *cluster_by]
    laid_out = described(df).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    laid_out.write.partitionBy(*partition_by).parquet(path)
    # Partition columns are stored as folder names, which hold no description.
    return described(df.sparkSession.read.parquet(path))
