"""Incremental materialisation on plain Parquet plus the Spark catalog.

Parquet folders cannot be updated in place, so every write goes to a fresh
folder and the catalog is repointed afterwards; the previous data stays
readable until the new data is complete, and nothing is ever deleted.

* ``PartitionedTable``  - a catalog table partitioned by a date column whose
  partitions point at the folders of the runs that wrote them.  Replacing an
  interval writes the recomputed days once, repoints those partitions and
  unregisters the interval's days that came back empty.
* ``LoadedTable``       - a keyed table with a version per load day, each stored
  as the rows that the day brought.  A log of applied days makes a stopped job
  resume from the first unapplied day and makes replaying a day a no-op.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetted.operators.joblog import log_entries
from vetted.operators.dedup import SortKey, first_per_key


def _date_literal(d) -> str:
    return d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d)


class PartitionedTable:
    """A catalog table partitioned by one date column, written interval by interval."""

    def __init__(self, spark: SparkSession, name: str, root: str, schema: str,
                 partition_col: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.schema, self.partition_col = schema, partition_col

    def create(self) -> "PartitionedTable":
        db = self.name.split(".")[0] if "." in self.name else None
        if db:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/_db'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) USING parquet "
            f"PARTITIONED BY ({self.partition_col}) LOCATION '{self.root}/_base'")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partitions(self) -> list[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def _written_days(self, path: str) -> list[str]:
        """Partition values present in a written folder (from its file listing)."""
        pat = re.compile(rf"/{re.escape(self.partition_col)}=([^/]+)/")
        # With a schema given, a run without rows reads as no files.
        files = self.spark.read.schema("_any int").parquet(path).inputFiles()
        return sorted({m.group(1) for f in files if (m := pat.search(f))})

    def replace_range(self, rows: DataFrame, start, end) -> str:
        """Replace the days in ``[start, end)`` by ``rows`` (days outside are ignored).

        Returns the folder the run wrote.  Days inside the interval for which
        ``rows`` has nothing are unregistered, so they disappear from the table.
        """
        s, e = _date_literal(start), _date_literal(end)
        p = F.col(self.partition_col)
        inside = rows.where((p >= F.lit(s).cast("date")) & (p < F.lit(e).cast("date")))
        run = f"{self.root}/run-{uuid.uuid4().hex[:12]}"
        inside.repartition(p).write.partitionBy(self.partition_col).parquet(run)
        self.register_run(run, s, e)
        return run

    def register_run(self, run: str, start: str, end: str) -> None:
        """Point the interval's partitions at ``run`` and drop its empty days."""
        written = self._written_days(run)
        existing = set(self.partitions())
        col = self.partition_col
        for day in written:
            spec = f"PARTITION ({col}='{day}')"
            if day in existing:
                self.spark.sql(f"ALTER TABLE {self.name} {spec} SET LOCATION '{run}/{col}={day}'")
        new = [d for d in written if d not in existing]
        if new:
            specs = " ".join(f"PARTITION ({col}='{d}') LOCATION '{run}/{col}={d}'" for d in new)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        stale = [d for d in existing if start <= d < end and d not in written]
        if stale:
            specs = ", ".join(f"PARTITION ({col}='{d}')" for d in stale)
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")


class IntervalLog:
    """Completed intervals of a job, appended after each interval is registered."""

    SCHEMA = "interval_start date, interval_end date, run_path string, finished_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def completed(self) -> list:
        return log_entries(self.spark, self.path, self.SCHEMA, "finished_at")

    def record(self, start, end, run_path: str) -> None:
        row = [(dt.date.fromisoformat(_date_literal(start)), dt.date.fromisoformat(_date_literal(end)),
                run_path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def month_intervals(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months covering ``[first, last]`` as ``[start, end)`` pairs."""
    out, cur = [], dt.date(first.year, first.month, 1)
    while cur <= last:
        nxt = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        out.append((cur, nxt))
        cur = nxt
    return out


def run_intervals(table: PartitionedTable, log: IntervalLog,
                  compute: Callable[[str, str], DataFrame],
                  intervals: Iterable[tuple], stop_after: int | None = None) -> int:
    """Run ``compute(start, end)`` for each interval not yet in ``log``, in order.

    A stopped job (``stop_after`` intervals, or a failure) resumes from the
    first unfinished interval on the next call.  Returns the intervals run.
    """
    done = {(_date_literal(r["interval_start"]), _date_literal(r["interval_end"]))
            for r in log.completed()}
    ran = 0
    for start, end in intervals:
        key = (_date_literal(start), _date_literal(end))
        if key in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        run = table.replace_range(compute(*key), *key)
        log.record(start, end, run)
        ran += 1
    return ran


class LoadedTable:
    """A keyed table with one version per load day, kept as the rows that each day brought.

    A day's version holds, per key, the row of the last load day up to that day.  A write
    adds only the new days' rows, so its cost follows the load and not the table.  Rows
    count from the moment their days are logged: readers see the previous version until
    then, and a stopped job continues behind the last logged day.
    """

    LOG_SCHEMA = "load_day date, run_path string, merged boolean, applied_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str]):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, list(key)
        self.log_path = f"{self.root}/_loads"

    def applied(self) -> list:
        """Log entries in the order of writing."""
        return log_entries(self.spark, self.log_path, self.LOG_SCHEMA, "applied_at", "load_day")

    def last_day(self) -> dt.date | None:
        return max((r["load_day"] for r in self.applied()), default=None)

    def _rows(self, as_of: dt.date | None = None) -> DataFrame:
        """The last row of each key, with its ``_load_day`` and the ``_run`` that wrote it."""
        log = [r for r in self.applied() if as_of is None or r["load_day"] <= as_of]
        start = max((i for i, r in enumerate(log) if r["merged"]), default=0)
        schema = f"{self.schema}, _load_day date, _run int"
        if not log:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*dict.fromkeys(r["run_path"] for r in log[start:]))
        return first_per_key(rows.where(F.col("_load_day") <= F.lit(max(r["load_day"] for r in log))), self.key,
                             [SortKey("_load_day", descending=True), SortKey("_run", descending=True)])

    def current(self, as_of: dt.date | None = None) -> DataFrame:
        """The table after all load days, or after those up to ``as_of``."""
        return self._rows(as_of).drop("_load_day", "_run")

    def _log(self, days: Iterable[dt.date], path: str, merged: bool) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(d, path, merged, now) for d in days], self.LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.log_path)

    def apply(self, rows: DataFrame, load_day: Column, order: Sequence[SortKey],
              stop_after: int | None = None) -> int:
        """Add a version for each load day behind the last one; returns how many.

        Of a day's rows with one key the first in ``order`` counts.  Rows of earlier days are
        left out, so a repeated call changes nothing.  The last day may have been applied
        before all of its rows were there: if it has others now, it is applied again.
        """
        rows, last = rows.withColumn("_load_day", load_day), self.last_day()
        if last is not None:
            rows = rows.where(F.col("_load_day") >= F.lit(last))
        first = first_per_key(rows, ["_load_day", *self.key], order)
        days = sorted(r[0] for r in rows.select("_load_day").distinct().collect() if r[0])
        if last in days:
            held = self._rows().where(F.col("_load_day") == F.lit(last)).drop("_run")
            if first.where(F.col("_load_day") == F.lit(last)).select(held.columns).exceptAll(held).isEmpty():
                days.remove(last)
        days = days[:stop_after]
        if days:
            path = f"{self.root}/run-{uuid.uuid4().hex[:12]}"
            first.where(F.col("_load_day").between(days[0], days[-1])).withColumn("_run", F.lit(len(self.applied()))) \
                .repartitionByRange("_load_day", *self.key).sortWithinPartitions("_load_day") \
                .write.parquet(path)
            self._log(days, path, False)
        return len(days)

    def merge(self) -> None:
        """Write the current rows as one folder, so later reads skip all earlier ones."""
        last = self.last_day()
        if last is not None:
            path = f"{self.root}/merged-{uuid.uuid4().hex[:12]}"
            self._rows().write.parquet(path)
            self._log([last], path, True)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str],
           order: Sequence[SortKey] | None = None) -> DataFrame:
    """Incremental by unique key: batch rows replace whole target rows with their key.

    Keys compare null-safely.  Duplicate keys inside the batch are resolved by
    ``order`` (first wins) and are an error without it.  Target rows whose key
    is not in the batch stay; nothing is deleted.
    """
    if order is not None:
        batch = first_per_key(batch, key, order)
    keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
    cond = [target[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    kept = target.join(keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def range_filter(col: Column, start, end) -> Column:
    """``[start, end)`` on a date column; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(_date_literal(start)).cast("date"))
    if end is not None:
        cond = cond & (col < F.lit(_date_literal(end)).cast("date"))
    return cond


def incremental_by_time_range(rows: DataFrame, table: PartitionedTable, start, end) -> DataFrame:
    """Replace the interval ``[start, end)`` of a partitioned table by ``rows``."""
    table.replace_range(rows, start, end)
    return table.read()


def incremental_by_unique_key(target: DataFrame, batch: DataFrame, key: Sequence[str],
                              order_by: Sequence[SortKey] | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key (see ``upsert``)."""
    return upsert(target, batch, key, order_by)


def restate(compute: Callable[[str, str], DataFrame], table: PartitionedTable, start, end) -> DataFrame:
    """Recompute a past range with ``compute(start, end)`` and replace it in the table."""
    s, e = _date_literal(start), _date_literal(end)
    table.replace_range(compute(s, e), s, e)
    return table.read()
