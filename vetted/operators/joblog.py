"""Reading the small logs that jobs keep beside their tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def log_entries(spark: SparkSession, path: str, schema: str, *order: str) -> list[Row]:
    """The log's rows in ``order``; none if the log was never written.

    Any other failure to read it stops the job: a log that cannot be read must
    not pass for an empty one, or the job would start over on a table that has data.
    """
    try:
        log = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return log.orderBy(*order).collect()
