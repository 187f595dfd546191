"""Model types: SQL models over named inputs and Python models on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def sql_model(spark: SparkSession, sql: str, inputs: dict[str, DataFrame] | None = None,
              params: dict | None = None) -> DataFrame:
    """Run a SELECT over named inputs (``{name}`` placeholders) with bound parameters
    (``:name`` markers); Catalyst plans it like any DataFrame."""
    return spark.sql(sql, args=params or None, **(inputs or {}))


def python_model(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """A model written in pandas, applied batch by batch on the executors.

    ``fn`` maps one Arrow batch (as a pandas DataFrame) to output rows; it
    must not depend on seeing other batches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)
