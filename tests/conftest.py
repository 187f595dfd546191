import os
import tempfile

import pytest

from pyspark.sql import functions as F

from vetted.session import build_session
from vetted.sources.tables import RAW_TABLES, schema_of, table_path


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def write_raw(spark, base: str, name: str, rows: int, **columns: str) -> None:
    """Write a raw table built from SQL expressions over ``id``; other columns are null."""
    spark.range(rows).select(*[F.expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
                               for f in schema_of(RAW_TABLES[name])]).write.parquet(table_path(base, name))


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="vetted-tests-")
    extra["spark.sql.warehouse.dir"] = f"{scratch}/warehouse"
    s = build_session("local[4]", "vetted-tests", shuffle_partitions=8, extra=extra)
    # Tests may set their own shared folder when the session names none.
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
