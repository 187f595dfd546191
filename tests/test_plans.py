"""Physical plans keep filters at the scan and read only the columns they need."""

import contextlib
import io

from tests.conftest import data_dir
from vetted.plans import operations, quality


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_readiness_filters_reach_the_scan(spark):
    plan = _plan(operations.interval_readiness(spark, f"{data_dir()}/sf0.01"))
    assert "PushedFilters" in plan and "loaded_at" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0]
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "notes" not in read_schema and "amount" not in read_schema


def test_coverage_reads_two_columns_with_a_pushed_range(spark):
    plan = _plan(quality.install_coverage(spark, f"{data_dir()}/sf0.01"))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read_schema == "struct<region:string,install_ts:timestamp_ntz>"
    assert "install_ts" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0]
