"""Each model with a SQL definition beside its code matches DuckDB over the same tables."""

from pathlib import Path

import pytest

import vetted.plans as plans_pkg
from vetted.plans import (
    accounts, activity, customer_state, exports, facts, history, installs, medallion, operations, orderbook, profiling, quality,
    review, revisions, rules, sales, scoring, seeds, subscriptions, warehouse,
)
from tests.conftest import data_dir
from tests.sqlcheck import assert_same

SQL_DIR = Path(plans_pkg.__file__).parent
MODULES = [sales, quality, subscriptions, installs, operations, accounts, profiling,
           scoring, facts, history, review, rules, seeds, warehouse,
           orderbook, exports, medallion, customer_state, revisions, activity]


def _cases():
    out = []
    for f in sorted(SQL_DIR.glob("*.sql")):
        for m in MODULES:
            fn = getattr(m, f.stem, None)
            if fn is not None:
                out.append((f.stem, fn))
                break
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, fn, scale):
    base = f"{data_dir()}/{scale}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(fn(spark, base), base, sql)
