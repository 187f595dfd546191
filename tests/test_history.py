"""History replay against a plain sequential implementation of the same rules."""

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from vetted.plans import history


def _null(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def brute_force_replay(feed: pd.DataFrame) -> set:
    feed = feed.drop_duplicates()
    feed = feed[["batch_date", "customer_id", "updated_at", "customer_tier", "region"]].drop_duplicates()
    key = lambda v: (0, "") if _null(v) else (1, v)  # NULLs first
    feed = feed.assign(_t=feed.customer_tier.map(key), _r=feed.region.map(key))
    feed = feed.sort_values(["batch_date", "customer_id", "updated_at", "_t", "_r"])
    feed = feed.drop_duplicates(["batch_date", "customer_id", "updated_at"], keep="first")
    state, closed = {}, []
    for r in feed.itertuples(index=False):
        vals = (None if _null(r.customer_tier) else r.customer_tier,
                None if _null(r.region) else r.region)
        cur = state.get(r.customer_id)
        if cur is None:
            state[r.customer_id] = (vals, r.updated_at)
            continue
        if r.updated_at <= cur[1]:
            continue
        if vals != cur[0]:
            closed.append((r.customer_id, *cur[0], cur[1], r.updated_at))
            state[r.customer_id] = (vals, r.updated_at)
    out = set(closed)
    for c, (vals, start) in state.items():
        out.add((c, *vals, start, None))
    return out


def _as_set(df):
    return {(r.customer_id, r.customer_tier, r.region, pd.Timestamp(r.valid_from),
             None if r.valid_to is None else pd.Timestamp(r.valid_to)) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_sequential_rules(spark, scale):
    base = f"{data_dir()}/{scale}"
    feed = pd.read_parquet(f"{base}/customer_updates.parquet")
    expected = {(c, t, r, pd.Timestamp(f), None if v is None else pd.Timestamp(v))
                for c, t, r, f, v in brute_force_replay(feed)}
    got = _as_set(history.customer_history_replay(spark, base))
    assert got == expected


def test_replay_resumes_after_stop(spark, sf001, tmp_path):
    ws = str(tmp_path / "replay")
    history.customer_history_replay(spark, sf001, workspace=ws, batches_per_step=1, stop_after=3)
    resumed = history.customer_history_replay(spark, sf001, workspace=ws, batches_per_step=62)
    fresh = history.customer_history_replay(spark, sf001)
    assert _as_set(resumed) == _as_set(fresh)
