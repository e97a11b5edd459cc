"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tests.conftest import scale_dir
from tickmill.cli import available_jobs
from tickmill.plans import feeds, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    data = scale_dir("sf0.001")
    return {name: _plan(job(spark, data)) for name, job in available_jobs().items()}


def test_no_job_pairs_rows_without_a_key(plans):
    bad = [n for n, p in plans.items() if "CartesianProduct" in p or "BroadcastNestedLoopJoin" in p]
    assert not bad, bad


def test_first_arrival_dedupe_limits_each_key_before_the_shuffle(spark):
    plan = _plan(feeds.dedupe_trades(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_filter_parses_json_again(spark):
    plan = _plan(feeds.parse_trades(spark, scale_dir("sf0.001")))
    assert "Generate inline" in plan
    filters = [line for line in plan.splitlines() if line.strip(" +-:").startswith("Filter")]
    assert not any("from_json" in f or "json_object_keys" in f for f in filters), filters


def test_bars_aggregate_partially_before_the_shuffle(spark):
    plan = _plan(silver.trade_bars(spark, scale_dir("sf0.001")))
    assert "partial_avg" in plan and "partial_stddev_samp" in plan


def test_anomaly_context_is_an_equi_join_on_asset_and_bucket(plans):
    plan = plans["anomaly_context"]
    joins = [line for line in plan.splitlines() if "Join [" in line and "_bucket" in line]
    assert joins and all("_asset" in j for j in joins), joins


def test_time_series_windows_are_split_by_day(plans):
    for name in ("bar_moving_averages", "bar_gaps"):
        windows = [line for line in plans[name].splitlines() if line.strip(" +-:").startswith("Window [")]
        assert any("_day" in w for w in windows), name
