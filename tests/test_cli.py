"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import scale_dir
from tickmill.cli import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"asset_minute_prices", "refresh_silver_trades", "land_trade_frames", "check_run_status"} <= set(jobs)
    assert "refresh_silver" not in jobs  # takes a table, not a data folder


def test_run_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tickmill-cli-"), "prices")
    assert main(["asset_minute_prices", scale_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
