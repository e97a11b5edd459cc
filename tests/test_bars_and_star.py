"""Bars, star and checks on the edge-case ticks of one minute."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.edge_ticks import EXPECTED, landed_lines
from tickmill.operators import quality, star
from tickmill.operators.bars import all_sources
from tickmill.plans.silver import refresh_bars, source_bars


def _r(x):
    return None if x is None else round(x, 6)


@pytest.fixture()
def silver(spark):
    lines = landed_lines(spark)
    return all_sources(refresh_bars(lines, "binance"), refresh_bars(lines, "alphavantage"))


def test_bars_match_hand_computed(silver):
    got = sorted(
        (r.symbol, r.window_start.minute, _r(r.avg_price), _r(r.price_volatility), _r(r.min_price), _r(r.max_price),
         _r(r.total_volume), r.tick_count)
        for r in silver.collect()
    )
    want = sorted(e[:8] for e in EXPECTED)
    assert got == want


def test_window_bounds(silver):
    btc = {r.window_start: r.window_end for r in silver.where("symbol = 'BTCUSDT'").collect()}
    assert btc == {datetime(2023, 11, 14, 22, 13): datetime(2023, 11, 14, 22, 14),
                   datetime(2023, 11, 14, 22, 14): datetime(2023, 11, 14, 22, 15)}


def test_without_dedupe_the_replay_counts(spark):
    bars = source_bars(landed_lines(spark), "binance").where("symbol = 'BTCUSDT'").orderBy("window_start").collect()
    assert bars[0].tick_count == 3 and bars[0].total_volume == 5.0


def test_star_and_range(silver):
    st = star.build_star(silver)
    assert st.dim_asset.count() == 4
    times = st.dim_time.collect()
    assert len(times) == 2 and {t.day_of_week for t in times} == {3}
    prices = star.asset_minute_prices(st).collect()
    by_key = {(p.symbol, p.minute): p for p in prices}
    for symbol, minute, *_, rng, anomaly in EXPECTED:
        assert _r(by_key[(symbol, minute)].price_range_pct) == rng
    anomalies = star.price_anomalies(st.fact).collect()
    assert len(anomalies) == 1 and _r(anomalies[0].price_range_pct) == 20.0


def test_quality_report_fails_exactly_three_checks(silver):
    st = star.build_star(silver)
    report = {r.check_name: r for r in quality.quality_report(st, "r1", datetime(2026, 3, 16)).collect()}
    assert len(report) == 19
    failing = {k: (r.failures, r.kind) for k, r in report.items() if r.status == "fail"}
    assert failing == {
        "not_null_stg_avg_price": (1, "gate"),
        "not_null_fct_avg_price": (1, "gate"),
        "price_range_within_bounds": (1, "signal"),
    }
    outcome = quality.run_outcome(quality.quality_report(st, "r1", datetime(2026, 3, 16))).first()
    assert outcome.run_status == "failed" and outcome.failed_gates == 2 and outcome.raised_signals == 1
    assert outcome.checks == 19 and outcome.errored_checks == 0


def test_collisions_and_orphans(spark, silver):
    # The same IBM minute arrives again from a second source.
    dup = silver.where("symbol = 'IBM'").withColumn("source", F.lit("legacy_csv"))
    st = star.build_star(silver.unionByName(dup))
    assert [r.n for r in quality.check_unique(st.staging, "price_tick_id").collect()] == [2]
    assert [r.n for r in quality.check_unique(st.fact, "price_tick_id").collect()] == [2]
    # Removing a dimension row after the fact was built orphans its fact rows.
    parent = st.dim_asset.where("symbol <> 'BTCUSDT'")
    assert quality.check_relationships(st.fact, "asset_id", parent, "asset_id").count() == 2
    collisions = star.cross_source_collisions(silver.unionByName(dup)).collect()
    assert [(c.symbol, list(c.sources), c.n) for c in collisions] == [("IBM", ["alphavantage", "legacy_csv"], 2)]


def test_failed_checks_latest_run_ties_by_run_id(spark):
    rows = [
        ("a", datetime(2026, 3, 1), "c1", "m", "gate", 1, "fail"),
        ("b", datetime(2026, 3, 2), "c1", "m", "gate", 2, "fail"),
        ("c", datetime(2026, 3, 2), "c1", "m", "gate", None, "error"),
        ("c", datetime(2026, 3, 2), "c1", "m", "gate", None, "error"),
        ("c", datetime(2026, 3, 2), "c2", "m", "gate", 0, "pass"),
    ]
    audit = spark.createDataFrame(rows, "run_id string, run_at timestamp, check_name string, model string, kind string, failures bigint, status string")
    got = quality.failed_checks(audit).collect()
    assert [(r.run_id, r.check_name, r.status) for r in got] == [("c", "c1", "error")]
    assert [r.run_id for r in quality.failed_checks(audit, "a").collect()] == ["a"]


def test_price_history_includes_bars_on_both_bounds(silver):
    from tickmill.operators.investigate import price_history

    st = star.build_star(silver)
    start, end = datetime(2023, 11, 14, 22, 13), datetime(2023, 11, 14, 22, 14)
    got = [r.window_start for r in price_history(st, "BTCUSDT", start, end).collect()]
    assert got == [start, end]
    assert price_history(st, "BTCUSDT", start, start).count() == 1
    assert price_history(st, "NOSUCH", start, end).count() == 0


def test_custom_check_joins_the_report(silver):
    st = star.build_star(silver)
    too_few_ticks = quality.CustomCheck(
        "min_two_ticks_fct", "fct_price_ticks", "signal", lambda s: s.fact.where(F.col("tick_count") < 2)
    )
    report = {r.check_name: r for r in quality.quality_report(st, "r2", datetime(2026, 3, 16), custom=[too_few_ticks]).collect()}
    assert len(report) == 20
    assert (report["min_two_ticks_fct"].failures, report["min_two_ticks_fct"].status) == (1, "fail")
