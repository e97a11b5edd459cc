"""Edge cases of the reports on small made-up inputs."""

from __future__ import annotations

from datetime import datetime

from tickmill.operators import analytics, quality
from tickmill.sources import bronze

T = datetime(2026, 3, 2, 10, 0)


def test_file_stats_and_quarantine(spark):
    rows = [
        ("binance/2026-03-02/10.jsonl", '{"ingested_at": "2026-03-02T10:00:00+00:00", "payload": {}}'),
        ("binance/2026-03-02/10.jsonl", ""),
        ("binance/2026-03-02/10.jsonl", " \t "),
        ("binance/2026-03-02/10.jsonl", '{"ingested_at": "2026-03-02T10:'),
        ("binance/2026-03-02/10.jsonl", "[1, 2]"),
        ("alphavantage/2026-03-02/11.jsonl", '{"payload": null}'),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    stats = {(r.source, r.ingest_date, r.ingest_hour): r for r in bronze.file_stats(lines).collect()}
    b = stats[("binance", "2026-03-02", "10")]
    assert (b.lines, b.blank_lines, b.corrupt_lines, b.readable_lines) == (5, 2, 2, 1)
    a = stats[("alphavantage", "2026-03-02", "11")]
    assert (a.lines, a.blank_lines, a.corrupt_lines, a.readable_lines) == (1, 0, 0, 1)
    bad = sorted(r.line for r in bronze.corrupt_lines(lines).collect())
    assert bad == ['[1, 2]', '{"ingested_at": "2026-03-02T10:']


def test_watchlist_coverage_reports_silent_symbols(spark):
    watch = spark.createDataFrame(
        [(1, "binance", " BTCUSDT", True, T), (2, "binance", "NOSUCHUSDT", True, T), (3, "binance", "OLDUSDT", False, T),
         (4, "alphavantage", "", True, T)],
        "watch_id bigint, source string, symbol string, active boolean, added_at timestamp",
    )
    trades = spark.createDataFrame([("btcusdt", T), ("BTCUSDT", datetime(2026, 3, 2, 11)), (None, T)],
                                   "symbol string, ingested_at timestamp")
    quotes = spark.createDataFrame([], "symbol string, ingested_at timestamp")
    got = sorted(tuple(r) for r in analytics.watchlist_coverage(watch, trades, quotes).collect())
    assert got == [("binance", "btcusdt", 2, datetime(2026, 3, 2, 11)), ("binance", "nosuchusdt", 0, None)]


def test_refresh_diff_tolerance_and_nulls(spark):
    schema = (
        "symbol string, window_start timestamp, avg_price double, price_volatility double, min_price double, "
        "max_price double, total_volume double, tick_count bigint"
    )
    old = spark.createDataFrame([
        ("A", T, 100.0, None, 100.0, 100.0, 1.0, 1),
        ("B", T, 100.0, None, 100.0, 100.0, 1.0, 1),
        ("C", T, 100.0, 1.0, 100.0, 100.0, 1.0, 1),
        ("D", T, 1.0, None, 1.0, 1.0, 1.0, 1),
    ], schema)
    new = spark.createDataFrame([
        ("A", T, 100.0 * (1 + 1e-12), None, 100.0, 100.0, 1.0, 1),
        ("B", T, 100.0, 0.5, 100.0, 100.0, 1.0, 1),
        ("C", T, 100.0, 1.0, 100.0, 100.0, 1.0, 2),
        ("E", T, 1.0, None, 1.0, 1.0, 1.0, 3),
    ], schema)
    got = sorted((r.symbol, r.change, r.old_tick_count, r.new_tick_count) for r in analytics.silver_refresh_diff(old, new).collect())
    assert got == [("B", "changed", 1, 1), ("C", "changed", 1, 2), ("D", "removed", 1, None), ("E", "added", None, 3)]


def test_check_trend_counts_a_doubled_row_once(spark):
    rows = [
        ("r1", T, "c", "m", "gate", 2, "fail"),
        ("r1", T, "c", "m", "gate", 2, "fail"),
        ("r2", datetime(2026, 3, 2, 12), "c", "m", "gate", None, "error"),
        ("r3", datetime(2026, 3, 3, 1), "c", "m", "gate", 0, "pass"),
    ]
    audit = spark.createDataFrame(rows, "run_id string, run_at timestamp, check_name string, model string, kind string, failures bigint, status string")
    got = sorted(tuple(r) for r in quality.check_history_trend(audit).collect())
    assert got == [("c", datetime(2026, 3, 2).date(), 2, 1, 1, 2), ("c", datetime(2026, 3, 3).date(), 1, 0, 0, 0)]


def test_late_tick_report_uses_the_file_hour(spark):
    import json

    from tickmill.operators.dedupe import TRADE_KEY, drop_landed_replays

    def line(tid, trade_ms, ingest):
        payload = {"symbol": "BTCUSDT", "trade_id": tid, "price": "1", "quantity": "1", "trade_time_ms": trade_ms,
                   "is_buyer_maker": False}
        return json.dumps({"ingested_at": ingest, "source": "binance", "payload": payload})

    t_1059 = 1772449199000  # 2026-03-02 10:59:59 UTC
    rows = [
        ("binance/2026-03-02/11.jsonl", line(1, t_1059, "2026-03-02T11:00:01+00:00")),  # late, lag 2 s
        ("binance/2026-03-02/10.jsonl", line(2, t_1059, "2026-03-02T10:59:59.500000+00:00")),  # same hour
        ("binance/2026-03-02/12.jsonl", line(2, t_1059, "2026-03-02T12:00:00+00:00")),  # replay, dropped
    ]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    got = [tuple(r) for r in analytics.late_tick_report(drop_landed_replays(lines, "binance", TRADE_KEY)).collect()]
    assert got == [("BTCUSDT", datetime(2026, 3, 2, 10, 59), 1, 2000)]


def test_busiest_symbols_break_ties_by_symbol(spark):
    rows = [(s, i, q) for i, (s, q) in enumerate([("B", "1"), ("A", "2"), ("C", "x"), ("B", "3"), ("A", " 4 "), ("C", None)])]
    trades = spark.createDataFrame(rows, "symbol string, trade_id bigint, quantity string")
    got = [tuple(r) for r in analytics.busiest_symbols(trades, n=2).collect()]
    assert got == [(1, "A", 2, 6.0), (2, "B", 2, 4.0)]
    assert [tuple(r) for r in analytics.busiest_symbols(trades.where("symbol = 'C'")).collect()] == [(1, "C", 2, None)]
