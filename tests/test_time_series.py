"""Day-split time-series reports against brute force, across midnight and multi-day gaps (bars made up)."""

from __future__ import annotations

from datetime import datetime, timedelta

from tickmill.operators import analytics

SCHEMA = "source string, symbol string, window_start timestamp, avg_price double"


def _bars(spark, starts, prices, symbol="A", source="binance"):
    return spark.createDataFrame([(source, symbol, s, p) for s, p in zip(starts, prices)], SCHEMA)


def test_moving_averages_cross_midnight(spark):
    base = datetime(2026, 3, 2, 23, 50)
    starts = [base + timedelta(minutes=m) for m in (0, 3, 6, 9, 10, 11, 12, 14, 20, 24, 25)]
    prices = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0]
    got = {r.window_start: (r.ma_5m, r.ma_15m) for r in analytics.moving_averages(_bars(spark, starts, prices)).collect()}

    def brute(t, span):
        vals = [p for s, p in zip(starts, prices) if p is not None and t - timedelta(minutes=span - 1) <= s <= t]
        return sum(vals) / len(vals) if vals else None

    assert len(got) == len(starts)
    for t in starts:
        assert got[t] == (brute(t, 5), brute(t, 15)), t


def test_gaps_span_days_and_ignore_duplicates(spark):
    starts = [datetime(2026, 3, 2, 10, 0), datetime(2026, 3, 2, 10, 1), datetime(2026, 3, 2, 10, 1),
              datetime(2026, 3, 2, 10, 5), datetime(2026, 3, 5, 9, 0), datetime(2026, 3, 5, 9, 1)]
    bars = _bars(spark, starts, [1.0] * len(starts)).unionByName(_bars(spark, [datetime(2026, 3, 2, 10, 3)], [1.0], source="other"))
    got = sorted((r.source, r.gap_start, r.gap_end, r.missing_minutes) for r in analytics.bar_gaps(bars).collect())
    assert got == [
        ("binance", datetime(2026, 3, 2, 10, 2), datetime(2026, 3, 2, 10, 4), 3),
        ("binance", datetime(2026, 3, 2, 10, 6), datetime(2026, 3, 5, 8, 59),
         int((datetime(2026, 3, 5, 9, 0) - datetime(2026, 3, 2, 10, 5)).total_seconds() // 60) - 1),
    ]
