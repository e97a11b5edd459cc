"""Hourly candles and return correlation on small trades made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from tickmill.operators.candles import hourly_candles, hourly_returns, return_correlation

HOUR = 3_600_000
SCHEMA = "symbol string, trade_id bigint, trade_time_ms bigint, price string, quantity string"


def test_candle_follows_trade_time_and_id(spark):
    trades = [
        ("A", 3, 20, "7", None),
        ("A", 2, 20, "9", "1"),
        ("A", 1, 10, "5", "3"),
        ("A", 4, None, "99", "1"),
        ("A", 5, 30, "bad", "1"),
        ("B", 1, HOUR, "2", "0"),
        (None, 1, 10, "1", "1"),
    ]
    rows = {r.symbol: r for r in hourly_candles(spark.createDataFrame(trades, SCHEMA)).collect()}
    assert set(rows) == {"A", "B"}
    assert tuple(rows["A"])[1:] == (datetime(1970, 1, 1), 5.0, 9.0, 5.0, 7.0, 4.0, 6.0, 3)
    assert rows["B"].vwap is None and rows["B"].volume == 0.0


def test_returns_need_the_hour_just_before(spark):
    closes = {"A": [1, 2, 3, None, 4, 8], "B": [10, 20, 30, 40, 50, 100], "C": [5, 5, 5, 5, 5, 5]}
    trades = [
        (symbol, hour, hour * HOUR, str(price), "1")
        for symbol, prices in closes.items()
        for hour, price in enumerate(prices)
        if price is not None
    ]
    returns = hourly_returns(hourly_candles(spark.createDataFrame(trades, SCHEMA)))
    assert [round(r.change, 6) for r in returns.where("symbol = 'A'").orderBy("hour_start").collect()] == [1.0, 0.5, 1.0]
    pairs = {(r.symbol_a, r.symbol_b): r for r in return_correlation(returns).collect()}
    assert set(pairs) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert pairs["A", "B"].hours == 3 and pairs["A", "B"].correlation == pytest.approx(1.0)
    assert pairs["A", "C"].correlation is None
