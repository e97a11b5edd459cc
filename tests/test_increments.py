"""Bars kept up to date from new lines only. All trades and quotes are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from tests.compare import assert_same_rows, spark_rows
from tickmill.operators.bars import SILVER_COLUMNS
from tickmill.plans import increments
from tickmill.plans.increments import DailySilver
from tickmill.plans.silver import refresh_bars
from tickmill.sources.silver import Lakehouse

MINUTE = 60_000
START = 1_772_445_600_000  # 2026-03-02 10:00:00 UTC


def trade(symbol, trade_id, minute, price, arrived, quantity="1"):
    payload = {"symbol": symbol, "trade_id": trade_id, "price": price, "quantity": quantity, "trade_time_ms": START + minute * MINUTE}
    return "binance/2026-03-02/10.jsonl", json.dumps({"ingested_at": arrived, "source": "binance", "payload": payload})


def quote(symbol, day, price, volume, arrived):
    payload = {"symbol": symbol, "price": price, "volume": volume, "latest_trading_day": day}
    return "alphavantage/2026-03-02/15.jsonl", json.dumps({"ingested_at": arrived, "source": "alphavantage", "payload": payload})


def at(second: int, day: int = 2) -> str:
    return f"2026-03-{day:02d}T10:{second // 60:02d}:{second % 60:02d}+00:00"


@pytest.fixture()
def silver(spark):
    made = DailySilver(Lakehouse.fresh(spark, "test-increments"))
    made.seed(refresh_bars(table(spark, [trade("OLD", 1, 0, "5", at(1))]), "binance"))
    return made


def table(spark, lines):
    return spark.createDataFrame(lines, "file_path string, line string")


def same_as_full(spark, silver, lines, *sources):
    full = [row for source in sources for row in spark_rows(refresh_bars(table(spark, lines), source).select(*SILVER_COLUMNS))]
    assert_same_rows(spark_rows(silver.bars()), full)


def test_increments_in_any_order_equal_a_full_refresh(spark, silver):
    rng = random.Random(4)
    lines = []
    for _ in range(250):  # few keys, so that many lines repeat one with another time, price or minute
        lines.append(trade(rng.choice("AB"), rng.randrange(40), rng.choice([0, 1, 2, 1500]), rng.choice(["1", "2.5", "x", None]), at(rng.randrange(20))))
        lines.append(quote(rng.choice("QR"), rng.choice(["2026-03-02", None]), str(rng.randrange(9)), "7", rng.choice([at(rng.randrange(200)), None])))
    lines += [("binance/2026-03-02/10.jsonl", text) for text in ("", "{broken", "[]")]
    rng.shuffle(lines)
    for source in ("binance", "alphavantage"):
        silver.refresh(table(spark, lines[:200]), source)
        for part in (lines[200:350], lines[350:]):
            silver.update(table(spark, part), source)
    same_as_full(spark, silver, lines, "binance", "alphavantage")


def test_a_bar_goes_with_its_last_tick(spark, silver):
    lines = [trade("A", 1, 0, "1", at(30)), trade("A", 1, 1440, "2", at(10))]  # the second one arrived first
    silver.refresh(table(spark, lines[:1]), "binance")
    assert silver.update(table(spark, lines[1:]), "binance") == ["2026-03-02", "2026-03-03"]
    same_as_full(spark, silver, lines, "binance")
    assert silver.bars().count() == 1


def test_an_interrupted_increment_can_be_repeated(spark, silver, monkeypatch):
    lines = [trade("A", k, k % 3, str(k + 1), at(k)) for k in range(9)]
    silver.refresh(table(spark, lines[:4]), "binance")

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("_replace_days", "_list"):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(increments.DailySilver, step, stop)
            silver.update(table(spark, lines[4:]), "binance")
    silver.update(table(spark, lines[4:]), "binance")
    same_as_full(spark, silver, lines, "binance")
