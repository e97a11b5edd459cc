"""The edge-case ticks of one trading minute, as landed Bronze lines (made up for the tests)."""

from __future__ import annotations

import json

BASE_MS = 1699999980000  # 2023-11-14 22:13:00 UTC, a Tuesday

TRADES = [
    # symbol, trade id, ms after 22:13:00, price, quantity, seconds of ingest delay
    ("BTCUSDT", 1, 0, "100", "1", 1),
    ("BTCUSDT", 2, 59_999, "110", "2", 1),
    ("BTCUSDT", 2, 59_999, "110", "2", 5),  # replay, later ingest
    ("BTCUSDT", 3, 60_000, "100", "1", 1),
    ("BTCUSDT", 4, 70_000, "120", "3", 1),
    ("ETHUSDT", 1, 20_000, "0", "1", 1),
    ("ETHUSDT", 2, 21_000, "5", "1", 1),
    ("SOLUSDT", 1, 20_000, "abc", "1", 1),
    (None, 9, 20_000, "1", "1", 1),
]

QUOTES = [
    # seconds after 22:13:00, price, volume
    (5, "243.29", "1000"),
    (25, "243.31", "1500"),
    (45, "243.29", "1800"),  # returning price, dropped with the quote dedupe
]


def _iso(ms: int) -> str:
    from datetime import datetime, timezone

    t = datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
    return t.isoformat()


def landed_lines(spark):
    rows = []
    for symbol, tid, offset, price, qty, delay in TRADES:
        ms = BASE_MS + offset
        payload = {"symbol": symbol, "trade_id": tid, "price": price, "quantity": qty, "trade_time_ms": ms,
                   "is_buyer_maker": False}
        rows.append(("binance/2023-11-14/22.jsonl",
                     json.dumps({"ingested_at": _iso(ms + delay * 1000), "source": "binance", "payload": payload})))
    for offset, price, volume in QUOTES:
        payload = {"symbol": "IBM", "price": price, "volume": volume, "latest_trading_day": "2023-11-14",
                   "previous_close": "240.00", "change_percent": "1.00%"}
        rows.append(("alphavantage/2023-11-14/22.jsonl",
                     json.dumps({"ingested_at": _iso(BASE_MS + offset * 1000), "source": "alphavantage", "payload": payload})))
    rows.append(("binance/2023-11-14/22.jsonl", "   "))
    rows.append(("binance/2023-11-14/22.jsonl", '{"ingested_at": "2023-11-14T22:13:'))
    return spark.createDataFrame(rows, "file_path string, line string")


# symbol, minute, avg, volatility, min, max, volume, ticks, range %, anomaly
EXPECTED = [
    ("BTCUSDT", 13, 105.0, 7.071068, 100.0, 110.0, 3.0, 2, 10.0, False),
    ("BTCUSDT", 14, 110.0, 14.142136, 100.0, 120.0, 4.0, 2, 20.0, True),
    ("ETHUSDT", 13, 2.5, 3.535534, 0.0, 5.0, 2.0, 2, None, False),
    ("SOLUSDT", 13, None, None, None, None, 1.0, 1, None, False),
    ("IBM", 13, 243.3, 0.014142, 243.29, 243.31, 1500.0, 2, 0.008221, False),
]
