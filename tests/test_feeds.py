"""Validation and parsing of raw feed messages. All messages here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tickmill.functions.keys import dedupe_key
from tickmill.sources import feeds

TS = datetime(2026, 3, 2, 10, 0, 0)

TRADE = (
    '{"stream":"qanusdt@trade","data":{"e":"trade","E":1772445601250,"s":"QANUSDT","t":40718,'
    '"p":"18.2750","q":"3.5","T":1772445600000,"m":true,"M":true}}'
)


def frames(spark, values):
    rows = [(i, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "recv_seq bigint, ingested_at timestamp, value string")


def statuses(spark, values):
    return [r.status for r in feeds.classify_trade_frames(frames(spark, values)).orderBy("recv_seq").collect()]


def test_trade_frame_statuses(spark):
    values = [
        TRADE,
        '{"data": {"e": "depthUpdate"}}',
        '{"result": null, "id": 1}',
        '{"data": {}}',
        '{"data": null}',
        '{"data": "text"}',
        "{bad",
        TRADE + " xyz",
        TRADE + TRADE,
        "",
        "[1, 2]",
        '{"data":{"e":"trade","s":"QANUSDT","t":1,"q":"1","T":5,"m":false}}',
        '{"data":{"e":"trade","s":null,"t":1,"p":"1","q":"1","T":5,"m":false}}',
        '{"data":{"e":"Trade","s":"X","t":1,"p":"1","q":"1","T":5,"m":false}}',
        '{"data":{"x":1}}',
        '{ "data" : { "e" : "trade" , "s" : "A" , "t" : 1 , "p" : "1" , "q" : "1" , "T" : 5 , "m" : true } }',
    ]
    assert statuses(spark, values) == [
        "ok", "not_trade", "no_data", "no_data", "no_data", "no_data", "malformed", "malformed", "malformed",
        "malformed", "malformed",
        "incomplete", "ok", "not_trade", "not_trade", "ok",
    ]


def test_parse_trade_payload(spark):
    row = feeds.parse_trades(frames(spark, [TRADE, '{"data": {"e": "depthUpdate"}}'])).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.symbol, r.trade_id, r.price, r.quantity, r.trade_time_ms, r.is_buyer_maker) == (
        "QANUSDT", 40718, "18.2750", "3.5", 1772445600000, True,
    )


def test_t_and_T_are_different_members(spark):
    v = '{"data":{"e":"trade","s":"A","t":7,"p":"0.01200000","q":"1","T":99,"m":false}}'
    r = feeds.parse_trades(frames(spark, [v])).first()
    assert (r.trade_id, r.trade_time_ms, r.price) == (7, 99, "0.01200000")


QUOTE = """{
    "Global Quote": {
        "01. symbol": "DRUV",
        "02. open": "56.4000",
        "05. price": "57.1250",
        "06. volume": "81250",
        "07. latest trading day": "2026-03-04",
        "08. previous close": "56.40",
        "10. change percent": "1.29%"
    }
}"""


def bodies(spark, values):
    rows = [(i, "DRUV", TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "poll_id bigint, requested_symbol string, ingested_at timestamp, value string")


def test_quote_statuses(spark):
    values = [
        QUOTE,
        '{"Note": "Thank you for using the API."}',
        "{}",
        '{"Information": "rate limit"}',
        QUOTE.replace('{\n    "Global Quote"', '{"Note": null, "Global Quote"'),
        '{"Global Quote": {}}',
        "",
        "<html>error</html>",
        '{"Global Quote": "x"}',
    ]
    got = [r.status for r in feeds.classify_quote_responses(bodies(spark, values)).orderBy("poll_id").collect()]
    assert got == ["ok", "throttled", "no_quote", "throttled", "throttled", "no_quote", "malformed", "malformed", "no_quote"]


def test_parse_quote_payload(spark):
    r = feeds.parse_quotes(bodies(spark, [QUOTE])).first()
    assert (r.symbol, r.price, r.volume, r.latest_trading_day, r.previous_close, r.change_percent) == (
        "DRUV", "57.1250", "81250", "2026-03-04", "56.40", "1.29%",
    )


def _watch(spark, symbols, source="binance"):
    rows = [(i, source, s, True, TS) for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, "watch_id bigint, source string, symbol string, active boolean, added_at timestamp")


def _trades_for(spark, symbols):
    values = [TRADE.replace('"s":"QANUSDT"', f'"s":"{s}"').replace('"t":40718', f'"t":{i}') for i, s in enumerate(symbols)]
    return feeds.parse_trades(frames(spark, values))


def test_watchlist_trims_and_lowercases(spark):
    trades = _trades_for(spark, ["QANUSDT", "ROLUSDT", "SOLUSDT", "rolusdt"])
    kept = feeds.keep_symbols(trades, _watch(spark, ["QANUSDT", " rolusdt "]))
    assert sorted(r.symbol for r in kept.collect()) == ["QANUSDT", "ROLUSDT", "rolusdt"]


def test_watchlist_skips_blank_entries(spark):
    trades = _trades_for(spark, ["QANUSDT", "ROLUSDT"])
    kept = feeds.keep_symbols(trades, _watch(spark, ["QANUSDT", "", "  ", "QANUSDT"]))
    assert [r.symbol for r in kept.collect()] == ["QANUSDT"]


def test_inactive_and_other_source_entries_select_nothing(spark):
    trades = _trades_for(spark, ["QANUSDT"])
    assert feeds.keep_symbols(trades, _watch(spark, ["QANUSDT"], "alphavantage")).count() == 0


def test_dedupe_key_writes_null_as_none(spark):
    df = spark.createDataFrame([(None, 7), ("QANUSDT", 40718)], "symbol string, trade_id bigint")
    assert [r.k for r in df.select(dedupe_key("symbol", "trade_id").alias("k")).collect()] == ["None:7", "QANUSDT:40718"]
