"""Streaming jobs over small made-up frames dropped into a folder across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickmill.operators.dedupe import TRADE_KEY
from tickmill.plans.landing import landed_trades
from tickmill.sources.bronze import rejected_messages
from tickmill.sources.feeds import parse_ok_trades, with_trade_status
from tickmill.streaming import landing
from tickmill.streaming.dedupe import start_first_arrivals
from tickmill.streaming.sources import file_stream

SCHEMA = "recv_seq bigint, ingested_at timestamp, value string"
T0 = datetime(2026, 3, 2, 10, 0, 0)


def _frame(symbol, tid, price="1.0"):
    return (
        '{"stream":"x","data":{"e":"trade","s":"%s","t":%d,"p":"%s","q":"1","T":1772445600000,"m":false}}'
        % (symbol, tid, price)
    )


BATCHES = [
    [(1, _frame("BTCUSDT", 1, "10")), (2, _frame("BTCUSDT", 2)), (3, _frame("BTCUSDT", 1, "99")), (4, "{bad")],
    [(5, _frame("BTCUSDT", 1, "77")), (6, _frame("ETHUSDT", 1)), (7, _frame("XRPUSDT", 1)), (8, "{"), (9, "[]")],
]


def _drop(spark, folder, rows):
    data = [(seq, T0 + timedelta(seconds=seq), v) for seq, v in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _watchlist(spark, *symbols):
    rows = [(n, "binance", symbol, True, T0) for n, symbol in enumerate(symbols)]
    return spark.createDataFrame(rows, "watch_id bigint, source string, symbol string, active boolean, added_at timestamp")


def test_each_key_is_written_once_as_its_first_arrival_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="tickmill-stream-")
    src, out, ck = os.path.join(run, "in"), os.path.join(run, "out"), os.path.join(run, "ck")
    for rows in BATCHES:
        for row in reversed(rows):  # one file for each message, the latest first
            _drop(spark, src, [row])
        trades = parse_ok_trades(with_trade_status(file_stream(spark, src, spark.createDataFrame([], SCHEMA).schema)))
        start_first_arrivals(trades, TRADE_KEY, ["recv_seq"], out, ck, available_now=True, partitions=2).awaitTermination()
    got = sorted((r.recv_seq, r.symbol, r.trade_id, r.price) for r in spark.read.parquet(out).collect())
    assert got == [(1, "BTCUSDT", 1, "10"), (2, "BTCUSDT", 2, "1.0"), (6, "ETHUSDT", 1, "1.0"), (7, "XRPUSDT", 1, "1.0")]


def test_trade_landing_stream_lands_each_key_once(spark):
    run = tempfile.mkdtemp(prefix="tickmill-land-")
    src, root, ck = os.path.join(run, "in"), os.path.join(run, "bronze"), os.path.join(run, "ck")
    watch = _watchlist(spark, " btcusdt", "ETHUSDT")
    for rows in BATCHES:
        _drop(spark, src, rows)
        stream = file_stream(spark, src, spark.createDataFrame([], SCHEMA).schema)
        q = landing.start_trade_landing(stream, watch, root, ck, available_now=True)
        q.awaitTermination()
    got = sorted((r.symbol, r.trade_id, r.price, r.ingest_hour) for r in landed_trades(spark, root).collect())
    assert got == [("BTCUSDT", 1, "10", "10"), ("BTCUSDT", 2, "1.0", "10"), ("ETHUSDT", 1, "1.0", "10")]
    assert {(r.status, r.messages) for r in rejected_messages(spark, root).collect()} == {("malformed", 3)}


def test_bar_change_log_compaction(spark):
    from tickmill.streaming.bars import compact_bars, current_bars

    run = tempfile.mkdtemp(prefix="tickmill-bars-")
    changes, snaps = os.path.join(run, "changes"), os.path.join(run, "snapshots")
    schema = (
        "window_start timestamp, window_end timestamp, symbol string, avg_price double, price_volatility double, "
        "min_price double, max_price double, total_volume double, tick_count bigint, source string"
    )

    def write(batch_id, rows):
        df = spark.createDataFrame(
            [(T0 + timedelta(minutes=m), T0 + timedelta(minutes=m + 1), s, p, None, p, p, 1.0, n, "binance")
             for s, m, p, n in rows], schema)
        df.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    write(0, [("A", 0, 1.0, 1), ("B", 0, 2.0, 1)])
    write(1, [("A", 0, 1.5, 2)])
    assert compact_bars(spark, changes, snaps) == 1
    write(2, [("B", 0, 2.5, 2), ("A", 1, 3.0, 1)])
    got = sorted((r.symbol, r.window_start.minute, r.avg_price, r.tick_count) for r in current_bars(spark, changes, snaps).collect())
    assert got == [("A", 0, 1.5, 2), ("A", 1, 3.0, 1), ("B", 0, 2.5, 2)]
    assert sorted(map(tuple, current_bars(spark, changes).collect())) == sorted(map(tuple, current_bars(spark, changes, snaps).collect()))


def test_retried_or_late_micro_batch_lands_nothing_twice(spark):
    from tickmill.sources.bronze import TRADE_PAYLOAD

    root = os.path.join(tempfile.mkdtemp(prefix="tickmill-retry-"), "bronze")
    land = landing._lander(root, "binance", TRADE_PAYLOAD, TRADE_KEY, "trades")

    def state(rows):
        frames = spark.createDataFrame([(seq, T0 + timedelta(hours=seq) if seq else None, v) for seq, v in rows], SCHEMA)
        return landing.trade_landing_plan(frames, _watchlist(spark, "BTCUSDT", "ETHUSDT", "XRPUSDT"))

    rows = BATCHES[0] + BATCHES[1] + [(None, _frame("ETHUSDT", 5))]
    land(state(rows), 0)
    first = sorted(map(str, landed_trades(spark, root).collect()))
    assert len(first) == 5
    land(state(rows), 0)
    # An earlier message of a landed trade turns up 30 hours late.
    land(state([*rows, (-30, _frame("BTCUSDT", 2))]), 1)
    assert sorted(map(str, landed_trades(spark, root).collect())) == first
    assert [r.messages for r in rejected_messages(spark, root).collect()] == [3]


def test_first_arrival_wins_whatever_the_file_order_and_old_files_land(spark):
    folder, root, checkpoint = (tempfile.mkdtemp(prefix="arrival-") for _ in range(3))
    body = (
        '{"Global Quote": {"01. symbol": "DRUV", "05. price": "57.1250", "06. volume": "%d",'
        ' "07. latest trading day": "2026-03-04", "08. previous close": "56.40", "10. change percent": "1.29%%"}}'
    )
    kinds = "poll_id bigint, requested_symbol string, ingested_at timestamp, value string"
    start = datetime(2026, 3, 4, 15)

    def drop(polls, price="57.1250"):
        rows = [(n, "DRUV", start + timedelta(minutes=n), (body % n).replace("57.1250", price)) for n in polls]
        spark.createDataFrame(rows, kinds).coalesce(1).write.mode("append").parquet(folder)

    def land():
        stream = file_stream(spark, folder, spark.read.parquet(folder).schema)
        landing.start_quote_landing(stream, root, checkpoint, available_now=True, partitions=2).awaitTermination()
        lines = spark.read.option("recursiveFileLookup", "true").json(f"{root}/alphavantage")
        return sorted((r.payload.price, r.payload.volume) for r in lines.collect())

    for polls in ([9, 7], [3], [8, 1, 5]):
        drop(polls)
    assert land() == [("57.1250", "1")]
    seen = set(os.listdir(folder))
    drop([70], price="58.0000")
    for name in set(os.listdir(folder)) - seen:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (1_600_000_000, 1_600_000_000))
    drop([90])
    assert land() == [("57.1250", "1"), ("58.0000", "70")]


def test_messages_of_one_file_are_parsed_by_many_tasks(spark, monkeypatch):
    shares = []

    def sizes(messages):
        counts = [r["count"] for r in messages.groupBy(F.spark_partition_id()).count().collect()]
        shares.append(max(counts) / sum(counts))

    for name in ("with_trade_status", "with_quote_status"):
        parse = getattr(landing, name)
        monkeypatch.setattr(landing, name, lambda messages, parse=parse: sizes(messages) or parse(messages))
    frames = spark.range(2000).selectExpr("id AS recv_seq", "timestamp_seconds(id) AS ingested_at", "'{}' AS value").coalesce(1)
    landing.trade_landing_plan(frames, _watchlist(spark, "BTCUSDT"))
    landing.quote_landing_plan(frames.withColumnRenamed("recv_seq", "poll_id"))
    assert len(shares) == 2 and max(shares) < 0.6
