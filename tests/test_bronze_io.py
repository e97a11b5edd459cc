"""Bronze records, their folder layout, landing reruns and late-data refreshes. Frames are made up."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tickmill.operators.dedupe import dedupe_first
from tickmill.plans import landing, silver
from tickmill.sources import bronze
from tickmill.sources.parsing import is_object, object_keys
from tickmill.sources.silver import Lakehouse, seed_silver
from tickmill.sources.tables import read_table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_envelope_layout_and_null_members(spark):
    lake = Lakehouse.fresh(spark, "test-bronze")
    df = spark.createDataFrame(
        [(datetime(2026, 3, 2, 6, 4, 51, 304260), "BTCUSDT", None)], "ingested_at timestamp, symbol string, price string"
    )
    records = bronze.to_bronze(df, "binance", ["symbol", "price"])
    r = records.first()
    assert r.ingested_at == "2026-03-02T06:04:51.304260+00:00" and r.source == "binance"
    bronze.write_bronze(records, lake.bronze_root, "binance")
    files = glob.glob(os.path.join(_local(lake.bronze_root), "binance", "ingest_date=2026-03-02", "ingest_hour=06", "*.json"))
    assert len(files) == 1
    line = json.loads(open(files[0], encoding="utf-8").read().strip())
    assert line == {"ingested_at": "2026-03-02T06:04:51.304260+00:00", "source": "binance",
                    "payload": {"symbol": "BTCUSDT", "price": None}}


def test_dedupe_first_keeps_keyless_repeats(spark):
    same_key = json.dumps({"ingested_at": "2026-03-02T06:00:00+00:00", "payload": {"symbol": "BTCUSDT", "trade_id": 1}})
    later = same_key.replace("06:00:00", "06:00:05")
    keyless = json.dumps({"ingested_at": "2026-03-02T06:00:00+00:00", "payload": {"symbol": "IBM"}})
    lines = spark.createDataFrame(
        [("binance/a", same_key), ("binance/a", later), ("alphavantage/a", keyless), ("alphavantage/a", keyless), ("binance/a", "")],
        "file_path string, line string",
    )
    kept = sorted(r.line for r in dedupe_first(lines).collect())
    assert kept == sorted([same_key, keyless, keyless, ""])


def test_landing_twice_writes_nothing_new(spark):
    data = scale_dir("sf0.001")
    lake = Lakehouse.fresh(spark, "test-land")
    frames, watch = read_table(spark, data, "trade_frames"), read_table(spark, data, "watchlist")
    first = landing.land_trades(spark, frames, watch, lake.bronze_root)
    n = landing.landed_trades(spark, lake.bronze_root).count()
    landing.land_trades(spark, frames, watch, lake.bronze_root)
    assert landing.landed_trades(spark, lake.bronze_root).count() == n > 0
    assert sum(first.rejected.values()) > 0
    rejections = spark.read.parquet(lake.root + "/bronze/_rejections")
    assert set(r.status for r in rejections.collect()) <= {"malformed", "no_data", "not_trade", "incomplete"}


def test_late_lines_correct_their_bar(spark):
    data = scale_dir("sf0.01")
    lines = read_table(spark, data, "landed_lines")
    lake = Lakehouse.fresh(spark, "test-late")
    seed_silver(spark, lake.silver_table, read_table(spark, data, "minute_bars"))
    cut = datetime(2026, 3, 9)
    landed_at = F.try_to_timestamp(F.get_json_object("line", "$.ingested_at"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    silver.refresh_silver(spark, lake.silver_table, lines.where(landed_at < F.lit(cut)), "binance")
    early = spark.table(lake.silver_table).where("source = 'binance'").select("symbol", "window_start", "tick_count").collect()
    silver.refresh_silver(spark, lake.silver_table, lines, "binance")
    full = spark.table(lake.silver_table).where("source = 'binance'").select("symbol", "window_start", "tick_count").collect()
    before = {(r.symbol, r.window_start): r.tick_count for r in early if r.window_start < cut}
    after = {(r.symbol, r.window_start): r.tick_count for r in full if r.window_start < cut}
    assert any(after.get(k, 0) > v for k, v in before.items()) or len(after) > len(before)
    alone = silver.refresh_bars(lines, "binance").select("symbol", "window_start", "tick_count").collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, alone))


def test_refresh_from_landed_bronze_files(spark):
    data = scale_dir("sf0.001")
    lake = Lakehouse.fresh(spark, "test-land-refresh")
    frames, watch = read_table(spark, data, "trade_frames"), read_table(spark, data, "watchlist")
    landing.land_trades(spark, frames, watch, lake.bronze_root)
    lines = bronze.bronze_lines(spark, lake.bronze_root, "binance")
    assert lines.count() == landing.landed_trades(spark, lake.bronze_root).count()
    assert all(r.file_path.startswith("binance/") and r.file_path.endswith(".jsonl") for r in lines.limit(5).collect())
    bars = silver.refresh_bars(lines, "binance")
    ticks = landing.landed_trades(spark, lake.bronze_root).where(F.col("symbol").isNotNull())
    assert bars.agg(F.sum("tick_count")).first()[0] == ticks.where(F.col("trade_time_ms").isNotNull()).count()


def test_replay_days_later_in_another_run_writes_nothing(spark):
    root = Lakehouse.fresh(spark, "test-replay").bronze_root
    day = datetime(2026, 3, 2, 6)
    quote = {"01. symbol": "ZZT", "05. price": "8.10", "06. volume": "1", "07. latest trading day": "2026-03-02",
             "08. previous close": "8.00", "10. change percent": "1%"}
    bodies = [json.dumps({"Global Quote": quote}), json.dumps({"Global Quote": {**quote, "07. latest trading day": "soon"}})]
    for later in (0, 9):
        rows = [(n, "ZZT", day + timedelta(days=later), body) for n, body in enumerate([*bodies, "{cut"])]
        batch = spark.createDataFrame(rows, "poll_id bigint, requested_symbol string, ingested_at timestamp, value string")
        landing.land_quotes(spark, batch, root, batch="polls")
    assert [r.ingest_date for r in landing.landed_quotes(spark, root).collect()] == ["2026-03-02"] * 2
    assert [tuple(r) for r in bronze.rejected_messages(spark, root).collect()] == [("alphavantage", "malformed", 1)]


def test_lines_of_a_log_in_plain_day_folders(spark, scratch):
    os.makedirs(f"{scratch}/binance/2026-03-02")
    with open(f"{scratch}/binance/2026-03-02/06.jsonl", "w", encoding="utf-8") as file:
        file.write("{}\n\n{}\n")
    rows = bronze.dated_lines(spark, scratch, "binance").collect()
    assert sorted(map(tuple, rows)) == [("binance/2026-03-02/06.jsonl", line) for line in ("", "{}", "{}")]


def test_a_batch_cut_from_a_table_in_order_of_receipt_is_spread_over_the_cores(spark, scratch, monkeypatch):
    files = 2 * spark.sparkContext.defaultParallelism
    messages = spark.range(0, 1000 * files, 1, files).selectExpr("id AS recv_seq", "timestamp_seconds(id) AS ingested_at", "'{}' AS value")
    messages.write.parquet(f"{scratch}/trade_frames.parquet")
    messages.withColumnRenamed("recv_seq", "poll_id").write.parquet(f"{scratch}/quote_bodies.parquet")
    spark.createDataFrame([], "source string, symbol string, active boolean").write.parquet(f"{scratch}/watchlist.parquet")
    batches = []

    def land(session, batch, *rest):
        batches.append([r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect()])

    monkeypatch.setattr(landing, "land_trades", land)
    monkeypatch.setattr(landing, "land_quotes", land)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # one task for each file
    try:
        landing.incremental_landing(spark, scratch, (datetime(1970, 1, 1, 0, 16, 40, tzinfo=timezone.utc),))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [sum(sizes) for sizes in batches] == [1000, 1000, 1000 * (files - 1), 1000 * (files - 1)]
    assert all(max(sizes) < 0.6 * sum(sizes) for sizes in batches)


def test_one_object_and_nothing_more(spark):
    # Texts made up for the test, many of them broken on purpose.
    one = ["{}", ' {"a": [{"b": 1} ]}\n', '{"a": "}]"}', '{"a": {"b": [{}]}}']
    other = ["{}]", "{} ] ", "{}][", "{}]}", "{}}", "{},{}", '{},"b":{}', "{}{}", "[{}]", "[]", "1", '"{}"', "", " ", "{", '{"a": [{}]', None]
    table = spark.createDataFrame([(text,) for text in one + other], "text string")
    found = table.select("text", is_object(F.col("text")).alias("is"), object_keys(F.col("text")).isNotNull().alias("keys")).collect()
    assert [(r.text, r["is"], r["keys"]) for r in found] == [(text, text in one, text in one) for text in one + other]
