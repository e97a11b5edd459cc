"""Missing trades, hourly volume and versions of bars, each against a plain walk over the same rows."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import scale_dir
from tickmill.functions.instants import parse_iso_instant
from tickmill.operators.missing import missing_trades
from tickmill.operators.revisions import bar_revisions
from tickmill.operators.volume import hourly_growth, hourly_sizes
from tickmill.plans import feeds, silver
from tickmill.operators.ticks import quote_ticks, trade_ticks
from tickmill.sources.bronze import scan_lines

HOUR = timedelta(hours=1)


def hour_of(at: datetime) -> datetime:
    return at.replace(minute=0, second=0, microsecond=0)


def plain_gaps(trades: list[tuple]) -> list[tuple]:
    times = defaultdict(lambda: defaultdict(list))
    for symbol, trade_id, at in trades:
        if symbol is not None and trade_id is not None:
            times[symbol.strip().lower()][trade_id].append(at)
    rows = []
    for symbol, ids in times.items():
        known = sorted(ids)
        for a, b in zip(known, known[1:]):
            if b > a + 1:
                around = [[at for at in ids[i] if at is not None] for i in (a, b)]
                rows.append((symbol, a + 1, b - 1, b - a - 1, min(around[0], default=None), max(around[1], default=None)))
    return rows


def plain_volumes(quotes: list[tuple]) -> list[tuple]:
    """``quotes``: symbol, trading day, time and running total."""
    totals, volumes = defaultdict(float), defaultdict(float)
    for symbol, day, at, total in sorted((q for q in quotes if None not in q), key=lambda q: q[2]):
        volumes[symbol, hour_of(at)] += max(total - totals[symbol, day], 0)
        totals[symbol, day] = max(totals[symbol, day], total)
    return [(*key, volume) for key, volume in volumes.items()]


def plain_versions(ticks: list[tuple]) -> list[tuple]:
    """``ticks``: event time, symbol, price, quantity and time of landing."""
    bars = defaultdict(list)
    for tick in ticks:
        if tick[0] is not None and tick[4] is not None:
            bars[tick[1], tick[0].replace(second=0, microsecond=0)].append(tick)
    rows = []
    for bar, own in bars.items():
        ends = sorted({hour_of(tick[4]) + HOUR for tick in own})
        for end, until in zip(ends, [*ends[1:], None]):
            known = [tick for tick in own if tick[4] < end]
            prices, sizes = ([tick[i] for tick in known if tick[i] is not None] for i in (2, 3))
            rows.append((
                *bar, end, until, statistics.fmean(prices) if prices else None, statistics.stdev(prices) if len(prices) > 1 else None,
                min(prices, default=None), max(prices, default=None), sum(sizes) if sizes else None, len(known),
            ))
    return rows


def test_missing_trades_across_blocks(spark):
    rng = random.Random(1)
    trades = [(rng.choice(["A", " a", "b", None]), rng.choice([None, *range(-30, 300)]), rng.choice([None, 5, 7, 9])) for _ in range(400)]
    df = spark.createDataFrame(trades, "symbol string, trade_id long, trade_time_ms long")
    for block in (7, 100_000):
        assert_same_rows(spark_rows(missing_trades(df, block)), plain_gaps(trades))
    assert missing_trades(df.limit(0)).count() == 0


def test_running_totals_become_volumes_that_add_up(spark):
    rng = random.Random(2)
    start = datetime(2026, 3, 1)
    quotes = [
        (rng.choice("AB"), rng.choice(["d1", "d2", None]), start + timedelta(minutes=rng.randrange(600)), rng.choice([None, -5.0, *map(float, range(50))]))
        for _ in range(500)
    ]
    df = spark.createDataFrame(quotes, "symbol string, day string, event_time timestamp, quantity double")
    assert_same_rows(spark_rows(hourly_growth(df, "day")), plain_volumes(quotes))
    sizes = spark.createDataFrame([("A", start, 2.0), ("A", start, 3.0), ("A", None, 9.0), ("B", start, None)], "symbol string, event_time timestamp, quantity double")
    assert spark_rows(hourly_sizes(sizes)) == [("A", start, 5.0)]


def test_versions_of_a_bar(spark):
    rng = random.Random(3)
    start = datetime(2026, 3, 1)
    ticks = [
        (
            rng.choice([None, *[start + timedelta(seconds=rng.randrange(300))] * 9]), rng.choice("AB"), rng.choice([None, 0.1, 64000.01, 64000.02]),
            rng.choice([None, 1.0, 2.5]), rng.choice([None, *[start + timedelta(minutes=rng.randrange(400))] * 9]),
        )
        for _ in range(400)
    ]
    df = spark.createDataFrame(ticks, "event_time timestamp, symbol string, price double, quantity double, landed_at timestamp")
    assert_same_rows(spark_rows(bar_revisions(df)), plain_versions(ticks))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_jobs_match_a_plain_walk(spark, scale):
    folder = scale_dir(scale)
    trades = feeds.parse_trades(spark, folder).select("symbol", "trade_id", "trade_time_ms")
    assert_same_rows(spark_rows(feeds.missing_trades(spark, folder)), plain_gaps([tuple(r) for r in trades.collect()]))
    lines = spark.read.parquet(os.path.join(folder, "landed_lines.parquet"))
    quotes = quote_ticks(scan_lines(lines, "alphavantage"), "latest_trading_day").select("symbol", "latest_trading_day", "event_time", "quantity")
    volumes = silver.hourly_traded_volume(spark, folder)
    assert_same_rows(spark_rows(volumes.where("source = 'alphavantage'").drop("source")), plain_volumes([tuple(r) for r in quotes.collect()]))
    bars = silver.refresh_bars(lines, "binance")
    sums = bars.groupBy("symbol", F.date_trunc("hour", "window_start")).agg(F.sum("total_volume").alias("v")).where("v is not null")
    assert_same_rows(spark_rows(volumes.where("source = 'binance'").drop("source")), spark_rows(sums))
    ticks = trade_ticks(silver._landed_trades(spark, folder), "ingested_at").withColumn("ingested_at", parse_iso_instant(F.col("ingested_at")))
    versions = silver.bar_revisions(spark, folder)
    assert_same_rows(spark_rows(versions), plain_versions([tuple(r) for r in ticks.collect()]), rel=1e-7)
