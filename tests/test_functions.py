"""Scalar helpers."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from tickmill.functions import (
    asset_class,
    iso_instant_text,
    parse_iso_instant,
    parse_number,
    range_pct,
    surrogate_key,
    timestamp_to_epoch_millis,
)
from tickmill.functions.keys import surrogate_key_value


def test_parse_number(spark):
    texts = ["65000.10", " 12.5 ", "1,234.50", "abc", "NaN", "Infinity", "", "-3", "1e3", "1e400", ".5", "5.", None, "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [65000.10, 12.5, None, None, None, None, None, -3.0, 1000.0, None, 0.5, 5.0, None, 7.0]


def test_iso_instant_text_omits_zero_fraction(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 6, 4, 51, 304260),), (datetime(2026, 3, 2, 6, 4, 51),), (datetime(2026, 3, 2, 6, 4, 51, 5),)], "ts timestamp")
    got = [r.t for r in df.select(iso_instant_text(F.col("ts")).alias("t")).collect()]
    assert got == ["2026-03-02T06:04:51.304260+00:00", "2026-03-02T06:04:51+00:00", "2026-03-02T06:04:51.000005+00:00"]


def test_parse_iso_instant_round_trips(spark):
    df = spark.createDataFrame([("2026-03-02T06:04:51.304260+00:00",), ("2026-03-02T06:04:51+00:00",), ("garbage",)], "t string")
    got = [r.ts for r in df.select(parse_iso_instant(F.col("t")).alias("ts")).collect()]
    assert got == [datetime(2026, 3, 2, 6, 4, 51, 304260), datetime(2026, 3, 2, 6, 4, 51), None]


def test_epoch_millis_truncates(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 6, 4, 51, 304999),)], "ts timestamp")
    ms = df.select(timestamp_to_epoch_millis(F.col("ts")).alias("ms")).first().ms
    assert ms == 1772431491304


def test_surrogate_key_example(spark):
    df = spark.createDataFrame([("AB", datetime(2026, 3, 2, 10, 5)), (None, None)], "symbol string, window_start timestamp")
    rows = df.select(
        surrogate_key("symbol", "window_start", timestamps=("window_start",)).alias("k"), surrogate_key("symbol").alias("a")
    ).collect()
    assert rows[0].k == hashlib.md5(b"AB-2026-03-02 10:05:00+00").hexdigest()
    assert rows[1].k == hashlib.md5(b"<null>-<null>").hexdigest()
    assert rows[1].a == hashlib.md5(b"<null>").hexdigest()
    assert surrogate_key_value("AB", "2026-03-02 10:05:00+00") == rows[0].k
    assert surrogate_key_value(None) == rows[1].a


def test_asset_class(spark):
    df = spark.createDataFrame([("BTCUSDT",), ("btcusdt",), ("IBM",), (None,)], "s string")
    assert [r.c for r in df.select(asset_class(F.col("s")).alias("c")).collect()] == ["crypto", "equity", "equity", "equity"]


def test_range_pct_boundaries(spark):
    df = spark.createDataFrame([(100.0, 110.0), (1.0, 1.1), (0.0, 5.0), (None, 1.0)], "lo double, hi double")
    got = [r.r for r in df.select(range_pct(F.col("lo"), F.col("hi")).alias("r")).collect()]
    assert got[0] == 10.0 and not got[0] > 10
    assert got[1] > 10
    assert got[2] is None and got[3] is None
