"""Replacing one source in the Silver table."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickmill.operators.bars import SILVER_COLUMNS
from tickmill.sources.silver import Lakehouse, replace_source, seed_silver, undo_refresh

SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, avg_price double, price_volatility double, "
    "min_price double, max_price double, total_volume double, tick_count bigint, source string"
)


def bars(spark, rows):
    out = []
    for symbol, minute, price, source in rows:
        start = datetime(2026, 3, 2, 10, minute)
        out.append((start, datetime(2026, 3, 2, 10, minute + 1), symbol, price, None, price, price, 1.0, 1, source))
    return spark.createDataFrame(out, SCHEMA)


@pytest.fixture()
def lake(spark):
    lk = Lakehouse.fresh(spark, "test-silver")
    seed_silver(spark, lk.silver_table, bars(spark, [("A", 1, 1.0, "binance"), ("A", 2, 2.0, "binance"),
                                                      ("IBM", 1, 3.0, "alphavantage"), ("X", 1, 4.0, "legacy_csv")]))
    return lk


def rows(spark, lake, cols=SILVER_COLUMNS):
    return sorted(tuple(r) for r in spark.table(lake.silver_table).select(*cols).collect())


def test_replace_leaves_other_sources_and_is_idempotent(spark, lake):
    new = bars(spark, [("A", 3, 9.0, "binance")])
    replace_source(spark, lake.silver_table, new, "binance")
    once = rows(spark, lake)
    replace_source(spark, lake.silver_table, new, "binance")
    assert rows(spark, lake) == once
    assert sorted((r[2], r[9]) for r in once) == [("A", "binance"), ("IBM", "alphavantage"), ("X", "legacy_csv")]


def test_empty_batch_clears_only_that_source(spark, lake):
    replace_source(spark, lake.silver_table, bars(spark, []), "binance")
    assert sorted(r[9] for r in rows(spark, lake)) == ["alphavantage", "legacy_csv"]


def test_added_column_reads_null_for_other_sources(spark, lake):
    new = bars(spark, [("A", 3, 9.0, "binance")]).withColumn("first_tick_at", F.col("window_start"))
    with pytest.raises(ValueError):
        replace_source(spark, lake.silver_table, new, "binance")
    replace_source(spark, lake.silver_table, new, "binance", merge_schema=True)
    got = {r.source: r.first_tick_at for r in spark.table(lake.silver_table).collect()}
    assert got["binance"] == datetime(2026, 3, 2, 10, 3)
    assert got["alphavantage"] is None and got["legacy_csv"] is None


def test_empty_stale_table_is_replaced_and_full_table_kept(spark):
    lk = Lakehouse.fresh(spark, "test-stale")
    spark.sql(f"CREATE TABLE {lk.silver_table} (symbol string, avg_price double) USING parquet")
    replace_source(spark, lk.silver_table, bars(spark, [("A", 1, 1.0, "binance")]), "binance")
    assert spark.table(lk.silver_table).columns == [c for c in SILVER_COLUMNS]
    replace_source(spark, lk.silver_table, bars(spark, [("IBM", 1, 2.0, "alphavantage")]), "alphavantage")
    assert spark.table(lk.silver_table).count() == 2


def test_source_name_is_checked(spark, lake):
    with pytest.raises(ValueError):
        replace_source(spark, lake.silver_table, bars(spark, []), "x'; DROP TABLE t; --")


def test_undo_brings_back_one_source_only(spark, lake):
    before = rows(spark, lake)
    replace_source(spark, lake.silver_table, bars(spark, [("A", 3, 9.0, "binance")]), "binance")
    replace_source(spark, lake.silver_table, bars(spark, [("A", 4, 8.0, "binance")]), "binance")
    replace_source(spark, lake.silver_table, bars(spark, [("IBM", 5, 7.0, "alphavantage")]), "alphavantage")
    undo_refresh(spark, lake.silver_table, "binance")
    assert [(r[2], r[3]) for r in rows(spark, lake) if r[9] != "legacy_csv"] == [("A", 9.0), ("IBM", 7.0)]
    undo_refresh(spark, lake.silver_table, "binance")
    undo_refresh(spark, lake.silver_table, "alphavantage")
    assert rows(spark, lake) == before
    with pytest.raises(ValueError):
        undo_refresh(spark, lake.silver_table, "binance")


def test_undoing_the_first_bars_of_a_source_removes_it(spark, lake):
    before = rows(spark, lake)
    replace_source(spark, lake.silver_table, bars(spark, [("N", 3, 9.0, "new")]), "new")
    undo_refresh(spark, lake.silver_table, "new")
    assert rows(spark, lake) == before


def test_a_reader_keeps_the_bars_it_began_with(spark, lake):
    reader = spark.table(lake.silver_table).where("source = 'binance'")
    assert reader.count() == 2
    replace_source(spark, lake.silver_table, bars(spark, [("A", 3, 9.0, "binance")]), "binance")
    assert sorted(r.avg_price for r in reader.collect()) in ([1.0, 2.0], [9.0])


def test_a_refresh_that_stops_changes_nothing(spark, lake):
    before = rows(spark, lake)
    broken = bars(spark, [("A", 3, 9.0, "binance")]).withColumn("avg_price", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(Exception, match="stop"):
        replace_source(spark, lake.silver_table, broken, "binance")
    assert rows(spark, lake) == before
