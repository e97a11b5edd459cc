"""Silver jobs: bars from Bronze, source replacement, refreshes and bar reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.functions.instants import parse_iso_instant
from tickmill.operators import analytics
from tickmill.operators.bars import SILVER_COLUMNS, all_sources, to_bars
from tickmill.operators.bars import latest_bars as _latest_bars
from tickmill.operators.candles import hourly_candles, hourly_returns, return_correlation
from tickmill.operators.dedupe import drop_landed_replays
from tickmill.operators.revisions import bar_revisions as _bar_revisions
from tickmill.operators.ticks import quote_ticks, to_ticks, trade_ticks
from tickmill.operators.volume import hourly_growth, hourly_sizes
from tickmill.session import prepare
from tickmill.sources import bronze
from tickmill.sources.silver import Lakehouse, register_table, replace_source, seed_silver, sync_table, undo_refresh
from tickmill.sources.specs import SOURCES
from tickmill.sources.tables import read_table

def source_bars(lines: DataFrame, source: str) -> DataFrame:
    """Bars of every landed line of one source, replays included (counts what it is given)."""
    spec = SOURCES[source]
    return to_bars(spec.ticks(bronze.scan_lines(lines, source)), source)


def refresh_bars(lines: DataFrame, source: str) -> DataFrame:
    """Bars of one source rebuilt from all its landed lines after dropping replays."""
    spec = SOURCES[source]
    kept = drop_landed_replays(lines, source, spec.dedupe_key, keep_paths=False)
    return to_bars(spec.ticks(kept), source)


def refresh_silver(spark: SparkSession, table: str, lines: DataFrame, source: str) -> DataFrame:
    """Rebuild one source's bars from all its landed lines and replace them in Silver.

    Late ticks are never dropped: a refresh re-reads every line, so a bar
    whose ticks landed late is corrected. Rerunning changes nothing.
    """
    return replace_source(spark, table, refresh_bars(lines, source), source)


def _seeded(spark: SparkSession, data_dir: str, name: str) -> tuple[Lakehouse, DataFrame]:
    lake = Lakehouse.fresh(prepare(spark), name)
    seed_silver(spark, lake.silver_table, read_table(spark, data_dir, "minute_bars"))
    return lake, read_table(spark, data_dir, "landed_lines")


def _silver(spark: SparkSession, lake: Lakehouse, extra: tuple[str, ...] = ()) -> DataFrame:
    return spark.table(lake.silver_table).select(*SILVER_COLUMNS, *extra)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "landed_lines")


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute trade bars of all landed trade ticks, no dedupe."""
    return source_bars(_lines(spark, data_dir), "binance")


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute quote bars of all landed quote ticks, no dedupe."""
    return source_bars(_lines(spark, data_dir), "alphavantage")


def silver_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources' bars in one schema."""
    lines = _lines(spark, data_dir)
    return all_sources(source_bars(lines, "binance"), source_bars(lines, "alphavantage"))


def silver_replace_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trade source's bars in a Silver table that starts as ``minute_bars``."""
    lake, lines = _seeded(spark, data_dir, "silver-replace")
    replace_source(spark, lake.silver_table, source_bars(lines, "binance"), "binance")
    return _silver(spark, lake)


def silver_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trade bars carrying a new ``first_tick_at`` column; other sources read NULL for it."""
    lake, lines = _seeded(spark, data_dir, "silver-merge")
    ticks = to_ticks(bronze.scan_lines(lines, "binance"), "binance")
    bars = to_bars(ticks, "binance", extra=[F.min("event_time").alias("first_tick_at")])
    replace_source(spark, lake.silver_table, bars, "binance", merge_schema=True)
    return _silver(spark, lake, ("first_tick_at",))


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bar table under the configured catalog name and read it by that name."""
    lake = Lakehouse.fresh(prepare(spark), "silver-scan")
    register_table(spark, lake.silver_table, f"{data_dir.rstrip('/')}/minute_bars.parquet")
    return spark.table(lake.silver_table).select(*SILVER_COLUMNS)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest bars over all sources."""
    return _latest_bars(read_table(prepare(spark), data_dir, "minute_bars"))


def refresh_silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild trade bars from all landed trade lines into a Silver table that starts as ``minute_bars``."""
    lake, lines = _seeded(spark, data_dir, "refresh-trades")
    refresh_silver(spark, lake.silver_table, lines, "binance")
    return _silver(spark, lake)


def refresh_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild quote bars from all landed quote lines into a Silver table that starts as ``minute_bars``."""
    lake, lines = _seeded(spark, data_dir, "refresh-quotes")
    refresh_silver(spark, lake.silver_table, lines, "alphavantage")
    return _silver(spark, lake)


LATE_DATA_CUT = datetime(2026, 3, 9, tzinfo=timezone.utc)


def late_data_recompute(spark: SparkSession, data_dir: str, cut: datetime = LATE_DATA_CUT) -> DataFrame:
    """Refresh trades with the lines landed before ``cut``, then with all lines.

    The second run corrects every bar whose ticks landed after the cut.
    """
    lake, lines = _seeded(spark, data_dir, "late-data")
    landed_at = parse_iso_instant(F.get_json_object(F.col("line"), "$.ingested_at"))
    refresh_silver(spark, lake.silver_table, lines.where(landed_at < F.lit(cut)), "binance")
    refresh_silver(spark, lake.silver_table, lines, "binance")
    return _silver(spark, lake)


def silver_rollback(spark: SparkSession, data_dir: str, cut: datetime = LATE_DATA_CUT) -> DataFrame:
    """Refresh trades twice and quotes once, then undo the latest refresh of the trades.

    The first refresh has only the lines landed before ``cut``; its trade bars come back, the new quote bars stay.
    """
    lake, lines = _seeded(spark, data_dir, "rollback")
    landed_at = parse_iso_instant(F.get_json_object(F.col("line"), "$.ingested_at"))
    refresh_silver(spark, lake.silver_table, lines.where(landed_at < F.lit(cut)), "binance")
    refresh_silver(spark, lake.silver_table, lines, "binance")
    refresh_silver(spark, lake.silver_table, lines, "alphavantage")
    undo_refresh(spark, lake.silver_table, "binance")
    return _silver(spark, lake)


def silver_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade bars a refresh would add, remove or change, without writing anything."""
    prepare(spark)
    old = read_table(spark, data_dir, "minute_bars").where(F.col("source") == "binance")
    return analytics.silver_refresh_diff(old, refresh_bars(_lines(spark, data_dir), "binance"))


def sync_silver_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bar table to a warehouse location, replacing the previous copy, and read it back."""
    lake = Lakehouse.fresh(prepare(spark), "warehouse")
    target = lake.path("warehouse/price_aggregates")
    sync_table(read_table(spark, data_dir, "minute_bars"), target)
    return spark.read.parquet(target).select(*SILVER_COLUMNS)


def _landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_landed_replays(_lines(spark, data_dir), "binance", SOURCES["binance"].dedupe_key, keep_paths=False)


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles of every traded symbol, replays dropped."""
    return hourly_candles(_landed_trades(spark, data_dir))


def hourly_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume traded per source, symbol and hour; all quotes count, since a repeated price can carry new volume."""
    quotes = quote_ticks(bronze.scan_lines(_lines(spark, data_dir), "alphavantage"), "latest_trading_day")
    volumes = {
        "binance": hourly_sizes(trade_ticks(_landed_trades(spark, data_dir))),
        "alphavantage": hourly_growth(quotes, "latest_trading_day"),
    }
    return all_sources(*[volume.select(F.lit(source).alias("source"), "*") for source, volume in volumes.items()])


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each trade bar as late trades corrected it, with the time for which it held."""
    ticks = trade_ticks(_landed_trades(spark, data_dir), "ingested_at")
    return _bar_revisions(ticks.withColumn("landed_at", parse_iso_instant(F.col("ingested_at"))))


def asset_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hourly returns of each pair of assets move together, to tell market-wide moves from single ones."""
    return return_correlation(hourly_returns(trade_candles(spark, data_dir)))


def bar_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5- and 15-minute averages of bar prices per source and symbol."""
    return analytics.moving_averages(read_table(prepare(spark), data_dir, "minute_bars"))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing minutes between consecutive bars per source and symbol."""
    return analytics.bar_gaps(read_table(prepare(spark), data_dir, "minute_bars"))
