"""Jobs over landed Bronze lines: scans, quarantine, file statistics and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmill.operators import analytics
from tickmill.operators.dedupe import TRADE_KEY, drop_landed_replays
from tickmill.operators.dedupe import dedupe_first as _dedupe_first
from tickmill.operators.ticks import quote_ticks as _quote_ticks
from tickmill.operators.ticks import trade_ticks as _trade_ticks
from tickmill.session import prepare
from tickmill.sources import bronze
from tickmill.sources.silver import Lakehouse
from tickmill.sources.tables import read_table


def _landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "landed_lines")


def bronze_scan(spark: SparkSession, data_dir: str, source: str = "binance") -> DataFrame:
    """All landed lines of one source read with its fixed schema; nothing is inferred."""
    return bronze.scan_lines(_landed_lines(spark, data_dir), source)


def corrupt_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are not JSON objects in a folder apart from Bronze, and read them back."""
    lake = Lakehouse.fresh(prepare(spark), "quarantine")
    target = lake.path("quarantine")
    bronze.corrupt_lines(_landed_lines(spark, data_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("source", "file_path", "line")


def bronze_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, unreadable and readable line counts per landed hourly file."""
    return bronze.file_stats(_landed_lines(spark, data_dir))


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with the first arrival of each keyed trade and every keyless line."""
    return _dedupe_first(_landed_lines(spark, data_dir))


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of every landed trade line (replays included)."""
    return _trade_ticks(bronze.scan_lines(_landed_lines(spark, data_dir), "binance"))


def quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of every landed quote line (repeats included)."""
    return _quote_ticks(bronze.scan_lines(_landed_lines(spark, data_dir), "alphavantage"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose trades landed in a later hourly file than their own minute."""
    kept = drop_landed_replays(_landed_lines(spark, data_dir), "binance", TRADE_KEY)
    return analytics.late_tick_report(kept)
