"""Ticks: source-independent price points ``event_time, symbol, price, quantity``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.functions.instants import epoch_millis_to_timestamp, parse_iso_instant
from tickmill.functions.numbers import parse_number


def trade_ticks(scanned: DataFrame, *extra: str) -> DataFrame:
    """Trades: exchange trade time as event time; a NULL symbol is dropped, a bad price kept.

    Columns named in ``extra`` are carried along.
    """
    return scanned.where(F.col("symbol").isNotNull()).select(
        epoch_millis_to_timestamp(F.col("trade_time_ms")).alias("event_time"),
        "symbol",
        parse_number(F.col("price")).alias("price"),
        parse_number(F.col("quantity")).alias("quantity"),
        *extra,
    )


def quote_ticks(scanned: DataFrame, *extra: str) -> DataFrame:
    """Quotes: the poll's ingest time is the event time; quantity is the running daily volume.

    Columns named in ``extra`` are carried along.
    """
    return scanned.where(F.col("symbol").isNotNull()).select(
        parse_iso_instant(F.col("ingested_at")).alias("event_time"),
        "symbol",
        parse_number(F.col("price")).alias("price"),
        parse_number(F.col("volume")).alias("quantity"),
        *extra,
    )


def to_ticks(scanned: DataFrame, source: str) -> DataFrame:
    """Ticks of one source's Bronze rows."""
    return trade_ticks(scanned) if source == "binance" else quote_ticks(scanned)
