"""Per-source rules in one place: payload schema, dedupe key, ticks and the volume rule.

Adding a feed means adding one ``SourceSpec``; landing, refreshes and bars
look their rules up here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickmill.operators.bars import VOLUME_RULE
from tickmill.operators.dedupe import QUOTE_KEY, TRADE_KEY
from tickmill.operators.ticks import quote_ticks, trade_ticks
from tickmill.sources.bronze import PAYLOAD_SCHEMAS


@dataclass(frozen=True)
class SourceSpec:
    """How one feed is read, deduplicated, turned into ticks and summed into bars."""

    name: str
    payload: StructType  # fixed Bronze payload schema, never inferred
    dedupe_key: list[str]  # first arrival wins per key
    ticks: Callable[..., DataFrame]  # scanned Bronze rows -> event_time, symbol, price, quantity, other columns asked for
    volume: str  # how quantity adds up in a bar: "sum" of sizes or "max" of a running total


SOURCES = {
    "binance": SourceSpec("binance", PAYLOAD_SCHEMAS["binance"], TRADE_KEY, trade_ticks, VOLUME_RULE["binance"]),
    "alphavantage": SourceSpec(
        "alphavantage", PAYLOAD_SCHEMAS["alphavantage"], QUOTE_KEY, quote_ticks, VOLUME_RULE["alphavantage"]
    ),
}
