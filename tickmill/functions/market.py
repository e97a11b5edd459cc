"""Market-specific column rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asset_class(symbol: Column) -> Column:
    """``crypto`` for symbols ending in USDT (case-sensitive), else ``equity`` (NULL included)."""
    return F.when(symbol.endswith("USDT"), F.lit("crypto")).otherwise(F.lit("equity"))


def range_pct(lo: Column, hi: Column) -> Column:
    """In-bar price range in percent of the low; NULL when the low is 0 or either side NULL."""
    return F.try_divide(hi - lo, lo) * F.lit(100.0)


def calendar_fields(ts: Column) -> list[Column]:
    """UTC date, hour, minute and day of week (Sunday = 1)."""
    return [
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.dayofweek(ts).alias("day_of_week"),
    ]
