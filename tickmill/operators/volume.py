"""Traded volume per hour, from trade sizes and from running daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_sizes(ticks: DataFrame) -> DataFrame:
    """Volume per ``symbol`` and ``hour_start`` where ``quantity`` is the size of one trade.

    Ticks without an ``event_time`` or ``quantity`` are left out.
    """
    usable = ticks.where("event_time is not null and quantity is not null")
    return usable.groupBy("symbol", F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.sum("quantity").alias("volume"))


def hourly_growth(ticks: DataFrame, day: str) -> DataFrame:
    """Volume per ``symbol`` and ``hour_start`` where ``quantity`` is the running total of the trading day ``day``.

    An hour has what the largest total so far grew by, over all days quoted in it. A total that falls back adds
    nothing, and repeated quotes change nothing. Only one row per symbol, day and hour reaches the ordering.
    """
    usable = ticks.where(F.col("event_time").isNotNull() & F.col("quantity").isNotNull() & F.col(day).isNotNull())
    peaks = usable.groupBy("symbol", day, F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.max("quantity").alias("peak"))
    hours = Window.partitionBy("symbol", day).orderBy("hour_start")

    def known(last: int):
        return F.greatest(F.lit(0.0), F.max("peak").over(hours.rowsBetween(Window.unboundedPreceding, last)))

    growth = peaks.select("symbol", "hour_start", (known(0) - known(-1)).alias("growth"))
    return growth.groupBy("symbol", "hour_start").agg(F.sum("growth").alias("volume"))
