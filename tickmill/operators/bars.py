"""One-minute price bars (Silver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_WIDTH = "1 minute"

SILVER_COLUMNS = [
    "window_start",
    "window_end",
    "symbol",
    "avg_price",
    "price_volatility",
    "min_price",
    "max_price",
    "total_volume",
    "tick_count",
    "source",
]

# How each source's quantity adds up within a bar: trade sizes add, while a
# quote's volume is already the day's running total, so the bar keeps the largest.
# Each source's spec in ``tickmill.sources.specs`` carries its rule from here.
VOLUME_RULE = {"binance": "sum", "alphavantage": "max"}


def bar_measures(volume: str) -> list[Column]:
    """The bar measures over ``price`` and ``quantity``."""
    vol = F.sum("quantity") if volume == "sum" else F.max("quantity")
    return [
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("price_volatility"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        vol.alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    ]


def to_bars(ticks: DataFrame, source: str, width: str = BAR_WIDTH, extra: list[Column] = ()) -> DataFrame:
    """Tumbling event-time bars per symbol; empty minutes give no row.

    The aggregate is planned as partial and final hash aggregation, so only
    one row per (task, symbol, minute) crosses the shuffle, however hot a symbol is.
    """
    measures = bar_measures(VOLUME_RULE[source])
    bars = (
        ticks.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", width).alias("window"), "symbol")
        .agg(*measures, *extra)
    )
    # Extra aggregates follow the standard measures, in the order given.
    extra_names = bars.columns[2 + len(measures):]
    return bars.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        "avg_price",
        "price_volatility",
        "min_price",
        "max_price",
        "total_volume",
        "tick_count",
        F.lit(source).alias("source"),
        *extra_names,
    )


def trade_bars(ticks: DataFrame) -> DataFrame:
    """Trade bars: traded quantities add up."""
    return to_bars(ticks, "binance")


def quote_bars(ticks: DataFrame) -> DataFrame:
    """Quote bars: volume is the largest running daily total seen in the minute."""
    return to_bars(ticks, "alphavantage")


def all_sources(*bars: DataFrame) -> DataFrame:
    """All sources' bars in one shared schema, matched by column name."""
    out = bars[0]
    for b in bars[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def latest_bars(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest bars; ties by symbol, then source. Planned as a top-k, not a full sort."""
    return silver.orderBy(F.col("window_start").desc(), F.col("symbol").asc(), F.col("source").asc()).limit(n)
