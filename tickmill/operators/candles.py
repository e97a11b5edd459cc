"""Hourly candles of traded symbols, and how their returns move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.operators.ticks import trade_ticks


def hourly_candles(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and UTC hour.

    ``trades`` are scanned trade records without replays. Open and close follow trade time, then trade id, so
    the order of arrival does not matter. Trades without a time or a price are left out.
    """
    ticks = trade_ticks(trades, "trade_id").where("event_time is not null and price is not null")
    order = F.struct("event_time", "trade_id")
    sized = F.when(F.col("quantity").isNotNull(), F.col("price") * F.col("quantity"))
    return ticks.groupBy("symbol", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.try_divide(F.sum(sized), F.sum("quantity")).alias("vwap"),
        F.count("*").alias("trades"),
    )


def hourly_returns(candles: DataFrame) -> DataFrame:
    """Change of the close against the hour just before; hours without such a neighbour give no row."""
    before = Window.partitionBy("symbol").orderBy("hour_start")
    return (
        candles.select("symbol", "hour_start", "close", F.lag(F.struct("hour_start", "close")).over(before).alias("last"))
        .where("last.hour_start = hour_start - interval 1 hour and last.close <> 0")
        .select("symbol", "hour_start", (F.col("close") / F.col("last.close") - 1).alias("change"))
    )


def return_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of symbols over the hours in which both have a return.

    Null with fewer than two common hours or where one side never varies. The result has a row per pair of
    assets; what is joined grows with the hours and the listed assets, not with the trades.
    """
    a = returns.select("hour_start", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    b = returns.select("hour_start", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # corr() divides by zero where a side never varies, which is an error in ANSI mode.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return (
        a.join(b, "hour_start")
        .where("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("hours"), F.when(varies & correlation.isNotNull(), bounded).alias("correlation"))
    )
