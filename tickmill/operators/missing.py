"""Trades that a feed never delivered, found by the gaps in their numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.functions.text import normalise_symbol


def missing_trades(trades: DataFrame, block: int = 100_000) -> DataFrame:
    """Each unbroken run of trade ids missing between two delivered ids of a symbol.

    ``trades`` are parsed trades, repeats included; symbols that differ only in case or outer white space are one.
    ``time_before_ms`` and ``time_after_ms`` are the trade times around the run, at their widest.

    Ids are looked at in blocks of ``block`` numbers, so that a symbol with a large part of all trades is spread over
    many tasks. Runs across the borders of blocks are found from the first and last id of each block.
    """
    ids = (
        trades.where("symbol is not null and trade_id is not null")
        .groupBy(normalise_symbol(F.col("symbol")).alias("symbol"), "trade_id")
        .agg(F.min("trade_time_ms").alias("earliest"), F.max("trade_time_ms").alias("latest"))
        .withColumn("block", F.floor(F.col("trade_id") / block))
    )
    inside = Window.partitionBy("symbol", "block").orderBy("trade_id")
    one = ids.select(
        "symbol",
        F.lag("trade_id").over(inside).alias("before"),
        F.lag("earliest").over(inside).alias("time_before_ms"),
        F.col("trade_id").alias("after"),
        F.col("latest").alias("time_after_ms"),
    )
    edges = ids.groupBy("symbol", "block").agg(
        F.min(F.struct("trade_id", "latest")).alias("first"), F.max(F.struct("trade_id", "earliest")).alias("last")
    )
    across = Window.partitionBy("symbol").orderBy("block")
    two = edges.select(
        "symbol",
        F.lag("last.trade_id").over(across).alias("before"),
        F.lag("last.earliest").over(across).alias("time_before_ms"),
        F.col("first.trade_id").alias("after"),
        F.col("first.latest").alias("time_after_ms"),
    )
    return one.unionByName(two).where("after > before + 1").select(
        "symbol",
        (F.col("before") + 1).alias("first_missing_id"),
        (F.col("after") - 1).alias("last_missing_id"),
        (F.col("after") - F.col("before") - 1).alias("missing"),
        "time_before_ms",
        "time_after_ms",
    )
