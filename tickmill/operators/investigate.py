"""Investigation of price anomalies: price history, surrounding bars and a diagnosis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.functions.keys import surrogate_key_value
from tickmill.operators.star import Star, asset_minute_prices, price_anomalies


def price_history(star: Star, symbol: str, start: datetime, end: datetime) -> DataFrame:
    """One asset's bars with ``start <= window_start <= end``, in time order.

    The symbol and time bounds are pushed into the dimension scans. Because
    an asset key is a pure function of the symbol, the fact is also filtered
    by the symbol's key, which reaches the fact scan itself: a fact written
    sorted by asset skips the row groups of every other asset.
    """
    key = surrogate_key_value(symbol)
    narrowed = Star(star.staging, star.dim_asset, star.dim_time, star.fact.where(F.col("asset_id") == F.lit(key)))
    return (
        asset_minute_prices(narrowed)
        .where((F.col("symbol") == F.lit(symbol)) & F.col("window_start").between(F.lit(start), F.lit(end)))
        .select("window_start", "avg_price", "price_volatility", "price_range_pct")
        .orderBy("window_start")
    )


def _bucket(ts, seconds: int):
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("bigint")


def anomaly_context(star: Star, radius_minutes: int = 30, threshold: float = 10.0) -> DataFrame:
    """Every anomaly paired with its asset's bars within ``radius`` either side, bounds included.

    A range join made an equi-join: time is cut into buckets one radius wide,
    each anomaly is matched against its own and both neighbouring buckets of
    the same asset, and the exact bound is a residual filter. A hot asset is
    thereby split across as many tasks as it has buckets.
    """
    seconds = radius_minutes * 60
    times = star.dim_time.select("time_id", "window_start")
    anomalies = (
        price_anomalies(star.fact, threshold)
        .join(times, "time_id", "left")
        .where(F.col("asset_id").isNotNull() & F.col("window_start").isNotNull())
        .select(
            F.col("price_tick_id").alias("anomaly_tick_id"),
            F.col("asset_id").alias("_asset"),
            F.col("window_start").alias("anomaly_window_start"),
            F.explode(
                F.sequence(_bucket(F.col("window_start"), seconds) - 1, _bucket(F.col("window_start"), seconds) + 1)
            ).alias("_bucket"),
        )
    )
    bars = (
        star.fact.where(F.col("asset_id").isNotNull())
        .join(times, "time_id")
        .select(
            "asset_id",
            "window_start",
            "avg_price",
            "price_volatility",
            "price_range_pct",
            _bucket(F.col("window_start"), seconds).alias("_bucket"),
        )
    )
    radius = F.expr(f"INTERVAL {int(radius_minutes)} MINUTES")
    joined = anomalies.join(
        bars,
        (F.col("_asset") == F.col("asset_id"))
        & (anomalies["_bucket"] == bars["_bucket"])
        & F.col("window_start").between(F.col("anomaly_window_start") - radius, F.col("anomaly_window_start") + radius),
    )
    return joined.select(
        "anomaly_tick_id", "anomaly_window_start", "window_start", "avg_price", "price_volatility", "price_range_pct"
    )


def diagnose(star: Star, radius_minutes: int = 30, threshold: float = 10.0) -> DataFrame:
    """One diagnosis row per anomaly, comparing its volatility with the surrounding bars.

    Identical anomaly rows are diagnosed once and then repeated, so the
    context of a duplicated bar is never double counted.
    """
    times = star.dim_time.select("time_id", "window_start")
    assets = star.dim_asset.select("asset_id", "symbol")
    anomalies = (
        star.fact.where(F.col("price_range_pct") > F.lit(threshold))
        .select("price_tick_id", "asset_id", "time_id", "price_range_pct", "price_volatility")
        .groupBy("price_tick_id", "asset_id", "time_id", "price_range_pct", "price_volatility")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .join(times, "time_id", "left")
        .join(assets, "asset_id", "left")
    )
    seconds = radius_minutes * 60
    radius = F.expr(f"INTERVAL {int(radius_minutes)} MINUTES")
    probes = anomalies.where(F.col("asset_id").isNotNull() & F.col("window_start").isNotNull()).select(
        "price_tick_id",
        "asset_id",
        "time_id",
        "price_range_pct",
        "price_volatility",
        F.col("window_start").alias("_at"),
        F.explode(
            F.sequence(_bucket(F.col("window_start"), seconds) - 1, _bucket(F.col("window_start"), seconds) + 1)
        ).alias("_bucket"),
    )
    bars = (
        star.fact.where(F.col("asset_id").isNotNull())
        .join(times, "time_id")
        .select(
            F.col("asset_id").alias("_ctx_asset"),
            F.col("window_start").alias("_ctx_at"),
            F.col("price_volatility").alias("_ctx_vol"),
            _bucket(F.col("window_start"), seconds).alias("_ctx_bucket"),
        )
    )
    near = probes.join(
        bars,
        (F.col("asset_id") == F.col("_ctx_asset"))
        & (F.col("_bucket") == F.col("_ctx_bucket"))
        & F.col("_ctx_at").between(F.col("_at") - radius, F.col("_at") + radius)
        & (F.col("_ctx_at") != F.col("_at")),
    )
    key = ["price_tick_id", "asset_id", "time_id", "price_range_pct", "price_volatility"]
    stats = near.groupBy(*[F.col(k).alias(f"_s_{k}") for k in key]).agg(
        F.count(F.lit(1)).alias("context_bars"), F.avg("_ctx_vol").alias("context_avg_volatility")
    )
    joined = anomalies.join(stats, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in key], "left").select(
        *key,
        "symbol",
        "window_start",
        "_copies",
        F.coalesce(F.col("context_bars"), F.lit(0)).cast("bigint").alias("context_bars"),
        "context_avg_volatility",
    )
    ratio = F.when(F.col("context_avg_volatility") != 0, F.col("price_volatility") / F.col("context_avg_volatility"))
    sentence = F.format_string(
        "%s moved %.2f%% within the minute starting %s; volatility %s the average of %d nearby bars.",
        F.coalesce(F.col("symbol"), F.lit("unknown asset")),
        F.col("price_range_pct"),
        F.coalesce(F.date_format("window_start", "yyyy-MM-dd HH:mm 'UTC'"), F.lit("at an unknown time")),
        F.when(ratio.isNull(), F.lit("cannot be compared with"))
        .otherwise(F.format_string("is %.2f times", ratio)),
        F.col("context_bars"),
    )
    return joined.select(
        "price_tick_id",
        "symbol",
        "window_start",
        "price_range_pct",
        "context_bars",
        "context_avg_volatility",
        ratio.alias("volatility_ratio"),
        sentence.alias("diagnosis"),
        F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
