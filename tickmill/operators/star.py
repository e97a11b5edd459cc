"""Gold star schema: staging, asset and time dimensions, and the price fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.functions.keys import surrogate_key, surrogate_key_sql
from tickmill.functions.market import asset_class, calendar_fields, range_pct

MEASURES = ["avg_price", "price_volatility", "min_price", "max_price", "total_volume", "tick_count"]


def asset_key(symbol: str = "symbol"):
    """Key of an asset: the surrogate key of its symbol."""
    return surrogate_key(symbol)


def time_key(window_start: str = "window_start"):
    """Key of a minute: the surrogate key of its UTC start."""
    return surrogate_key(window_start, timestamps=(window_start,))


def bar_key():
    """Key of a bar: the surrogate key of (symbol, minute start)."""
    return surrogate_key("symbol", "window_start", timestamps=("window_start",))


STAGING_COLUMNS = ["price_tick_id", "symbol", "window_start", "window_end", *MEASURES]


def staging_exprs() -> list[str]:
    """SQL expressions of the staging model over Silver columns."""
    key = surrogate_key_sql("symbol", "window_start", timestamps=("window_start",))
    return [f"{key} AS price_tick_id"] + [f"`{c}`" for c in STAGING_COLUMNS[1:]]


def stage(silver: DataFrame) -> DataFrame:
    """Silver bars keyed by (symbol, minute), without ``source``; no filter, no dedupe.

    A symbol-minute present in two sources keeps both rows under one key,
    which the uniqueness check reports.
    """
    return silver.selectExpr(*staging_exprs())


def surrogate_keys(silver: DataFrame) -> DataFrame:
    """Asset, time and bar keys of every Silver row."""
    return silver.select(
        "source",
        "symbol",
        "window_start",
        asset_key().alias("asset_id"),
        time_key().alias("time_id"),
        bar_key().alias("price_tick_id"),
    )


def dim_asset(staging: DataFrame) -> DataFrame:
    """One row per distinct symbol (NULL included) with key and class."""
    return (
        staging.select("symbol")
        .distinct()
        .select(asset_key().alias("asset_id"), "symbol", asset_class(F.col("symbol")).alias("asset_class"))
    )


def dim_time(staging: DataFrame) -> DataFrame:
    """One row per observed bar start (not a dense calendar) with UTC calendar fields."""
    return (
        staging.select("window_start")
        .distinct()
        .select(time_key().alias("time_id"), "window_start", *calendar_fields(F.col("window_start")))
    )


def build_fact(staging: DataFrame, assets: DataFrame, times: DataFrame) -> DataFrame:
    """Price fact at asset-minute grain with the in-bar range percentage.

    Left joins keep a bar without a dimension row, with a NULL key. No join
    hint is given: the asset dimension is tiny and the planner broadcasts it
    from its measured size, while the time dimension grows by up to 525,600
    rows a year and is joined by whatever strategy its size calls for.
    """
    return (
        staging.join(assets.select("symbol", "asset_id"), "symbol", "left")
        .join(times.select("window_start", "time_id"), "window_start", "left")
        .select(
            "price_tick_id",
            "asset_id",
            "time_id",
            *MEASURES,
            range_pct(F.col("min_price"), F.col("max_price")).alias("price_range_pct"),
        )
    )


@dataclass
class Star:
    """The four Gold relations."""

    staging: DataFrame
    dim_asset: DataFrame
    dim_time: DataFrame
    fact: DataFrame


def build_star(silver: DataFrame) -> Star:
    """Staging, both dimensions and the fact from Silver bars."""
    staging = stage(silver)
    assets = dim_asset(staging)
    times = dim_time(staging)
    return Star(staging, assets, times, build_fact(staging, assets, times))


def asset_minute_prices(star: Star) -> DataFrame:
    """The fact joined back to both dimensions: symbol, class, calendar fields and measures."""
    return (
        star.fact.join(star.dim_asset, "asset_id", "left")
        .join(star.dim_time, "time_id", "left")
        .select(
            "symbol",
            "asset_class",
            "window_start",
            "date",
            "hour",
            "minute",
            *MEASURES,
            "price_range_pct",
        )
    )


def price_anomalies(fact: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Bars whose in-bar range is strictly over ``threshold`` percent, compared unrounded."""
    return fact.where(F.col("price_range_pct") > F.lit(threshold)).select(
        "price_tick_id", "asset_id", "time_id", "price_range_pct"
    )


def cross_source_collisions(silver: DataFrame) -> DataFrame:
    """Symbol-minutes present in more than one source: they collide on the staging key."""
    return (
        silver.groupBy("symbol", "window_start")
        .agg(F.sort_array(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("n"))
        .where(F.size("sources") >= 2)
        .select("symbol", "window_start", "sources", "n", bar_key().alias("price_tick_id"))
    )
