"""Reports over bars, the star and the feeds.

Per-symbol time-series work is split by day: one symbol may carry a large
share of all bars, and no task should have to hold a symbol's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.functions.instants import epoch_millis_to_timestamp, parse_iso_instant, timestamp_to_epoch_millis
from tickmill.functions.numbers import parse_number
from tickmill.functions.text import normalise_symbol

_DAY = 86400


def _day(ts_seconds):
    return F.floor(ts_seconds / F.lit(_DAY)).cast("bigint")


def moving_averages(bars: DataFrame, spans_minutes: dict[str, int] | None = None) -> DataFrame:
    """Time-ranged rolling means of ``avg_price`` per source and symbol.

    ``ma_<n>m`` averages non-NULL prices of bars starting in ``[t - (n-1) min, t]``.
    Bars are grouped by day; each bar near the end of a day is also copied
    into the next day as look-back only, so each window partition holds at
    most one day of one symbol and every frame is still complete.
    """
    spans = spans_minutes or {"ma_5m": 5, "ma_15m": 15}
    reach = (max(spans.values()) - 1) * 60
    secs = F.unix_seconds("window_start")
    base = bars.select("source", "symbol", "window_start", "avg_price", secs.alias("_t"))
    own = base.withColumn("_day", _day(F.col("_t"))).withColumn("_own", F.lit(True))
    halo = (
        base.withColumn("_day", _day(F.col("_t") + F.lit(reach)))
        .where(F.col("_day") != _day(F.col("_t")))
        .withColumn("_own", F.lit(False))
    )
    w = Window.partitionBy("source", "symbol", "_day").orderBy("_t")
    out = own.unionByName(halo)
    for name, minutes in spans.items():
        out = out.withColumn(name, F.avg("avg_price").over(w.rangeBetween(-(minutes - 1) * 60, 0)))
    return out.where("_own").select("source", "symbol", "window_start", "avg_price", *spans.keys())


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Runs of missing minutes between consecutive bars of each source and symbol.

    Gaps inside a day come from a per-day window; for the first bar of each
    day, the predecessor is the last bar of the latest earlier day, found on a
    table of per-day first and last bars (one row per symbol-day).
    """
    secs = F.unix_seconds("window_start")
    base = bars.select("source", "symbol", "window_start", _day(secs).alias("_day")).where(
        F.col("window_start").isNotNull()
    )
    w = Window.partitionBy("source", "symbol", "_day").orderBy("window_start")
    inner = base.withColumn("_prev", F.lag("window_start").over(w)).where(F.col("_prev").isNotNull())
    days = base.groupBy("source", "symbol", "_day").agg(
        F.min("window_start").alias("_first"), F.max("window_start").alias("_last")
    )
    dw = Window.partitionBy("source", "symbol").orderBy("_day")
    across = days.withColumn("_prev", F.lag("_last").over(dw)).where(F.col("_prev").isNotNull()).select(
        "source", "symbol", F.col("_first").alias("window_start"), "_prev"
    )
    pairs = inner.select("source", "symbol", "window_start", "_prev").unionByName(across)
    minute = F.expr("INTERVAL 1 MINUTE")
    gap_minutes = ((F.unix_seconds("window_start") - F.unix_seconds("_prev")) / 60).cast("bigint") - 1
    return pairs.where(F.col("window_start") > F.col("_prev") + minute).select(
        "source",
        "symbol",
        (F.col("_prev") + minute).alias("gap_start"),
        (F.col("window_start") - minute).alias("gap_end"),
        gap_minutes.alias("missing_minutes"),
    )


def daily_asset_summary(prices: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per symbol and UTC day: bars, ticks, price extremes and anomalies (volumes are not summed)."""
    return prices.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("tick_count").cast("bigint").alias("ticks"),
        F.min("min_price").alias("low"),
        F.max("max_price").alias("high"),
        F.count_if(F.col("price_range_pct") > F.lit(threshold)).alias("anomalies"),
    )


def anomaly_rate_by_asset(prices: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Share of each asset's bars flagged as anomalies."""
    return (
        prices.groupBy("symbol", "asset_class")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("price_range_pct") > F.lit(threshold)).alias("anomalies"),
        )
        .withColumn("rate", F.col("anomalies").cast("double") / F.col("bars"))
    )


def range_pct_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the in-bar range per symbol (mergeable sketches)."""
    q = F.percentile_approx("price_range_pct", [0.5, 0.9, 0.99], accuracy)
    return (
        prices.where(F.col("price_range_pct").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
        .select("symbol", "bars", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def with_ingest_lag(trades: DataFrame) -> DataFrame:
    """Deduplicated trades with ``lag_ms``: ingest instant minus trade time, in milliseconds."""
    return trades.where(F.col("symbol").isNotNull() & F.col("trade_time_ms").isNotNull()).withColumn(
        "lag_ms", timestamp_to_epoch_millis(F.col("ingested_at")) - F.col("trade_time_ms")
    )


def ingest_lag_by_symbol(trades: DataFrame, late_ms: int = 60000) -> DataFrame:
    """Per symbol: trades and min, max and mean ingest lag, and trades later than ``late_ms``."""
    return with_ingest_lag(trades).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
        F.count_if(F.col("lag_ms") > F.lit(late_ms)).alias("late_trades"),
    )


def ingest_lag_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile ingest lag per symbol."""
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (
        with_ingest_lag(trades)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
        .select("symbol", "trades", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p99_lag_ms"))
    )


def _trade_date():
    return F.to_date(epoch_millis_to_timestamp(F.col("trade_time_ms"))).alias("trade_date")


def trade_replay_audit(trades: DataFrame) -> DataFrame:
    """Frames, distinct trade ids and replays per symbol and trade day (NULLs are groups)."""
    return (
        trades.groupBy("symbol", _trade_date())
        .agg(F.count(F.lit(1)).alias("frames"), F.count_distinct("trade_id").alias("distinct_trades"))
        .withColumn("replays", F.col("frames") - F.col("distinct_trades"))
    )


def approx_distinct_trades(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Frames and an HyperLogLog estimate of distinct trade ids per symbol and trade day."""
    return trades.groupBy("symbol", _trade_date()).agg(
        F.count(F.lit(1)).alias("frames"), F.approx_count_distinct("trade_id", rsd).alias("approx_trades")
    )


def busiest_symbols(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with most deduplicated trades, ranked; ties by symbol."""
    per_symbol = (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum(parse_number(F.col("quantity"))).alias("quantity_sum"))
    )
    top = per_symbol.orderBy(F.col("trades").desc(), F.col("symbol").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("trades").desc(), F.col("symbol").asc()))
    return top.select(rank.cast("int").alias("rank"), "symbol", "trades", "quantity_sum")


def feed_status_counts(trade_status: DataFrame, quote_status: DataFrame) -> DataFrame:
    """Messages per source, UTC ingest hour and validation status."""
    both = trade_status.select(F.lit("binance").alias("source"), "ingested_at", "status").unionByName(
        quote_status.select(F.lit("alphavantage").alias("source"), "ingested_at", "status")
    )
    return both.groupBy("source", F.date_trunc("hour", "ingested_at").alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )


def watchlist_coverage(watchlist: DataFrame, trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Messages delivered and last arrival for each active watchlist symbol (normalised)."""
    watched = (
        watchlist.where(F.col("active"))
        .select("source", normalise_symbol(F.col("symbol")).alias("symbol"))
        .where(F.col("symbol") != "")
        .distinct()
    )

    def seen(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(normalise_symbol(F.col("symbol")).alias("symbol"), "ingested_at")
            .where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("ingested_at").alias("last_seen"))
            .withColumn("source", F.lit(source))
        )

    delivered = seen(trades, "binance").unionByName(seen(quotes, "alphavantage"))
    return watched.join(delivered, ["source", "symbol"], "left").select(
        "source", "symbol", F.coalesce(F.col("messages"), F.lit(0)).alias("messages"), "last_seen"
    )


def late_tick_report(kept_lines: DataFrame) -> DataFrame:
    """Bars that received trades landing in a later hourly file than their own minute.

    ``kept_lines`` are scanned trade lines after the replay drop, with ``file_path``.
    """
    seg = F.split(F.col("file_path"), "/")
    hour_text = F.regexp_extract(F.try_element_at(seg, F.lit(3)), r"^([0-9]{2})\.jsonl$", 1)
    file_hour = F.try_to_timestamp(
        F.concat(F.try_element_at(seg, F.lit(2)), F.lit(" "), hour_text), F.lit("yyyy-MM-dd HH")
    )
    event = epoch_millis_to_timestamp(F.col("trade_time_ms"))
    ticks = kept_lines.where(F.col("symbol").isNotNull() & F.col("trade_time_ms").isNotNull()).select(
        "symbol",
        F.date_trunc("minute", event).alias("window_start"),
        (file_hour > F.date_trunc("hour", event)).alias("_late"),
        (timestamp_to_epoch_millis(parse_iso_instant(F.col("ingested_at"))) - F.col("trade_time_ms")).alias("_lag"),
    )
    return (
        ticks.where(F.col("_late") & F.col("window_start").isNotNull())
        .groupBy("symbol", "window_start")
        .agg(F.count(F.lit(1)).alias("late_ticks"), F.max("_lag").alias("max_lag_ms"))
    )


_BAR_MEASURES = ["avg_price", "price_volatility", "min_price", "max_price", "total_volume", "tick_count"]


def _same(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    close = (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return both_null | (a.isNotNull() & b.isNotNull() & close)


def silver_refresh_diff(old: DataFrame, new: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Bars a refresh would add, remove or change, keyed by (symbol, window_start)."""
    o = old.select("symbol", "window_start", *[F.col(m).alias(f"o_{m}") for m in _BAR_MEASURES])
    o = o.withColumn("_o", F.lit(True))
    n = new.select(
        F.col("symbol").alias("n_symbol"),
        F.col("window_start").alias("n_window_start"),
        *[F.col(m).alias(f"n_{m}") for m in _BAR_MEASURES],
    ).withColumn("_n", F.lit(True))
    j = o.join(
        n,
        F.col("symbol").eqNullSafe(F.col("n_symbol")) & F.col("window_start").eqNullSafe(F.col("n_window_start")),
        "full_outer",
    )
    same = None
    for m in _BAR_MEASURES:
        s = _same(F.col(f"o_{m}"), F.col(f"n_{m}"), rel)
        same = s if same is None else same & s
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(
        F.coalesce(F.col("symbol"), F.col("n_symbol")).alias("symbol"),
        F.when(F.col("_o").isNull(), F.col("n_window_start")).otherwise(F.col("window_start")).alias("window_start"),
        change.alias("change"),
        F.col("o_tick_count").alias("old_tick_count"),
        F.col("n_tick_count").alias("new_tick_count"),
    ).where(F.col("change").isNotNull())
