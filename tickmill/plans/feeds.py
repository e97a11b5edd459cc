"""Jobs over the raw feeds: validation, parsing, deduplication and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.functions.keys import dedupe_key as key_text
from tickmill.operators import analytics
from tickmill.operators.dedupe import QUOTE_KEY, TRADE_KEY, dedupe_quotes as _dedupe_quotes
from tickmill.operators.dedupe import dedupe_trades as _dedupe_trades
from tickmill.operators.dedupe import quote_dedupe_losses as _quote_dedupe_losses
from tickmill.operators.missing import missing_trades as _missing_trades
from tickmill.session import prepare
from tickmill.sources import feeds
from tickmill.sources.tables import read_table


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "trade_frames")


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "quote_bodies")


def classify_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every raw trade frame: ok, malformed, no_data, not_trade or incomplete."""
    return feeds.classify_trade_frames(_frames(spark, data_dir))


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade payload of every ok frame, price and quantity as untouched text."""
    return feeds.parse_trades(_frames(spark, data_dir))


def classify_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every polled quote response: ok, malformed, throttled or no_quote."""
    return feeds.classify_quote_responses(_bodies(spark, data_dir))


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote payload of every ok response, as text."""
    return feeds.parse_quotes(_bodies(spark, data_dir))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trades whose symbol is on the active trade watchlist (trimmed, lower-cased match)."""
    trades = feeds.parse_trades(_frames(spark, data_dir))
    return feeds.keep_symbols(trades, read_table(spark, data_dir, "watchlist"), "binance")


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trades without replays: first arrival per (symbol, trade_id)."""
    return _dedupe_trades(feeds.parse_trades(_frames(spark, data_dir)))


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed quotes without repeats: first arrival per (symbol, trading day, price text)."""
    return _dedupe_quotes(feeds.parse_quotes(_bodies(spark, data_dir)))


def dedupe_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colon-joined dedupe key of every parsed trade and quote."""
    trades = feeds.parse_trades(_frames(spark, data_dir)).select(
        F.lit("binance").alias("source"), F.col("recv_seq").alias("row_id"), key_text(*TRADE_KEY).alias("dedupe_key")
    )
    quotes = feeds.parse_quotes(_bodies(spark, data_dir)).select(
        F.lit("alphavantage").alias("source"),
        F.col("poll_id").alias("row_id"),
        key_text(*QUOTE_KEY).alias("dedupe_key"),
    )
    return trades.unionByName(quotes)


def feed_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages per source, UTC ingest hour and validation status."""
    return analytics.feed_status_counts(
        feeds.with_trade_status(_frames(spark, data_dir)), feeds.with_quote_status(_bodies(spark, data_dir))
    )


def trade_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-least-once replays per symbol and trade day."""
    return analytics.trade_replay_audit(feeds.parse_trades(_frames(spark, data_dir)))


def missing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of trade ids per symbol that the feed never delivered, to fetch them again."""
    return _missing_trades(feeds.parse_trades(_frames(spark, data_dir)))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trade ids per symbol and trade day."""
    return analytics.approx_distinct_trades(feeds.parse_trades(_frames(spark, data_dir)))


def ingest_lag_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delay statistics of deduplicated trades per symbol."""
    return analytics.ingest_lag_by_symbol(_dedupe_trades(feeds.parse_trades(_frames(spark, data_dir))))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail ingest delay per symbol."""
    return analytics.ingest_lag_quantiles(_dedupe_trades(feeds.parse_trades(_frames(spark, data_dir))))


def busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten symbols by deduplicated trades."""
    return analytics.busiest_symbols(_dedupe_trades(feeds.parse_trades(_frames(spark, data_dir))))


def quote_dedupe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes dropped as repeats although their volume differed from the kept quote."""
    return _quote_dedupe_losses(feeds.parse_quotes(_bodies(spark, data_dir)))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages and last arrival for each active watchlist symbol."""
    return analytics.watchlist_coverage(
        read_table(prepare(spark), data_dir, "watchlist"),
        feeds.parse_trades(_frames(spark, data_dir)),
        feeds.parse_quotes(_bodies(spark, data_dir)),
    )
