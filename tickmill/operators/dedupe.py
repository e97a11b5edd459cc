"""First-arrival deduplication.

A filter on ``row_number() = 1`` lets Spark plan a partial per-key limit
before the shuffle, so a key replayed many times ships one row per task, and
the winner is deterministic: earliest arrival, then the tie-breakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmill.functions.instants import parse_iso_instant
from tickmill.sources.bronze import is_json_object, scan_lines
from tickmill.sources.parsing import evaluate_once

TRADE_KEY = ["symbol", "trade_id"]
QUOTE_KEY = ["symbol", "latest_trading_day", "price"]


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``. NULL key parts are values of their own."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).drop("_arrival")


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One parsed trade per (symbol, trade_id): smallest ingested_at, then smallest recv_seq."""
    return first_per_key(trades, TRADE_KEY, [F.col("ingested_at").asc_nulls_last(), F.col("recv_seq").asc_nulls_last()])


def dedupe_quotes(quotes: DataFrame, key: list[str] = QUOTE_KEY) -> DataFrame:
    """One parsed quote per (symbol, trading day, price text): smallest ingested_at, then poll_id.

    Volume is not part of the key, so a price that comes back later the same
    day is dropped together with its newer volume.
    """
    return first_per_key(quotes, key, [F.col("ingested_at").asc_nulls_last(), F.col("poll_id").asc_nulls_last()])


def landed_order(with_path: bool = True) -> list[Column]:
    """Arrival order of landed lines: ingest instant, then line text, then file (a line landed twice)."""
    order = [parse_iso_instant(F.col("ingested_at")).asc_nulls_last(), F.col("line").asc_nulls_last()]
    return order + [F.col("file_path").asc_nulls_last()] if with_path else order


def drop_landed_replays(
    lines: DataFrame, source: str, key: list[str], keep_paths: bool = True
) -> DataFrame:
    """Landed lines of one source read with its schema, one line kept per key.

    Keeps ``line`` (and ``file_path`` with ``keep_paths``) for reporting. Rows
    with a NULL symbol are dropped first: no tick can come from them, and
    they would otherwise crowd into a single key. Without ``keep_paths`` the
    path is not shuffled: two lines equal in text carry the same payload, so
    which file wins cannot change a tick.
    """
    keep = ("file_path", "line") if keep_paths else ("line",)
    scanned = scan_lines(lines, source, keep=keep).where(F.col("symbol").isNotNull())
    return first_per_key(scanned, key, landed_order(with_path=keep_paths))


def dedupe_first(lines: DataFrame) -> DataFrame:
    """Landed lines with the first arrival of each keyed trade record, and every keyless line.

    The key is (source, symbol, trade_id) for records with a trade id; lines
    without one (quotes, blank or unreadable lines) are all kept and never shuffled.
    """
    record = F.when(
        is_json_object(F.col("line")),
        F.from_json(F.col("line"), "struct<ingested_at string, payload struct<symbol string, trade_id bigint>>"),
    )
    parsed = evaluate_once(lines, ["file_path", "line"], [record.alias("_record")])
    df = parsed.select(
        "file_path",
        "line",
        F.split(F.col("file_path"), "/", 2)[0].alias("_source"),
        F.col("_record.ingested_at").alias("ingested_at"),
        F.col("_record.payload.symbol").alias("_symbol"),
        F.col("_record.payload.trade_id").alias("_trade_id"),
    )
    keyed = first_per_key(df.where("_trade_id is not null"), ["_source", "_symbol", "_trade_id"], landed_order())
    return keyed.select("file_path", "line").union(df.where("_trade_id is null").select("file_path", "line"))


def quote_dedupe_losses(quotes: DataFrame, key: list[str] = QUOTE_KEY) -> DataFrame:
    """Quotes dropped as repeats whose volume differs from the kept quote of their key.

    The kept quote of each key comes from an aggregate, combined map-side,
    and is joined back on the key: a key repeated all weekend is then split
    by adaptive skew handling instead of landing whole in one window task.
    """
    arrival = F.struct(F.col("ingested_at"), F.col("poll_id"))
    kept = quotes.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(
        F.min_by(
            F.struct(F.col("poll_id").alias("kept_poll_id"), F.col("volume").alias("kept_volume")), arrival
        ).alias("_kept")
    )
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key]
    joined = quotes.join(kept, on, "inner")
    return joined.where(
        ~F.col("poll_id").eqNullSafe(F.col("_kept.kept_poll_id"))
        & ~F.col("volume").eqNullSafe(F.col("_kept.kept_volume"))
    ).select("poll_id", "symbol", "latest_trading_day", "price", "volume", "_kept.kept_poll_id", "_kept.kept_volume")
