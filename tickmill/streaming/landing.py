"""Continuous landing of feed messages in the Bronze log.

The streaming plan deals messages out evenly, whatever files they come in. It validates and parses them and keeps
one row of state per key: its earliest arrival. Rejected messages take part as one key per status, whose message count
is their total so far. ``foreachBatch`` records these totals and appends new keys to Bronze. It first looks for them in
every ingest hour in which a message of the key has come in, so a retried batch or an earlier message that turns up
late lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmill.functions.instants import ingest_date_text, ingest_hour_text
from tickmill.functions.text import normalise_symbol
from tickmill.operators.dedupe import QUOTE_KEY, TRADE_KEY
from tickmill.sources.bronze import (
    QUOTE_PAYLOAD,
    TRADE_PAYLOAD,
    not_yet_landed,
    read_bronze_hours,
    record_rejected,
    to_bronze,
    write_bronze,
)
from tickmill.sources.feeds import quote_columns, trade_columns, watched_symbols, with_quote_status, with_trade_status
from tickmill.sources.tables import dealt
from tickmill.streaming.dedupe import first_arrivals
from tickmill.streaming.sources import state_partitions

def _ok() -> Column:
    return F.col("status") == "ok"


def _arrivals(parsed: DataFrame, key: list[str], arrival: list[str]) -> DataFrame:
    """First arrivals of accepted messages by ``key``, and of rejected ones by ``status`` alone."""
    keyed = parsed.withColumns({name: F.when(_ok(), F.col(name)) for name in key})
    return first_arrivals(keyed, ["status", *key], arrival)


def trade_landing_plan(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Streaming plan of trades to land: watched and first of their key, with the rejected frames per status."""
    even = dealt(frames, "recv_seq", "ingested_at")
    parsed = with_trade_status(even).select("status", "recv_seq", "ingested_at", *trade_columns())
    on_list = normalise_symbol(F.col("symbol")) == F.col("_watch")
    listed = parsed.join(watched_symbols(watchlist, "binance"), on_list, "left")
    return _arrivals(listed.where(~_ok() | F.col("_watch").isNotNull()).drop("_watch"), TRADE_KEY, ["ingested_at", "recv_seq"])


def quote_landing_plan(bodies: DataFrame) -> DataFrame:
    """Streaming plan of quotes to land: first of their key, with the rejected responses per status."""
    even = dealt(bodies, "poll_id", "ingested_at")
    parsed = with_quote_status(even).select("status", "poll_id", "ingested_at", *quote_columns())
    return _arrivals(parsed, QUOTE_KEY, ["ingested_at", "poll_id"])


def _hours(batch: DataFrame) -> list[str]:
    """The ingest hours in which any message of the batch's keys has come in."""
    hour = F.expr("INTERVAL 1 HOUR")
    span = F.sequence(F.date_trunc("hour", "seen_from"), F.date_trunc("hour", "seen_to"), hour)
    at = F.explode(F.concat(F.array("ingested_at"), F.coalesce(span, F.array().cast("array<timestamp>"))))
    text = F.concat_ws(" ", ingest_date_text(F.col("at")), ingest_hour_text(F.col("at")))
    return [row.hour for row in batch.select(at.alias("at")).select(text.alias("hour")).distinct().collect()]


def _lander(root: str, source: str, payload: list[str], key: list[str], stream: str):
    """Lands micro-batches of the stream named ``stream``, under which its rejections are recorded."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is used several times; caching it keeps the stateful plan from running again.
        batch.persist()
        try:
            rejected = batch.where(~_ok()).select("status", "messages").collect()
            if rejected:
                record_rejected(spark, root, [(source, stream, row.status, row.messages) for row in rejected])
            accepted = batch.where(_ok())
            hours = _hours(accepted)
            if hours:
                records = to_bronze(accepted, source, payload)
                landed = read_bronze_hours(spark, root, source, hours)
                write_bronze(not_yet_landed(records, landed, key), root, source)
        finally:
            batch.unpersist()

    return land


def _start(
    plan: DataFrame, land, checkpoint: str, name: str, available_now: bool, partitions: int | None
) -> StreamingQuery:
    writer = plan.writeStream.outputMode("update").foreachBatch(land).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(plan.sparkSession, partitions):
        return writer.start()


def start_trade_landing(
    frames: DataFrame,
    watchlist: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Land a stream of raw trade frames in Bronze under ``root``; ``partitions`` sizes the key state."""
    plan = trade_landing_plan(frames, watchlist)
    lander = _lander(root, "binance", TRADE_PAYLOAD, TRADE_KEY, checkpoint)
    return _start(plan, lander, checkpoint, "land_trades", available_now, partitions)


def start_quote_landing(
    bodies: DataFrame, root: str, checkpoint: str, available_now: bool = False, partitions: int | None = None
) -> StreamingQuery:
    """Land a stream of polled quote responses in Bronze under ``root``; ``partitions`` sizes the key state."""
    plan = quote_landing_plan(bodies)
    lander = _lander(root, "alphavantage", QUOTE_PAYLOAD, QUOTE_KEY, checkpoint)
    return _start(plan, lander, checkpoint, "land_quotes", available_now, partitions)
