"""Validation and parsing of raw feed messages.

Trade frames arrive as ``{"stream": ..., "data": {...}}`` text from the
exchange socket; quotes arrive as polled response bodies. Both enter Spark
as ``value STRING`` next to their receipt columns. Nothing here raises on
bad input: every message gets a status, and only ``ok`` messages are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmill.functions.text import normalise_symbol
from tickmill.sources.parsing import evaluate_once, is_object, object_keys

# Members every trade event must carry; t (trade id) and T (trade time) differ only by case.
TRADE_FIELDS = ["s", "t", "p", "q", "T", "m"]

# Quote entries kept from the "Global Quote" object, with their payload names.
QUOTE_FIELDS = [
    ("01. symbol", "symbol"),
    ("05. price", "price"),
    ("06. volume", "volume"),
    ("07. latest trading day", "latest_trading_day"),
    ("08. previous close", "previous_close"),
    ("10. change percent", "change_percent"),
]

TRADE_STATUSES = ["ok", "malformed", "no_data", "not_trade", "incomplete"]
QUOTE_STATUSES = ["ok", "malformed", "throttled", "no_quote"]

# A map of strings keeps every member: text values as they are, other JSON values as
# their JSON text. It also sidesteps the t/T clash a case-insensitive struct would hit.
_DATA_SCHEMA = "struct<data: map<string,string>>"
_QUOTE_SCHEMA = "struct<`Global Quote`: map<string,string>>"
# Only the event type: the parser skips every other member without copying it,
# which matters for order-book frames many kilobytes long.
_EVENT_SCHEMA = "struct<data: struct<e: string>>"


def _trade_data(value: Column) -> Column:
    return F.from_json(value, _DATA_SCHEMA)["data"]


def with_trade_status(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the parsed ``_data`` map to raw trade frames.

    A cheap parse finds the event type first; the full member map is built
    only for trade events (and for the rare object without an event type).
    Text that is not one JSON object and nothing more is malformed.
    Each parse runs once per frame (see ``evaluate_once``).
    """
    raw = F.col(value)
    keep = frames.columns
    df = evaluate_once(frames, keep, [F.from_json(raw, _EVENT_SCHEMA)["data"].alias("_event")])
    has_obj = F.col("_event").isNotNull()
    etype = F.col("_event")["e"]
    df = evaluate_once(
        df,
        keep + ["_event"],
        [F.when(has_obj & (etype.isNull() | (etype == "trade")), _trade_data(raw)).alias("_data")],
    )
    data = F.col("_data")
    has_all = F.forall(F.array(*[F.lit(k) for k in TRADE_FIELDS]), lambda k: F.map_contains_key(data, k))
    status = (
        F.when(~is_object(raw), F.lit("malformed"))
        .when(
            has_obj & (etype == "trade") & data.isNotNull(),
            F.when(has_all, F.lit("ok")).otherwise(F.lit("incomplete")),
        )
        .when(has_obj & etype.isNotNull() & (etype != "trade"), F.lit("not_trade"))
        .when(has_obj & etype.isNull() & (F.size(data) > 0), F.lit("not_trade"))
        .when(has_obj & etype.isNull() & data.isNotNull(), F.lit("no_data"))
        .otherwise(F.lit("no_data"))
    )
    return df.withColumn("status", status).drop("_event")


def classify_trade_frames(frames: DataFrame) -> DataFrame:
    """``recv_seq, ingested_at, status`` for every frame, repeats included."""
    return with_trade_status(frames).select("recv_seq", "ingested_at", "status")


def _trade_columns(data: Column) -> list[Column]:
    def member(k: str) -> Column:
        return F.try_element_at(data, F.lit(k))

    return [
        member("s").alias("symbol"),
        member("t").try_cast("bigint").alias("trade_id"),
        member("p").alias("price"),
        member("q").alias("quantity"),
        member("T").try_cast("bigint").alias("trade_time_ms"),
        member("m").try_cast("boolean").alias("is_buyer_maker"),
    ]


def trade_columns() -> list[Column]:
    """Trade payload columns over the ``_data`` map of ``with_trade_status``."""
    return _trade_columns(F.col("_data"))


def parse_ok_trades(classified: DataFrame) -> DataFrame:
    """Trade payload of ``ok`` frames from the output of ``with_trade_status``."""
    return classified.where(F.col("status") == "ok").select("recv_seq", "ingested_at", *trade_columns())


def parse_trades(frames: DataFrame) -> DataFrame:
    """Trade payload of every ok frame; price and quantity stay text."""
    return parse_ok_trades(with_trade_status(frames))


def with_quote_status(bodies: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status`` and the parsed ``_quote`` map to polled quote responses (each parse once)."""
    raw = F.col(value)
    df = evaluate_once(
        bodies,
        bodies.columns,
        [object_keys(raw).alias("_keys"), F.from_json(raw, _QUOTE_SCHEMA)["Global Quote"].alias("_quote")],
    )
    quote = F.col("_quote")
    status = (
        F.when(F.col("_keys").isNull(), F.lit("malformed"))
        .when(
            F.array_contains(F.col("_keys"), "Note") | F.array_contains(F.col("_keys"), "Information"),
            F.lit("throttled"),
        )
        .when(quote.isNull() | (F.size(quote) == 0), F.lit("no_quote"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).drop("_keys")


def classify_quote_responses(bodies: DataFrame) -> DataFrame:
    """``poll_id, requested_symbol, ingested_at, status`` for every response."""
    return with_quote_status(bodies).select("poll_id", "requested_symbol", "ingested_at", "status")


def quote_columns() -> list[Column]:
    """Quote payload columns over the ``_quote`` map of ``with_quote_status``."""
    quote = F.col("_quote")
    return [F.try_element_at(quote, F.lit(src)).alias(dst) for src, dst in QUOTE_FIELDS]


def parse_ok_quotes(classified: DataFrame) -> DataFrame:
    """Quote payload of ``ok`` responses from the output of ``with_quote_status``."""
    return classified.where(F.col("status") == "ok").select("poll_id", "ingested_at", *quote_columns())


def parse_quotes(bodies: DataFrame) -> DataFrame:
    """Quote payload of every ok response, all values as exact text."""
    return parse_ok_quotes(with_quote_status(bodies))


def watched_symbols(watchlist: DataFrame, source: str) -> DataFrame:
    """Distinct normalised symbols of active entries for one source; blank entries drop out."""
    norm = normalise_symbol(F.col("symbol"))
    return (
        watchlist.where((F.col("source") == source) & F.col("active"))
        .select(norm.alias("_watch"))
        .where(F.col("_watch") != "")
        .distinct()
    )


def keep_symbols(parsed: DataFrame, watchlist: DataFrame, source: str = "binance") -> DataFrame:
    """Rows whose symbol, trimmed and lower-cased, is on the active watchlist of ``source``.

    A semi-join: the watchlist is a configuration table, so the planner
    broadcasts it from its measured size; symbols are not rewritten.
    """
    watched = watched_symbols(watchlist, source)
    return parsed.join(watched, normalise_symbol(F.col("symbol")) == F.col("_watch"), "left_semi")
