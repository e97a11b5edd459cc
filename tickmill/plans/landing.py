"""Landing raw feed messages in the Bronze log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.operators.dedupe import QUOTE_KEY, TRADE_KEY, dedupe_quotes, dedupe_trades
from tickmill.session import new_run_dir, prepare
from tickmill.sources.bronze import (
    QUOTE_PAYLOAD,
    TRADE_PAYLOAD,
    TRADE_WRITTEN,
    ingest_fields,
    read_bronze,
    record_rejected,
    rejected_messages,
    to_bronze,
    write_bronze,
)
from tickmill.sources.feeds import (
    keep_symbols,
    parse_trades,
    quote_columns,
    trade_columns,
    with_quote_status,
    with_trade_status,
)
from tickmill.sources.ledger import not_in_ledger
from tickmill.sources.silver import Lakehouse
from tickmill.sources.tables import dealt, read_table


def _with_trade_columns(classified: DataFrame) -> DataFrame:
    return classified.select("status", "recv_seq", "ingested_at", *trade_columns())


def _with_quote_columns(classified: DataFrame) -> DataFrame:
    return classified.select("status", "poll_id", "ingested_at", *quote_columns())


@dataclass
class LandingResult:
    """Outcome of one landing run: rejected messages per status."""

    rejected: dict[str, int]


def _land(records: DataFrame, root: str, source: str, key: list[str]) -> None:
    write_bronze(not_in_ledger(records, root, source, key), root, source)


def _stage(spark: SparkSession, parsed: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write parsed messages once to the shared folder and read them back.

    Rejection counts and the landed records both come from this copy, so
    no message text is parsed twice.
    """
    path = new_run_dir(spark, name)
    parsed.write.parquet(path)
    return spark.read.parquet(path), path


def _record_rejections(spark: SparkSession, staged: DataFrame, root: str, source: str, batch: str | None) -> dict[str, int]:
    content = F.bit_xor(F.xxhash64(*staged.columns)).alias("content")
    found = staged.groupBy("status").agg(F.count(F.lit(1)).alias("messages"), content).collect()
    rejected = {r.status: int(r.messages) for r in found if r.status != "ok"}
    # Without a name, a batch is known by its messages, so that one landed again counts once.
    batch = batch or f"{sum(r.messages for r in found)}-{reduce(xor, (r.content for r in found), 0)}"
    record_rejected(spark, root, [(source, batch, status, n) for status, n in sorted(rejected.items())])
    return rejected


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def land_trades(spark: SparkSession, frames: DataFrame, watchlist: DataFrame, root: str, batch: str | None = None) -> LandingResult:
    """Validate, parse, filter to the watchlist, drop replays and append trades to Bronze.

    Rejected frames are counted per status and appended to
    ``<root>/_rejections``. A trade that landed in any earlier run is not written again. The rejections of a retried
    batch count once; ``batch`` names it, which by default is known by its messages.
    """
    prepare(spark)
    classified = with_trade_status(frames)
    staged, path = _stage(spark, _with_trade_columns(classified), "landing-trades")
    rejected = _record_rejections(spark, staged, root, "binance", batch)
    ok = staged.where(F.col("status") == "ok").drop("status")
    records = to_bronze(dedupe_trades(keep_symbols(ok, watchlist, "binance")), "binance", TRADE_PAYLOAD)
    _land(records, root, "binance", TRADE_KEY)
    _remove(spark, path)
    return LandingResult(rejected)


def land_quotes(spark: SparkSession, bodies: DataFrame, root: str, batch: str | None = None) -> LandingResult:
    """Validate, parse, drop repeated quotes (first arrival wins) and append them to Bronze."""
    prepare(spark)
    staged, path = _stage(spark, _with_quote_columns(with_quote_status(bodies)), "landing-quotes")
    rejected = _record_rejections(spark, staged, root, "alphavantage", batch)
    ok = staged.where(F.col("status") == "ok").drop("status")
    records = to_bronze(dedupe_quotes(ok), "alphavantage", QUOTE_PAYLOAD)
    _land(records, root, "alphavantage", QUOTE_KEY)
    _remove(spark, path)
    return LandingResult(rejected)


def landed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade records in Bronze, flattened: ingest folders, ingest text and payload."""
    df = read_bronze(spark, root, "binance", TRADE_WRITTEN)
    payload = [F.col(f"payload.{c}").alias(c) for c in TRADE_PAYLOAD]
    return df.select("ingest_date", "ingest_hour", "ingested_at", *payload)


def landed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote records in Bronze, flattened."""
    df = read_bronze(spark, root, "alphavantage")
    payload = [F.col(f"payload.{c}").alias(c) for c in QUOTE_PAYLOAD]
    return df.select("ingest_date", "ingest_hour", "ingested_at", *payload)


# ---- jobs over input tables -------------------------------------------------


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trades wrapped as Bronze records (source, ISO-8601 ingest time, payload)."""
    prepare(spark)
    trades = dedupe_trades(parse_trades(read_table(spark, data_dir, "trade_frames")))
    return to_bronze(trades, "binance", TRADE_PAYLOAD)


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Bronze records of ``bronze_envelope`` to an empty log and read them back."""
    prepare(spark)
    lake = Lakehouse.fresh(spark, "bronze-write")
    write_bronze(bronze_envelope(spark, data_dir), lake.bronze_root, "binance")
    return landed_trades(spark, lake.bronze_root)


def land_trade_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw trade feed in a fresh Bronze log and read the written records back."""
    prepare(spark)
    lake = Lakehouse.fresh(spark, "land-trades")
    frames = read_table(spark, data_dir, "trade_frames")
    land_trades(spark, frames, read_table(spark, data_dir, "watchlist"), lake.bronze_root)
    return landed_trades(spark, lake.bronze_root)


def land_quote_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polled quotes in a fresh Bronze log and read the written records back."""
    prepare(spark)
    lake = Lakehouse.fresh(spark, "land-quotes")
    land_quotes(spark, read_table(spark, data_dir, "quote_bodies"), lake.bronze_root)
    return landed_quotes(spark, lake.bronze_root)


def land_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds and sum the rejected messages recorded next to Bronze."""
    lake = Lakehouse.fresh(prepare(spark), "rejections")
    land_trades(spark, read_table(spark, data_dir, "trade_frames"), read_table(spark, data_dir, "watchlist"), lake.bronze_root)
    land_quotes(spark, read_table(spark, data_dir, "quote_bodies"), lake.bronze_root)
    return rejected_messages(spark, lake.bronze_root)


LANDING_CUTS = (datetime(2026, 3, 7, 12, 30, tzinfo=timezone.utc), datetime(2026, 3, 12, 18, 30, tzinfo=timezone.utc))


def _received(messages: DataFrame, number: str, cuts: tuple[datetime, ...]) -> list[DataFrame]:
    """The messages in batches cut by time of receipt, each dealt out evenly by their receipt ``number``.

    Messages without a time of receipt come last, as in one landing of everything.
    """
    at, bounds = F.col("ingested_at"), sorted(cuts)
    since = [F.lit(True), *[at >= F.lit(cut) for cut in bounds]]
    since[-1] = since[-1] | at.isNull()
    until = [*[at < F.lit(cut) for cut in bounds], F.lit(True)]
    return [dealt(messages.where(start & end), number, "ingested_at") for start, end in zip(since, until)]


def incremental_landing(spark: SparkSession, data_dir: str, cuts: tuple[datetime, ...] = LANDING_CUTS) -> DataFrame:
    """Land both feeds in successive runs, cut by time of receipt; no key lands twice over all runs."""
    lake = Lakehouse.fresh(prepare(spark), "incremental")
    root = lake.bronze_root
    frames, bodies = read_table(spark, data_dir, "trade_frames"), read_table(spark, data_dir, "quote_bodies")
    watchlist = read_table(spark, data_dir, "watchlist")
    for new_frames, new_bodies in zip(_received(frames, "recv_seq", cuts), _received(bodies, "poll_id", cuts)):
        land_trades(spark, new_frames, watchlist, root)
        land_quotes(spark, new_bodies, root)
    trades = landed_trades(spark, root).withColumn("source", F.lit("binance"))
    quotes = landed_quotes(spark, root).withColumn("source", F.lit("alphavantage"))
    columns = ["source", "ingest_date", "ingest_hour", "ingested_at", *dict.fromkeys(TRADE_PAYLOAD + QUOTE_PAYLOAD)]
    return trades.unionByName(quotes, allowMissingColumns=True).select(*columns)


def ingest_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest instant of every trade frame as ISO-8601 text, UTC day and UTC hour."""
    prepare(spark)
    frames = read_table(spark, data_dir, "trade_frames")
    return frames.select("recv_seq", *ingest_fields(frames))
