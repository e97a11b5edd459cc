"""Trade bars maintained from a stream of landed Bronze lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmill.functions.instants import epoch_millis_to_timestamp
from tickmill.functions.numbers import parse_number
from tickmill.operators.bars import BAR_WIDTH, SILVER_COLUMNS, bar_measures
from tickmill.operators.dedupe import TRADE_KEY
from tickmill.operators.ticks import trade_ticks
from tickmill.sources.bronze import scan_lines
from tickmill.streaming.dedupe import dedupe_stream
from tickmill.streaming.sources import state_partitions


def _bars(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(F.window("event_time", BAR_WIDTH).alias("window"), "symbol").agg(*bar_measures("sum"))


def _flatten(bars: DataFrame) -> DataFrame:
    return bars.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        "avg_price",
        "price_volatility",
        "min_price",
        "max_price",
        "total_volume",
        "tick_count",
        F.lit("binance").alias("source"),
    )


def trade_bar_plan(lines: DataFrame) -> DataFrame:
    """Streaming bars of landed trade lines; replays are dropped across the whole stream.

    No watermark: a late tick updates its bar, however late. The price is
    state for every bar ever seen, which RocksDB keeps off the heap.
    """
    scanned = scan_lines(lines, "binance").where(F.col("symbol").isNotNull())
    ticks = trade_ticks(dedupe_stream(scanned, TRADE_KEY)).where(F.col("event_time").isNotNull())
    return _flatten(_bars(ticks))


def start_bar_maintenance(
    lines: DataFrame, changes: str, checkpoint: str, available_now: bool = False, partitions: int | None = None
) -> StreamingQuery:
    """Keep bars current: each micro-batch appends the bars it changed to a change log.

    Each batch writes its own ``batch_id`` folder with overwrite, so a
    retried batch replaces its earlier attempt. ``current_bars`` reads the
    latest version of every bar.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes.rstrip('/')}/batch_id={batch_id}")

    writer = (
        trade_bar_plan(lines)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName("trade_bars")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(lines.sparkSession, partitions):
        return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol", "window_start").orderBy(F.col("batch_id").desc())
    return log.withColumn("_v", F.row_number().over(w)).where("_v = 1")


def _snapshot_upto(spark: SparkSession, snapshots: str) -> int | None:
    """Batch id covered by the newest snapshot, or None when there is none yet."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(snapshots)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    marks = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [int(m.split("=", 1)[1]) for m in marks if m.startswith("upto=")]
    return max(done) if done else None


def current_bars(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    """The latest version of every bar: the newest snapshot, if any, then only the batches after it."""
    log = spark.read.parquet(changes)
    upto = _snapshot_upto(spark, snapshots) if snapshots else None
    if upto is not None:
        snap = spark.read.parquet(f"{snapshots.rstrip('/')}/upto={upto}").withColumn("batch_id", F.lit(upto))
        log = snap.unionByName(log.where(F.col("batch_id") > upto).select(*snap.columns))
    return _latest(log).select(*SILVER_COLUMNS)


def compact_bars(spark: SparkSession, changes: str, snapshots: str) -> int:
    """Write the current bars as a snapshot covering every batch so far; returns that batch id.

    Readers then skip all change folders up to it. Change folders are left in
    place; removing them is a retention decision for the operator.
    """
    log = spark.read.parquet(changes)
    upto = log.agg(F.max("batch_id")).first()[0]
    current_bars(spark, changes, snapshots).write.mode("overwrite").parquet(
        f"{snapshots.rstrip('/')}/upto={int(upto)}"
    )
    return int(upto)


def watermarked_bar_plan(lines: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Bars emitted once final: ticks later than ``lateness`` behind the newest event time are dropped.

    Replays are dropped while their trade time is within the watermark, so
    all state stays bounded by the lateness.
    """
    scanned = (
        scan_lines(lines, "binance")
        .where(F.col("symbol").isNotNull())
        .withColumn("event_time", epoch_millis_to_timestamp(F.col("trade_time_ms")))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
    )
    ticks = scanned.dropDuplicatesWithinWatermark(TRADE_KEY).select(
        "event_time",
        "symbol",
        parse_number(F.col("price")).alias("price"),
        parse_number(F.col("quantity")).alias("quantity"),
    )
    return _flatten(_bars(ticks))


def start_watermarked_bars(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append final bars to a Parquet folder; the file sink's log makes output exactly once."""
    writer = (
        watermarked_bar_plan(lines, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .queryName("final_trade_bars")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(lines.sparkSession, partitions):
        return writer.start()
