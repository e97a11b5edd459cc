"""Stream-wide deduplication with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmill.streaming.sources import state_partitions


def first_arrivals(stream: DataFrame, key: list[str], arrival: list[str]) -> DataFrame:
    """The earliest row of each key so far, by the ``arrival`` columns (nulls last) and whatever order rows come in.

    Adds ``messages``, how many rows the key has had so far, and ``seen_from`` and ``seen_to``, the span of their
    ``ingested_at``. Written in update mode, a key comes out again whenever a row of it arrives; the sink must
    skip keys that it has.
    """
    rest = F.struct(*[name for name in stream.columns if name not in key])
    order = F.struct(*[part for name in arrival for part in (F.col(name).isNull(), F.col(name))])
    first = stream.groupBy(*key).agg(
        F.min_by(rest, order).alias("_first"),
        F.count("*").alias("messages"),
        F.min("ingested_at").alias("seen_from"),
        F.max("ingested_at").alias("seen_to"),
    )
    own = [name if name in key else F.col(f"_first.{name}") for name in stream.columns]
    return first.select(*own, "messages", "seen_from", "seen_to")


def start_first_arrivals(
    stream: DataFrame,
    key: list[str],
    arrival: list[str],
    output: str,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write each key once to the Parquet folder ``output``, as its earliest row when it first comes in.

    Each micro-batch overwrites its own ``batch_id`` folder, so a retried batch repeats nothing. A key with one
    message so far is new; only the others are looked up among the keys of earlier batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new = batch.where("messages = 1").select(*stream.columns)
            again = batch.where("messages > 1").select(*stream.columns)
            if batch_id:
                kinds = new.withColumn("batch_id", F.lit(0)).schema
                earlier = batch.sparkSession.read.schema(kinds).parquet(output).where(F.col("batch_id") < batch_id)
                earlier = earlier.select(*[F.col(name).alias(f"_old_{name}") for name in key])
                same = [F.col(name).eqNullSafe(F.col(f"_old_{name}")) for name in key]
                again = again.join(earlier, same, "left_anti")
            new.unionByName(again).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = first_arrivals(stream, key, arrival).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def dedupe_stream(
    stream: DataFrame, key: list[str], horizon: str | None = None, event_time: str | None = None
) -> DataFrame:
    """Suppress rows whose key was seen earlier in the stream, before or after a restart.

    Seen keys live in the state store under the query's checkpoint, so a
    restarted query remembers them. Without a ``horizon`` every key is kept
    for the life of the stream; with one, keys expire once the watermark on
    ``event_time`` passes them, which bounds the state.

    Within a micro-batch the first row of a key reaching the state store
    wins. A source that delivers each key's messages from one partition in
    arrival order (a topic keyed by symbol, or one file per trigger) makes
    that the earliest arrival.
    """
    if horizon is None:
        return stream.dropDuplicates(key)
    if event_time is None:
        raise ValueError("a horizon needs an event-time column")
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(key)
