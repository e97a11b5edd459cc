"""Streaming sources: folders of finished message files read in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files dropped into ``folder`` as a stream, oldest first.

    Only finished files should be placed there: a file source does not
    re-read a file that grows. ``files_per_trigger`` bounds each micro-batch.
    """
    # By default, files dated a week before the newest one would be skipped without a word.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, for large key sets.

    Takes effect for queries started afterwards; a checkpoint keeps the
    provider it was first run with.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stateful query with ``n`` state partitions (kept by its checkpoint from then on).

    The session's shuffle-partition setting is restored once the query has
    started; ``None`` leaves the session setting in force.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
