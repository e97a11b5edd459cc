"""Parquet input tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw message tables: every row is parsed from JSON text, so the parse should
# use every core even when the table arrives as one large file.
MESSAGE_TABLES = {"trade_frames", "quote_bodies", "landed_lines"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; raw message tables are spread over the cores."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in MESSAGE_TABLES else df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, a new shared folder, and read it back, so that joins are planned from its real size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session has cores.

    A large table in many files is left alone; a table that lands as a few
    big row groups would otherwise be parsed by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """Deal rows out evenly by a hash of the columns ``by``, which should tell rows apart.

    For messages that take long to parse and may lie in a few of the files: a batch cut by time of receipt from a
    table kept in that order would otherwise be left to the few tasks that read its files.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *by)
