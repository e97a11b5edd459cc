"""Intermediate results of long jobs, written to the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Removes the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(step: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write a step to ``path``, a new folder that all executors share, and return it as read from there.

    Later steps start from these files, so a lost executor costs only tasks of the current step, and the
    shuffle files of the step are removed at once.
    """
    spark = step.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        step.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(step.schema).parquet(path)


def written_in_parts(rows: DataFrame, by: str, step: Callable[[DataFrame], DataFrame], path: str, parts: int = 4) -> DataFrame:
    """Write ``step`` of ``rows`` to ``path`` and return it as read from there, one part of the rows after another.

    Parts are taken by the long column ``by``. Shuffle files of only one part take up disk at a time.
    """
    for part in range(parts):
        done = written(step(rows.where(F.pmod(by, F.lit(parts)) == part)), f"{path}/{part}")
    return rows.sparkSession.read.schema(done.schema).parquet(*[f"{path}/{part}" for part in range(parts)])


def remove_steps(rows: DataFrame, path: str) -> None:
    """Delete the folder ``path`` of finished steps, which the calling job made itself in this run."""
    context = rows.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(rows: DataFrame, path: str, name: str = "row_no") -> DataFrame:
    """Write ``rows`` with their places as column ``name`` to ``path`` and return them as read from there.

    How a table is split, and so the number of a row, can change whenever it is read again, for instance with the
    number of live executors. Steps that find rows again by number must all read the same written numbers. The rows
    hold whole texts, so they are compressed more than other steps.
    """
    return written(rows.withColumn(name, F.monotonically_increasing_id()), path, "zstd")
