"""Ledger of landed keys: the dedupe keys of all Bronze records, so that a landing run never reads the log again.

The keys lie in a table bucketed by key, so a join with a new batch moves only the batch. The ledger also knows which
Bronze files it has taken in. Before each run it reads the files added since, its own of the last run included. So a
run that stopped between landing and entering keys, or another writer, leaves no gap.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.sources.bronze import PAYLOAD_SCHEMAS

#: Files into which each run's keys are divided. A ledger keeps the number it began with.
BUCKETS = 32


def key_text(key: list[str], within: str = "") -> Column:
    """One text for all parts of a key; parts that are null are left out, as JSON does."""
    return F.to_json(F.struct(*[F.col(f"{within}{name}").alias(name) for name in key]))


def _bronze_files(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    """The paths of all files of one source; their content is not read. None if nothing has landed."""
    try:
        return spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{source}").select("path")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _ledger_table(spark: SparkSession, root: str, source: str, name: str, column: str, buckets: int) -> str:
    table = f"default.landed_{name}_{md5(f'{root}/{source}'.encode()).hexdigest()}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({column} string) USING parquet "
        f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS LOCATION '{root.rstrip('/')}/_ledger/{source}/{name}'"
    )
    return table


def landed_keys(spark: SparkSession, root: str, source: str, key: list[str], buckets: int = BUCKETS) -> DataFrame:
    """The ``landed_key`` of every record in Bronze, after taking in the files that the ledger does not know yet."""
    keys = _ledger_table(spark, root, source, "keys", "landed_key", buckets)
    files = _ledger_table(spark, root, source, "files", "path", 1)
    there = _bronze_files(spark, root, source)
    if there is not None:
        # As many paths as files were added since the last run.
        new = [row.path for row in there.join(spark.table(files), "path", "left_anti").collect()]
        if new:
            members = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMAS[source].fields if f.name in key)
            records = spark.read.schema(f"payload struct<{members}>").json(new)
            records.select(key_text(key, "payload.").alias("landed_key")).repartition(buckets, "landed_key").write.insertInto(keys)
            spark.createDataFrame([(path,) for path in new], "path string").coalesce(1).write.insertInto(files)
    return spark.table(keys)


def not_in_ledger(records: DataFrame, root: str, source: str, key: list[str]) -> DataFrame:
    """Bronze records whose key no earlier run has landed, however long ago."""
    landed = landed_keys(records.sparkSession, root, source, key)
    return records.withColumn("landed_key", key_text(key, "payload.")).join(landed, "landed_key", "left_anti").drop("landed_key")
