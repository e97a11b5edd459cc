"""Whole price histories of single assets from a fact stored clustered by asset.

An asset's key is a digest of its symbol, so its first hexadecimal digits spread the assets evenly over clusters. A
look-up computes the key from the symbol and reads one cluster. In it, rows are sorted by asset, which lets the scan
skip the row groups of other assets. How much of the fact each look-up had to open is written to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.functions.keys import surrogate_key_value
from tickmill.operators.star import MEASURES, Star
from tickmill.plans.gold import HISTORY_SYMBOL, publish_gold
from tickmill.session import prepare
from tickmill.sources.silver import Lakehouse, seed_silver
from tickmill.sources.tables import read_table

#: Digits of an asset's key that name its cluster: 16 clusters for each digit.
DIGITS = 1
READS_TABLE = "history_reads"


def publish_clustered(spark: SparkSession, lake: Lakehouse, silver_table: str, digits: int = DIGITS) -> Star:
    """Publish the star with its fact clustered by the first ``digits`` of the asset key; more suit a larger fact."""
    return publish_gold(spark, lake, silver_table, cluster=f"substring(asset_id, 1, {digits})")


def asset_rows(fact: DataFrame, symbol: str, digits: int = DIGITS) -> DataFrame:
    """The rows of one asset in a clustered fact."""
    key = surrogate_key_value(symbol)
    return fact.where((F.col("cluster") == key[:digits]) & (F.col("asset_id") == key))


def asset_history(st: Star, symbol: str, digits: int = DIGITS) -> DataFrame:
    """All published bars of one asset, over all time; none if the asset dimension lacks the symbol."""
    known = st.dim_asset.where(F.col("symbol") == F.lit(symbol)).select("asset_id")
    return (
        asset_rows(st.fact, symbol, digits)
        .join(known, "asset_id", "left_semi")
        .join(st.dim_time.select("time_id", "window_start"), "time_id", "left")
        .select("window_start", "price_tick_id", *MEASURES, "price_range_pct")
    )


def read_share(fact: DataFrame, symbol: str, digits: int = DIGITS) -> DataFrame:
    """One row: files and bytes of the fact that a look-up of ``symbol`` opens, and those that it skips."""
    spark = fact.sparkSession
    every, opened = fact.inputFiles(), asset_rows(fact, symbol, digits).inputFiles()
    if not every:
        return spark.createDataFrame([(symbol, 0, 0, 0, 0)], "symbol string, files_read long, files_skipped long, bytes_read long, bytes_skipped long")
    names = spark.createDataFrame([(path,) for path in opened], "opened string")
    # Only names and sizes are read. A file is known by its cluster and name, as the lists write paths in two ways.
    sizes = spark.read.format("binaryFile").load(every).select("path", "length")
    in_cluster = "[^/]+/[^/]+$"
    name = F.regexp_extract("path", in_cluster, 0)
    found = sizes.join(names.select(F.regexp_extract("opened", in_cluster, 0).alias("name")), name == F.col("name"), "left")
    read = F.col("name").isNotNull()
    return found.agg(
        F.lit(symbol).alias("symbol"),
        F.count_if(read).alias("files_read"),
        F.count_if(~read).alias("files_skipped"),
        F.coalesce(F.sum(F.when(read, F.col("length"))), F.lit(0)).alias("bytes_read"),
        F.coalesce(F.sum(F.when(~read, F.col("length"))), F.lit(0)).alias("bytes_skipped"),
    )


def asset_history_clustered(spark: SparkSession, data_dir: str, symbol: str = HISTORY_SYMBOL) -> DataFrame:
    """Publish the star with a clustered fact, read one asset's whole history and record how much the read skipped."""
    lake = Lakehouse.fresh(prepare(spark), "history")
    seed_silver(spark, lake.silver_table, read_table(spark, data_dir, "minute_bars"))
    st = publish_clustered(spark, lake, lake.silver_table)
    read_share(st.fact, symbol).write.mode("append").saveAsTable(lake.audit(READS_TABLE))
    return asset_history(st, symbol)
