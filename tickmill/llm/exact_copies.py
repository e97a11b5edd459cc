"""Exact deduplication of whole texts that holds up when one text makes up much of the corpus.

Copies are combined in three steps, each comparing the full content:

1. every task combines the copies it holds (the partial aggregate of the first grouping);
2. the task winners of a text are merged within salted groups, so no task gathers a frequent text alone;
3. the few salt winners of a text are combined into one global winner.

Rows then look up their winner by the SHA-256 of their text in a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row. The row with the largest
    ``doc_id`` stays. A null text counts as empty. Null ids are smaller than any other; among rows that tie on
    the largest id exactly one is ``kept``. Other columns are ignored. No step depends on the order of the rows or
    on how the table is split.
    """
    rows = docs.select(
        F.col("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    ).withColumn("digest", F.xxhash64("text"))
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("top"), F.count("*").alias("n"))
    winners = (
        salted.groupBy("digest", "text")
        .agg(F.max("top").alias("keep_id"), F.sum("n").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(winners, "text_sha256")
    top = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Rows that share the winning id and the text cannot be told apart, so they are made anew from their number.
    tied = (
        members.where(top & (F.col("group_size") > 1))
        .groupBy("text_sha256", "keep_id", "group_size")
        .agg(F.count("*").alias("ties"))
        .where("ties > 1")
    )
    same = tied.select(
        F.col("keep_id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.explode(F.transform(F.sequence(F.lit(1), "ties"), lambda number: number == 1)).alias("kept"),
        "text_sha256",
    )
    others = members.join(tied.select("text_sha256", "ties"), "text_sha256", "left").where(~top | F.col("ties").isNull())
    return others.select("doc_id", "keep_id", "group_size", top.alias("kept"), "text_sha256").unionByName(same)
