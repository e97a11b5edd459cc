"""Removal of lines that many documents share, with the line counts kept as levelled sorted runs.

Batches of documents arrive one after another. Each batch is reduced to its distinct line digests with the
number of documents that hold them. A merge anti-join against the stored runs drops the digests already known
to be frequent, and the rest is stored as a new sorted run. Once a level holds ``fanout`` runs they are merged
into one run of the next level, so a digest lives in a logarithmic number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.llm.steps import written
from tickmill.session import new_run_dir

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGEST = ["digest", "check"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer blanks, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_digests(text: Column) -> Column:
    """One (digest, check) pair of 96 bits for each line, null where the key is blank."""

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(key != "", F.struct(F.xxhash64(key).alias("digest"), F.hash(key).alias("check")))

    return F.transform(text_lines(text), digest)


class LineRuns:
    """Levelled sorted runs of line digests under ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str, min_docs: int = 10, fanout: int = 4):
        self.spark, self.root, self.min_docs, self.fanout = spark, root, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/level-{level}/run-{self.written}"
        self.written += 1
        counts.repartitionByRange(*DIGEST).sortWithinPartitions(*DIGEST).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy(*DIGEST).agg(F.sum("n_docs").alias("n_docs"))

    def counts(self) -> DataFrame:
        """Digests of all runs with the documents counted so far (at least ``min_docs`` once frequent)."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "digest long, check int, n_docs long")
        return self._merged(paths)

    def frequent(self) -> DataFrame:
        """Digests of lines found in at least ``min_docs`` documents."""
        return self.counts().where(F.col("n_docs") >= self.min_docs).select(*DIGEST)

    def add(self, batch: DataFrame) -> None:
        """Store a batch of ``digest, check, n_docs`` as a new run, then merge full levels."""
        if self.written:
            batch = batch.join(self.frequent().hint("merge"), DIGEST, "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def row_key() -> Column:
    """Stands for a row's content: equal rows share a key and so the same decisions."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.hash("text", "doc_id").alias("b"))


def digested(docs: DataFrame) -> DataFrame:
    """The ``_row`` key of every row with the digests of its ``lines``, which stand for the text in all later steps."""
    return docs.select(row_key().alias("_row"), line_digests(F.col("text")).alias("lines"))


def count_lines(docs: DataFrame) -> DataFrame:
    """Distinct line digests of ``docs`` with the number of rows that hold them."""
    return count_digests(digested(docs))


def count_digests(digests: DataFrame, *by: str) -> DataFrame:
    """``count_lines`` for ``digested`` rows, for each value of ``by``."""
    return (
        digests.select(*by, F.explode(F.array_distinct("lines")).alias("line"))
        .where("line is not null")
        .groupBy(*by, "line.digest", "line.check")
        .agg(F.count("*").alias("n_docs"))
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents, from all documents.

    Keeps the rows and columns of ``docs`` (``doc_id``, ``text`` and any others) with the shortened ``text``,
    and adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of these names. Blank lines are
    never dropped. Each row counts as a document, also a repeated one. A null text becomes the empty text. A
    document that loses all lines stays with an empty text. The table is counted in ``batches`` batches. Texts are
    split and hashed once, and only the digests are written and shuffled.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "lines")
    digests = written(digested(docs), f"{root}/digests")
    batch = F.pmod(F.col("_row.a"), F.lit(batches)).alias("batch")
    count_digests(digests.select(batch, "lines"), "batch").write.partitionBy("batch").parquet(f"{root}/batches")
    counted = spark.read.schema("digest long, check int, n_docs long, batch int").parquet(f"{root}/batches")
    runs = LineRuns(spark, root, min_docs)
    for number in range(batches):
        runs.add(counted.where(F.col("batch") == number).drop("batch"))
    return drop_lines(docs, digests, runs.frequent())


def drop_lines(docs: DataFrame, digests: DataFrame, frequent: DataFrame) -> DataFrame:
    """Drop the lines whose ``digest, check`` is in ``frequent``; see ``drop_repeated_lines`` for the result.

    ``digests`` are the ``digested`` rows of ``docs``. Only they travel to the join with ``frequent``.
    """
    lines = digests.select("_row", F.posexplode("lines").alias("line_no", "line"))
    found = frequent.withColumn("drop", F.lit(True))
    flags = (
        lines.select("_row", "line_no", "line.digest", "line.check")
        .join(found, DIGEST, "left")
        .select("_row", F.struct("line_no", F.coalesce("drop", F.lit(False)).alias("drop")).alias("flag"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_set("flag")).alias("_flags"))
        .where(F.exists("_flags", lambda flag: flag["drop"]))
    )
    kept = F.zip_with(text_lines(F.col("text")), "_flags", lambda line, flag: F.when(~flag["drop"], line))
    own = [name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
    rest = [F.col(f"`{name}`") for name in own]
    return (
        docs.select(*rest, F.col("text"), row_key().alias("_row"))
        .join(flags, "_row", "left")
        .select(
            *rest,
            F.when(F.col("_flags").isNull(), F.coalesce("text", F.lit("")))
            .otherwise(F.array_join(kept, "\n"))
            .alias("text"),
            F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
            F.coalesce(F.size(F.filter("_flags", lambda flag: flag["drop"])), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
