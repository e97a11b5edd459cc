"""The Bronze log: JSON Lines records ``{ingested_at, source, payload}``.

Records are appended under ``<root>/<source>/ingest_date=<YYYY-MM-DD>/ingest_hour=<HH>``
by their UTC ingest time. Reading always uses the source's fixed schema; the
schema is never inferred, so a new payload member cannot change a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tickmill.functions.instants import ingest_date_text, ingest_hour_text, iso_instant_text
from tickmill.functions.text import strip_space
from tickmill.sources.parsing import evaluate_once, is_object


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in pairs])


_S, _L = StringType(), LongType()

# Payload members as read back from Bronze, per source. The maker flag is read as text.
PAYLOAD_SCHEMAS = {
    "binance": _fields(
        ("symbol", _S), ("trade_id", _L), ("price", _S), ("quantity", _S), ("trade_time_ms", _L), ("is_buyer_maker", _S)
    ),
    "alphavantage": _fields(
        ("symbol", _S), ("price", _S), ("volume", _S), ("latest_trading_day", _S), ("previous_close", _S),
        ("change_percent", _S),
    ),
}

# The same trade payload with the maker flag as written by the landing job.
TRADE_WRITTEN = _fields(
    ("symbol", _S), ("trade_id", _L), ("price", _S), ("quantity", _S), ("trade_time_ms", _L),
    ("is_buyer_maker", BooleanType()),
)

# Payload columns as written by the landing jobs.
TRADE_PAYLOAD = ["symbol", "trade_id", "price", "quantity", "trade_time_ms", "is_buyer_maker"]
QUOTE_PAYLOAD = ["symbol", "price", "volume", "latest_trading_day", "previous_close", "change_percent"]

PARTITIONS = ["ingest_date", "ingest_hour"]


def bronze_schema(source: str) -> StructType:
    """Envelope schema of one source."""
    return _fields(("ingested_at", _S), ("source", _S), ("payload", PAYLOAD_SCHEMAS[source]))


def to_bronze(df: DataFrame, source: str, payload: list[str], ingested_at: str = "ingested_at") -> DataFrame:
    """Wrap payload columns as a Bronze record with its source and ISO-8601 UTC ingest time.

    Without an ``ingested_at`` column the current time is used, as a live writer would.
    """
    ts = F.col(ingested_at) if ingested_at in df.columns else F.current_timestamp()
    return df.select(
        iso_instant_text(ts).alias("ingested_at"),
        F.lit(source).alias("source"),
        F.struct(*[F.col(c) for c in payload]).alias("payload"),
    )


def with_ingest_partition(records: DataFrame) -> DataFrame:
    """Add the day and hour folders of each record's ingest instant (from its UTC text)."""
    return records.withColumn("ingest_date", F.substring("ingested_at", 1, 10)).withColumn(
        "ingest_hour", F.substring("ingested_at", 12, 2)
    )


def write_bronze(records: DataFrame, root: str, source: str) -> None:
    """Append records of one source as UTF-8 JSON Lines; NULL members are written as null.

    Records are rebalanced on their hour folder first, so each hour gets
    about one file, while adaptive execution splits an unusually busy hour
    into several rather than leaving it to one task.
    """
    (
        with_ingest_partition(records)
        .hint("rebalance", "ingest_date", "ingest_hour")
        .write.mode("append")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .partitionBy(*PARTITIONS)
        .json(f"{root.rstrip('/')}/{source}")
    )


def read_bronze(spark: SparkSession, root: str, source: str, payload: StructType | None = None) -> DataFrame:
    """All records of one source with its fixed schema plus the ingest folders as text.

    An empty or missing source folder reads as no rows.
    """
    schema = _fields(
        ("ingested_at", _S), ("source", _S), ("payload", payload or PAYLOAD_SCHEMAS[source]),
        *[(p, _S) for p in PARTITIONS],
    )
    path = f"{root.rstrip('/')}/{source}"
    try:
        return spark.read.schema(schema).json(path)
    except Exception as err:  # a source that never landed anything has no folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def bronze_lines(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The raw lines of one source's Bronze folder as ``(file_path, line)``.

    ``file_path`` is ``<source>/<YYYY-MM-DD>/<HH>.jsonl`` of the line's ingest
    folder, the same shape as a landed-lines table, so refreshes and reports
    run on either.
    """
    schema = _fields(("value", _S), *[(p, _S) for p in PARTITIONS])
    base = f"{root.rstrip('/')}/{source}"
    try:
        text = spark.read.schema(schema).text(base)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "file_path string, line string")
        raise
    path = F.concat(F.lit(f"{source}/"), F.col("ingest_date"), F.lit("/"), F.col("ingest_hour"), F.lit(".jsonl"))
    return text.select(path.alias("file_path"), F.col("value").alias("line"))


def dated_lines(spark: SparkSession, root: str, source: str) -> DataFrame:
    """The raw lines of a log kept as ``<root>/<source>/<YYYY-MM-DD>/<HH>.jsonl``, as ``(file_path, line)``.

    For logs that other writers made: their folders do not name columns. The result is like that of
    ``bronze_lines``, and a missing source folder is an error.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.jsonl")
    text = files.text(f"{root.rstrip('/')}/{source}")
    day_and_hour = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)
    return text.select(F.concat(F.lit(f"{source}/"), day_and_hour).alias("file_path"), F.col("value").alias("line"))


def read_bronze_hours(spark: SparkSession, root: str, source: str, hours: list[str],
                      payload: StructType | None = None) -> DataFrame:
    """Records of one source landed in the given ``yyyy-MM-dd HH`` ingest hours.

    An empty text stands for records without an ingest time. Only the days involved are listed (a glob over
    their folders), and the hours are pruned as partitions, so the cost follows the batch, not the log.
    """
    days = sorted({h.split(" ")[0] or "__HIVE_DEFAULT_PARTITION__" for h in hours})
    if not days:
        return read_bronze(spark, root, source, payload).limit(0)
    schema = _fields(
        ("ingested_at", _S), ("source", _S), ("payload", payload or PAYLOAD_SCHEMAS[source]),
        *[(p, _S) for p in PARTITIONS],
    )
    base = f"{root.rstrip('/')}/{source}"
    pattern = f"{base}/ingest_date={{{','.join(days)}}}"
    try:
        df = spark.read.schema(schema).option("basePath", base).json(pattern)
    except Exception as err:  # none of the days has landed anything yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.where(F.concat_ws(" ", F.col("ingest_date"), F.col("ingest_hour")).isin(hours))


def not_yet_landed(records: DataFrame, landed: DataFrame, key: list[str]) -> DataFrame:
    """Records whose payload key is not among those of the ``landed`` records."""
    keys = landed.select(*[F.col(f"payload.{k}").alias(f"_l_{k}") for k in key])
    cond = None
    for k in key:
        c = F.col(f"payload.{k}").eqNullSafe(F.col(f"_l_{k}"))
        cond = c if cond is None else cond & c
    return records.join(keys, cond, "left_anti")


REJECTIONS = "source string, batch_id string, status string, messages bigint"


def record_rejected(spark: SparkSession, root: str, rows: list[tuple[str, str, str, int]]) -> None:
    """Append rejected-message counts (source, batch, status, messages) to the table next to Bronze."""
    spark.createDataFrame(rows, REJECTIONS).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_rejections")


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages rejected so far per source and status. A batch recorded again by a retry counts once."""
    counts = spark.read.schema(REJECTIONS).parquet(f"{root.rstrip('/')}/_rejections")
    once = counts.groupBy("source", "batch_id", "status").agg(F.max("messages").alias("messages"))
    return once.groupBy("source", "status").agg(F.sum("messages").alias("messages"))


def is_blank(line: Column) -> Column:
    """Empty or white-space-only line."""
    return strip_space(line) == ""


def is_json_object(line: Column) -> Column:
    """The text is a JSON object (anything else, invalid text included, is not)."""
    return is_object(line)


def path_source(file_path: Column) -> Column:
    """Source folder: the first segment of a landed file path."""
    return F.split(file_path, "/", 2)[0]


def scan_lines(lines: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse landed ``(file_path, line)`` rows of one source with its fixed schema.

    Blank lines give no row; a line that is not a JSON object gives a row of
    NULLs; absent members are NULL; other members are ignored. Columns named
    in ``keep`` are carried along.
    """
    lines = lines.where(F.col("file_path").startswith(f"{source}/") & ~is_blank(F.col("line")))
    # A truncated line would otherwise yield the members read before the cut.
    record = F.when(is_json_object(F.col("line")), F.from_json(F.col("line"), bronze_schema(source)))
    parsed = evaluate_once(lines, list(keep), [record.alias("_record")])
    record = F.col("_record")
    payload_cols = [record["payload"][f.name].alias(f.name) for f in PAYLOAD_SCHEMAS[source].fields]
    return parsed.select(
        *[F.col(k) for k in keep],
        record["ingested_at"].alias("ingested_at"),
        record["source"].alias("source"),
        *payload_cols,
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a JSON object, with their source folder."""
    line = F.col("line")
    return lines.where(~is_blank(line) & ~is_json_object(line)).select(
        path_source(F.col("file_path")).alias("source"), "file_path", "line"
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Line counts per landed file, split into blank, unreadable and readable."""
    line = F.col("line")
    seg = F.split(F.col("file_path"), "/")
    blank = is_blank(line)
    corrupt = ~blank & ~is_json_object(line)
    return (
        lines.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(blank).alias("blank_lines"),
            F.count_if(corrupt).alias("corrupt_lines"),
        )
        .select(
            F.try_element_at(seg, F.lit(1)).alias("source"),
            F.try_element_at(seg, F.lit(2)).alias("ingest_date"),
            F.regexp_replace(F.try_element_at(seg, F.lit(3)), r"\.jsonl$", "").alias("ingest_hour"),
            "lines",
            "blank_lines",
            "corrupt_lines",
            (F.col("lines") - F.col("blank_lines") - F.col("corrupt_lines")).alias("readable_lines"),
        )
    )


def ingest_fields(df: DataFrame, ts: str = "ingested_at") -> list[Column]:
    """ISO text, UTC day and UTC hour of an ingest timestamp column."""
    return [
        iso_instant_text(F.col(ts)).alias("ingested_at_text"),
        ingest_date_text(F.col(ts)).alias("ingest_date"),
        ingest_hour_text(F.col(ts)).alias("ingest_hour"),
    ]
