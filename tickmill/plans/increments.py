"""Silver bars brought up to date from newly landed lines only.

Beside the bars lies a record of first arrivals: the tick of every key landed so far, by the day of its event. A new
line that repeats a key changes nothing, unless it turns out to have arrived first; then the earlier tick is taken
back. Only bars with a tick added or taken back are computed again, from the recorded ticks of their days. The bars
lie in one partition for each source and day, and the files of other days stay as they are.

The record grows by whole runs. A run counts once the table lists it, which happens after the bars have changed. So an
increment that stopped halfway can be repeated as if it had never begun, and one repeated later finds nothing new.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.functions.instants import parse_iso_instant
from tickmill.operators.bars import SILVER_COLUMNS, to_bars
from tickmill.operators.dedupe import drop_landed_replays
from tickmill.session import prepare, run_token
from tickmill.sources.silver import Lakehouse
from tickmill.sources.specs import SOURCES
from tickmill.sources.tables import read_table, stored
from tickmill.sources.versions import point_to

DAY = "bar_date"
#: What a recorded tick is known by. The line's text is only read where two lines of a key arrived at one instant.
TICK = ["key", "arrived", "digest", "event_time", "symbol", "price", "quantity", DAY]
RECORD = (
    "key string, arrived timestamp, digest long, event_time timestamp, symbol string, price double, quantity double, "
    f"line string, change int, run string, {DAY} string"
)
#: The day under which ticks without an event time are recorded; they belong to no bar.
NO_DAY = "none"


def day_of(instant: Column) -> Column:
    return F.date_format(instant, "yyyy-MM-dd")


def first_arrivals(lines: DataFrame, source: str) -> DataFrame:
    """The tick of each key's first line, with what decides which line came first."""
    spec = SOURCES[source]
    kept = drop_landed_replays(lines, source, spec.dedupe_key, keep_paths=False)
    keyed = kept.select(
        "*",
        F.to_json(F.struct(*spec.dedupe_key)).alias("key"),
        # Lines without a readable time come last in the order of arrival.
        F.coalesce(parse_iso_instant(F.col("ingested_at")), F.lit("9999-12-31").cast("timestamp")).alias("arrived"),
        F.xxhash64("line").alias("digest"),
    )
    ticks = spec.ticks(keyed, "key", "arrived", "digest", "line")
    return ticks.withColumn(DAY, F.coalesce(day_of(F.col("event_time")), F.lit(NO_DAY)))


def standing(record: DataFrame) -> DataFrame:
    """The recorded ticks that were not taken back."""
    return record.groupBy(*TICK).agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def changes(new: DataFrame, record: DataFrame) -> DataFrame:
    """Ticks that the first arrivals ``new`` add to ``record`` (change 1) or take back from it (change -1)."""
    own = record.join(new.select("key"), "key", "left_semi")
    old = standing(own).select(F.col("key").alias("old_key"), F.struct(*TICK).alias("old"))
    both = new.join(old, F.col("key") == F.col("old_key"), "left")
    tied = (F.col("arrived") == F.col("old.arrived")) & (F.col("digest") != F.col("old.digest"))
    earlier = F.col("arrived") < F.col("old.arrived")
    if not both.where(tied).isEmpty():
        texts = own.where("change > 0").groupBy(F.col("key").alias("old_key"), F.col("digest").alias("old_digest")).agg(F.max("line").alias("old_line"))
        both = both.join(texts, (F.col("old.key") == texts["old_key"]) & (F.col("old.digest") == F.col("old_digest")), "left").drop(texts["old_key"])
        earlier = earlier | (tied & (F.col("line") < F.col("old_line")))
    won = both.where(F.col("old_key").isNull() | earlier)
    back = won.where("old_key is not null").select("old.*", F.lit(None).cast("string").alias("line"), F.lit(-1).alias("change"))
    return won.select(*TICK, "line", F.lit(1).alias("change")).union(back)


class DailySilver:
    """The bars of all sources in a table partitioned by source and day, and the record that keeps them up to date."""

    def __init__(self, lake: Lakehouse, name: str = "daily_bars"):
        self.spark = prepare(lake.spark)
        self.table = f"{lake.silver_db}.{name}"
        self.root = lake.path(name)

    def seed(self, bars: DataFrame) -> None:
        """Create the table from existing bars of any sources."""
        own = bars.select(*[c for c in SILVER_COLUMNS if c != "source"], "source", day_of(F.col("window_start")).alias(DAY))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
        self.spark.sql(f"CREATE TABLE {self.table} ({fields}) USING parquet PARTITIONED BY (source, {DAY}) LOCATION '{self.root}/bars'")
        own.hint("rebalance", "source", DAY).write.insertInto(self.table)

    def bars(self) -> DataFrame:
        """All bars with the columns of Silver."""
        return self.spark.table(self.table).select(*SILVER_COLUMNS)

    def refresh(self, lines: DataFrame, source: str) -> None:
        """Rebuild one source's bars from all its landed ``lines``, and begin its record anew."""
        run = self._new_run()
        ticks = self._write(first_arrivals(lines, source).withColumn("change", F.lit(1)), source, run)
        existing = self.spark.table(self.table).where(F.col("source") == source).select(DAY)
        recorded = ticks.where(F.col(DAY) != NO_DAY).select(DAY)
        days = [row[0] for row in existing.union(recorded).distinct().collect()]  # calendar days
        self._replace_days(to_bars(ticks, source), source, days)
        self._list(source, run, "all")

    def update(self, lines: DataFrame, source: str) -> list[str]:
        """Add, correct or remove just the bars that newly landed ``lines`` affect; returns the days rewritten."""
        run, record = self._new_run(), self._record(source)
        new = stored(first_arrivals(lines, source), f"{self.root}/staged/{source}-{run}")
        changed = self._write(changes(new, record), source, run)
        minute = F.date_trunc("minute", "event_time")
        affected = changed.where("event_time is not null").select(F.col("symbol").alias("_symbol"), minute.alias("_start")).distinct()
        days = [row[0] for row in affected.select(day_of(F.col("_start"))).distinct().collect()]
        if days:
            ticks = standing(record.select(*TICK, "change").union(changed.select(*TICK, "change")).where(F.col(DAY).isin(days)))
            again = ticks.join(affected, (F.col("symbol") == F.col("_symbol")) & (minute == F.col("_start")), "left_semi")
            of_days = self.spark.table(self.table).where((F.col("source") == source) & F.col(DAY).isin(days)).select(*SILVER_COLUMNS)
            others = of_days.join(affected, (F.col("symbol") == F.col("_symbol")) & (F.col("window_start") == F.col("_start")), "left_anti")
            self._replace_days(others.unionByName(to_bars(again, source)), source, days)
        self._list(source, run, "new")
        return sorted(days)

    def _write(self, ticks: DataFrame, source: str, run: str) -> DataFrame:
        """Write a run of the record, which does not count yet, and read it back."""
        path = f"{self.root}/arrivals/{source}/run={run}"
        ticks.select(*TICK, "line", "change").hint("rebalance", DAY).write.partitionBy(DAY).parquet(path)
        return self.spark.read.schema(RECORD).parquet(path)

    def _new_run(self) -> str:
        return f"{len(self._listed()):06d}-{run_token()}"

    def _listed(self) -> dict[str, str]:
        """All runs that count, with their source and whether they began the record or added to it."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.table}").collect()
        return {row.key[4:]: row.value for row in found if row.key.startswith("run.")}

    def _list(self, source: str, run: str, kind: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET TBLPROPERTIES ('run.{run}' = '{source} {kind}')")

    def _record(self, source: str) -> DataFrame:
        """All ticks recorded for a source since its last refresh."""
        runs = sorted(run for run, value in self._listed().items() if value.split()[0] == source)
        begun = [run for run in runs if self._listed()[run].endswith("all")]
        runs = [run for run in runs if not begun or run >= begun[-1]]
        if not runs:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(f"{self.root}/arrivals/{source}").where(F.col("run").isin(runs))

    def _replace_days(self, bars: DataFrame, source: str, days: list[str]) -> None:
        """Let ``bars`` be all bars of one source on ``days``; each day changes at once."""
        folder = f"{self.root}/versions/{run_token()}"
        dated = bars.drop("source").withColumn(DAY, day_of(F.col("window_start")))
        dated.hint("rebalance", DAY).write.partitionBy(DAY).parquet(folder)
        kept = {row[0] for row in self.spark.read.schema(dated.schema).parquet(folder).select(DAY).distinct().collect()}
        for day in days:
            if day not in kept:  # its last bar has gone
                self.spark.createDataFrame([], dated.drop(DAY).schema).write.parquet(f"{folder}/{DAY}={day}")
            point_to(self.spark, self.table, {"source": source, DAY: day}, f"{folder}/{DAY}={day}")


FIRST_INCREMENT = date(2026, 3, 14)


def incremental_silver_refresh(spark: SparkSession, data_dir: str, since: date = FIRST_INCREMENT) -> DataFrame:
    """Refresh both sources from the files before ``since``, then bring Silver up to date one file day at a time."""
    silver = DailySilver(Lakehouse.fresh(prepare(spark), "increments"))
    silver.seed(read_table(spark, data_dir, "minute_bars"))
    lines = read_table(spark, data_dir, "landed_lines")
    day = F.split("file_path", "/")[1]
    for source in SOURCES:
        silver.refresh(lines.where(day < F.lit(str(since))), source)
    later = [row[0] for row in lines.select(day.alias("day")).where(F.col("day") >= str(since)).distinct().orderBy("day").collect()]
    for each in later:
        for source in SOURCES:
            silver.update(lines.where(day == each), source)
    return silver.bars()
