"""Storage of one deployment: Bronze folder, Silver table, Gold star and audit tables.

Silver is a Parquet table partitioned by ``source``. Replacing one source
writes its bars to a new folder and then points the source's partition there,
even when the new batch is empty. Readers see all bars from before or all bars
from after, the other sources' files are never touched, and the previous bars
stay in their folder, so that a refresh can be undone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmill.session import new_run_dir, run_token
from tickmill.sources.versions import new_version, switch, undo

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    for part in name.split("."):
        if not _NAME.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _check_value(value: str) -> str:
    if not re.match(r"^[A-Za-z0-9_\-]+$", value):
        raise ValueError(f"not a plain partition value: {value!r}")
    return value


@dataclass
class Lakehouse:
    """Named locations of one deployment.

    ``root`` holds the Bronze folder and the database folders; the Silver
    table, Gold star and audit log are catalog tables under it.
    """

    spark: SparkSession
    root: str
    silver_db: str = "silver"
    gold_db: str = "gold"
    audit_db: str = "audit"
    silver_name: str = "price_aggregates"
    created: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        for db in (self.silver_db, self.gold_db, self.audit_db):
            _check_name(db)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}.db'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Lakehouse:
        """A new deployment in its own folder under the shared folder, with its own database names."""
        token = run_token()
        return cls(
            spark,
            new_run_dir(spark, name),
            silver_db=f"silver_{token}",
            gold_db=f"gold_{token}",
            audit_db=f"audit_{token}",
        )

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_table(self) -> str:
        return f"{self.silver_db}.{self.silver_name}"

    def gold(self, name: str) -> str:
        return f"{self.gold_db}.{_check_name(name)}"

    def audit(self, name: str) -> str:
        return f"{self.audit_db}.{_check_name(name)}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(table)


def register_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register existing Parquet data under a catalog name (read-only use) and read it by that name."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(table)} USING parquet LOCATION '{path}'")
    return spark.table(table)


def create_silver(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create the Silver table, partitioned by source, with the given columns."""
    data = StructType([f for f in schema.fields if f.name != "source"]).add("source", "string")
    spark.sql(f"CREATE TABLE {_check_name(table)} ({_ddl(data)}) USING parquet PARTITIONED BY (source)")


def seed_silver(spark: SparkSession, table: str, bars: DataFrame) -> DataFrame:
    """Create the Silver table from existing bars (all their sources) and return it."""
    if not table_exists(spark, table):
        create_silver(spark, table, bars.schema)
    cols = [f.name for f in spark.table(table).schema.fields]
    bars.select(*cols).write.insertInto(table, overwrite=True)
    return spark.table(table)


def reset_if_empty(spark: SparkSession, table: str) -> bool:
    """Drop the table when it exists and holds no rows, so a stale schema cannot block a write.

    A table with rows is always kept. Returns whether it was dropped.
    """
    if table_exists(spark, table) and spark.table(table).isEmpty():
        spark.sql(f"DROP TABLE IF EXISTS {_check_name(table)}")
        return True
    return False


def replace_source(
    spark: SparkSession, table: str, bars: DataFrame, source: str, merge_schema: bool = False
) -> DataFrame:
    """Replace one source's bars in Silver and leave every other source untouched.

    Rerunning with the same batch gives the same table; an empty batch
    leaves only the other sources. With ``merge_schema`` new batch columns
    are added to the table first, and other sources read NULL for them.
    """
    _check_name(table)
    _check_value(source)
    reset_if_empty(spark, table)
    if not table_exists(spark, table):
        create_silver(spark, table, bars.schema)
    current = {f.name: f for f in spark.table(table).schema.fields}
    extra = [f for f in bars.schema.fields if f.name not in current]
    if extra:
        if not merge_schema:
            raise ValueError(f"batch has columns the table lacks: {[f.name for f in extra]}")
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(StructType(extra))})")
    data_cols = [f for f in spark.table(table).schema.fields if f.name != "source"]
    have = set(bars.columns)
    select = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in data_cols]
    folder = new_version(spark, table)
    # The rebalance lets adaptive execution size the files of the partition.
    bars.select(*select).hint("rebalance").write.parquet(folder)
    switch(spark, table, {"source": source}, folder)
    return spark.table(table)


def undo_refresh(spark: SparkSession, table: str, source: str) -> DataFrame:
    """Bring back the bars that one source had before its latest replacement; other sources stay as they are."""
    undo(spark, table, {"source": _check_value(source)})
    return spark.table(table)


def sync_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Copy a table to a warehouse location, replacing the previous copy whole."""
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)


def silver_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select columns in a fixed order."""
    return df.select(*[F.col(c) for c in columns])
