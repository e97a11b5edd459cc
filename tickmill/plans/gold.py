"""Gold jobs: the star schema, data checks, anomaly investigation and the full refresh."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmill.operators import analytics, investigate, quality, star
from tickmill.operators.star import Star
from tickmill.plans.silver import refresh_silver
from tickmill.session import new_run_dir, prepare
from tickmill.sources.silver import Lakehouse, register_table, seed_silver
from tickmill.sources.tables import read_table, stored

GOLD_TABLES = ["dim_asset", "dim_time", "fct_price_ticks"]
STAGING_VIEW = "stg_price_ticks"
DIAGNOSIS_TABLE = "anomaly_diagnosis"
AUDIT_TABLE = "check_results"
RUNS_TABLE = "check_runs"
ANOMALY_CHECK = "price_range_within_bounds"

# Parameters of the reproducible check run and price-history lookup.
CHECK_RUN_ID = "r1"
CHECK_RUN_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)
HISTORY_SYMBOL = "VORUSDT"
HISTORY_START = datetime(2026, 3, 6, tzinfo=timezone.utc)
HISTORY_END = datetime(2026, 3, 13, tzinfo=timezone.utc)


def publish_gold(spark: SparkSession, lake: Lakehouse, silver_table: str, cluster: str | None = None) -> Star:
    """Publish staging as a view over Silver and fully rebuild the three star tables.

    The dimensions are written first and the fact joins the written tables,
    so the planner sees their real sizes when it picks join strategies.
    ``cluster`` is an SQL expression over ``asset_id``; the fact is then also
    partitioned by it, as an additional last column named ``cluster``.
    """
    prepare(spark)
    view = lake.gold(STAGING_VIEW)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(star.staging_exprs())} FROM {silver_table}")
    staging = spark.table(view)
    star.dim_asset(staging).write.mode("overwrite").saveAsTable(lake.gold("dim_asset"))
    star.dim_time(staging).write.mode("overwrite").saveAsTable(lake.gold("dim_time"))
    assets, times = spark.table(lake.gold("dim_asset")), spark.table(lake.gold("dim_time"))
    # Rebalanced on the asset (a hot asset is split) and sorted by asset and minute within each
    # file, so a lookup of one asset reads few files and skips the other row groups.
    fact = star.build_fact(staging, assets, times).hint("rebalance", "asset_id")
    if cluster:
        fact = fact.withColumn("cluster", F.expr(cluster)).sortWithinPartitions("cluster", "asset_id", "time_id")
        fact.write.mode("overwrite").partitionBy("cluster").saveAsTable(lake.gold("fct_price_ticks"))
    else:
        fact.sortWithinPartitions("asset_id", "time_id").write.mode("overwrite").saveAsTable(lake.gold("fct_price_ticks"))
    return published_star(spark, lake)


def published_star(spark: SparkSession, lake: Lakehouse) -> Star:
    """The published star read by name."""
    return Star(
        spark.table(lake.gold(STAGING_VIEW)),
        spark.table(lake.gold("dim_asset")),
        spark.table(lake.gold("dim_time")),
        spark.table(lake.gold("fct_price_ticks")),
    )


def run_checks(spark: SparkSession, lake: Lakehouse, st: Star, run_id: str, run_at: datetime) -> DataFrame:
    """Run all checks, append them to the audit log and record whether the run failed.

    A failing gate marks the run ``failed``; the anomaly signal is reported
    but never fails a run, so it cannot block publishing.
    """
    report = quality.quality_report(st, run_id, run_at)
    report.write.mode("append").saveAsTable(lake.audit(AUDIT_TABLE))
    written = spark.table(lake.audit(AUDIT_TABLE)).where(F.col("run_id") == run_id)
    quality.run_outcome(written).write.mode("append").saveAsTable(lake.audit(RUNS_TABLE))
    return spark.table(lake.audit(AUDIT_TABLE))


def write_diagnosis(spark: SparkSession, lake: Lakehouse, st: Star) -> DataFrame:
    """Diagnose every anomaly of the star into the report table and read it back."""
    investigate.diagnose(st).write.mode("overwrite").saveAsTable(lake.gold(DIAGNOSIS_TABLE))
    return spark.table(lake.gold(DIAGNOSIS_TABLE))


def diagnose_if_flagged(spark: SparkSession, lake: Lakehouse, st: Star, audit: DataFrame) -> DataFrame:
    """Diagnose anomalies when the latest check run failed the anomaly signal; else no rows.

    Whether to run is decided on the handful of failed checks of one run.
    """
    flagged = (
        quality.failed_checks(audit)
        .where((F.col("check_name") == ANOMALY_CHECK) & (F.col("status") == "fail"))
        .limit(1)
        .count()
        > 0
    )
    if flagged:
        return write_diagnosis(spark, lake, st)
    return investigate.diagnose(st).limit(0)


def seed_audit(spark: SparkSession, lake: Lakehouse, check_log: DataFrame) -> None:
    """Start the audit log as a copy of an existing one."""
    cols = ["run_id", "run_at", "check_name", "model", "kind", "failures", "status"]
    check_log.select(*cols).write.mode("overwrite").saveAsTable(lake.audit(AUDIT_TABLE))


# ---- jobs over input tables -------------------------------------------------


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "minute_bars")


def sized_star(silver: DataFrame, store_fact: bool = False) -> Star:
    """The star from Silver bars with its dimensions written to the shared folder before any join.

    A dimension is far smaller than the bars it comes from, which the planner only sees once it is written.
    ``store_fact`` writes the fact too, for jobs that read it many times.
    """
    root = new_run_dir(silver.sparkSession, "star")
    staging = star.stage(silver)
    assets = stored(star.dim_asset(staging), f"{root}/dim_asset")
    times = stored(star.dim_time(staging), f"{root}/dim_time")
    built = Star(staging, assets, times, star.build_fact(staging, assets, times))
    return replace(built, fact=stored(built.fact, f"{root}/fact")) if store_fact else built


def _star(spark: SparkSession, data_dir: str) -> Star:
    return sized_star(_bars(spark, data_dir))


def staging_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars keyed by (symbol, minute), source dropped."""
    return star.stage(_bars(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset, time and bar keys of every Silver bar."""
    return star.surrogate_keys(_bars(spark, data_dir))


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset dimension."""
    return star.dim_asset(staging_bars(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension."""
    return star.dim_time(staging_bars(spark, data_dir))


def fact_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price fact."""
    return _star(spark, data_dir).fact


def asset_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's price, volatility and range in each minute, from the fact and both dimensions."""
    return star.asset_minute_prices(_star(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose in-bar range is strictly over 10 percent."""
    return star.price_anomalies(_star(spark, data_dir).fact)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys that occur more than once."""
    return quality.check_unique(star.stage(_bars(spark, data_dir)), "price_tick_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows without an average price."""
    return quality.check_not_null(star.stage(_bars(spark, data_dir)), "avg_price").select(
        "price_tick_id", "symbol", "window_start"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 19 checks on the star built from Silver, as one audit row each."""
    return quality.quality_report(sized_star(_bars(spark, data_dir), store_fact=True), CHECK_RUN_ID, CHECK_RUN_AT)


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed or errored checks of the latest run in the audit log."""
    return quality.failed_checks(read_table(prepare(spark), data_dir, "check_log"))


def check_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every logged check run: a failing or erroring gate fails the run, a signal never does."""
    return quality.run_outcome(read_table(prepare(spark), data_dir, "check_log"))


def check_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of check outcomes per check."""
    return quality.check_history_trend(read_table(prepare(spark), data_dir, "check_log"))


def cross_source_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-minutes present in more than one source."""
    return star.cross_source_collisions(_bars(spark, data_dir))


def daily_asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-asset bars, ticks, extremes and anomalies."""
    return analytics.daily_asset_summary(star.asset_minute_prices(_star(spark, data_dir)))


def anomaly_rate_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each asset's bars flagged as anomalies."""
    return analytics.anomaly_rate_by_asset(star.asset_minute_prices(_star(spark, data_dir)))


def range_pct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate in-bar range quantiles per asset."""
    return analytics.range_pct_quantiles(star.asset_minute_prices(_star(spark, data_dir)))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One asset's bars between two instants, both inclusive, in time order."""
    return investigate.price_history(_star(spark, data_dir), HISTORY_SYMBOL, HISTORY_START, HISTORY_END)


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anomaly with its asset's bars within 30 minutes either side."""
    return investigate.anomaly_context(_star(spark, data_dir))


def _published(spark: SparkSession, data_dir: str, name: str) -> tuple[Lakehouse, Star]:
    lake = Lakehouse.fresh(prepare(spark), name)
    register_table(spark, lake.silver_table, f"{data_dir.rstrip('/')}/minute_bars.parquet")
    return lake, publish_gold(spark, lake, lake.silver_table)


def gold_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star and report each published object with its kind and row count."""
    lake, _ = _published(spark, data_dir, "gold")
    objects = [(STAGING_VIEW, "view")] + [(t, "table") for t in GOLD_TABLES]
    rows = [(name, kind, spark.table(lake.gold(name)).count()) for name, kind in objects]
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")


def build_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star from Silver; the published fact read back."""
    _, st = _published(spark, data_dir, "gold-star")
    return st.fact


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks on the published star and append them to an audit log that starts as ``check_log``."""
    lake, st = _published(spark, data_dir, "checks")
    seed_audit(spark, lake, read_table(spark, data_dir, "check_log"))
    return run_checks(spark, lake, st, CHECK_RUN_ID, CHECK_RUN_AT)


def anomaly_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every anomaly against its surrounding bars into a report table."""
    lake, st = _published(spark, data_dir, "diagnosis")
    return write_diagnosis(spark, lake, st)


def diagnose_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose anomalies when the latest logged check run flagged them."""
    lake, st = _published(spark, data_dir, "diagnose")
    return diagnose_if_flagged(spark, lake, st, read_table(spark, data_dir, "check_log"))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both sources from Bronze, publish the star, run the checks and diagnose anomalies.

    Silver starts as ``minute_bars`` and the audit log as ``check_log``;
    other sources in Silver are carried through untouched.
    """
    lake = Lakehouse.fresh(prepare(spark), "refresh")
    seed_silver(spark, lake.silver_table, read_table(spark, data_dir, "minute_bars"))
    lines = read_table(spark, data_dir, "landed_lines")
    refresh_silver(spark, lake.silver_table, lines, "binance")
    refresh_silver(spark, lake.silver_table, lines, "alphavantage")
    st = publish_gold(spark, lake, lake.silver_table)
    seed_audit(spark, lake, read_table(spark, data_dir, "check_log"))
    audit = run_checks(spark, lake, st, CHECK_RUN_ID, CHECK_RUN_AT)
    diagnose_if_flagged(spark, lake, st, audit)
    return star.asset_minute_prices(st)
