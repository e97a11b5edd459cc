"""Data checks on the star. Each check yields its violating rows; none means pass.

Integrity checks are gates: a failing gate fails the run. The price-range
check is a business signal: it is reported, never blocking.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmill.operators.star import Star, price_anomalies


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(parents, F.col(col) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Check:
    """A built-in check: which table and column it reads, its rule, and whether it gates a run."""

    name: str
    model: str
    kind: str  # gate or signal
    rule: str  # unique, not_null, relationships or range
    column: str
    parent: str | None = None
    parent_field: str | None = None


# The checks of the star, in the order the audit log lists them.
CHECKS = [
    Check("unique_stg_price_tick_id", "stg_price_ticks", "gate", "unique", "price_tick_id"),
    Check("not_null_stg_price_tick_id", "stg_price_ticks", "gate", "not_null", "price_tick_id"),
    Check("not_null_stg_symbol", "stg_price_ticks", "gate", "not_null", "symbol"),
    Check("not_null_stg_window_start", "stg_price_ticks", "gate", "not_null", "window_start"),
    Check("not_null_stg_avg_price", "stg_price_ticks", "gate", "not_null", "avg_price"),
    Check("unique_dim_asset_asset_id", "dim_asset", "gate", "unique", "asset_id"),
    Check("unique_dim_asset_symbol", "dim_asset", "gate", "unique", "symbol"),
    Check("not_null_dim_asset_asset_id", "dim_asset", "gate", "not_null", "asset_id"),
    Check("not_null_dim_asset_symbol", "dim_asset", "gate", "not_null", "symbol"),
    Check("unique_dim_time_time_id", "dim_time", "gate", "unique", "time_id"),
    Check("not_null_dim_time_time_id", "dim_time", "gate", "not_null", "time_id"),
    Check("unique_fct_price_tick_id", "fct_price_ticks", "gate", "unique", "price_tick_id"),
    Check("not_null_fct_price_tick_id", "fct_price_ticks", "gate", "not_null", "price_tick_id"),
    Check("not_null_fct_asset_id", "fct_price_ticks", "gate", "not_null", "asset_id"),
    Check("not_null_fct_time_id", "fct_price_ticks", "gate", "not_null", "time_id"),
    Check("not_null_fct_avg_price", "fct_price_ticks", "gate", "not_null", "avg_price"),
    Check(
        "relationships_fct_asset_id", "fct_price_ticks", "gate", "relationships", "asset_id", "dim_asset", "asset_id"
    ),
    Check("relationships_fct_time_id", "fct_price_ticks", "gate", "relationships", "time_id", "dim_time", "time_id"),
    Check("price_range_within_bounds", "fct_price_ticks", "signal", "range", "price_range_pct"),
]


@dataclass(frozen=True)
class CustomCheck:
    """A check given as a function from the star to its violating rows (none means pass)."""

    name: str
    model: str
    kind: str  # gate or signal
    rows: Callable[[Star], DataFrame]


def _models(star: Star) -> dict[str, DataFrame]:
    return {
        "stg_price_ticks": star.staging,
        "dim_asset": star.dim_asset,
        "dim_time": star.dim_time,
        "fct_price_ticks": star.fact,
    }


def check_failures(
    star: Star, checks: list[Check] = CHECKS, threshold: float = 10.0, custom: list[CustomCheck] = ()
) -> DataFrame:
    """``check_name, failures`` for every check.

    All NULL counts of one table and the range signal come from a single
    aggregate over that table; each uniqueness and relationship check is one
    more aggregate. The results are a handful of one-row frames.
    """
    models = _models(star)
    parts: list[DataFrame] = []
    for model, df in models.items():
        scans = [c for c in checks if c.model == model and c.rule in ("not_null", "range")]
        if scans:
            aggs = []
            for c in scans:
                cond = F.col(c.column).isNull() if c.rule == "not_null" else F.col(c.column) > F.lit(threshold)
                aggs.append(F.count_if(cond).alias(c.name))
            row = df.agg(*aggs)
            stack = ", ".join(f"'{c.name}', `{c.name}`" for c in scans)
            parts.append(row.selectExpr(f"stack({len(scans)}, {stack}) as (check_name, failures)"))
    for c in checks:
        df = models[c.model]
        if c.rule == "unique":
            failing = check_unique(df, c.column)
        elif c.rule == "relationships":
            failing = check_relationships(df, c.column, models[c.parent], c.parent_field)
        else:
            continue
        counted = failing.agg(F.count(F.lit(1)).alias("failures"))
        parts.append(counted.select(F.lit(c.name).alias("check_name"), "failures"))
    for c in custom:
        counted = c.rows(star).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(counted.select(F.lit(c.name).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(
    star: Star, run_id: str, run_at: datetime, checks: list[Check] = CHECKS, custom: list[CustomCheck] = ()
) -> DataFrame:
    """One audit row per check: ``run_id, run_at, check_name, model, kind, failures, status``.

    ``custom`` adds checks of your own, each counted like the built-in ones.
    """
    spark = star.fact.sparkSession
    meta = spark.createDataFrame(
        [(c.name, c.model, c.kind) for c in [*checks, *custom]], "check_name string, model string, kind string"
    )
    return (
        meta.join(check_failures(star, checks, custom=custom), "check_name", "left")
        .select(
            F.lit(run_id).alias("run_id"),
            F.lit(run_at).cast("timestamp").alias("run_at"),
            "check_name",
            "model",
            "kind",
            F.col("failures").cast("bigint").alias("failures"),
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
    )


def run_outcome(report: DataFrame) -> DataFrame:
    """One row per check run: checks logged, failed and errored gates, raised signals and the run status.

    A run is ``failed`` when any gate failed or errored; a signal never fails
    a run. A row logged twice counts once.
    """
    gate_bad = (F.col("kind") == "gate") & (F.col("status") != "pass")
    signal_bad = (F.col("kind") == "signal") & (F.col("status") != "pass")
    return (
        report.distinct()
        .groupBy("run_id", "run_at")
        .agg(
            F.count_distinct("check_name").alias("checks"),
            F.count_if((F.col("kind") == "gate") & (F.col("status") == "fail")).alias("failed_gates"),
            F.count_if(F.col("status") == "error").alias("errored_checks"),
            F.count_if(signal_bad).alias("raised_signals"),
            F.when(F.count_if(gate_bad) > 0, F.lit("failed")).otherwise(F.lit("passed")).alias("run_status"),
        )
    )


def failed_checks(audit: DataFrame, run_id: str | None = None) -> DataFrame:
    """Failed or errored checks of one run (the latest by run_at, then run_id, by default).

    The latest run is found with one aggregate, then kept with a semi-join on
    its id; each distinct audit row is listed once.
    """
    if run_id is None:
        latest = audit.agg(F.max(F.struct("run_at", "run_id"))["run_id"].alias("_run"))
    else:
        latest = audit.sparkSession.createDataFrame([(run_id,)], "_run string")
    return (
        audit.where(F.col("status").isin("fail", "error"))
        .join(latest, F.col("run_id") == F.col("_run"), "left_semi")
        .select("run_id", "run_at", "check_name", "model", "kind", "failures", "status")
        .distinct()
    )


def check_history_trend(audit: DataFrame) -> DataFrame:
    """Daily outcome counts per check from distinct audit rows."""
    rows = audit.distinct()
    return (
        rows.groupBy("check_name", F.to_date("run_at").alias("run_date"))
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct(F.when(F.col("status") == "fail", F.col("run_id"))).alias("failed_runs"),
            F.count_distinct(F.when(F.col("status") == "error", F.col("run_id"))).alias("errored_runs"),
            F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("total_failures"),
        )
    )


__all__ = [
    "CHECKS",
    "Check",
    "CustomCheck",
    "check_failures",
    "check_history_trend",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "failed_checks",
    "price_anomalies",
    "quality_report",
    "run_outcome",
]
