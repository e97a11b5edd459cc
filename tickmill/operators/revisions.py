"""All versions of bars that late ticks corrected, so that a look back sees only what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmill.operators.bars import BAR_WIDTH


def bar_revisions(ticks: DataFrame) -> DataFrame:
    """One row for each hour in which a bar got ticks, with its measures over all ticks landed by the end of that hour.

    ``ticks`` are trades with the instant ``landed_at``; those without an ``event_time`` or ``landed_at`` are left
    out. A version holds from ``known_from`` until ``known_until``, null for the newest. Ticks are summed per bar and
    landing hour first, and versions are put together from these sums.
    """
    shares = (
        ticks.where("event_time is not null and landed_at is not null")
        .groupBy(
            "symbol",
            F.window("event_time", BAR_WIDTH)["start"].alias("window_start"),
            (F.date_trunc("hour", "landed_at") + F.expr("interval 1 hour")).alias("known_from"),
        )
        .agg(
            F.count("price").alias("prices"),
            F.sum("price").alias("total"),
            (F.var_pop("price") * F.count("price")).alias("squares"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("quantity").alias("volume"),
            F.count("*").alias("ticks"),
        )
    )
    versions = Window.partitionBy("symbol", "window_start").orderBy("known_from")
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Distances from a price of the bar itself stay small, so their squares lose no digits.
    near = shares.withColumn("near", F.try_divide("total", "prices") - F.first("low", ignorenulls=True).over(so_far))
    summed = near.select(
        "symbol",
        "window_start",
        "known_from",
        F.lead("known_from").over(versions).alias("known_until"),
        F.sum("prices").over(so_far).alias("prices"),
        F.sum("total").over(so_far).alias("total"),
        F.sum(F.col("squares") + F.col("prices") * F.col("near") * F.col("near")).over(so_far).alias("squares"),
        F.sum(F.col("prices") * F.col("near")).over(so_far).alias("distance"),
        F.min("low").over(so_far).alias("min_price"),
        F.max("high").over(so_far).alias("max_price"),
        F.sum("volume").over(so_far).alias("total_volume"),
        F.sum("ticks").over(so_far).alias("tick_count"),
    )
    spread = F.greatest(F.lit(0.0), F.col("squares") - F.try_divide(F.col("distance") * F.col("distance"), F.col("prices")))
    deviation = F.when(F.col("min_price") == F.col("max_price"), 0.0).otherwise(F.sqrt(F.try_divide(spread, F.col("prices") - 1)))
    return summed.select(
        "symbol",
        "window_start",
        "known_from",
        "known_until",
        F.try_divide("total", "prices").alias("avg_price"),
        F.when(F.col("prices") > 1, deviation).alias("price_volatility"),
        "min_price",
        "max_price",
        "total_volume",
        "tick_count",
    )
