"""Bounded samples of labelled rows, for training on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, order: str | None = None) -> list:
    """At most ``size`` rows spread evenly over ``rows``, the same ones however the table is split.

    Rows are chosen by a hash of all their columns, or by the long column ``order``, which is not returned.
    """
    total = rows.count()
    if not total:
        return []
    hashed = rows if order else rows.withColumn("_order", F.xxhash64(*rows.columns))
    order = order or "_order"
    share = min(1.0, (1.2 * size + 100) / total)
    last = min(int(share * 2**64) - 2**63, 2**63 - 1)
    return hashed.where(F.col(order) <= F.lit(last)).orderBy(order).limit(size).drop(order).collect()
