"""One asset's history from a clustered fact. The bars are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import scale_dir
from tickmill.operators.star import MEASURES, build_star
from tickmill.plans.history import asset_history, asset_history_clustered, publish_clustered, read_share
from tickmill.sources.silver import Lakehouse, seed_silver
from tickmill.sources.tables import read_table

SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, avg_price double, price_volatility double, "
    "min_price double, max_price double, total_volume double, tick_count bigint, source string"
)


@pytest.fixture(scope="module")
def star(spark):
    lake = Lakehouse.fresh(spark, "test-history")
    start, minute = datetime(2026, 3, 2, 10), timedelta(minutes=1)
    rows = [
        (start + k * minute, start + (k + 1) * minute, symbol, 1.0 + k, None, 1.0, 2.0, 1.0, 1, source)
        for k in range(3)
        for symbol, source in [*[(f"S{n}", "binance") for n in range(40)], ("S7", "legacy_csv"), (None, "binance")]
    ]
    seed_silver(spark, lake.silver_table, spark.createDataFrame(rows, SCHEMA))
    return publish_clustered(spark, lake, lake.silver_table)


def test_history_has_both_sources_and_no_other_asset(star):
    found = asset_history(star, "S7").collect()
    assert sorted((row.window_start.minute, row.avg_price) for row in found) == [(k, 1.0 + k) for k in range(3) for _ in range(2)]
    assert asset_history(star, "absent").count() == 0
    assert star.fact.count() == 42 * 3


def test_a_look_up_skips_other_clusters(star):
    share = read_share(star.fact, "S7").first()
    assert share.files_read >= 1 and share.bytes_skipped > 4 * share.bytes_read > 0
    assert share.files_read + share.files_skipped == len(star.fact.inputFiles())


def test_equals_the_plain_star(spark):
    folder = scale_dir("sf0.001")
    plain = build_star(read_table(spark, folder, "minute_bars"))
    one = plain.fact.join(plain.dim_asset.where("symbol = 'VORUSDT'"), "asset_id").join(plain.dim_time, "time_id")
    expected = one.select("window_start", "price_tick_id", *MEASURES, "price_range_pct")
    found = spark_rows(asset_history_clustered(spark, folder))
    assert found
    assert_same_rows(found, spark_rows(expected))
