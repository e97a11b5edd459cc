"""Keys of landed records kept beside the log. All quotes are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tickmill.operators.dedupe import QUOTE_KEY
from tickmill.session import new_run_dir
from tickmill.sources.bronze import QUOTE_PAYLOAD, read_bronze, to_bronze, write_bronze
from tickmill.sources.ledger import landed_keys, not_in_ledger

SOURCE = "alphavantage"


@pytest.fixture()
def root(spark):
    return new_run_dir(spark, "test-ledger")


def quotes(spark, *rows):
    """Records of quotes given as (symbol, price, trading day, day of March on which they came in)."""
    full = [(symbol, price, "5", day, "1", "0%", f"2026-03-{at:02d} 10:00:00") for symbol, price, day, at in rows]
    table = spark.createDataFrame(full, ", ".join(f"{name} string" for name in [*QUOTE_PAYLOAD[:2], "volume", *QUOTE_PAYLOAD[3:], "ingested_at"]))
    return to_bronze(table.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")), SOURCE, QUOTE_PAYLOAD)


def land(spark, root, records):
    new = not_in_ledger(records, root, SOURCE, QUOTE_KEY)
    count = new.count()
    write_bronze(new, root, SOURCE)
    return count


def test_a_key_lands_once_however_long_ago(spark, root):
    first = quotes(spark, ("A", "1.0", "2026-03-02", 2), ("A", "1.0", "soon", 2), ("B", None, None, 2))
    assert land(spark, root, first) == 3
    later = quotes(spark, ("A", "1.0", "soon", 9), ("B", None, None, 9), ("A", "1.00", "soon", 9), (None, None, None, 9))
    assert land(spark, root, later) == 2
    assert land(spark, root, later) == land(spark, root, first) == 0
    assert read_bronze(spark, root, SOURCE).count() == 5


def test_files_of_other_writers_are_taken_in(spark, root):
    write_bronze(quotes(spark, ("A", "1.0", "2026-03-02", 2)), root, SOURCE)
    assert land(spark, root, quotes(spark, ("A", "1.0", "2026-03-02", 3), ("A", "2.0", "2026-03-02", 3))) == 1


def test_a_batch_reads_no_old_bronze_file_and_leaves_the_ledger_in_place(spark, root):
    land(spark, root, quotes(spark, ("A", "1.0", "soon", 2)))
    landed_keys(spark, root, SOURCE, QUOTE_KEY)  # takes in the only file
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        # Without broadcasts, as for a ledger that is too large for one.
        not_in_ledger(quotes(spark, ("A", "3.0", "soon", 3)), root, SOURCE, QUOTE_KEY).hint("merge").explain("formatted")
    text = plan.getvalue()
    assert "Scan json" not in text and f"{os.path.basename(root)}/_ledger" in text
    assert f"{os.path.basename(root)}/{SOURCE}" not in text
