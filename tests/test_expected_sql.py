"""Every job with expected SQL returns the same rows as that SQL, on the odd tables and at sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows, frame_rows, spark_rows
from tests.conftest import data_root
from tickmill.plans import bronze, feeds, gold, landing, silver
from tickmill.plans.expected import available, expected_sql

JOBS = {}
for module in (bronze, feeds, gold, landing, silver):
    for name in available():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            JOBS[name] = fn

# Statistics computed by different algorithms agree to about 1e-9 relative.
REL = 1e-7


def _scales():
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _scales(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, name, data_dir):
    actual = spark_rows(JOBS[name](spark, data_dir))
    expected = frame_rows(duckdb_rows(expected_sql(name), data_dir))
    assert_same_rows(actual, expected, rel=REL, label=name)


def test_every_expected_sql_has_a_job():
    assert set(available()) <= set(JOBS), set(available()) - set(JOBS)
