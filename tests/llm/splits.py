"""Tables that are split differently when they are read again, as when executors come and go."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

from pyspark.sql import SparkSession

SPLITS = "spark.sql.files.minPartitionNum"


@contextmanager
def changing_splits(spark: SparkSession, monkeypatch, module: ModuleType) -> Iterator[None]:
    """Split files into many parts until ``module`` has written its first step, and into one from then on."""
    written = module.written

    def step(*args):
        result = written(*args)
        spark.conf.set(SPLITS, "1")
        return result

    spark.conf.set(SPLITS, "64")
    try:
        with monkeypatch.context() as patch:
            patch.setattr(module, "written", step)
            yield
    finally:
        spark.conf.unset(SPLITS)
