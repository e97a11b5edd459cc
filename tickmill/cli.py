"""Run one job over a folder of input tables and show or save its result.

    python -m tickmill <job> <data_dir> [--out PATH] [--format parquet]
    python -m tickmill --list
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickmill.plans import bronze, feeds, gold, landing, silver


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules: functions taking ``(spark, data_dir)``."""
    jobs = {}
    for module in (feeds, landing, bronze, silver, gold):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line; ``--list`` prints the job names."""
    parser = argparse.ArgumentParser(prog="tickmill", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = SparkSession.builder.appName(f"tickmill-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0
