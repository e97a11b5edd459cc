"""DuckDB SQL stating what some jobs return, over the same input tables.

Each ``sql/<job>.sql`` file reads the input tables by name (``trade_frames``,
``minute_bars``, ...) and returns the rows the job of that name returns. The
test suite runs both and compares them; the library itself never runs them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of jobs that have expected SQL."""
    folder = resources.files("tickmill.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected SQL of one job."""
    return resources.files("tickmill.plans").joinpath("sql", f"{name}.sql").read_text()
