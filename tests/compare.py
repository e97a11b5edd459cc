"""Compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trade_frames", "quote_bodies", "landed_lines", "watchlist", "check_log", "minute_bars"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _sortable(x):
    if isinstance(x, datetime) and x.hour == x.minute == x.second == x.microsecond == 0:
        return str(x.date())
    if isinstance(x, bool):
        return str(int(x))
    if isinstance(x, float) and x.is_integer():
        return str(int(x))
    return str(x)


def _key(row):
    return tuple((0, "") if x is None else (1, _sortable(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    if isinstance(a, datetime) != isinstance(b, datetime) and isinstance(a, date) and isinstance(b, date):
        da = a.date() if isinstance(a, datetime) else a
        db = b.date() if isinstance(b, datetime) else b
        return da == db
    if isinstance(a, (int, bool)) and isinstance(b, (int, bool)):
        return int(a) == int(b)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, label: str = "") -> None:
    """Same multiset of rows; floats equal within ``rel``; row order ignored."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel), f"{label}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
