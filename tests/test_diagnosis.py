"""Anomaly diagnosis against a brute-force computation, and its gating on the latest check run."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests.conftest import data_root, scale_dir
from tickmill.operators import investigate
from tickmill.operators.star import build_star
from tickmill.plans import gold
from tickmill.sources.silver import Lakehouse, register_table
from tickmill.sources.tables import read_table


def _brute_force(st) -> list[tuple]:
    fact = st.fact.toPandas()
    times = st.dim_time.toPandas()[["time_id", "window_start"]]
    assets = st.dim_asset.toPandas()[["asset_id", "symbol"]]
    bars = fact.merge(times, on="time_id", how="inner")
    out = []
    for _, a in fact[fact["price_range_pct"] > 10].iterrows():
        ws = times.loc[times["time_id"] == a["time_id"], "window_start"]
        ws = ws.iloc[0] if len(ws) else None
        sym = assets.loc[assets["asset_id"] == a["asset_id"], "symbol"]
        sym = sym.iloc[0] if len(sym) else None
        if ws is None or pd.isna(a["asset_id"]):
            ctx = bars.iloc[0:0]
        else:
            same = bars[bars["asset_id"] == a["asset_id"]]
            near = (same["window_start"] >= ws - timedelta(minutes=30)) & (same["window_start"] <= ws + timedelta(minutes=30))
            ctx = same[near & (same["window_start"] != ws)]
        vols = ctx["price_volatility"].dropna()
        mean = vols.mean() if len(vols) else None
        vol = a["price_volatility"]
        ratio = None if mean is None or pd.isna(vol) or mean == 0 else vol / mean
        out.append((a["price_tick_id"], sym, len(ctx), None if mean is None else round(mean, 9),
                    None if ratio is None else round(ratio, 6)))
    return sorted(out, key=str)


def _dirs():
    root = data_root()
    return [d for d in (scale_dir("sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_diagnosis_matches_brute_force(spark, data_dir):
    st = build_star(read_table(spark, data_dir, "minute_bars"))
    got = sorted(
        (
            r.price_tick_id,
            r.symbol,
            r.context_bars,
            None if r.context_avg_volatility is None else round(r.context_avg_volatility, 9),
            None if r.volatility_ratio is None else round(r.volatility_ratio, 6),
        )
        for r in investigate.diagnose(st).collect()
    )
    assert got == _brute_force(st)
    assert all(r.diagnosis and (r.symbol or "unknown") in r.diagnosis for r in investigate.diagnose(st).collect())


def _audit(spark, flagged: bool):
    status = "fail" if flagged else "pass"
    rows = [
        ("old", datetime(2026, 3, 1), "price_range_within_bounds", "fct_price_ticks", "signal", 5, "fail"),
        ("new", datetime(2026, 3, 2), "price_range_within_bounds", "fct_price_ticks", "signal", 1 if flagged else 0, status),
        ("new", datetime(2026, 3, 2), "not_null_fct_avg_price", "fct_price_ticks", "gate", 0, "pass"),
    ]
    return spark.createDataFrame(rows, "run_id string, run_at timestamp, check_name string, model string, kind string, failures bigint, status string")


def test_diagnosis_runs_only_when_the_latest_run_flagged_anomalies(spark):
    data = scale_dir("sf0.01")
    lake = Lakehouse.fresh(spark, "test-diagnose")
    register_table(spark, lake.silver_table, f"{data}/minute_bars.parquet")
    st = gold.publish_gold(spark, lake, lake.silver_table)
    assert gold.diagnose_if_flagged(spark, lake, st, _audit(spark, False)).count() == 0
    written = gold.diagnose_if_flagged(spark, lake, st, _audit(spark, True))
    assert written.count() == investigate.diagnose(st).count() > 0
    assert spark.table(lake.gold(gold.DIAGNOSIS_TABLE)).count() == written.count()
