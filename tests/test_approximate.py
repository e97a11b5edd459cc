"""Approximate reports stay within their stated error of the exact answer on the sf0.01 tables."""

from __future__ import annotations

import math

import pandas as pd

from tests.conftest import scale_dir
from tickmill.plans import feeds, gold
from tickmill.sources.tables import read_table
from tickmill.operators.dedupe import dedupe_trades
from tickmill.operators.star import asset_minute_prices, build_star
from tickmill.sources.feeds import parse_trades


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_distinct_trades_within_five_percent(spark):
    data = scale_dir("sf0.01")
    got = feeds.approx_distinct_trades(spark, data).toPandas()
    exact = feeds.trade_replay_audit(spark, data).toPandas()
    m = got.merge(exact, on=["symbol", "trade_date"], how="outer", suffixes=("", "_x"))
    assert len(m) == len(got) == len(exact)
    assert (m["frames"] == m["frames_x"]).all()
    assert ((m["approx_trades"] - m["distinct_trades"]).abs() <= 0.05 * m["distinct_trades"]).all()


def test_range_quantiles_rank_within_one_percent(spark):
    data = scale_dir("sf0.01")
    got = gold.range_pct_quantiles(spark, data).collect()
    prices = asset_minute_prices(build_star(read_table(spark, data, "minute_bars"))).toPandas()
    prices = prices[prices["price_range_pct"].notna()]
    for r in got:
        values = sorted(prices[prices["symbol"] == r.symbol]["price_range_pct"].tolist())
        assert r.bars == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.symbol, q)


def test_lag_quantiles_rank_within_one_percent(spark):
    data = scale_dir("sf0.01")
    got = feeds.ingest_lag_quantiles(spark, data).collect()
    trades = dedupe_trades(parse_trades(read_table(spark, data, "trade_frames"))).toPandas()
    trades = trades[trades["symbol"].notna() & trades["trade_time_ms"].notna()]
    ms = trades["ingested_at"].astype("datetime64[us]").astype("int64") // 1000
    trades["lag"] = ms - trades["trade_time_ms"]
    for r in got:
        values = sorted(trades[trades["symbol"] == r.symbol]["lag"].tolist())
        assert r.trades == len(values)
        assert _rank_ok(values, r.p50_lag_ms, 0.5) and _rank_ok(values, r.p99_lag_ms, 0.99), r.symbol


def test_busiest_symbols_ranks(spark):
    got = feeds.busiest_symbols(spark, scale_dir("sf0.01")).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    trades = [r.trades for r in got]
    assert trades == sorted(trades, reverse=True)
    assert isinstance(pd.DataFrame(got), pd.DataFrame)
