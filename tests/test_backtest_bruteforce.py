"""Trades and the window grid against a plain-Python walk over the same bars."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from barsignals import jobs
from barsignals.plans.analytics import GRID_LONG, GRID_SHORT


def _series(spark, data_dir):
    bars = jobs.dedupe_keep_last_job(spark, data_dir).select("symbol", "ts", "c").collect()
    out = {}
    for r in bars:
        out.setdefault(r.symbol, []).append((r.ts, r.c))
    return {k: sorted(v) for k, v in out.items()}


def _directions(rows, short, long):
    closes = [None if c is None else Decimal(repr(c)) for _, c in rows]
    cmps = []
    for i in range(len(rows)):
        def mean(n):
            if i + 1 < n:
                return None
            window = closes[i + 1 - n : i + 1]
            if any(c is None for c in window):
                return None
            return sum(window) / n

        s, lg = mean(short), mean(long)
        cmps.append(None if s is None or lg is None else (s > lg) - (s < lg))
    out = []
    for i, cur in enumerate(cmps):
        prev = cmps[i - 1] if i else None
        if cur is not None and prev is not None and cur > 0 and prev <= 0:
            out.append("Buy")
        elif cur is not None and prev is not None and cur < 0 and prev >= 0:
            out.append("Sell")
        else:
            out.append(None)
    return out


def _walk(rows, dirs):
    trades, open_trade = [], None
    for (ts, c), d in zip(rows, dirs):
        if d == "Buy" and open_trade is None:
            open_trade = (ts, c)
        elif d == "Sell" and open_trade is not None:
            trades.append((*open_trade, ts, c))
            open_trade = None
    if open_trade is not None:
        trades.append((*open_trade, None, None))
    return trades


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_trade_returns(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    expected = set()
    for sym, rows in _series(spark, d).items():
        for entry_ts, entry_c, exit_ts, exit_c in _walk(rows, _directions(rows, 20, 50)):
            expected.add((sym, entry_ts, entry_c, exit_ts, exit_c))
    got = {
        (r.symbol, r.entry_ts, r.entry_close, r.exit_ts, r.exit_close)
        for r in jobs.crossover_trade_returns_job(spark, d).collect()
    }
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_window_grid(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    expected = {}
    for sym, rows in _series(spark, d).items():
        for s in GRID_SHORT:
            for lg in GRID_LONG:
                closed = [t for t in _walk(rows, _directions(rows, s, lg)) if t[2] is not None]
                growth = math.prod(t[3] / t[1] for t in closed) if closed else 1.0
                expected[(sym, s, lg)] = (len(closed), growth)
    got = {(r.symbol, r.short_win, r.long_win): (r.trades, r.growth) for r in jobs.window_grid_backtest_job(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, (n, g) in expected.items():
        assert got[key][0] == n, key
        assert got[key][1] == pytest.approx(g, rel=1e-9), key
