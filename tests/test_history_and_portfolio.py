"""Bar versions, rollups, log repair and the yearly and portfolio backtests against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from barsignals import jobs
from barsignals.config import BAR_VALUES
from barsignals.plans import incremental
from barsignals.plans.analytics import GRID_LONG, GRID_SHORT
from barsignals.session import STORE_ROOT_CONF
from barsignals.sources.landed import read_table
from tests.test_backtest_bruteforce import _directions, _series, _walk

DATASETS = pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
DAY = dt.timedelta(days=1)


@DATASETS
def test_rollups(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    periods = defaultdict(list)
    for bar in sorted(jobs.dedupe_keep_last_job(spark, d).collect(), key=lambda b: b.ts):
        day = bar.ts.date()
        for name, start in ("D", day), ("W", day - day.weekday() * DAY), ("M", day.replace(day=1)):
            periods[bar.symbol, name, start].append(bar)

    def present(bars, name):
        return [b[name] for b in bars if b[name] is not None] or [None]

    got = {(r.symbol, r.resolution, r.start): r for r in jobs.rollup_bars_job(spark, d).collect()}
    assert got.keys() == periods.keys()
    for key, bars in periods.items():
        row = got[key]
        opens, highs, lows, closes, volumes = (present(bars, name) for name in BAR_VALUES)
        expected = (len(bars), opens[0], max(highs), min(lows), closes[-1])
        assert (row.bars, row.o, row.h, row.l, row.c) == expected, key
        assert row.v == (None if volumes == [None] else pytest.approx(sum(volumes))), key


@DATASETS
def test_bar_versions(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    universe = read_table(spark, d, "universe")
    listed = {r.symbol for r in universe.collect()}
    states = defaultdict(dict)
    for b in jobs.dedupe_keep_last_job(spark, d).collect():
        if b.symbol in listed:
            states[b.symbol, b.ts][None] = tuple(b[v] for v in BAR_VALUES)
    incoming = incremental.incoming_bars(read_table(spark, d, "candle_responses"), universe).collect()
    for b in sorted(incoming, key=lambda b: (b.batch_id, b.response_id, b.pos)):
        states[b.symbol, b.ts][b.batch_id] = tuple(b[v] for v in BAR_VALUES)
    expected = set()
    for key, by_run in states.items():
        versions = []
        for run, values in by_run.items():
            if not versions or versions[-1][1] != values:
                versions.append((run, values))
        ends = [run for run, _ in versions[1:]] + [None]
        expected |= {(*key, n, run, end, *values) for n, ((run, values), end) in enumerate(zip(versions, ends), 1)}
    got = [tuple(r) for r in jobs.bar_versions_job(spark, d).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


@DATASETS
def test_log_gaps_and_refill(spark, data_root, dataset, scratch_dir):
    d = f"{data_root}/{dataset}"
    logged = {(r.symbol, r.ingested_at.date()) for r in read_table(spark, d, "signal_log").collect()}
    listed = {r.symbol for r in read_table(spark, d, "universe").collect()}
    days = [dt.date(2026, 1, 1) + n * DAY for n in range(90)]
    gaps = {(s, day) for s in listed for day in days} - logged
    found = [tuple(r) for r in jobs.publish_gaps_job(spark, d).collect()]
    assert len(found) == len(gaps)
    assert set(found) == gaps

    signals = defaultdict(list)
    for r in jobs.crossover_signals_job(spark, d).collect():
        signals[r.symbol].append(r)
    expected = set()
    for symbol, day in gaps:
        run = dt.datetime.combine(day, dt.time(22))
        seen = [r for r in signals[symbol] if r.ts <= run]
        if seen:
            r = max(seen, key=lambda r: r.ts)
            expected.add((symbol, r.ts, r.c, r.sma_s, r.sma_l, r.buy_signal, r.sell_signal, r.direction, run))
    spark.conf.set(STORE_ROOT_CONF, f"{scratch_dir}/store")
    try:
        rows = [tuple(r) for r in jobs.refill_signal_log_job(spark, d).collect()]
        again = jobs.refill_signal_log_job(spark, d).count()
    finally:
        spark.conf.unset(STORE_ROOT_CONF)
    assert len(rows) == len(expected)
    assert set(rows) == expected
    assert again == 0


@DATASETS
def test_signal_portfolio(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    growths = defaultdict(dict)
    for symbol, rows in _series(spark, d).items():
        for entry_ts, _, exit_ts, _ in _walk(rows, _directions(rows, 20, 50)):
            priced = [(ts, c) for ts, c in rows if ts >= entry_ts and (exit_ts is None or ts <= exit_ts) and c]
            for (_, before), (ts, c) in zip(priced, priced[1:]):
                growths[ts.date()][symbol] = growths[ts.date()].get(symbol, 1.0) * c / before
    got = sorted(jobs.signal_portfolio_job(spark, d).collect())
    assert [r.day for r in got] == sorted(growths)
    equity = peak = 1.0
    for row in got:
        of_day = growths[row.day].values()
        growth = sum(of_day) / len(of_day)
        equity *= growth
        peak = max(peak, equity)
        assert row.held == len(of_day)
        assert (row.growth, row.equity, row.peak) == pytest.approx((growth, equity, peak), rel=1e-9)


def test_walk_forward_windows(spark, data_root):
    d = f"{data_root}/sf0.001"
    expected = {}
    for symbol, rows in _series(spark, d).items():
        by_year = defaultdict(lambda: defaultdict(list))
        for pair in [(s, lg) for s in GRID_SHORT for lg in GRID_LONG]:
            for _, entry, exit_ts, close in _walk(rows, _directions(rows, *pair)):
                if exit_ts is not None and entry:
                    by_year[exit_ts.year][pair].append(close / entry)
        for year in {ts.year for ts, _ in rows}:
            past = {pair: math.prod(g) for pair, g in by_year[year - 1].items() if g}
            if past:
                best = min(pair for pair, g in past.items() if g >= max(past.values()) * (1 - 1e-9))
                now = by_year[year][best]
                expected[symbol, year] = (*best, past[best], len(now), math.prod(now))
    got = {(r.symbol, r.year): tuple(r)[2:] for r in jobs.walk_forward_windows_job(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9), key
