"""Splitting a hot series into time chunks gives exactly the unsplit result.

The check is brute force: the same windows computed with every symbol in one task.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barsignals.operators.backtest import grid_signal_events
from barsignals.operators.series import SplitPolicy
from barsignals.operators.signals import FULL, PARTIAL, add_crossover
from barsignals.plans.analytics import bar_returns


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(11)
    rows = []
    start = dt.datetime(2024, 1, 1)
    # One dense symbol (15-second bars with gaps), two small ones; nulls and flat runs included.
    t = start
    for i in range(4000):
        t += dt.timedelta(seconds=15 * rng.choice([1, 1, 1, 2, 40]))
        c = None if rng.random() < 0.03 else (5.0 if 1000 <= i < 1100 else round(rng.uniform(4, 6), 2))
        rows.append(("HOT", t, c))
    for sym in ("A", "B"):
        for i in range(300):
            rows.append((sym, start + dt.timedelta(days=i), round(rng.uniform(1, 2), 2)))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, c double")


SPLIT = SplitPolicy(hot_rows=1000, max_hot=10, chunk_rows=250)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("warmup", [FULL, PARTIAL])
def test_signals_split_equals_unsplit(spark, series, warmup):
    whole = add_crossover(series, 20, 50, warmup, split=None)
    split = add_crossover(series, 20, 50, warmup, split=SPLIT)
    assert _rows(split) == _rows(whole)


def test_returns_split_equals_unsplit(spark, series):
    assert _rows(bar_returns(series, split=SPLIT)) == _rows(bar_returns(series, split=None))


def test_grid_split_equals_unsplit(spark, series):
    pairs = [(10, 50), (30, 200)]
    assert _rows(grid_signal_events(series, pairs, split=SPLIT)) == _rows(grid_signal_events(series, pairs, split=None))


def test_detects_only_the_hot_key(spark, series):
    from barsignals.operators.series import hot_series_widths

    hot = hot_series_widths(series, "symbol", "ts", SPLIT)
    assert [k for k, _ in hot] == ["HOT"]


def test_null_key_series_splits_exactly(spark, series):
    """A null key is one series; splitting it gives the unsplit result too."""
    from pyspark.sql import functions as F

    nulled = series.withColumn("symbol", F.when(F.col("symbol") != "HOT", F.col("symbol")))
    whole = add_crossover(nulled, 20, 50, PARTIAL, split=None)
    split = add_crossover(nulled, 20, 50, PARTIAL, split=SPLIT)
    from barsignals.operators.series import hot_series_widths

    assert [k for k, _ in hot_series_widths(nulled, "symbol", "ts", SPLIT)] == [None]
    assert _rows(split) == _rows(whole)


def test_bar_split_from_raw_lines(spark):
    """Hot series are found from raw line counts, and the bar-level result is unchanged."""
    import datetime as dt

    from barsignals.plans.analytics import crossover_signals
    from barsignals.plans.bars import bar_split, stored_bars

    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(3000):
        ts = t0 + dt.timedelta(seconds=15 * i)
        rows.append(("objstore://b/data/raw/QX:HOTUSDT.csv", i + 1, ts.strftime("%Y-%m-%d %H:%M:%S"), 1.0, 1.0, 1.0, 1.0 + (i % 37) / 10, 1.0))
    for sym in ("AAA", "BBB"):
        for i in range(200):
            rows.append((f"objstore://b/data/raw/{sym}.csv", i + 1, (t0 + dt.timedelta(days=i)).strftime("%Y-%m-%d"), 1.0, 1.0, 1.0, 1.0 + (i % 7) / 10, 1.0))
    # Stale copies outside data/raw/<symbol>.csv are no bars.
    rows.append(("objstore://b/data/raw/old/AAA.csv", 1, "2024-01-01", 1.0, 1.0, 1.0, 9.0, 1.0))
    pf = spark.createDataFrame(
        rows, "file_name string, line_no long, time string, o double, h double, l double, c double, v double"
    )
    policy = bar_split(pf, SplitPolicy(hot_rows=1000, max_hot=10, chunk_rows=400))
    assert [k for k, _ in policy.hot] == ["QX:HOTUSDT"]
    bars = stored_bars(pf)
    assert _rows(crossover_signals(bars, split=policy)) == _rows(crossover_signals(bars, split=None))


def test_trades_split_equals_unsplit(spark, series):
    from barsignals.operators.backtest import grid_results
    from barsignals.plans.analytics import crossover_trade_returns

    assert _rows(crossover_trade_returns(series, split=SPLIT)) == _rows(crossover_trade_returns(series, split=None))
    pairs = [(10, 50), (30, 200)]
    split_grid = _rows(grid_results(series, pairs, split=SPLIT))
    whole_grid = _rows(grid_results(series, pairs, split=None))
    assert [r[:4] for r in split_grid] == [r[:4] for r in whole_grid]
    for a, b in zip(split_grid, whole_grid):
        assert abs(a[4] - b[4]) <= 1e-9 * abs(b[4])
