"""Crossover signals on hand-computed series, both definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from barsignals.operators.signals import FULL, PARTIAL, add_crossover


def _bars(spark, closes, symbol="AAA"):
    start = dt.datetime(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, c double")


def _run(spark, closes, short, long, warmup):
    out = add_crossover(_bars(spark, closes), short, long, warmup, split=None).orderBy("ts").collect()
    return out


def _marks(rows):
    return [("Buy" if r.buy_signal else "Sell" if r.sell_signal else None) for r in rows]


NINE = [10, 12, 14, 10, 6, 8, 16, 12, 8]


def test_full_nine_rows(spark):
    rows = _run(spark, NINE, 2, 3, FULL)
    assert [r.sma_s for r in rows] == [None, 11, 13, 12, 8, 7, 12, 14, 10]
    assert [r.sma_l for r in rows] == [None, None, 12, 12, 10, 8, 10, 12, 12]
    assert _marks(rows) == [None, None, None, None, "Sell", None, "Buy", None, "Sell"]
    assert [r.direction for r in rows][4] == "Sell"


def test_partial_nine_rows(spark):
    rows = _run(spark, NINE, 2, 3, PARTIAL)
    assert [r.sma_s for r in rows] == [10, 11, 13, 12, 8, 7, 12, 14, 10]
    assert [r.sma_l for r in rows] == [10, 11, 12, 12, 10, 8, 10, 12, 12]
    assert _marks(rows) == [None, None, "Buy", None, "Sell", None, "Buy", None, "Sell"]
    assert rows[0].buy_signal is False and rows[0].sell_signal is False


def test_touch_and_bounce(spark):
    assert _marks(_run(spark, [10, 12, 14, 10, 24], 2, 3, FULL)) == [None, None, None, None, "Buy"]
    assert _marks(_run(spark, [10, 12, 14, 10, 24], 2, 3, PARTIAL)) == [None, None, "Buy", None, "Buy"]


def test_null_close(spark):
    closes = [10, 12, 14, None, 6, 8, 16]
    assert _marks(_run(spark, closes, 2, 3, FULL)) == [None] * 7
    assert _marks(_run(spark, closes, 2, 3, PARTIAL)) == [None, None, "Buy", None, "Sell", None, "Buy"]


def test_leading_null(spark):
    assert _marks(_run(spark, [None, 10, 12, 14], 2, 3, FULL)) == [None] * 4
    rows = _run(spark, [None, 10, 12, 14], 2, 3, PARTIAL)
    assert rows[0].buy_signal is None and rows[0].sell_signal is None
    assert _marks(rows)[3] == "Buy"


def test_step_20_50(spark):
    rows = _run(spark, [100.0] * 50 + [110, 110, 50, 50], 20, 50, FULL)
    marks = _marks(rows)
    assert marks.index("Buy") == 50 and marks.index("Sell") == 52
    assert rows[50].sma_s == pytest.approx(100.5) and rows[50].sma_l == pytest.approx(100.2)
    assert rows[52].sma_s == pytest.approx(98.5) and rows[52].sma_l == pytest.approx(99.4)
    assert _marks(_run(spark, [100.0] * 50 + [110, 110, 50, 50], 20, 50, PARTIAL)) == marks


@pytest.mark.parametrize("level", [0.1, 100.1])
def test_flat_series_never_fires(spark, level):
    for warmup in (FULL, PARTIAL):
        assert [m for m in _marks(_run(spark, [level] * 80, 20, 50, warmup)) if m] == []


def test_symbols_do_not_mix(spark):
    a = _bars(spark, NINE, "A")
    b = _bars(spark, [5.0] * 9, "B")
    out = add_crossover(a.unionByName(b), 2, 3, FULL, split=None)
    got = {r.symbol: r for r in out.where("direction != 'Hold'").collect()}
    assert set(got) == {"A"}


def test_buy_and_sell_never_both(spark):
    import random

    rng = random.Random(7)
    closes = [round(rng.uniform(1, 3), 1) if rng.random() > 0.05 else None for _ in range(400)]
    for warmup in (FULL, PARTIAL):
        rows = _run(spark, closes, 5, 12, warmup)
        assert not any(r.buy_signal and r.sell_signal for r in rows)
