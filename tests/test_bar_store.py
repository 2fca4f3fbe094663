"""Backfill, update, publish and the SQL views, in turn over one bar store."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from barsignals import jobs
from barsignals.config import BAR_VALUES
from barsignals.operators.signals import PARTIAL, add_crossover
from barsignals.plans import incremental
from barsignals.plans.publish import latest_signals
from barsignals.sources.landed import read_table
from tests.compare import diff, spark_rows


def _by_symbol(bars) -> dict:
    out = defaultdict(dict)
    for b in bars:
        out[b.symbol][b.ts] = tuple(b[v] for v in BAR_VALUES)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_cycle_over_one_store(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    universe = read_table(spark, d, "universe")
    store = _by_symbol(jobs.dedupe_keep_last_job(spark, d).collect())
    seeded = _by_symbol(r for r in jobs.backfill_history_job(spark, d).collect() if r.ts >= dt.datetime(2024, 4, 1))
    backfilled = {symbol: len(bars) for symbol, bars in seeded.items()}
    store |= seeded
    incoming = incremental.incoming_bars(read_table(spark, d, "candle_responses"), universe).collect()
    for b in sorted(incoming, key=lambda b: (b.batch_id, b.response_id, b.pos)):
        store[b.symbol][b.ts] = tuple(b[v] for v in BAR_VALUES)

    rows = {r.symbol: r for r in jobs.seed_update_publish_job(spark, d).collect()}
    assert rows.keys() == {r.symbol for r in universe.collect()}
    # A view is found by name in another session of the same catalog.
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    prices = other.table(f"{jobs.STORE_NAMESPACE}.prices")
    found = prices.collect()
    assert len(found) == sum(map(len, store.values()))
    assert _by_symbol(found) == {symbol: bars for symbol, bars in store.items() if bars}

    bars = prices.select("symbol", "ts", *BAR_VALUES)
    listed = bars.where(bars.symbol.isin(list(rows)))
    expected = {r.symbol: r for r in latest_signals(listed).collect()}
    for symbol, row in rows.items():
        last = expected.get(symbol)
        assert row.backfilled == backfilled.get(symbol)
        assert row.bars == len(store[symbol])
        assert row.status == ("ok" if last else "no_data")
        assert (row.ts, row.close, row.sma_s, row.sma_l, row.direction) == (
            (last.ts, last.close, last.sma_s, last.sma_l, last.direction) if last else (None,) * 5
        )
        if last:
            assert row.ts == max(store[symbol])
    signals = other.table(f"{jobs.STORE_NAMESPACE}.maco_view")
    assert diff(spark_rows(signals), spark_rows(add_crossover(bars, warmup=PARTIAL).select(signals.columns))) == ""
