"""Late responses, unreadable bar times, zero closes and averages that differ in the last decimal."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest

from barsignals.operators.backtest import trades
from barsignals.operators.signals import FULL, PARTIAL, add_crossover
from barsignals.sources import payloads
from barsignals.streaming.landed_stream import RESPONSE_SCHEMA, StreamFolders, _merge_batch, decoded_rows, run_stream, seed_store, store_bars

DAY = 86_400


def response(number: int, fetched: dt.datetime, t: int) -> tuple:
    payload = json.dumps({"s": "ok", "t": [t], "o": [1.0], "h": [1.0], "l": [1.0], "c": [1.0], "v": [1.0]})
    return number, "ABC", number, fetched, 0, 1, payload, None


def test_stream_keeps_responses_that_land_weeks_late(spark, scratch_dir):
    folders = StreamFolders(*(f"{scratch_dir}/{name}" for name in ("landing", "checkpoint", "decoded", "quarantine", "store", "log")))
    universe = spark.createDataFrame([("ABC", 0)], "symbol string, list_pos long")
    for number, day in enumerate((20, 21, 2, 22, 2)):
        # The last landing repeats the third response.
        row = response(min(number, 3) if number < 4 else 2, dt.datetime(2026, 4, day), day * DAY)
        spark.createDataFrame([row], RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(folders.landing)
        run_stream(spark, folders, universe, merge=False, publish=False)
    assert sorted(r.response_id for r in decoded_rows(spark, folders).collect()) == [0, 1, 2, 3]


def test_replay_recovers_bars_that_a_stopped_rewrite_removed(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    universe = spark.createDataFrame([("ABC", 0)], "symbol string, list_pos long")
    lines = spark.createDataFrame(
        [("store://bars/data/raw/ABC.csv", k, f"2026-01-0{k}", 1.0, 1.0, 1.0, float(k), 1.0) for k in (1, 2, 3)],
        "file_name string, line_no long, time string, o double, h double, l double, c double, v double",
    )
    seed_store(lines, universe, store)
    batch = spark.createDataFrame([response(1, dt.datetime(2026, 4, 1), 90 * DAY)], RESPONSE_SCHEMA)
    _merge_batch(spark, batch, 7, universe, store)
    merged = sorted(map(tuple, store_bars(spark, store).collect()))
    # The store as a stop between removing the old bars and adding the new ones leaves it.
    seed_store(lines.limit(0), universe, store)
    _merge_batch(spark, batch, 7, universe, store)
    assert len(merged) == 4 and sorted(map(tuple, store_bars(spark, store).collect())) == merged


def test_store_files_do_not_grow_with_symbols_and_untouched_ones_stay(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    names = ["ABC", *(f"S{k}" for k in range(60))]
    universe = spark.createDataFrame([(name, k) for k, name in enumerate(names)], "symbol string, list_pos long")
    lines = spark.createDataFrame(
        [(f"store://bars/data/raw/{name}.csv", 1, "2026-01-01", 1.0, 1.0, 1.0, 1.0, 1.0) for name in names],
        "file_name string, line_no long, time string, o double, h double, l double, c double, v double",
    )
    seed_store(lines, universe, store)
    files = set(Path(store).rglob("*.parquet"))
    assert len(files) <= 8
    _merge_batch(spark, spark.createDataFrame([response(1, dt.datetime(2026, 4, 1), 90 * DAY)], RESPONSE_SCHEMA), 1, universe, store)
    added = set(Path(store).rglob("*.parquet")) - files
    assert {r.symbol for r in spark.read.parquet(*map(str, added)).collect()} == {"ABC"}
    assert files <= set(Path(store).rglob("*.parquet")) and store_bars(spark, store).count() == len(names) + 1


def test_a_time_beyond_all_dates_fails_its_own_response_only(spark):
    now = dt.datetime(2026, 4, 1)
    rows = spark.createDataFrame([response(1, now, DAY), response(2, now, 1_775_000_000_000_000)], RESPONSE_SCHEMA)
    assert [r.response_id for r in payloads.decode(rows).collect()] == [1]
    assert [(r.response_id, r.reason) for r in payloads.failures(rows).collect()] == [(2, "bad_time")]


def test_trade_entered_at_zero_has_no_return(spark):
    rows = [("A", dt.datetime(2026, 1, 1), 0.0, "Buy"), ("A", dt.datetime(2026, 1, 2), 5.0, "Sell")]
    found = trades(spark.createDataFrame(rows, "symbol string, ts timestamp, c double, direction string"), ["symbol"], []).collect()
    assert [(r.entry_close, r.exit_close, r.ret) for r in found] == [(0.0, 5.0, None)]


@pytest.mark.parametrize(
    "closes",
    [
        [1.0, 1.0, 1.0, 1.0000000001, 1.0000000002],
        [2.0, 2.0, 2.0, 2.000000000000001, 2.000000000000002],
        [1e12, 1e12, 1e12, 1000000000000.001, 1000000000000.002],
        [1.2e-11, 1.2e-11, 1.2e-11, 1.3e-11, 1.4e-11],
    ],
)
def test_averages_are_exact_for_large_and_small_closes(spark, closes):
    exact = [Decimal(str(c)) for c in closes]
    bars = spark.createDataFrame([("A", dt.datetime(2026, 1, k + 1), c) for k, c in enumerate(closes)], "symbol string, ts timestamp, c double")
    above = [k >= 2 and sum(exact[k - 1 : k + 1]) * 3 > sum(exact[k - 2 : k + 1]) * 2 for k in range(5)]
    for warmup in (FULL, PARTIAL):
        found = add_crossover(bars, 2, 3, warmup=warmup).orderBy("ts").collect()
        assert [bool(r.buy_signal) for r in found] == [now and not before for before, now in zip([False, *above], above)]
        assert [r.sma_s for r in found[1:]] == pytest.approx([float(a + b) / 2 for a, b in zip(exact, exact[1:])], rel=1e-7)
    assert any(above)
