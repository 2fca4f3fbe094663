"""Stored results that are kept current, against plain Python.  Raw lines and small bar tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barsignals import jobs, upkeep_jobs
from barsignals.config import BAR_VALUES
from barsignals.plans import incremental, refresh, upkeep
from barsignals.plans.bars import valid_stored_lines
from barsignals.session import STORE_ROOT_CONF
from barsignals.sources import raw_csv, storage
from barsignals.sources.landed import read_table
from barsignals.sources.versioned import VersionedBars

DATASETS = pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
DAY = dt.timedelta(days=1)


def values_of(bar) -> tuple:
    return tuple(bar[v] for v in BAR_VALUES)


def alike(row: tuple, expected: tuple) -> bool:
    return len(row) == len(expected) and all(a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12)) for a, b in zip(row, expected))


def history(bars: dict) -> dict:
    """Warm-up averages and three-valued flags of one symbol's bars, in whole 10 ** -15ths."""
    sums, counts, rows, before = [0], [0], {}, None
    for n, ts in enumerate(sorted(bars), 1):
        close = bars[ts][3]
        sums.append(sums[-1] + (0 if close is None else int(Decimal(repr(close)).scaleb(15))))
        counts.append(counts[-1] + (close is not None))
        (s, n_s), (l, n_l) = ((sums[n] - sums[max(n - size, 0)], counts[n] - counts[max(n - size, 0)]) for size in (20, 50))
        side = (s * n_l > l * n_s) - (s * n_l < l * n_s) if n_s and n_l else None

        def turned(sign: int) -> bool | None:
            now, then = (None if x is None else x * sign for x in (side, before))
            if (now is not None and now <= 0) or (then is not None and then > 0):
                return False
            return None if now is None or then is None else True

        rows[ts] = (*bars[ts], s / n_s / 1e15 if n_s else None, l / n_l / 1e15 if n_l else None, turned(1), turned(-1))
        before = side
    return rows


def runs_of(spark, data_dir: str):
    """Stored bars, and each run's bars, by symbol: plain dictionaries of bar time to values."""
    stored, runs = defaultdict(dict), defaultdict(lambda: defaultdict(dict))
    for b in jobs.dedupe_keep_last_job(spark, data_dir).collect():
        stored[b.symbol][b.ts] = values_of(b)
    incoming = incremental.incoming_bars(read_table(spark, data_dir, "candle_responses"), read_table(spark, data_dir, "universe")).collect()
    for b in sorted(incoming, key=lambda b: (b.batch_id, b.response_id, b.pos)):
        runs[b.batch_id][b.symbol][b.ts] = values_of(b)
    return stored, runs, incoming


@DATASETS
def test_signal_history_by_run(spark, data_root, dataset, tmp_path):
    d = f"{data_root}/{dataset}"
    stored, runs, _ = runs_of(spark, d)
    expected = {}
    for run in sorted(runs):
        for symbol, bars in runs[run].items():
            before = history(stored[symbol])
            stored[symbol] |= bars
            for ts, row in history(stored[symbol]).items():
                if row != before.get(ts):
                    expected[symbol, run, ts] = ("changed" if ts in before else "new", *row)
    spark.conf.set(STORE_ROOT_CONF, str(tmp_path))
    try:
        # Twice, as a run that starts over must leave the same history.
        for _ in range(2):
            got = {tuple(r)[:3]: tuple(r)[3:] for r in upkeep_jobs.refresh_signal_view(spark, d).collect()}
            assert got.keys() == expected.keys()
            for key, row in got.items():
                assert alike(row, expected[key]), key
        view = spark.table(f"{jobs.STORE_NAMESPACE}.signal_history").collect()
    finally:
        spark.conf.unset(STORE_ROOT_CONF)
    final = {(s, ts): row for s, bars in stored.items() for ts, row in history(bars).items()}
    assert {(r.symbol, r.ts) for r in view} == final.keys() and len(view) == len(final)
    assert all(alike(tuple(r)[2:], final[r.symbol, r.ts]) for r in view)


def test_bars_between_others_change_fifty_rows(spark):
    start = dt.datetime(2024, 1, 1)
    rows = lambda days, close: [("S", start + n * DAY, *[float(close(n))] * 5) for n in days]
    schema = "symbol string, ts timestamp, o double, h double, l double, c double, v double"
    stored = spark.createDataFrame(rows([n for n in range(700) if n % 7], lambda n: n % 13), schema)
    # Two runs fill holes far from the end; the second one delivers a stored bar again.
    late = spark.createDataFrame([*rows([70, 77], lambda n: 5)], schema).withColumn("batch_id", F.lit(1).cast("long"))
    later = spark.createDataFrame([*rows([7], lambda n: 5), *rows([8], lambda n: 8)], schema).withColumn("batch_id", F.lit(2).cast("long"))
    incoming = late.union(later).withColumn("response_id", F.col("batch_id")).withColumn("pos", F.lit(0))
    bars = {r.ts: values_of(r) for r in stored.collect()}
    expected = set()
    for run, days in (1, [70, 77]), (2, [7]):
        before = history(bars)
        bars |= {start + n * DAY: (5.0,) * 5 for n in days}
        expected |= {(run, ts) for ts, row in history(bars).items() if row != before.get(ts)}
    assert {(r.batch_id, r.ts) for r in refresh.signal_changes(stored, incoming).collect()} == expected


@DATASETS
def test_signals_published_by_every_run(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    stored, runs, _ = runs_of(spark, d)
    listed = {r.symbol for r in read_table(spark, d, "universe").collect()}
    every = sorted({r.batch_id for r in read_table(spark, d, "candle_responses").collect()})
    expected = {}
    for run in every:
        for symbol, bars in runs[run].items():
            stored[symbol] |= bars
        for symbol in listed & {s for s, bars in stored.items() if bars}:
            last = max(stored[symbol])
            expected[symbol, run] = (last, stored[symbol][last][3])
    got = upkeep_jobs.publish_every_run(spark, d)
    assert {(r.symbol, r.batch_id): (r.ts, r.close) for r in got.collect()} == expected and got.count() == len(expected)
    # The averages after the last run are those of a full run over the merged bars.
    merged = spark.createDataFrame([(s, ts, bars[ts][3]) for s, bars in stored.items() if s in listed for ts in bars], "symbol string, ts timestamp, c double")
    full = {(r.symbol, r.ts): (r.sma_s, r.sma_l, r.direction) for r in refresh.add_crossover(merged).collect()}
    assert all((r.sma_s, r.sma_l, r.direction) == full[r.symbol, r.ts] for r in got.where(F.col("batch_id") == every[-1]).collect())


@DATASETS
def test_writes_to_changed_files_are_refused(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    universe, price_files, responses = (read_table(spark, d, t) for t in ("universe", "price_files", "candle_responses"))
    listed = {r.symbol for r in universe.collect()}
    times, last, version = defaultdict(set), {}, defaultdict(int)
    for r in valid_stored_lines(price_files).collect():
        if r.symbol in listed:
            times[r.symbol].add(r.ts)
    bars = defaultdict(set)
    for b in runs_of(spark, d)[2]:
        bars[b.response_id].add(b.ts)
    expected = {}
    by_id = {r.response_id: r for r in responses.collect() if r.response_id in bars}
    for r in sorted(by_id.values(), key=lambda r: (r.fetched_at, r.response_id)):
        accepted = r.symbol not in last or last[r.symbol].replace(tzinfo=dt.timezone.utc).timestamp() <= r.to_epoch
        if accepted:
            last[r.symbol] = r.fetched_at
            version[r.symbol] += 1
            times[r.symbol] |= bars[r.response_id]
        expected[r.response_id] = (r.symbol, r.batch_id, accepted, version[r.symbol], len(times[r.symbol]))
    assert {r[0]: tuple(r)[1:] for r in upkeep_jobs.guarded_updates(spark, d).collect()} == expected


def test_of_two_writers_one_is_refused(spark, tmp_path):
    schema = "symbol string, ts timestamp, o double, h double, l double, c double, v double"
    bars = lambda *rows: spark.createDataFrame([(s, dt.datetime(2024, 1, 1), c, c, c, c, c) for s, c in rows], schema)
    store = VersionedBars(spark, str(tmp_path))
    closes = lambda commit=None: {r.symbol: r.c for r in store.read(commit).collect()}
    assert store.latest() == 0 and closes() == {}
    assert {tuple(r) for r in store.replace(bars(("A", 1.0), ("B", 1.0)), 0).collect()} == {("A", True), ("B", True)}
    read_at = store.latest()
    assert store.replace(bars(("A", 2.0)), read_at).first().accepted
    # The second writer started from the same commit: its other symbol goes in all the same.
    assert {tuple(r) for r in store.replace(bars(("A", 3.0), ("C", 3.0)), read_at).collect()} == {("A", False), ("C", True)}
    assert closes() == {"A": 2.0, "B": 1.0, "C": 3.0}
    # Readers of an earlier commit still see it whole.
    assert closes(read_at) == {"A": 1.0, "B": 1.0}
    # A commit that another writer made first is not made again.
    assert not store._publish(store.latest(), "other")


def test_raw_lines(spark):
    good, header = "2025-06-02,1,2,3,4,5", "time,o,h,l,c,v"
    cases = {
        good: None, good + "\r": None, header: "skipped", "﻿" + header: "skipped", header + "\r": "skipped", "": "skipped", " \t ": "skipped", "\r": "skipped",
        '"2025-6-2 10:00:00+02:00","1"," 2 ","3","4","1,200"': None, f'"{good}': "open_quote", '"a,b': "open_quote", "2025-06-02": "short", ",,,,": "short",
        good + ",": "long", "2025-06-02,1,2,3,4,5,6": "long", "2025-02-30,1,2,3,4,5": "bad_time", ",1,2,3,4,5": "bad_time", "junk,1,2,3,4,5": "bad_time",
        ' "2025-06-03T00:00:00" ,x,,nan,"4",5': None,
    }
    rows = [("objstore://x/data/raw/A.B.csv", n, text) for n, text in enumerate(cases)] + [("objstore://x/data/raw/old/A.csv", 1, good)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, text string")
    found = {r.text: r.reason for r in raw_csv.damaged_lines(lines).collect()}
    assert found == {text: reason for text, reason in cases.items() if reason not in (None, "skipped")}
    bars = {r.ts: (r.symbol, *values_of(r)) for r in raw_csv.readable_bars(lines).collect()}
    assert bars == {
        dt.datetime(2025, 6, 2): ("A.B", 1.0, 2.0, 3.0, 4.0, 5.0),
        dt.datetime(2025, 6, 2, 8): ("A.B", 1.0, 2.0, 3.0, 4.0, None),
        dt.datetime(2025, 6, 3): ("A.B", None, None, None, 4.0, 5.0),
    }
    assert raw_csv.damaged_lines(lines.limit(0)).count() == 0


@DATASETS
def test_volume_profiles(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    listed = {r.symbol for r in read_table(spark, d, "universe").collect()}
    volumes = defaultdict(list)
    for r in [*valid_stored_lines(read_table(spark, d, "price_files")).collect(), *runs_of(spark, d)[2]]:
        if r.symbol in listed and r.v is not None:
            volumes[r.symbol].append(r.v)
    got = {r.symbol: r for r in upkeep_jobs.volume_profile(spark, d).collect()}
    assert got.keys() == volumes.keys()
    for symbol, own in volumes.items():
        own.sort()
        row, slack = got[symbol], max(len(own) // 100, 1)
        assert (row.n, row.v_max) == (len(own), own[-1])
        for share, value in (0.5, row.p50), (0.95, row.p95):
            at = int(share * len(own))
            assert own[max(at - slack - 1, 0)] <= value <= own[min(at + slack, len(own) - 1)]


@DATASETS
def test_holes_are_filled_once(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    stored = runs_of(spark, d)[0]
    vendor = {(r.symbol, r.ts): values_of(r) for r in jobs.backfill_history_job(spark, d).collect()}
    expected = {}
    for (symbol, ts), values in vendor.items():
        own = stored.get(symbol)
        if own and min(own) <= ts <= max(own) and (ts not in own or own[ts][3] is None):
            expected[symbol, ts] = ("no_close" if ts in own else "missing", *values)
    found = upkeep_jobs.fill_bar_gaps(spark, d)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected
    bars = jobs.dedupe_keep_last_job(spark, d).select("symbol", "ts", *BAR_VALUES)
    filled = bars.join(found, ["symbol", "ts"], "left_anti").union(found.select("symbol", "ts", *BAR_VALUES))
    other = jobs.backfill_history_job(spark, d)
    assert upkeep.gap_fillers(filled, other).where("c is not null").count() == 0


def test_a_failing_response_costs_no_other(spark, tmp_path):
    # Made-up responses of one run: for A one is broken and one good.
    payload = '{"s":"ok","t":[1704153600],"o":[1],"h":[2],"l":[1],"c":[1.5],"v":[9]}'
    day = dt.datetime(2026, 4, 1, 21)
    rows = [(n, s, jobs.DAILY_BATCH_ID, day, 0, 2_000_000_000, text, None) for n, (s, text) in enumerate([("A", "{broken"), ("A", payload), ("B", payload)])]
    schema = "response_id long, symbol string, batch_id long, fetched_at timestamp, from_epoch long, to_epoch long, payload string, error string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/candle_responses.parquet")
    spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, list_pos long").write.parquet(f"{tmp_path}/universe.parquet")
    lines = [(f"x://y/data/raw/{s}.csv", 1, "2024-01-01", 1.0, 1.0, 1.0, 1.0, 1.0) for s in "AB"]
    schema = "file_name string, line_no long, time string, o double, h double, l double, c double, v double"
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/price_files.parquet")
    spark.conf.set(STORE_ROOT_CONF, f"{tmp_path}/store")
    try:
        report = {r.symbol: (r.added, r.kept, r.failed) for r in jobs.daily_run_job(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset(STORE_ROOT_CONF)
    assert report == {"A": (None, None, True), "B": (1, 2, False)}
    stored = {(r.symbol, r.ts.day): r.c for r in storage.read_symbol_csv(spark, f"{tmp_path}/store/bars").collect()}
    assert stored == {("A", 1): 1.0, ("A", 2): 1.5, ("B", 1): 1.0, ("B", 2): 1.5}


@DATASETS
def test_trades_of_published_signals(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    bars, placed = defaultdict(list), {}
    for b in sorted(jobs.dedupe_keep_last_job(spark, d).where("c != 0").collect(), key=lambda b: b.ts):
        bars[b.symbol].append((b.ts, b.c))
    for r in read_table(spark, d, "signal_log").where("direction != 'Hold'").collect():
        key = (r.symbol, r.ts, r.direction)
        placed[key] = min(placed.get(key, r.ingested_at), r.ingested_at)
    trades, open_trade = [], {}
    for (symbol, ts, direction), at in sorted(placed.items(), key=lambda x: (x[1], x[0][1], x[0][2])):
        fill = next((bar for bar in bars[symbol] if bar[0] > at), None)
        if fill and direction == "Buy" and symbol not in open_trade:
            open_trade[symbol] = (symbol, ts, *fill)
        elif fill and direction == "Sell" and symbol in open_trade:
            trade = open_trade.pop(symbol)
            trades.append((*trade, *fill, fill[1] / trade[3] - 1))
    trades += [(*trade, None, None, None) for trade in open_trade.values()]
    assert sorted(map(tuple, upkeep_jobs.follow_published_signals(spark, d).collect()), key=str) == sorted(trades, key=str)
