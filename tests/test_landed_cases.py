"""Hand-computed cases for parsing, payloads, merging, planning, backfill and storage."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barsignals.config import utc
from barsignals.functions import OFFSET_APPLY, OFFSET_DISCARD, parse_bar_time, parse_warehouse_time
from barsignals.plans import backfill, incremental
from barsignals.sources import payloads, storage

D = dt.datetime


def test_time_spellings(spark):
    cases = [
        ("2024-01-05", D(2024, 1, 5), D(2024, 1, 5), D(2024, 1, 5)),
        ("2024-01-05 10:30:00", D(2024, 1, 5, 10, 30), D(2024, 1, 5, 10, 30), D(2024, 1, 5, 10, 30)),
        ("2024-1-5", D(2024, 1, 5), D(2024, 1, 5), D(2024, 1, 5)),
        ("2024-01-05T10:30:00", None, D(2024, 1, 5, 10, 30), D(2024, 1, 5, 10, 30)),
        ("2024-01-05 10:30:00.5", None, D(2024, 1, 5, 10, 30, 0, 500000), D(2024, 1, 5, 10, 30, 0, 500000)),
        ("2024-01-05 10:30:00-05:00", None, D(2024, 1, 5, 10, 30), D(2024, 1, 5, 15, 30)),
        (" 2024-01-05 ", D(2024, 1, 5), D(2024, 1, 5), D(2024, 1, 5)),
        ("2024-02-30", None, None, None),
        ("junk", None, None, None),
        ("NaT", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    out = df.select(
        parse_warehouse_time(F.col("t")).alias("w"),
        parse_bar_time(F.col("t"), OFFSET_DISCARD).alias("wall"),
        parse_bar_time(F.col("t"), OFFSET_APPLY).alias("utc"),
    ).collect()
    assert [tuple(r) for r in out] == [c[1:] for c in cases]


def _responses(spark, rows):
    schema = (
        "response_id long, symbol string, batch_id long, fetched_at timestamp, "
        "from_epoch long, to_epoch long, payload string, error string"
    )
    full = [(i + 1, s, b, D(2024, 1, 10), 0, 2_000_000_000, p, e) for i, (s, b, p, e) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


GOOD = json.dumps(
    {"s": "ok", "t": [1704153600, 1704240000, 1704326400], "o": [10, 11, 12], "h": [11, 12, 13],
     "l": [9, 10, 11], "c": [10.5, None, 12.5], "v": [100, 200, 300]}
)


def test_payload_outcomes(spark):
    # Payload texts below are made up for the test, including the broken ones.
    rows = [
        ("A", 1, GOOD, None),
        ("B", 1, "{}", None),
        ("C", 1, '{"s":"no_data"}', None),
        ("D", 1, '{"s":"ok","t":[]}', None),
        ("E", 1, '{"s":"ok","t":[1704153600],"o":[1],"h":[1],"l":[1],"c":[1,2],"v":[1]}', None),
        ("F", 1, '{"s":"ok","t":[1704153600],"o":[1],"l":[1],"c":[1],"v":[1]}', None),
        ("G", 1, '{"s":"ok","t":[17041', None),
        ("H", 1, None, "HTTP 502: Bad Gateway"),
    ]
    resp = _responses(spark, rows)
    outcome = {r.symbol: (r.outcome, r.reason) for r in payloads.classify(resp).collect()}
    assert outcome == {
        "A": ("bars", None),
        "B": ("no_data", None),
        "C": ("no_data", None),
        "D": ("no_data", None),
        "E": ("failed", "ragged"),
        "F": ("failed", "missing_array"),
        "G": ("failed", "bad_json"),
        "H": ("failed", "fetch_error"),
    }
    bars = payloads.decode(resp).orderBy("pos").collect()
    assert [(b.symbol, b.pos, b.ts, b.c) for b in bars] == [
        ("A", 0, D(2024, 1, 2), 10.5),
        ("A", 1, D(2024, 1, 3), None),
        ("A", 2, D(2024, 1, 4), 12.5),
    ]
    # The merge drops the partial bar without a close.
    merged = incremental.incoming_bars(resp).collect()
    assert sorted(b.ts for b in merged) == [D(2024, 1, 2), D(2024, 1, 4)]


def _price_files(spark, rows):
    data = [(f"objstore://b/data/raw/{s}.csv", n, t, 1.0, 1.0, 1.0, c, 1.0) for s, n, t, c in rows]
    return spark.createDataFrame(
        data, "file_name string, line_no long, time string, o double, h double, l double, c double, v double"
    )


def _payload(bars):
    t = [int(D(2024, 1, d, tzinfo=dt.timezone.utc).timestamp()) for d, _ in bars]
    c = [v for _, v in bars]
    return json.dumps({"s": "ok", "t": t, "o": [1.0] * len(t), "h": [1.0] * len(t), "l": [1.0] * len(t), "c": c,
                       "v": [1.0] * len(t)})


def test_upsert_and_report(spark):
    stored = _price_files(
        spark,
        [
            ("A", 1, "2024-01-02", 10.0), ("A", 2, "2024-01-03", 11.0),
            ("B", 1, "2024-01-02", 20.0), ("B", 2, "2024-01-02", 21.0),
            ("D", 1, "2024-01-02", 1.0), ("D", 2, "2024-01-02", 2.0), ("D", 3, "2024-01-02", 3.0),
            ("E", 1, "2024-01-02", 7.0),
            ("F", 1, "2024-01-02", 9.0),
        ],
    )
    ragged = '{"s":"ok","t":[1704153600],"o":[1],"h":[1],"l":[1],"c":[1,2],"v":[1]}'
    resp = _responses(
        spark,
        [
            ("A", 2024011001, _payload([(3, 11.5), (4, 12.0), (4, 12.5), (5, None)]), None),
            ("C", 2024011001, _payload([(2, 5.0)]), None),
            ("D", 2024011001, _payload([(3, 4.0)]), None),
            ("E", 2024011001, _payload([(2, None)]), None),
            ("F", 2024011001, ragged, None),
        ],
    )
    universe = spark.createDataFrame([(s, i) for i, s in enumerate("ABCDEF")], "symbol string, list_pos long")
    merged = incremental.upsert_bars(stored, resp, universe).collect()
    by_symbol = {}
    for r in merged:
        by_symbol.setdefault(r.symbol, []).append((r.ts.day, r.c))
    assert sorted(by_symbol["A"]) == [(2, 10.0), (3, 11.5), (4, 12.5)]
    assert sorted(by_symbol["B"]) == [(2, 20.0), (2, 21.0)]
    assert sorted(by_symbol["C"]) == [(2, 5.0)]
    assert sorted(by_symbol["D"]) == [(2, 3.0), (3, 4.0)]
    assert sorted(by_symbol["E"]) == [(2, 7.0)]
    assert sorted(by_symbol["F"]) == [(2, 9.0)]

    report = {r.symbol: (r.added, r.kept, r.failed) for r in incremental.update_report(stored, resp, universe).collect()}
    assert report == {
        "A": (1, 3, False),
        "C": (1, 1, False),
        "D": (-1, 2, False),
        "E": (0, 1, False),
        "F": (None, None, True),
    }


def test_plan_fetch(spark):
    stored = _price_files(spark, [("AAA", 1, "2024-01-03", 1.0), ("EX:PAIR", 1, "2024-01-02", 1.0)])
    universe = spark.createDataFrame([("AAA", 0), ("COIN-USD", 1), ("EX:PAIR", 2)], "symbol string, list_pos long")
    aliases = spark.createDataFrame([("COIN-USD", "EX:COINUSD")], "symbol string, provider_symbol string")
    plan = {r.symbol: r for r in incremental.plan_fetch(universe, stored, aliases, utc(2024, 1, 10)).collect()}
    assert (plan["AAA"].provider_symbol, plan["AAA"].asset_class, plan["AAA"].from_epoch) == ("AAA", "stock", 1704240001)
    assert (plan["COIN-USD"].provider_symbol, plan["COIN-USD"].asset_class, plan["COIN-USD"].from_epoch) == (
        "EX:COINUSD", "crypto", 1673308800)
    assert (plan["EX:PAIR"].asset_class, plan["EX:PAIR"].from_epoch) == ("crypto", 1704153601)
    assert {r.to_epoch for r in plan.values()} == {1704844800}


def test_backfill_first_row_wins(spark):
    rows = [
        ("AAA", 0, "2024-01-03", "10", "11", "9", "n/a", "5", "100"),
        ("AAA", 1, "2024-01-03", "10", "11", "9", "11", "5", "100"),
        ("AAA", 2, "2024-01-03", "10", "11", "9", "12", "5", "100"),
        ("AAA", 3, "junk", "10", "11", "9", "13", "5", "100"),
        ("AAA", 4, "2024-01-02", "x", "11", "9", "9", "5", "100"),
    ]
    vendor = spark.createDataFrame(
        rows, "symbol string, seq long, Date string, OPEN string, high string, Low string, Close string, "
        "`Adj Close` string, Volume string"
    )
    universe = spark.createDataFrame([("AAA", 0), ("NEW", 1)], "symbol string, list_pos long")
    bars = sorted((r.ts.day, r.o, r.c) for r in backfill.backfill_bars(vendor, universe).collect())
    assert bars == [(2, None, 9.0), (3, 10.0, 11.0)]
    report = {r.symbol: (r.rows, r.failed) for r in backfill.backfill_report(vendor, universe).collect()}
    assert report == {"AAA": (2, False), "NEW": (None, True)}
    with pytest.raises(KeyError):
        backfill.backfill_bars(vendor.drop("Volume"), universe)
    with pytest.raises(RuntimeError, match="NEW"):
        backfill.backfill_report(vendor, universe, strict=True)


def test_symbol_csv_round_trip(spark, scratch_dir):
    symbols = ["EX:PAIR", "^IDX", "BRK.B", "B+C", "0700"]
    rows = [(s, D(2024, 1, 2 + i), 1.0, 2.0, 0.5, 1.5, 10.0) for s in symbols for i in range(3)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, o double, h double, l double, c double, v double")
    root = f"{scratch_dir}/bars"
    storage.write_symbol_csv(bars, root)
    # A summary document beside a bar file must not be read as bars.
    import glob

    folder = glob.glob(f"{root}/symbol=EX*")[0]
    with open(f"{folder}/EX:PAIR_summary.json", "w") as fh:
        fh.write('{"bars": 3}')
    back = sorted(map(tuple, storage.read_symbol_csv(spark, root).collect()))
    assert back == sorted(rows)
    # Replacing one symbol leaves the others alone.
    storage.write_symbol_csv(bars.where(F.col("symbol") == "0700").limit(1), root)
    counts = {r.symbol: r["count"] for r in storage.read_symbol_csv(spark, root).groupBy("symbol").count().collect()}
    assert counts == {"EX:PAIR": 3, "^IDX": 3, "BRK.B": 3, "B+C": 3, "0700": 1}
    # Reading named symbols only; a name without a file gives no rows.
    picked = storage.read_symbol_csv(spark, root, ["^IDX", "NOPE"]).select("symbol").distinct().collect()
    assert [r.symbol for r in picked] == ["^IDX"]


def test_signal_log_append_only(spark, scratch_dir):
    from barsignals.plans.publish import latest_signals, skip_existing, with_partition_day

    bars = spark.createDataFrame(
        [("A", D(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(60)], "symbol string, ts timestamp, c double"
    )
    rows = latest_signals(bars, utc(2024, 3, 1))
    root = f"{scratch_dir}/log"
    storage.append_signals(with_partition_day(rows), root)
    storage.append_signals(with_partition_day(rows), root)
    log = storage.read_signal_log(spark, root)
    assert log.count() == 2
    assert skip_existing(rows, log).count() == 0
    only = log.select("ts_date").distinct().collect()
    assert [r.ts_date for r in only] == [dt.date(2024, 2, 29)]


def test_time_parsing_ignores_session_zone(spark):
    """The parsers give UTC whatever the session time zone is."""
    df = spark.createDataFrame([("2024-01-05 10:30:00",), ("2024-01-05",), ("2024-01-05T10:30:00-05:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(
            F.unix_seconds(parse_bar_time(F.col("t"))).alias("a"),
            F.unix_seconds(parse_bar_time(F.col("t"), OFFSET_DISCARD)).alias("d"),
            F.unix_seconds(parse_warehouse_time(F.col("t"))).alias("w"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [
        (1704450600, 1704450600, 1704450600),
        (1704412800, 1704412800, 1704412800),
        (1704468600, 1704450600, None),
    ]


def test_flat_csv_folder(spark, scratch_dir):
    """Every *.csv under a folder as raw lines, the symbol taken from data/raw/<symbol>.csv."""
    import os

    # Bar files below are made up for the test.
    raw = f"{scratch_dir}/data/raw"
    os.makedirs(f"{raw}/old")
    files = {
        f"{raw}/AAA.csv": "time,o,h,l,c,v\n2024-01-02,1,2,0.5,1.5,10\n2024-01-03,1,2,0.5,1.6,11\n",
        f"{raw}/^IDX.csv": "time,o,h,l,c,v\n2024-01-02 00:00:00,5,6,4,5.5,0\n",
        f"{raw}/B+C.csv": "time,o,h,l,c,v\njunk,1,1,1,1,1\n",
        f"{raw}/old/AAA.csv": "time,o,h,l,c,v\n2023-12-29,1,1,1,1,1\n",
        f"{raw}/AAA_summary.json": '{"bars": 2}',
    }
    for path, text in files.items():
        with open(path, "w") as fh:
            fh.write(text)
    rows = storage.read_flat_csv(spark, f"{scratch_dir}/data").collect()
    got = sorted(((r.symbol, r.time, r.c) for r in rows), key=lambda t: (t[0] or "", t[1]))
    assert got == [
        (None, "2023-12-29", 1.0),
        ("AAA", "2024-01-02", 1.5),
        ("AAA", "2024-01-03", 1.6),
        ("B+C", "junk", 1.0),
        ("^IDX", "2024-01-02 00:00:00", 5.5),
    ]
