"""Publishing with rows that can't be stored, and the registered signal log."""

from __future__ import annotations

import datetime as dt
from barsignals.plans.publish import append_apart, publish_report, with_partition_day
from barsignals.sources import storage

ROW = "symbol string, ts timestamp, close double, sma_s double, sma_l double, buy_signal boolean, sell_signal boolean, direction string, ingested_at timestamp"


def _signals(spark, times):
    now = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(s, t, 1.0, None, None, False, False, "Hold", now) for s, t in times.items()], ROW)


def test_a_row_that_cannot_be_stored_keeps_no_other_out(spark, scratch_dir):
    times = {f"S{i}": dt.datetime(2024, 4, 1 + i) for i in range(12)}
    # Made up: times before the calendar reform, which the writer refuses in this mode.
    times |= {"OLD1": dt.datetime(1200, 1, 1), "OLD2": dt.datetime(1300, 1, 1)}
    rows, root = _signals(spark, times).checkpoint(), f"{scratch_dir}/log"
    spark.conf.set("spark.sql.parquet.int96RebaseModeInWrite", "EXCEPTION")
    try:
        failures = append_apart(rows, lambda part: storage.append_signals(with_partition_day(part), root))
    finally:
        spark.conf.unset("spark.sql.parquet.int96RebaseModeInWrite")
    logged = [r.symbol for r in storage.read_signal_log(spark, root).collect()]
    assert sorted(logged) == sorted(f"S{i}" for i in range(12))
    universe = spark.createDataFrame([(s,) for s in [*times, "NONE"]], "symbol string")
    status = {r.symbol: r.status for r in publish_report(rows, universe, failures).collect()}
    assert {s for s, text in status.items() if text.startswith("error: ")} == {"OLD1", "OLD2"}
    assert status["NONE"] == "no_data" and all(status[f"S{i}"] == "ok" for i in range(12))


def test_a_log_out_of_reach_fails_every_symbol(spark, scratch_dir):
    rows = _signals(spark, {"A": dt.datetime(2024, 4, 1), "B": dt.datetime(2024, 4, 2)})
    tries = []

    def append(part):
        tries.append(part)
        part.write.insertInto("no_such_table")

    failures = append_apart(rows, append).collect()
    assert {r.symbol for r in failures} == {"A", "B"} and len(tries) == 2
