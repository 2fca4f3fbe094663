"""Jobs without a DuckDB statement, checked against plain computations of their definition."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barsignals import jobs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_spread_percentiles_within_rank_tolerance(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    sig = jobs.crossover_signals_job(spark, d).select("symbol", "ts", "sma_s", "sma_l").collect()
    last = {}
    for r in sorted(sig, key=lambda r: r.ts):
        last[(r.symbol, r.ts.date())] = r
    spreads = defaultdict(list)
    for (_, day), r in last.items():
        if r.sma_s is not None and r.sma_l is not None and r.sma_l != 0:
            spreads[day].append(r.sma_s / r.sma_l - 1)
    got = {r.day: r for r in jobs.spread_percentiles_approx_job(spark, d).collect()}
    assert set(got) == set(spreads)
    for day, values in spreads.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (day, q, v)
            assert min(abs(rk - target) for rk in ranks) <= slack + 1, (day, q, v, target)


def test_daily_run_equals_report_of_its_run(spark, data_root):
    d = f"{data_root}/odd"
    daily = {tuple(r) for r in jobs.daily_run_job(spark, d).collect()}
    first = {tuple(r) for r in jobs.update_report_job(spark, d).where(F.col("batch_id") == jobs.DAILY_BATCH_ID).collect()}
    assert daily == first


def test_signal_append_keeps_existing_rows(spark, data_root):
    d = f"{data_root}/odd"
    log = spark.read.parquet(f"{d}/signal_log.parquet")
    out = jobs.sink_signals_append_job(spark, d)
    new = jobs.publish_latest_job(spark, d)
    assert out.count() == log.count() + new.count()
    assert out.where(F.col("ts_date") != F.to_date("ts")).count() == 0


@pytest.mark.parametrize("job", ["daily_run_job", "upsert_bars_job"])
def test_rerun_leaves_the_same_store(spark, data_root, scratch_dir, job):
    from barsignals.session import STORE_ROOT_CONF
    from barsignals.sources import storage

    d = f"{data_root}/odd"
    spark.conf.set(STORE_ROOT_CONF, scratch_dir)
    try:
        getattr(jobs, job)(spark, d).count()
        first = sorted(map(tuple, storage.read_symbol_csv(spark, f"{scratch_dir}/bars").collect()), key=repr)
        getattr(jobs, job)(spark, d).count()
        second = sorted(map(tuple, storage.read_symbol_csv(spark, f"{scratch_dir}/bars").collect()), key=repr)
    finally:
        spark.conf.unset(STORE_ROOT_CONF)
    assert first and first == second


def test_signals_are_published_once(spark, data_root, scratch_dir):
    from barsignals.session import STORE_ROOT_CONF

    spark.conf.set(STORE_ROOT_CONF, scratch_dir)
    try:
        first = jobs.publish_skip_existing_job(spark, f"{data_root}/odd").count()
        assert first and not jobs.publish_skip_existing_job(spark, f"{data_root}/odd").count()
    finally:
        spark.conf.unset(STORE_ROOT_CONF)


def test_report_gives_the_reason_of_a_failed_append(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs, "_signal_table", lambda spark: "barsignals.no_such_table")
    found = jobs.publish_report_job(spark, f"{data_root}/odd").collect()
    assert found and all(r.status.startswith("error: ") for r in found)
