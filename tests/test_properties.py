"""Properties of the merge and the signals on generated series (hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barsignals.operators.signals import FULL, PARTIAL, add_crossover
from barsignals.plans.publish import latest_signals

CLOSES = st.lists(
    st.one_of(st.none(), st.sampled_from([1.0, 1.1, 1.2, 1.3, 2.0, 0.1, 100.1])), min_size=1, max_size=70
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, closes, symbol="S"):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(symbol, t0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, c double")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SLOW
@given(closes=CLOSES)
def test_partition_count_does_not_matter(spark, closes):
    df = _frame(spark, closes)
    one = add_crossover(df.repartition(1), 3, 7, FULL, split=None)
    many = add_crossover(df.repartition(5), 3, 7, FULL, split=None)
    assert _rows(one) == _rows(many)


@SLOW
@given(closes=CLOSES, extra=CLOSES)
def test_future_bars_never_change_past_signals(spark, closes, extra):
    past = _rows(add_crossover(_frame(spark, closes), 3, 7, FULL, split=None))
    longer = add_crossover(_frame(spark, closes + extra), 3, 7, FULL, split=None)
    cutoff = dt.datetime(2024, 1, 1) + dt.timedelta(days=len(closes))
    assert _rows(longer.where(longer.ts < cutoff)) == past


@SLOW
@given(closes=CLOSES)
def test_publish_equals_last_signal_row(spark, closes):
    df = _frame(spark, closes)
    last = add_crossover(df, 20, 50, FULL, split=None).orderBy("ts").collect()[-1]
    pub = latest_signals(df, None).collect()[0]
    assert (pub.ts, pub.close, pub.sma_s, pub.sma_l, pub.buy_signal, pub.sell_signal, pub.direction) == (
        last.ts, last.c, last.sma_s, last.sma_l, last.buy_signal, last.sell_signal, last.direction,
    )


@SLOW
@given(closes=st.lists(st.sampled_from([1.0, 1.1, 1.2, 2.0]), min_size=10, max_size=40))
def test_definitions_agree_after_warm_up_without_nulls(spark, closes):
    full = add_crossover(_frame(spark, closes), 3, 7, FULL, split=None).orderBy("ts").collect()
    part = add_crossover(_frame(spark, closes), 3, 7, PARTIAL, split=None).orderBy("ts").collect()
    for f, p in list(zip(full, part))[7:]:
        assert (f.sma_s, f.sma_l, f.buy_signal, f.sell_signal) == (p.sma_s, p.sma_l, p.buy_signal, p.sell_signal)


def test_upsert_is_idempotent(spark, data_root):
    """Merging the same responses into already merged bars changes nothing."""
    from pyspark.sql import functions as F

    from barsignals.plans.incremental import upsert_bars
    from barsignals.sources.landed import read_table

    d = f"{data_root}/sf0.001"
    pf, resp, uni = (read_table(spark, d, t) for t in ("price_files", "candle_responses", "universe"))
    once = upsert_bars(pf, resp, uni)
    as_lines = once.select(
        F.concat(F.lit("objstore://m/data/raw/"), F.col("symbol"), F.lit(".csv")).alias("file_name"),
        F.row_number().over(__import__("pyspark.sql").sql.Window.partitionBy("symbol").orderBy("ts")).cast("long").alias("line_no"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("time"),
        "o", "h", "l", "c", "v",
    )
    twice = upsert_bars(as_lines, resp, uni)
    assert _rows(twice) == _rows(once)


def test_flatten_headers(spark):
    from barsignals.sources.vendor import flatten_headers, resolve_columns

    df = spark.createDataFrame([(1, 2)], "`Date|` string, `Open|AAA` string")
    assert flatten_headers(df).columns == ["Date", "Open"]
    intraday = spark.createDataFrame([], "symbol string, seq long, Datetime string, open string, HIGH string, low string, Close string, volume string")
    assert resolve_columns(intraday)["time"] == "Datetime"
