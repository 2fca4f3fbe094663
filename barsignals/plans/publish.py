"""Publishing the latest signal of each listed symbol, and auditing the signal log.

Publishing computes the full-window crossover on each symbol's newest
``publish_lookback`` bars (only the last ``long + 1`` matter, so the result equals
the full-history signal) and keeps the newest bar, whatever its direction.  The
signal log is append-only: a re-run appends again unless ``skip_existing`` is
used, so readers collapse it with ``signal_log_latest``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import DEFAULTS, SIGNAL_LOG_COLUMNS
from barsignals.functions import utc_date
from barsignals.operators.dedupe import keep_last
from barsignals.operators.series import SplitPolicy
from barsignals.operators.signals import FULL, add_crossover
from barsignals.plans.analytics import crossover_signals, last_n_bars
from barsignals.sources.landed import listed_symbols


def latest_signals(
    bars: DataFrame,
    as_of: dt.datetime | None = None,
    lookback: int = DEFAULTS.publish_lookback,
    short: int = DEFAULTS.short_window,
    long: int = DEFAULTS.long_window,
) -> DataFrame:
    """The signal row of each symbol's newest bar, shaped like a signal log row.

    ``ingested_at`` is ``as_of``; with ``as_of=None`` it is left null for the
    writer to stamp.
    """
    recent = last_n_bars(bars.select("symbol", "ts", "c"), lookback).drop("rank")
    # At most `lookback` rows per symbol: no series can be hot here.
    sig = add_crossover(recent, short, long, FULL, split=None)
    latest = keep_last(sig, ["symbol"], ["ts"], ["c", "sma_s", "sma_l", "buy_signal", "sell_signal", "direction"])
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(None).cast("timestamp")
    return latest.select(
        "symbol",
        "ts",
        F.col("c").alias("close"),
        "sma_s",
        "sma_l",
        "buy_signal",
        "sell_signal",
        "direction",
        stamp.alias("ingested_at"),
    )


def publish_latest(bars: DataFrame, universe: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest signal rows for listed entries (verbatim) that have bars."""
    listed_bars = bars.join(listed_symbols(universe), "symbol", "left_semi")
    return latest_signals(listed_bars, as_of)


def append_apart(rows: DataFrame, append: Callable[[DataFrame], None]) -> DataFrame | None:
    """Append signal rows so that a symbol whose row can't be stored keeps no other out.

    All rows go in one append.  If that fails, they are halved by symbol until each failing symbol stands alone.
    If an append without rows fails as well, the log is out of reach, and no part of the rows is tried.
    Returns ``symbol`` and ``error`` of the symbols that failed, None without any.  ``rows`` should be
    materialised, as every part reads them.
    """
    failed, parts = [], [(1, 0)]
    while parts:
        count, part = parts.pop()
        own = rows.where(F.pmod(F.xxhash64("symbol"), F.lit(count)) == part)
        error = _append_error(own, append)
        if error is None:
            continue
        if count == 1 and _append_error(rows.limit(0), append) is not None:
            return rows.select("symbol", F.lit(error).alias("error")).distinct()
        symbols = own.select("symbol").distinct().limit(2).collect()
        if len(symbols) > 1:
            parts += [(2 * count, part), (2 * count, part + count)]
        else:
            failed += [(s.symbol, error) for s in symbols]
    return rows.sparkSession.createDataFrame(failed, "symbol string, error string") if failed else None


def _append_error(rows: DataFrame, append: Callable[[DataFrame], None]) -> str | None:
    try:
        append(rows)
    except (PySparkException, Py4JJavaError) as e:
        return str(e)
    return None


def publish_report(rows: DataFrame, universe: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Per listed entry: ``ok`` when its row is among ``rows`` and was appended, ``no_data`` when it has none.

    The symbols in ``failures`` (from ``append_apart``) have ``error: `` and the reason.
    """
    status = rows.select("symbol", F.lit("ok").alias("status")).distinct()
    if failures is not None:
        failed = failures.select("symbol", F.concat(F.lit("error: "), "error").alias("status"))
        status = status.join(failed, "symbol", "left_anti").union(failed)
    return listed_symbols(universe).join(status, "symbol", "left").select("symbol", F.coalesce("status", F.lit("no_data")).alias("status"))


def skip_existing(candidates: DataFrame, signal_log: DataFrame) -> DataFrame:
    """Candidates whose ``(symbol, ts)`` the log does not hold yet."""
    return candidates.join(signal_log.select("symbol", "ts"), ["symbol", "ts"], "left_anti")


def with_partition_day(rows: DataFrame) -> DataFrame:
    """Signal rows with ``ts_date``, the UTC day of ``ts`` the log is partitioned by."""
    return rows.select(*SIGNAL_LOG_COLUMNS, utc_date(F.col("ts")).alias("ts_date"))


def signal_log_latest(signal_log: DataFrame) -> DataFrame:
    """One row per ``(symbol, ts)``: the most recently ingested, with the number of log rows.

    Ties on ``ingested_at`` go to the larger close, then the direction first in text
    order, then ``buy_signal`` true.  Exact copies are collapsed map-side first, so a
    heavily retried row costs nothing extra in the shuffle.
    """
    copies = signal_log.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("copies"))
    variants = signal_log.select(*SIGNAL_LOG_COLUMNS).distinct()
    w = Window.partitionBy("symbol", "ts").orderBy(
        F.col("ingested_at").desc(),
        F.col("close").desc_nulls_last(),
        F.col("direction").asc_nulls_last(),
        F.col("buy_signal").desc_nulls_last(),
        F.col("sell_signal").desc_nulls_last(),
        F.col("sma_s").desc_nulls_last(),
        F.col("sma_l").desc_nulls_last(),
    )
    latest = variants.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return latest.join(copies, ["symbol", "ts"]).select(*SIGNAL_LOG_COLUMNS, "copies")


def signal_log_drift(signal_log: DataFrame, bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Logged (symbol, ts) whose current bar is gone, or whose direction or close changed."""
    logged = signal_log_latest(signal_log).select(
        "symbol", "ts", F.col("direction").alias("logged_direction"), F.col("close").alias("logged_close")
    )
    current = crossover_signals(bars, split=split).select(
        "symbol", "ts", F.col("direction").alias("current_direction"), F.col("c").alias("current_close"),
        F.lit(True).alias("_has"),
    )
    both = logged.join(current, ["symbol", "ts"], "left")
    drift = (
        F.col("_has").isNull()
        | ~F.col("logged_direction").eqNullSafe(F.col("current_direction"))
        | ~F.col("logged_close").eqNullSafe(F.col("current_close"))
    )
    return both.where(drift).select(
        "symbol", "ts", "logged_direction", "current_direction", "logged_close", "current_close"
    )


def signal_log_health(signal_log: DataFrame) -> DataFrame:
    """Per symbol, the state of its append-only log before anyone reads it.

    ``rows`` logged, ``bar_times`` distinct bar times, ``exact_copies`` rows that
    repeat another row in every column (retried loads), ``republished`` bar times
    logged by more than one distinct row (a run published twice, or later with
    other data), ``runs`` distinct UTC days of ``ingested_at``, and the first and
    last ingestion.  All plain grouped aggregations.
    """
    per_row = signal_log.groupBy(*SIGNAL_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_ts = per_row.groupBy("symbol", "ts").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    by_ts = per_ts.groupBy("symbol").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("bar_times"),
        F.sum(F.col("_rows") - F.col("_variants")).alias("exact_copies"),
        F.count_if(F.col("_variants") > 1).alias("republished"),
    )
    by_run = signal_log.groupBy("symbol").agg(
        F.count_distinct(utc_date(F.col("ingested_at"))).alias("runs"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return by_ts.join(by_run, "symbol").select(
        "symbol",
        F.col("rows").cast("long").alias("rows"),
        "bar_times",
        F.col("exact_copies").cast("long").alias("exact_copies"),
        "republished",
        "runs",
        "first_ingested",
        "last_ingested",
    )
