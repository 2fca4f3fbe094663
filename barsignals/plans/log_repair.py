"""Finding the publish runs that the signal log lacks, and what they would have published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import utc_date
from barsignals.operators.dedupe import keep_last
from barsignals.operators.series import SplitPolicy
from barsignals.plans.analytics import crossover_signals
from barsignals.sources.landed import listed_symbols

SIGNAL_VALUES = ["c", "sma_s", "sma_l", "buy_signal", "sell_signal", "direction"]


def publish_gaps(universe: DataFrame, signal_log: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The UTC days from ``start`` to before ``end`` on which nothing was logged for a listed entry.

    A run is due every day, weekends too.  What counts is the day of ``ingested_at``, not the bar's time.
    """
    days = F.sequence(F.lit(start.date()), F.lit(end.date() - dt.timedelta(days=1)))
    due = listed_symbols(universe).select("symbol", F.explode(days).alias("day"))
    logged = signal_log.select("symbol", utc_date(F.col("ingested_at")).alias("day")).distinct()
    return due.join(logged, ["symbol", "day"], "left_anti")


def skipped_signals(
    bars: DataFrame,
    universe: DataFrame,
    signal_log: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    run_time: dt.timedelta,
    split: SplitPolicy | None = SplitPolicy(),
) -> DataFrame:
    """The signal log rows that the missing runs, due at ``run_time`` each day, would have appended.

    Each is the signal of the symbol's latest bar at the time of the run.  Bars are first
    reduced to the last one before each run, so that looking back from a missing run
    passes over at most one row for each day of the period.
    """
    signals = crossover_signals(bars.join(listed_symbols(universe), "symbol", "left_semi"), split=split)
    # A bar is first seen by the run of its own day, or of the next day when it is later than that run.
    first_run = utc_date(F.col("ts") + F.lit(dt.timedelta(days=1, microseconds=-1) - run_time))
    seen = signals.withColumn("day", F.greatest(first_run, F.lit(start.date()))).where(F.col("day") < F.lit(end.date()))
    latest = keep_last(seen, ["symbol", "day"], ["ts"], SIGNAL_VALUES)
    gaps = publish_gaps(universe, signal_log, start, end).withColumn("_missing", F.lit(True))
    timeline = latest.select("symbol", "day", F.struct("ts", *SIGNAL_VALUES).alias("_signal")).unionByName(
        gaps, allowMissingColumns=True
    )
    # The frame ends with the last row of the same day, whichever of the two comes first.
    known = F.last("_signal", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("day"))
    return (
        timeline.withColumn("_known", known)
        .where(F.col("_missing") & F.col("_known").isNotNull())
        .select(
            "symbol",
            "_known.ts",
            F.col("_known.c").alias("close"),
            *[f"_known.{name}" for name in SIGNAL_VALUES[1:]],
            (F.col("day").cast("timestamp") + F.lit(run_time)).alias("ingested_at"),
        )
    )
