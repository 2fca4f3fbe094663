"""Bars over time: every version a bar has had, and bars at coarser resolutions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.functions import utc_date
from barsignals.operators.dedupe import keep_last
from barsignals.plans.bars import stored_bars
from barsignals.plans.incremental import incoming_bars
from barsignals.sources.landed import listed_symbols


def bar_versions(price_files: DataFrame, candle_responses: DataFrame, universe: DataFrame) -> DataFrame:
    """The values that each listed symbol's bars had, and the update runs between which they held.

    The stored bar is the first version (``from_batch`` null).  A run starts another when
    the bar that it delivers differs from the one before in any value.  ``to_batch`` is the
    run that replaced a version, null for the current one.  The bars known after run ``r``
    are those with ``from_batch`` null or at most ``r`` and ``to_batch`` null or above ``r``.
    """
    stored = stored_bars(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    return versions(stored, incoming_bars(candle_responses, universe))


def versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``bar_versions`` of ``stored`` bars, one for each symbol and time, and the ``incoming`` ones of the update runs."""
    delivered = keep_last(incoming, ["symbol", "ts", "batch_id"], ["response_id", "pos"], list(BAR_VALUES))
    states = stored.select("symbol", "ts", *BAR_VALUES).withColumn("from_batch", F.lit(None).cast("long")).unionByName(
        delivered.select("symbol", "ts", *BAR_VALUES, F.col("batch_id").alias("from_batch"))
    )
    # One bar's states: at most one for each run.
    by_run = Window.partitionBy("symbol", "ts").orderBy(F.col("from_batch").asc_nulls_first())
    values = F.struct(*BAR_VALUES)
    starts = states.withColumn("_before", F.lag(values).over(by_run)).where(
        F.col("_before").isNull() | reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.col(f"_before.{v}")) for v in BAR_VALUES])
    )
    return starts.select(
        "symbol",
        "ts",
        F.row_number().over(by_run).alias("version"),
        "from_batch",
        F.lead("from_batch").over(by_run).alias("to_batch"),
        *BAR_VALUES,
    )


def _rolled(period_values: DataFrame, keys: list[str], order: str, bars) -> DataFrame:
    """One row per ``keys``: first open, highest high, lowest low, last close and total volume, nulls skipped."""
    return period_values.groupBy(*keys).agg(
        F.sum(bars).alias("bars"),
        F.min_by("o", F.when(F.col("o").isNotNull(), F.col(order))).alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        F.max_by("c", F.when(F.col("c").isNotNull(), F.col(order))).alias("c"),
        F.sum("v").alias("v"),
    )


def rollup_bars(bars: DataFrame) -> DataFrame:
    """Daily, weekly (from Monday) and monthly bars: ``symbol, resolution, start, bars, o, h, l, c, v``.

    Periods follow UTC days; those without bars are not filled.  Weeks and months are
    rolled up from the days, so that only the first step reads every bar.
    """
    days = _rolled(bars.withColumn("day", utc_date(F.col("ts"))), ["symbol", "day"], "ts", F.lit(1))
    starts = {"D": F.col("day"), "W": F.trunc("day", "week"), "M": F.trunc("day", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("resolution"), start.alias("start")) for name, start in starts.items()])
    return _rolled(
        days.withColumnRenamed("bars", "_bars").select("*", F.inline(periods)), ["symbol", "resolution", "start"], "day", F.col("_bars")
    )
