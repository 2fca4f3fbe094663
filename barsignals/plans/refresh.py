"""Signals kept current run by run: only what an update run can change is worked out again.

A run adds or corrects bars.  A bar's signal row depends on the 50 bars up to it and, through the bar
before, on one more.  So from a run's first changed bar on, with 50 bars of context, the rows before and
after the run are compared, and those that differ are what the run changes.

All runs are taken together: each bar is known by the versions that it had (``history.versions``), so the
bars after any run are those whose version held then.  Nothing is replayed one run after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES, DEFAULTS
from barsignals.functions import utc_date
from barsignals.operators.series import SplitPolicy
from barsignals.operators.signals import PARTIAL, add_crossover
from barsignals.plans.history import versions

SIGNAL_VALUES = ("sma_s", "sma_l", "buy_signal", "sell_signal")
# Bars of a series whose versions are looked up together.
BLOCK = 512
# The update run that stands for the bars stored before all runs.
STORED = 0


def _placed(states: DataFrame) -> DataFrame:
    """``states`` with ``pos``, the place of each bar time in its symbol's series, and its ``block``.

    Places are counted within each day and days are added up, so that a long series is spread over tasks.
    """
    times = states.where("version = 1").select("symbol", "ts", utc_date(F.col("ts")).alias("day"))
    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("symbol", "day").agg(F.count("*").alias("n"))
    days = days.select("symbol", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("symbol", "day").orderBy("ts"))
    places = times.withColumn("in_day", in_day).join(days, ["symbol", "day"]).select("symbol", "ts", (F.col("before") + F.col("in_day")).alias("pos"))
    return states.join(places, ["symbol", "ts"]).withColumn("block", F.floor(F.col("pos") / BLOCK))


def bar_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every version of every bar with its place in the series, written once; ``from_batch`` is ``STORED`` for stored bars."""
    found = versions(stored, incoming).withColumn("from_batch", F.coalesce("from_batch", F.lit(STORED)))
    return _placed(found).checkpoint()


def newest_times(states: DataFrame) -> DataFrame:
    """``symbol``, ``batch_id``, ``newest`` bar time after and ``newest_before`` the run, for each run that changed the symbol."""
    upto = Window.partitionBy("symbol").orderBy("batch_id")
    runs = states.groupBy("symbol", F.col("from_batch").alias("batch_id")).agg(F.max("ts").alias("ts"))
    newest = F.max("ts").over(upto.rowsBetween(Window.unboundedPreceding, 0))
    return runs.select("symbol", "batch_id", newest.alias("newest"), F.max("ts").over(upto.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_before"))


def bars_known(states: DataFrame, starts: DataFrame, context: int = DEFAULTS.long_window, also_before: bool = False) -> DataFrame:
    """The bars after each run from a bar time on, with ``context`` bars before it.

    ``starts`` has ``symbol``, ``batch_id`` and ``start``, the time of one of the symbol's bars.  The result has these, ``ts``
    and the bars' values.  Bars that came late, amid others, may add to the context.  With ``also_before``, the
    bars as they were before the run come too, told apart by ``after``.
    """
    # Bars that a later run puts between others are not there yet: so many more places may be needed.
    late = (
        states.where(F.col("version") == 1)
        .join(newest_times(states).select("symbol", F.col("batch_id").alias("from_batch"), "newest_before"), ["symbol", "from_batch"])
        .where("ts < newest_before")
        .groupBy("symbol")
        .agg(F.count("*").alias("late"))
    )
    first = states.where("version = 1").select("symbol", F.col("ts").alias("start"), F.col("pos").alias("at"))
    last = states.groupBy("symbol").agg(F.max("block").alias("last_block"))
    wanted = starts.join(first, ["symbol", "start"]).join(late, "symbol", "left").join(last, "symbol")
    wanted = wanted.withColumn("at", F.greatest(F.col("at") - F.coalesce("late", F.lit(0)) - context, F.lit(0)))
    wanted = wanted.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / BLOCK), F.col("last_block"))))
    found = states.join(wanted.select("symbol", "batch_id", "start", "at", "block"), ["symbol", "block"]).where("pos >= at and from_batch <= batch_id")
    after = F.col("to_batch").isNull() | (F.col("to_batch") > F.col("batch_id"))
    if not also_before:
        return found.where(after).select("symbol", "batch_id", "start", "ts", *BAR_VALUES)
    before = (F.col("from_batch") < F.col("batch_id")) & (F.col("to_batch").isNull() | (F.col("to_batch") >= F.col("batch_id")))
    sides = F.array_compact(F.array(F.when(after, F.lit(True)), F.when(before, F.lit(False))))
    return found.select("symbol", "batch_id", "start", "ts", *BAR_VALUES, F.explode(sides).alias("after"))


def _series(*columns: str):
    return F.concat_ws("\n", *[F.col(c).cast("string") for c in columns])


def signal_changes(stored: DataFrame, incoming: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Per update run, the rows of the warm-up signal history that it adds (``new``) or alters (``changed``).

    ``stored`` has one bar per symbol and time, ``incoming`` the runs' bars.  Laid over the history of the
    stored bars run by run, the rows give the history of the bars after the last run.
    """
    states = bar_states(stored, incoming)
    starts = states.where(F.col("from_batch") > STORED).groupBy("symbol", F.col("from_batch").alias("batch_id")).agg(F.min("ts").alias("start"))
    known = bars_known(states, starts, also_before=True).withColumn("series", _series("symbol", "batch_id", "after")).checkpoint()
    signals = add_crossover(known, warmup=PARTIAL, key="series", split=split).where("ts >= start")
    row = F.struct(*BAR_VALUES, *SIGNAL_VALUES)
    compared = signals.groupBy("symbol", "batch_id", "ts").agg(F.max(F.when(F.col("after"), row)).alias("now"), F.max(F.when(~F.col("after"), row)).alias("was"))
    change = F.when(F.col("was").isNull(), "new").otherwise("changed")
    return compared.where(~F.col("now").eqNullSafe(F.col("was"))).select("symbol", "batch_id", "ts", change.alias("change"), "now.*")


def latest_signals_by_run(stored: DataFrame, incoming: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Each symbol's newest bar after every update run, with the signal that the bars known by then give.

    ``stored`` and ``incoming`` as for ``signal_changes``.  A run that brought a symbol nothing repeats the row of the run before.
    Only the runs' ids, one number each, are gathered on the driver.
    """
    states = bar_states(stored, incoming)
    starts = newest_times(states).select("symbol", "batch_id", F.col("newest").alias("start"))
    known = bars_known(states, starts).withColumn("series", _series("symbol", "batch_id")).checkpoint()
    latest = add_crossover(known, key="series", split=split).where("ts = start")
    return latest.select("symbol", "batch_id", "ts", F.col("c").alias("close"), *SIGNAL_VALUES, "direction")


def repeat_until_next(rows: DataFrame, runs: list[int]) -> DataFrame:
    """``rows`` of some runs, repeated for those of ``runs`` that follow until the symbol's next row."""
    following = F.lead("batch_id").over(Window.partitionBy("symbol").orderBy("batch_id"))
    held = F.filter(F.array(*map(F.lit, runs)).cast("array<long>"), lambda run: (run >= F.col("batch_id")) & (F.col("_next").isNull() | (run < F.col("_next"))))
    return rows.withColumn("_next", following).withColumn("batch_id", F.explode(held)).drop("_next")
