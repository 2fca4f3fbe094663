"""Backtests across symbols and years: an equally weighted portfolio, and window choice put to the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import utc_date
from barsignals.operators.backtest import grid_trades
from barsignals.operators.series import SplitPolicy
from barsignals.plans.analytics import GRID_LONG, GRID_SHORT, crossover_signals

# Growths closer than this, relatively, count as equal.
SAME_GROWTH = 1e-9


def _last_before(bars: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the symbol's earlier bars.

    Looks back within the day first and then over one row for each earlier day, so
    that no task has to hold the whole series of a symbol with many bars a day.
    """
    in_day = Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = bars.groupBy("symbol", "day").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("ts"))).alias("_last")
    )
    days = days.select("symbol", "day", F.last("_last", ignorenulls=True).over(by_day).alias("_earlier"))
    found = F.coalesce(F.last(value, ignorenulls=True).over(in_day), F.col("_earlier"))
    return bars.join(days, ["symbol", "day"]).select(*bars.columns, found.alias(name))


def signal_portfolio(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Daily growth and equity of holding every symbol from its Buy to its next Sell, equally weighted.

    A bar's factor is its close over the previous usable close of the same trade; null and
    zero closes are passed over.  ``held`` counts the symbols with a factor that day,
    ``growth`` is the mean of their day's products, ``equity`` what 1 has grown to and
    ``peak`` its highest value so far.
    """
    signals = crossover_signals(bars, split=split).select(
        "symbol", "ts", utc_date(F.col("ts")).alias("day"), "c",
        F.when(F.col("direction") != "Hold", F.col("direction")).alias("_signal"),
    )
    placed = _last_before(signals, "_signal", "_position")
    holding = F.coalesce(F.col("_position") == "Buy", F.lit(False))
    # A trade opened at a close of zero must not be measured from a close before it; the zero stands for that.
    price = F.when(F.col("c") != 0, F.col("c")).when((F.col("_signal") == "Buy") & ~holding, F.lit(0.0))
    priced = _last_before(placed.select("symbol", "ts", "day", "c", holding.alias("_held"), price.alias("_price")), "_price", "_basis")
    factors = priced.where(F.col("_held") & (F.col("c") != 0) & (F.col("_basis") != 0))
    per_symbol = factors.groupBy("symbol", "day").agg(F.product(F.col("c") / F.col("_basis")).alias("_growth"))
    days = per_symbol.groupBy("day").agg(F.count(F.lit(1)).alias("held"), F.avg("_growth").alias("growth"))
    # One row for each calendar day: a single task holds them all.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equity = days.withColumn("equity", F.product("growth").over(so_far))
    return equity.withColumn("peak", F.greatest(F.max("equity").over(so_far), F.lit(1.0)))


def walk_forward_windows(
    bars: DataFrame, shorts=GRID_SHORT, longs=GRID_LONG, split: SplitPolicy | None = SplitPolicy()
) -> DataFrame:
    """Per symbol and year, the window pair with the largest growth in the year before, and how it did.

    A trade counts in the UTC year of its exit; those entered at a close of zero are left
    out.  Of pairs with equal growth the smallest windows win.  Years without a bar, or
    without any trade in the year before, give no row.
    """
    pair = ["short_win", "long_win"]
    closed = grid_trades(bars, [(s, lg) for s in shorts for lg in longs], split).where(F.col("entry_close") != 0)
    results = closed.groupBy("symbol", *pair, F.year(utc_date(F.col("exit_ts"))).alias("year")).agg(
        F.count(F.lit(1)).alias("trades"), F.product(F.col("exit_close") / F.col("entry_close")).alias("growth")
    )
    largest = F.max("growth").over(Window.partitionBy("symbol", "year"))
    best = (
        results.withColumn("_largest", largest)
        .where(F.col("growth") >= F.col("_largest") - F.abs("_largest") * SAME_GROWTH)
        .groupBy("symbol", (F.col("year") + 1).alias("year"))
        .agg(F.min(F.struct(*pair, F.col("growth").alias("past_growth"))).alias("_best"))
        .select("symbol", "year", "_best.*")
    )
    traded = bars.select("symbol", F.year(utc_date(F.col("ts"))).alias("year")).distinct()
    return (
        best.join(traded, ["symbol", "year"], "left_semi")
        .join(results, ["symbol", "year", *pair], "left")
        .select(
            "symbol", "year", *pair, "past_growth",
            F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
            F.coalesce("growth", F.lit(1.0)).alias("growth"),
        )
    )
