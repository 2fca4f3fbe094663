"""Reports over the stored bars and their crossover signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import DEFAULTS
from barsignals.functions import utc_date
from barsignals.operators.backtest import grid_results, trades
from barsignals.operators.dedupe import keep_last
from barsignals.operators.series import SplitPolicy, hot_series_widths, run_windows
from barsignals.operators.signals import FULL, PARTIAL, add_crossover

SIGNAL_COLUMNS = ["symbol", "ts", "c", "sma_s", "sma_l", "buy_signal", "sell_signal", "direction"]


def crossover_signals(
    bars: DataFrame, short: int = DEFAULTS.short_window, long: int = DEFAULTS.long_window, split: SplitPolicy | None = SplitPolicy()
) -> DataFrame:
    """Every bar with its averages, flags and direction (full-window definition)."""
    return add_crossover(bars.select("symbol", "ts", "c"), short, long, FULL, split=split).select(*SIGNAL_COLUMNS)


def crossover_history(
    bars: DataFrame, short: int = DEFAULTS.short_window, long: int = DEFAULTS.long_window, split: SplitPolicy | None = SplitPolicy()
) -> DataFrame:
    """Only the bars that are a Buy or a Sell."""
    sig = crossover_signals(bars, short, long, split)
    return sig.where(F.col("direction") != "Hold").select("symbol", "ts", "direction", "c", "sma_s", "sma_l")


def definition_disagreements(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Bars where the full-window and warm-up definitions flag differently (null differs from false)."""
    base = bars.select("symbol", "ts", "c")
    full = add_crossover(base, warmup=FULL, split=split).select(
        "symbol", "ts", F.col("buy_signal").alias("full_buy"), F.col("sell_signal").alias("full_sell")
    )
    partial = add_crossover(base, warmup=PARTIAL, split=split).select(
        "symbol", "ts", F.col("buy_signal").alias("partial_buy"), F.col("sell_signal").alias("partial_sell")
    )
    both = full.join(partial, ["symbol", "ts"])
    differs = ~F.col("full_buy").eqNullSafe(F.col("partial_buy")) | ~F.col("full_sell").eqNullSafe(
        F.col("partial_sell")
    )
    return both.where(differs).select("symbol", "ts", "full_buy", "full_sell", "partial_buy", "partial_sell")


def crossover_counts_by_year(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Per symbol and UTC calendar year: bars, buys and sells."""
    sig = crossover_signals(bars, split=split)
    return sig.groupBy("symbol", F.year(utc_date(F.col("ts"))).alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("buy_signal")).alias("buys"),
        F.count_if(F.col("sell_signal")).alias("sells"),
    )


def last_crossing(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Each symbol's latest Buy or Sell, and how many bars it has had since."""
    sig = crossover_signals(bars, split=split)
    last = (
        sig.where(F.col("direction") != "Hold")
        .groupBy("symbol")
        .agg(
            F.max("ts").alias("sig_ts"),
            F.max_by("direction", "ts").alias("direction"),
            F.max_by("c", "ts").alias("sig_c"),
        )
    )
    after = (
        bars.select("symbol", "ts")
        .join(last.select("symbol", "sig_ts"), "symbol")
        .groupBy("symbol")
        .agg(F.count_if(F.col("ts") > F.col("sig_ts")).alias("bars_since"))
    )
    return last.join(after, "symbol").select(
        "symbol", F.col("sig_ts").alias("ts"), "direction", F.col("sig_c").alias("c"), "bars_since"
    )


def symbol_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: bar count, first and last bar time, latest close and null closes."""
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("c", "ts").alias("last_close"),
        F.count_if(F.col("c").isNull()).alias("null_closes"),
    )


def bar_returns(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Close-to-close return against the symbol's previous bar."""
    base = bars.select("symbol", "ts", "c")

    def compute(frame: DataFrame, parts) -> DataFrame:
        prev = F.lag("c").over(Window.partitionBy(*parts).orderBy("ts"))
        return frame.withColumn("_prev_c", prev)

    hot = hot_series_widths(base, "symbol", "ts", split) if split is not None else []
    out = run_windows(base, "symbol", ["ts"], 1, compute, hot)
    ret = F.when(F.col("_prev_c") != 0, F.col("c") / F.col("_prev_c") - F.lit(1.0))
    return out.select("symbol", "ts", "c", ret.alias("ret"))


def _daily_last(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Each symbol's last bar of every UTC day, with its exact average comparison."""
    sig = add_crossover(bars.select("symbol", "ts", "c"), keep_comparison=True, split=split)
    with_day = sig.withColumn("day", utc_date(F.col("ts")))
    return keep_last(with_day, ["symbol", "day"], ["ts"], ["sma_s", "sma_l", "_cmp"])


def market_breadth(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Per UTC day, the share of symbols whose short average is above the long one."""
    daily = _daily_last(bars, split).where(F.col("sma_s").isNotNull() & F.col("sma_l").isNotNull())
    agg = daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_cmp") > 0).alias("above"),
    )
    return agg.select("day", "n", "above", (F.col("above") / F.col("n")).alias("share"))


def spread_percentiles_approx(bars: DataFrame, accuracy: int = 10000, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Per UTC day, approximate 10th/50th/90th percentiles of ``sma_s / sma_l - 1`` across symbols."""
    daily = _daily_last(bars, split)
    spread = F.when(F.col("sma_l") != 0, F.col("sma_s") / F.col("sma_l") - F.lit(1.0))
    spreads = daily.select("day", spread.alias("spread")).where(F.col("spread").isNotNull())
    q = F.percentile_approx("spread", [0.1, 0.5, 0.9], accuracy)
    agg = spreads.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("day", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def crossover_trade_returns(bars: DataFrame, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Long trades opened on a Buy and closed on the next Sell, per symbol."""
    hot = hot_series_widths(bars, "symbol", "ts", split) if split is not None else []
    fixed = split if split is None else SplitPolicy(split.hot_rows, split.max_hot, split.chunk_rows, tuple(hot))
    events = crossover_signals(bars, split=fixed).where(F.col("direction") != "Hold").select("symbol", "ts", "c", "direction")
    return trades(events, ("symbol",), hot)


GRID_SHORT = (10, 20, 30)
GRID_LONG = (50, 100, 200)


def window_grid_backtest(bars: DataFrame, shorts=GRID_SHORT, longs=GRID_LONG, split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Closed trades and growth per symbol for every short/long window pair."""
    pairs = [(s, lg) for s in shorts for lg in longs]
    return grid_results(bars, pairs, split)


def missed_crossings(
    bars: DataFrame, signal_log: DataFrame, start: dt.datetime, end: dt.datetime, split: SplitPolicy | None = SplitPolicy()
) -> DataFrame:
    """Signals with ``start <= ts < end`` that no log row records with the same symbol, ts and direction."""
    events = crossover_history(bars, split=split).where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    logged = signal_log.select("symbol", "ts", "direction")
    return events.select("symbol", "ts", "direction").join(logged, ["symbol", "ts", "direction"], "left_anti")


def last_n_bars(bars: DataFrame, n: int = DEFAULTS.publish_lookback) -> DataFrame:
    """Each symbol's newest ``n`` bars, ``rank`` 1 for the newest."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's most recent bar with its values, nulls kept."""
    latest = keep_last(bars, ["symbol"], ["ts"], ["o", "h", "l", "c", "v"])
    return latest.select("symbol", "ts", "o", "h", "l", "c", "v")


def high_water_mark(valid_lines: DataFrame) -> DataFrame:
    """Each stored symbol's latest readable bar time and its epoch seconds."""
    hwm = valid_lines.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    return hwm.select("symbol", "last_ts", F.unix_seconds("last_ts").alias("last_epoch"))
