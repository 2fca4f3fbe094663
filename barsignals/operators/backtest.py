"""Trades implied by crossover signals, and a sweep over window pairs.

A Buy with no open trade opens a long position at that bar's close; a Sell with an
open trade closes it at that bar's close; other signals are ignored.  Because a Buy
always leaves a position open and a Sell always leaves none, a Buy opens a trade
exactly when the previous signal of its series was a Sell (or there was none), and
a Sell closes one exactly when the previous signal was a Buy.  Only signal bars
take part, so the windows below run over a small fraction of the bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import DEFAULTS
from barsignals.operators.dedupe import keep_last
from barsignals.operators.series import SplitPolicy, hot_series_widths, run_windows
from barsignals.operators.signals import add_trailing_sums, sign_of_difference


def trades(
    signal_events: DataFrame, keys: Sequence[str] = ("symbol",), hot: Sequence[tuple[object, int]] = ()
) -> DataFrame:
    """Trades from rows ``keys..., ts, c, direction`` (direction Buy or Sell only).

    Returns ``keys..., entry_ts, entry_close, exit_ts, exit_close, ret``; the exit
    columns and ``ret`` are null while a trade is open.  Both steps look back one
    row only, so they run through ``run_windows`` and a hot series (``hot``: chunk
    widths per key, as from ``hot_series_widths``) is split across tasks.  The open
    trade, if any, is the series' last turn when it is a Buy, found by aggregation.
    """
    if len(keys) == 1:
        key, frame = keys[0], signal_events
    else:
        key, frame = "_tkey", signal_events.withColumn("_tkey", F.struct(*keys))

    def previous_direction(f: DataFrame, parts) -> DataFrame:
        return f.withColumn("_prev", F.lag("direction").over(Window.partitionBy(*parts).orderBy("ts")))

    marked = run_windows(frame, key, ["ts"], 1, previous_direction, hot)
    # Openings and closings; they alternate, starting with an opening.
    turns = marked.where(
        ((F.col("direction") == "Buy") & (F.col("_prev").isNull() | (F.col("_prev") == "Sell")))
        | ((F.col("direction") == "Sell") & (F.col("_prev") == "Buy"))
    ).drop("_prev")

    def previous_turn(f: DataFrame, parts) -> DataFrame:
        w = Window.partitionBy(*parts).orderBy("ts")
        return f.withColumn("_entry_ts", F.lag("ts").over(w)).withColumn("_entry_c", F.lag("c").over(w))

    closed = (
        run_windows(turns, key, ["ts"], 1, previous_turn, hot)
        .where(F.col("direction") == "Sell")
        .select(
            *keys,
            F.col("_entry_ts").alias("entry_ts"),
            F.col("_entry_c").alias("entry_close"),
            F.col("ts").alias("exit_ts"),
            F.col("c").alias("exit_close"),
        )
    )
    last = keep_last(turns, list(keys), ["ts"], ["direction", "c"])
    still_open = last.where(F.col("direction") == "Buy").select(
        *keys,
        F.col("ts").alias("entry_ts"),
        F.col("c").alias("entry_close"),
        F.lit(None).cast("timestamp").alias("exit_ts"),
        F.lit(None).cast("double").alias("exit_close"),
    )
    both = closed.unionByName(still_open)
    return both.select(
        *keys, "entry_ts", "entry_close", "exit_ts", "exit_close",
        # A trade entered at a close of zero has no return.
        (F.try_divide("exit_close", "entry_close") - F.lit(1.0)).alias("ret"),
    )


def _grid_flags(
    df: DataFrame,
    parts: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    precision: int,
    scale: int,
) -> DataFrame:
    """Full-window crossover direction for every (short, long) pair in one sort."""
    w = Window.partitionBy(*parts).orderBy("ts")
    sizes = sorted({n for p in pairs for n in p})
    staged = add_trailing_sums(df, "c", w, {str(n): n for n in sizes}, precision, scale)
    cmps = []
    for s, lg in pairs:
        ok = (F.col(f"_n_{s}") == s) & (F.col(f"_n_{lg}") == lg)
        short_side = F.col(f"_sum_{s}") * F.lit(lg).cast("decimal(4,0)")
        long_side = F.col(f"_sum_{lg}") * F.lit(s).cast("decimal(4,0)")
        cmps.append(F.when(ok, sign_of_difference(short_side, long_side)).alias(f"_cmp_{s}_{lg}"))
    staged = staged.select(*df.columns, *cmps)
    dirs = []
    for s, lg in pairs:
        cur, prev = F.col(f"_cmp_{s}_{lg}"), F.lag(f"_cmp_{s}_{lg}").over(w)
        dirs.append(
            F.when((cur > 0) & (prev <= 0), F.lit("Buy"))
            .when((cur < 0) & (prev >= 0), F.lit("Sell"))
            .alias(f"_dir_{s}_{lg}")
        )
    return staged.select(*df.columns, *dirs)


def grid_signal_events(
    bars: DataFrame,
    pairs: Sequence[tuple[int, int]],
    split: SplitPolicy | None = SplitPolicy(),
    precision: int = DEFAULTS.close_precision,
    scale: int = DEFAULTS.close_scale,
) -> DataFrame:
    """Signal bars for every window pair: ``symbol, short_win, long_win, ts, c, direction``."""
    lookback = max(max(p) for p in pairs)
    hot = hot_series_widths(bars, "symbol", "ts", split) if split is not None else []
    base = bars.select("symbol", "ts", "c")
    flagged = run_windows(
        base, "symbol", ["ts"], lookback, lambda f, parts: _grid_flags(f, parts, pairs, precision, scale), hot
    )
    stacked = flagged.select(
        "symbol",
        "ts",
        "c",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("short_win"), F.lit(lg).alias("long_win"), F.col(f"_dir_{s}_{lg}").alias("direction")
                    )
                    for s, lg in pairs
                ]
            )
        ).alias("_g"),
    )
    return stacked.select("symbol", "_g.short_win", "_g.long_win", "ts", "c", "_g.direction").where(
        F.col("direction").isNotNull()
    )


def grid_trades(bars: DataFrame, pairs: Sequence[tuple[int, int]], split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """The closed trades of every window pair: ``symbol, short_win, long_win`` and the columns of ``trades``."""
    hot = hot_series_widths(bars, "symbol", "ts", split) if split is not None else []
    fixed = split if split is None else SplitPolicy(split.hot_rows, split.max_hot, split.chunk_rows, tuple(hot))
    events = grid_signal_events(bars, pairs, fixed)
    # A hot symbol is hot for every window pair; the list stays bounded (hot x pairs).
    grid_hot = [((sym, s, lg), width) for sym, width in hot for s, lg in pairs]
    return trades(events, ["symbol", "short_win", "long_win"], grid_hot).where(F.col("exit_ts").isNotNull())


def grid_results(bars: DataFrame, pairs: Sequence[tuple[int, int]], split: SplitPolicy | None = SplitPolicy()) -> DataFrame:
    """Per symbol and window pair: closed ``trades`` and ``growth`` (product of exit/entry)."""
    keys = ["symbol", "short_win", "long_win"]
    closed = grid_trades(bars, pairs, split)
    per_pair = closed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.product(F.try_divide("exit_close", "entry_close")).alias("growth"),
    )
    # Every symbol with bars gets one row per pair, trades or not.
    pair_list = F.array(*[F.struct(F.lit(s).alias("short_win"), F.lit(lg).alias("long_win")) for s, lg in pairs])
    everything = (
        bars.select("symbol")
        .distinct()
        .select("symbol", F.explode(pair_list).alias("_p"))
        .select("symbol", "_p.short_win", "_p.long_win")
    )
    return everything.join(per_pair, keys, "left").select(
        *keys,
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"),
        F.coalesce(F.col("growth"), F.lit(1.0)).alias("growth"),
    )
