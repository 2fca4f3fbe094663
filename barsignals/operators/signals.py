"""Simple-moving-average crossover signals.

Two definitions are offered, because published consumers rely on both:

``warmup="full"`` (the default, the publish job's definition)
    ``sma_s`` / ``sma_l`` are the mean close of the bar and the ``short-1`` /
    ``long-1`` bars before it, null unless all of them exist and have a close.
    ``buy_signal`` = ``sma_s > sma_l`` and on the previous bar ``sma_s <= sma_l``;
    ``sell_signal`` = ``sma_s < sma_l`` and previously ``sma_s >= sma_l``.  A null
    operand makes a flag false.  ``direction`` labels the bar Buy, Sell or Hold.

``warmup="partial"`` (the SQL view's definition)
    Each average is the mean of the non-null closes among the bar and up to
    ``n-1`` bars before it, from the first bar on; null when there is none.  The
    flags use three-valued logic, so they can be null; there is no ``direction``.

Averages are compared exactly: closes are summed as decimals (their shortest
decimal spelling, the way they are written) and the sign of
``sum_s * n_l - sum_l * n_s`` decides.  Summing doubles instead can make equal
means on a flat stretch look unequal and fire false signals.

Bars are ordered by ``ts`` (then any tie-break columns) within each symbol; the
windows count rows, so calendar gaps are neither filled nor weighted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import DEFAULTS
from barsignals.functions import direction_label
from barsignals.operators.series import SplitPolicy, hot_series_widths, run_windows

FULL = "full"
PARTIAL = "partial"


def sign_of_difference(a: Column, b: Column) -> Column:
    """1, 0 or -1 as ``a`` is above, equal to or below ``b``; subtracting wide decimals would lose their last place."""
    return F.when(a > b, F.lit(1)).when(a < b, F.lit(-1)).when(a == b, F.lit(0))


def add_trailing_sums(df: DataFrame, close: str, w: Window, sizes: dict[str, int], precision: int, scale: int) -> DataFrame:
    """Add ``_sum_<name>`` and ``_n_<name>``: sum and count of non-null closes over the last ``n`` rows.

    Closes are summed as ``decimal(precision, scale)``; one too large for it counts as null.

    A sliding row frame is re-aggregated row by row (its cost grows with the
    frame), so the sums are taken as a running total minus the running total ``n``
    rows earlier: constant-cost window functions, exact for decimals.  Before the
    first row the running total is zero.  All of them share ``w``'s sort.
    """
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col(close).try_cast(f"decimal({precision},{scale})")
    # Spark rounds the last place away when the difference of two decimals could need more than 38 digits.
    total = F.sum(value).over(running).cast(f"decimal(37,{scale})")
    staged = df.select("*", total.alias("_run_sum"), F.count(value).over(running).alias("_run_n"))
    out = []
    for name, n in sizes.items():
        trailing = F.col("_run_sum") - F.coalesce(F.lag("_run_sum", n).over(w), F.lit(0))
        # Up to 9999 closes; times another window's size that still fits 38 digits.
        out.append(trailing.cast(f"decimal({precision + 4},{scale})").alias(f"_sum_{name}"))
        out.append((F.col("_run_n") - F.coalesce(F.lag("_run_n", n).over(w), F.lit(0))).alias(f"_n_{name}"))
    return staged.select(*df.columns, *out)


def _signals(
    df: DataFrame,
    parts: Sequence[str],
    order: Sequence[str],
    short: int,
    long: int,
    warmup: str,
    close: str,
    precision: int,
    scale: int,
    keep_comparison: bool = False,
) -> DataFrame:
    w = Window.partitionBy(*parts).orderBy(*order)
    staged = add_trailing_sums(df, close, w, {"s": short, "l": long}, precision, scale)
    # Window sizes (and partial counts) fit decimal(4,0); the product stays exact
    # within Spark's 38-digit decimals for the default close type.
    def times(total: str, count: Column) -> Column:
        return F.col(total) * count.cast("decimal(4,0)")

    if warmup == FULL:
        ok_s = F.col("_n_s") == short
        ok_l = F.col("_n_l") == long
        sma_s = F.when(ok_s, F.col("_sum_s") / F.lit(short).cast("decimal(4,0)"))
        sma_l = F.when(ok_l, F.col("_sum_l") / F.lit(long).cast("decimal(4,0)"))
        cmp = F.when(ok_s & ok_l, sign_of_difference(times("_sum_s", F.lit(long)), times("_sum_l", F.lit(short))))
    elif warmup == PARTIAL:
        ok_s = F.col("_n_s") > 0
        ok_l = F.col("_n_l") > 0
        sma_s = F.when(ok_s, F.col("_sum_s") / F.col("_n_s").cast("decimal(4,0)"))
        sma_l = F.when(ok_l, F.col("_sum_l") / F.col("_n_l").cast("decimal(4,0)"))
        cmp = F.when(ok_s & ok_l, sign_of_difference(times("_sum_s", F.col("_n_l")), times("_sum_l", F.col("_n_s"))))
    else:
        raise ValueError(f"warmup must be 'full' or 'partial', not {warmup!r}")

    staged = staged.select(
        *df.columns,
        sma_s.cast("double").alias("sma_s"),
        sma_l.cast("double").alias("sma_l"),
        cmp.alias("_cmp"),
    )
    prev = F.lag("_cmp").over(w)
    staged = staged.withColumn("_prev", prev)
    up = (F.col("_cmp") > 0) & (F.col("_prev") <= 0)
    down = (F.col("_cmp") < 0) & (F.col("_prev") >= 0)
    extra = ["_cmp"] if keep_comparison else []
    if warmup == FULL:
        buy = F.coalesce(up, F.lit(False))
        sell = F.coalesce(down, F.lit(False))
        return staged.select(
            *df.columns,
            "sma_s",
            "sma_l",
            buy.alias("buy_signal"),
            sell.alias("sell_signal"),
            direction_label(buy, sell).alias("direction"),
            *extra,
        )
    return staged.select(*df.columns, "sma_s", "sma_l", up.alias("buy_signal"), down.alias("sell_signal"), *extra)


def add_crossover(
    bars: DataFrame,
    short: int = DEFAULTS.short_window,
    long: int = DEFAULTS.long_window,
    warmup: str = FULL,
    key: str = "symbol",
    order: Sequence[str] = ("ts",),
    close: str = "c",
    split: SplitPolicy | None = SplitPolicy(),
    precision: int = DEFAULTS.close_precision,
    scale: int = DEFAULTS.close_scale,
    keep_comparison: bool = False,
) -> DataFrame:
    """Add ``sma_s, sma_l, buy_signal, sell_signal`` (and ``direction`` for ``full``).

    Any other columns pass through.  ``order`` must make rows unique within a key
    for the result to be deterministic.  ``split=None`` turns hot-series splitting
    off (every key in one task).  ``keep_comparison`` keeps ``_cmp``, the exact sign
    of ``sma_s - sma_l`` (null unless both averages exist).
    """
    if short < 1 or long < 1:
        raise ValueError("window sizes must be positive")
    if max(short, long) > 9999:
        raise ValueError("window sizes above 9999 rows are not supported")

    def compute(frame: DataFrame, parts: Sequence[str]) -> DataFrame:
        return _signals(frame, parts, order, short, long, warmup, close, precision, scale, keep_comparison)

    hot = hot_series_widths(bars, key, order[0], split) if split is not None else []
    return run_windows(bars, key, order, max(short, long), compute, hot)
