"""The stored bar table, derived from the lines of the stored bar files.

A stored line belongs to symbol ``S`` when its file is ``.../data/raw/S.csv`` (no
deeper folder; stale copies under ``data/raw/old/`` are not bars).  Its time must
read as a real date with an optional time of day and UTC offset, which is applied.
When a file repeats a time, the line further down the file (larger ``line_no``)
wins, with all of its values, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.functions import OFFSET_APPLY, parse_bar_time, symbol_from_path
from barsignals.operators.dedupe import keep_last
from barsignals.operators.series import SplitPolicy, hot_series_widths
from barsignals.sources.landed import stored_lines


def valid_stored_lines(price_files: DataFrame) -> DataFrame:
    """Stored lines of ``data/raw/<symbol>.csv`` files whose time is readable (UTC)."""
    lines = stored_lines(price_files, OFFSET_APPLY)
    return lines.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())


def stored_bars(price_files: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """One bar per ``(symbol, ts)``: ``symbol, ts, o, h, l, c, v``.

    With ``keep_line_no`` the winning line number is returned too.
    """
    bars = keep_last(valid_stored_lines(price_files), ["symbol", "ts"], ["line_no"], list(BAR_VALUES))
    cols = ["symbol", "ts", *BAR_VALUES] + (["line_no"] if keep_line_no else [])
    return bars.select(*cols)


def bar_split(price_files: DataFrame, policy: SplitPolicy = SplitPolicy()) -> SplitPolicy:
    """A split policy with the hot series of ``price_files`` already found.

    A series is the lines of one symbol (the symbol taken from the file path; the
    lines of files outside ``data/raw/<symbol>.csv`` form the null-symbol series of
    the warehouse view).  Lines per series bound its bars from above, so the raw
    line table is counted on one cheap column instead of deriving the bars, and
    only hot series are parsed to size their chunks.
    """
    if policy.hot is not None:
        return policy
    if price_files.count() <= policy.hot_rows:
        return SplitPolicy(policy.hot_rows, policy.max_hot, policy.chunk_rows, ())
    keyed = price_files.select(
        symbol_from_path(F.col("file_name")).alias("symbol"), parse_bar_time(F.col("time")).alias("ts")
    )
    policy = SplitPolicy(policy.hot_rows, policy.max_hot, policy.chunk_rows)
    hot = hot_series_widths(keyed, "symbol", "ts", policy, counted=True)
    return SplitPolicy(policy.hot_rows, policy.max_hot, policy.chunk_rows, tuple(hot))
