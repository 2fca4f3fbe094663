"""Seeding stored history from vendor downloads.

Per listed entry (matched verbatim to the download's symbol): read each row's date
as wall clock (any offset discarded), coerce the prices and volume, drop rows
without a readable date or a numeric close, and keep the first row (smallest
``seq``) of each date.  A listed entry that ends up with no bars is reported as
failed; the others are unaffected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.operators.dedupe import keep_first
from barsignals.sources import vendor
from barsignals.sources.landed import listed_symbols


def backfill_bars(vendor_history: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """Clean daily bars ``symbol, ts, o, h, l, c, v`` from the downloads of listed entries."""
    downloads = vendor_history
    if universe is not None:
        downloads = downloads.join(listed_symbols(universe), "symbol", "left_semi")
    typed = vendor.drop_incomplete(vendor.typed_bars(downloads))
    first = keep_first(typed, ["symbol", "ts"], ["seq"], list(BAR_VALUES))
    return first.select("symbol", "ts", *BAR_VALUES)


def in_period(
    bars: DataFrame, as_of: dt.datetime, years: int = 2, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Bars of the trailing ``years`` before ``as_of``, or of ``[start, end)`` when either of these is given."""
    if start is None and end is None:
        return bars.where(F.col("ts") >= F.lit(as_of) - F.make_ym_interval(F.lit(years)))
    if start is not None:
        bars = bars.where(F.col("ts") >= F.lit(start))
    return bars if end is None else bars.where(F.col("ts") < F.lit(end))


def backfill_report(
    vendor_history: DataFrame, universe: DataFrame, strict: bool = False, bars: DataFrame | None = None
) -> DataFrame:
    """Per listed entry: bars written, or ``failed`` when the download yields none.

    One failing symbol does not stop the others.  With ``strict`` the report is
    checked at once and a failure raises ``RuntimeError`` naming the failed
    symbols (at most a handful are named; the count is exact).  ``bars`` may pass
    the already computed result of ``backfill_bars``.
    """
    if bars is None:
        bars = backfill_bars(vendor_history, universe)
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    report = listed_symbols(universe).join(counts, "symbol", "left")
    report = report.select("symbol", "rows", F.col("rows").isNull().alias("failed"))
    if strict:
        failed = report.where(F.col("failed"))
        n = failed.count()
        if n:
            names = [r.symbol for r in failed.select("symbol").limit(10).collect()]
            raise RuntimeError(f"backfill failed for {n} listed symbols, among them {names}")
    return report
