"""Defaults and the few constants the jobs share."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Defaults:
    # Moving-average windows, counted in bars (rows), not calendar days.
    short_window: int = 20
    long_window: int = 50
    # Bars per symbol the publish step computes on.
    publish_lookback: int = 400
    # History requested for a symbol that has no stored bar yet.
    new_symbol_days: int = 365
    # Bar resolution passed to the provider.
    resolution: str = "D"
    # Decimal type used to sum closes so that equal means compare equal: below 1e13, 15 decimals.
    close_precision: int = 28
    close_scale: int = 15
    # Rows above which one symbol's series is split across tasks.
    hot_series_rows: int = 2_000_000
    # Upper bound on the number of series split that way (collected to the driver).
    max_hot_series: int = 1000
    # Target bars per chunk when a hot series is split.
    chunk_rows: int = 500_000


DEFAULTS = Defaults()

# Folder, relative to the storage root, that holds one "<symbol>.csv" per symbol.
DATA_PREFIX = "data/raw"

# Column names of a stored bar file, in file order.
BAR_FILE_COLUMNS = ("time", "o", "h", "l", "c", "v")
BAR_VALUES = ("o", "h", "l", "c", "v")

# Columns of one published signal row, in table order.
SIGNAL_LOG_COLUMNS = (
    "symbol",
    "ts",
    "close",
    "sma_s",
    "sma_l",
    "buy_signal",
    "sell_signal",
    "direction",
    "ingested_at",
)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A timezone-aware UTC datetime, the only kind the jobs accept as a clock."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=UTC)
