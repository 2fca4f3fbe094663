"""Vendor history downloads: header resolution, typing and cleaning.

A vendor download arrives with its own column names in any case (``Date``,
``OPEN``, ``Adj Close``...), values as text with float noise and junk, and dates
that may carry the exchange's UTC offset.  These functions turn it into bar
columns ``time/ts, o, h, l, c, v`` without looping over symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import OFFSET_APPLY, OFFSET_DISCARD, coerce_number, parse_bar_time

# Vendor header (lower case) for each bar column.
VENDOR_FIELDS = {"time": "date", "o": "open", "h": "high", "l": "low", "c": "close", "v": "volume"}
# Header accepted instead of "date" for intraday downloads.
DATETIME_HEADER = "datetime"
# Key columns of a landed download: the symbol it was made for and the row order.
KEY_COLUMNS = ("symbol", "seq")


def flatten_headers(df: DataFrame, separator: str = "|") -> DataFrame:
    """Reduce multi-part headers (``"Open|AAA"``) to their first non-empty part."""
    names = []
    for name in df.columns:
        parts = [p for p in name.split(separator) if p.strip()]
        names.append(parts[0] if parts else name)
    return df.toDF(*names)


def resolve_columns(df: DataFrame) -> dict[str, str]:
    """Map each bar column to the download's header, ignoring case.

    When two headers differ only in case, the later one wins.  A download with no
    ``date`` header may use ``datetime``; failing both, its first non-key column is
    the time.  A missing price or volume column raises ``KeyError``.
    """
    lower = {}
    for name in df.columns:
        lower[name.lower()] = name
    out = {}
    for col, wanted in VENDOR_FIELDS.items():
        if wanted in lower:
            out[col] = lower[wanted]
        elif col == "time" and DATETIME_HEADER in lower:
            out[col] = lower[DATETIME_HEADER]
        elif col == "time":
            others = [c for c in df.columns if c not in KEY_COLUMNS]
            if not others:
                raise KeyError("download has no columns besides its keys")
            out[col] = others[0]
        else:
            raise KeyError(f"the download has no {wanted!r} column")
    return out


def project_bars(df: DataFrame) -> DataFrame:
    """Rename the vendor columns to ``time, o, h, l, c, v`` (text, uncleaned), keeping the keys."""
    names = resolve_columns(df)
    return df.select(*KEY_COLUMNS, *[F.col(src).alias(dst) for dst, src in names.items()])


def extract_history(vendor: DataFrame, start, end) -> DataFrame:
    """Rows whose wall-clock date falls in ``[start, end)``, renamed, values still as text."""
    bars = project_bars(vendor)
    ts = parse_bar_time(F.col("time"), OFFSET_DISCARD)
    return bars.select(
        *KEY_COLUMNS, ts.alias("time"), "o", "h", "l", "c", "v"
    ).where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))


def coerce_numeric(vendor: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Keys plus each listed text column as a double (``alias -> header``); junk becomes null."""
    return vendor.select(*KEY_COLUMNS, *[coerce_number(F.col(src)).alias(dst) for dst, src in columns.items()])


def typed_bars(vendor: DataFrame) -> DataFrame:
    """Keys, ``ts`` (wall clock, offset discarded) and numeric ``o, h, l, c, v``."""
    names = resolve_columns(vendor)
    return vendor.select(
        *KEY_COLUMNS,
        parse_bar_time(F.col(names["time"]), OFFSET_DISCARD).alias("ts"),
        *[coerce_number(F.col(names[c])).alias(c) for c in ("o", "h", "l", "c", "v")],
    )


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Backfill cleaning: drop rows without a readable time or a numeric close."""
    return typed.where(F.col("ts").isNotNull() & F.col("c").isNotNull())


def wall_clock_dates(vendor: DataFrame) -> DataFrame:
    """Keys, the date text and its wall-clock reading (any offset discarded)."""
    return vendor.select(*KEY_COLUMNS, "date", parse_bar_time(F.col("date"), OFFSET_DISCARD).alias("ts"))


def utc_dates(vendor: DataFrame) -> DataFrame:
    """Keys, the date text and the instant it names (any offset applied)."""
    return vendor.select(*KEY_COLUMNS, "date", parse_bar_time(F.col("date"), OFFSET_APPLY).alias("ts"))
