"""Column expressions for prices, symbols and signal labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  "nan", "inf", "n/a", "1d" and the like fail.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# A stored bar file: ".../data/raw/<symbol>.csv" with no further folder level.
STORED_FILE = r"/data/raw/([^/]+)\.csv$"


def coerce_number(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else null (never NaN)."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_TEXT) & ~F.isnan(value), value)


def nan_to_null(value: Column) -> Column:
    """NaN compares greater than every number in Spark; treat it as missing instead."""
    return F.when(~F.isnan(value), value)


def symbol_from_path(path: Column) -> Column:
    """The symbol named by a stored file path, verbatim; null for any other path."""
    return F.when(path.rlike(STORED_FILE), F.regexp_extract(path, STORED_FILE, 1))


def asset_class(provider_symbol: Column) -> Column:
    """Provider names with a colon (exchange-qualified pairs) are crypto; others stock."""
    return F.when(provider_symbol.contains(":"), F.lit("crypto")).otherwise(F.lit("stock"))


def direction_label(buy: Column, sell: Column) -> Column:
    """Buy if the bar crosses up, else Sell if it crosses down, else Hold."""
    return F.when(buy, F.lit("Buy")).when(sell, F.lit("Sell")).otherwise(F.lit("Hold"))
