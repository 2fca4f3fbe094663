"""Scalar column expressions: time parsing, number coercion, symbols and labels."""

from barsignals.functions.timeparse import (
    OFFSET_APPLY,
    OFFSET_DISCARD,
    epoch_to_ts,
    parse_bar_time,
    parse_warehouse_time,
    ts_to_epoch,
    utc_date,
)
from barsignals.functions.values import (
    asset_class,
    coerce_number,
    direction_label,
    nan_to_null,
    symbol_from_path,
)

__all__ = [
    "OFFSET_APPLY",
    "OFFSET_DISCARD",
    "asset_class",
    "coerce_number",
    "direction_label",
    "epoch_to_ts",
    "nan_to_null",
    "parse_bar_time",
    "parse_warehouse_time",
    "symbol_from_path",
    "ts_to_epoch",
    "utc_date",
]
