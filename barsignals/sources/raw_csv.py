"""Bar files as raw text lines: damaged lines are set aside with a reason, the others become bars.

Each line stands alone, so an open quote spoils one line and not the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.config import BAR_FILE_COLUMNS, BAR_VALUES
from barsignals.functions import coerce_number, parse_bar_time, symbol_from_path
from barsignals.operators.dedupe import keep_last

HEADER = ",".join(BAR_FILE_COLUMNS)
BYTE_ORDER_MARK = "﻿"


def _fields(line: Column) -> Column:
    """The fields of a line: commas separate them, but for those with an odd number of quotes before them."""
    # Every second piece between quotes is quoted; a line holds no line feed, so that can mark the borders.
    pieces = F.transform(F.split(line, '"'), lambda piece, k: F.when(k % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    quoted = F.split(F.array_join(pieces, '"'), "\n")
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ","))


def _plain(field: Column) -> Column:
    """A field without outer spaces and one pair of enclosing quotes."""
    trimmed = F.trim(field)
    enclosed = (F.length(trimmed) >= 2) & F.startswith(trimmed, F.lit('"')) & F.endswith(trimmed, F.lit('"'))
    return F.trim(F.when(enclosed, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed))


def parse_lines(csv_lines: DataFrame) -> DataFrame:
    """``csv_lines`` without blank lines and headers, with ``fields``, ``ts`` and the ``reason`` why a line is no bar, or null.

    ``csv_lines`` has ``file_name``, ``line_no`` and ``text``.  Reasons, the first that applies: ``open_quote``, ``short`` or
    ``long`` (fewer or more than six fields), ``bad_time``.
    """
    line = F.regexp_replace("text", "\r$", "")
    header = line.isin(HEADER, BYTE_ORDER_MARK + HEADER)
    rows = csv_lines.select("file_name", "line_no", "text", line.alias("_line")).where(~header & ~line.rlike(r"^[ \t]*$"))
    quotes = F.length("_line") - F.length(F.replace("_line", F.lit('"'), F.lit("")))
    rows = rows.withColumn("_open", quotes % 2 == 1).withColumn("fields", _fields(F.col("_line")))
    rows = rows.withColumn("ts", parse_bar_time(_plain(F.get("fields", F.lit(0)))))
    reason = (
        F.when(F.col("_open"), "open_quote")
        .when(F.size("fields") < len(BAR_FILE_COLUMNS), "short")
        .when(F.size("fields") > len(BAR_FILE_COLUMNS), "long")
        .when(F.col("ts").isNull(), "bad_time")
    )
    return rows.select("file_name", "line_no", "text", "fields", "ts", reason.alias("reason"))


def damaged_lines(csv_lines: DataFrame) -> DataFrame:
    """The lines that can't be read as a bar: file, line number, reason and text."""
    return parse_lines(csv_lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "text")


def readable_bars(csv_lines: DataFrame) -> DataFrame:
    """One bar per symbol and time from the lines that can be read; the line furthest down wins, then the last file by name.

    Prices and volumes that are no plain numbers are null.  Files other than ``data/raw/<symbol>.csv`` give nothing.
    """
    lines = parse_lines(csv_lines).withColumn("symbol", symbol_from_path(F.col("file_name")))
    values = [coerce_number(_plain(F.get("fields", F.lit(k + 1)))).alias(name) for k, name in enumerate(BAR_VALUES)]
    bars = lines.where("reason is null and symbol is not null").select("symbol", "ts", "line_no", "file_name", *values)
    return keep_last(bars, ["symbol", "ts"], ["line_no", "file_name"], list(BAR_VALUES)).select("symbol", "ts", *BAR_VALUES)
