"""Readers for the landed tables the jobs start from.

Each table is a Parquet dataset named after its content in one folder:

* ``price_files``      every data line of every stored ``<symbol>.csv`` with its path and line number
* ``vendor_history``   vendor history downloads, values still as text
* ``candle_responses`` provider responses as landed, JSON payload or error text
* ``universe``         the configured symbol list
* ``symbol_aliases``   friendly symbol to provider symbol
* ``signal_log``       the append-only published signal table
* ``csv_lines``        archived bar files as raw text, one row per line
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import OFFSET_APPLY, parse_bar_time, symbol_from_path

TABLES = (
    "price_files",
    "vendor_history",
    "candle_responses",
    "universe",
    "symbol_aliases",
    "signal_log",
    "csv_lines",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_lines(price_files: DataFrame, offset: str = OFFSET_APPLY) -> DataFrame:
    """Every stored line with the symbol taken from its path and its time parsed.

    ``symbol`` is null for files outside the ``data/raw/<symbol>.csv`` layout and
    ``ts`` is null for a time that cannot be read; callers choose which to keep.
    """
    return price_files.select(
        "file_name",
        "line_no",
        symbol_from_path(F.col("file_name")).alias("symbol"),
        "time",
        parse_bar_time(F.col("time"), offset).alias("ts"),
        "o",
        "h",
        "l",
        "c",
        "v",
    )


def listed_symbols(universe: DataFrame) -> DataFrame:
    """Distinct configured entries, verbatim: case and surrounding spaces are kept."""
    return universe.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def distinct_responses(candle_responses: DataFrame) -> DataFrame:
    """Landed responses with re-landed copies (same ``response_id``) counted once.

    Copies are identical rows, so any one of them stands for the response.
    """
    return candle_responses.dropDuplicates(["response_id"])
