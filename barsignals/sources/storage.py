"""Stored bar files, summaries and the signal log on a file system Spark can reach.

Layouts written by this module:

* bars as CSV, one file per symbol: ``<root>/symbol=<escaped symbol>/part-*.csv``
  with header ``time,o,h,l,c,v``, rows in time order and ``time`` written as
  ``yyyy-MM-dd HH:mm:ss`` (UTC) so the warehouse parser reads it back.  Spark
  escapes awkward characters (``:``, ``^``, ``+``...) in the folder name and
  restores them on read; the symbol is typed as text so leading zeros survive.
* summaries as JSON, one document per symbol, in the same partition layout under
  a root of their own (a dynamic overwrite replaces whole symbol folders, so bars
  and summaries must not share one).
* the signal log as Parquet partitioned by ``ts_date``, append only.

Writes that replace data use dynamic partition overwrite, so only the symbols
present in the written DataFrame are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.functions import parse_warehouse_time, symbol_from_path

CSV_SCHEMA = "time string, o double, h double, l double, c double, v double"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SIGNAL_LOG_SCHEMA = (
    "symbol string, ts timestamp, close double, sma_s double, sma_l double, buy_signal boolean, "
    "sell_signal boolean, direction string, ingested_at timestamp, ts_date date"
)


def write_symbol_csv(bars: DataFrame, root: str) -> None:
    """Replace each written symbol's CSV file under ``root``; other symbols stay as they are."""
    out = bars.select(
        "symbol", "ts", F.date_format(F.col("ts"), TIME_FORMAT).alias("time"), *BAR_VALUES
    )
    (
        out.repartition("symbol")
        .sortWithinPartitions("symbol", "ts")
        .drop("ts")
        .select("symbol", "time", *BAR_VALUES)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", "UTF-8")
        .partitionBy("symbol")
        .csv(root)
    )


def read_symbol_csv(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Bars from a folder written by ``write_symbol_csv``: ``symbol, ts, o, h, l, c, v``.

    Only ``*.csv`` files are read, so other files kept beside the bars are ignored.
    With ``symbols``, only those symbols' folders are listed and read (partition
    pruning); a symbol without a folder simply gives no rows.
    """
    raw = (
        spark.read.schema(f"{CSV_SCHEMA}, symbol string")
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
    )
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(list(symbols)))
    return raw.select("symbol", parse_warehouse_time(F.col("time")).alias("ts"), *BAR_VALUES)


def read_flat_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` under ``root`` as raw lines, the symbol taken from ``.../data/raw/<symbol>.csv``.

    ``time`` stays text.  The file path is percent-decoded before the symbol is
    taken, with ``+`` protected so that it is not read as a space.
    """
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .csv(root)
    )
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return raw.select(path.alias("file_name"), symbol_from_path(path).alias("symbol"), "time", *BAR_VALUES)


def write_summaries(summary: DataFrame, root: str) -> None:
    """Replace one JSON document per written symbol; nulls are written out, not dropped."""
    (
        summary.repartition("symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy("symbol")
        .json(root)
    )


def create_signal_log(spark: SparkSession, root: str) -> None:
    """Create the log's folder (an empty append) so that it can be read before its first row."""
    spark.createDataFrame([], SIGNAL_LOG_SCHEMA).write.mode("append").partitionBy("ts_date").parquet(root)


def append_signals(rows: DataFrame, root: str) -> None:
    """Append signal rows (with ``ts_date``) to the log, a file for each day; what it holds is untouched."""
    rows.repartition("ts_date").write.mode("append").partitionBy("ts_date").parquet(root)


def read_signal_log(spark: SparkSession, root: str) -> DataFrame:
    """The signal log as written by ``append_signals``."""
    return spark.read.schema(SIGNAL_LOG_SCHEMA).parquet(root)
