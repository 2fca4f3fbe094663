"""Ready-made jobs: each reads the landed tables from one folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables named in ``barsignals.sources.landed``.  The functions are thin: they read,
call the DataFrame-level plan, and return the result lazily.  Jobs that also write
(sinks, catalog, the daily run, streams) write under a fresh folder inside the
session's checkpoint root and return what the written data reads back as.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES, SIGNAL_LOG_COLUMNS, utc
from barsignals.functions import OFFSET_APPLY, OFFSET_DISCARD, parse_warehouse_time
from barsignals.plans import analytics, backfill, catalog, history, incremental, log_repair, portfolio, publish, quality
from barsignals.operators.series import SplitPolicy
from barsignals.plans.bars import bar_split, stored_bars, valid_stored_lines
from barsignals.session import job_folder, store_root, use_utc
from barsignals.sources import payloads, storage, vendor
from barsignals.sources.landed import distinct_responses, listed_symbols, read_table, stored_lines

# Clock of the scheduled run the jobs below are evaluated for.
RUN_AS_OF = utc(2026, 4, 1)
# Vendor history window selected by the extract job: [start, end).
EXTRACT_START = utc(2024, 1, 1)
EXTRACT_END = utc(2025, 1, 1)
# Update run applied by the scheduled daily job.
DAILY_BATCH_ID = 2026040101
# Catalog namespace and table of the published signal log.
SIGNAL_NAMESPACE = "barsignals"
SIGNAL_TABLE = f"{SIGNAL_NAMESPACE}.maco_signals"
# Catalog namespace of the views over the bar store.
STORE_NAMESPACE = "barsignals_store"
# Catalog namespace of the stored files as they are, and of the landed signal log.
FILES_NAMESPACE = "barsignals_files"
# Period the signal log was published for.
PUBLISH_START = utc(2026, 1, 1)
PUBLISH_END = utc(2026, 4, 1)
# Time of day of the scheduled publish run.
PUBLISH_TIME = dt.timedelta(hours=22)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stored_bars(read_table(spark, data_dir, "price_files"))


def _bars_and_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SplitPolicy]:
    """Stored bars and the split policy for their hot series, found from raw line counts."""
    use_utc(spark)
    price_files = read_table(spark, data_dir, "price_files")
    return stored_bars(price_files), bar_split(price_files)


# ---------------------------------------------------------------- signal reports


def crossover_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/50-bar averages, flags and direction for every stored bar."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.crossover_signals(bars, split=split)


def crossover_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Buy and Sell bar of the stored history (20/50 bars)."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.crossover_history(bars, split=split)


def crossover_signals_10_30_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full signal history with 10- and 30-bar windows."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.crossover_signals(bars, 10, 30, split=split)


def definition_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the full-window and warm-up definitions disagree."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.definition_disagreements(bars, split=split)


def crossover_counts_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys, sells and bars per symbol and year."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.crossover_counts_by_year(bars, split=split)


def last_crossing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent crossover."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.last_crossing(bars, split=split)


def symbol_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures per stored symbol."""
    return analytics.symbol_summary(_bars(spark, data_dir))


def bar_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns of every stored bar."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.bar_returns(bars, split=split)


def market_breadth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of symbols with the short average above the long one."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.market_breadth(bars, split=split)


def spread_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate percentiles of the relative average spread."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.spread_percentiles_approx(bars, split=split)


def crossover_trade_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-to-sell trades of the crossover signal per symbol."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.crossover_trade_returns(bars, split=split)


def window_grid_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading result per symbol for short windows 10/20/30 and long windows 50/100/200."""
    bars, split = _bars_and_split(spark, data_dir)
    return analytics.window_grid_backtest(bars, split=split)


def walk_forward_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and year, the window pair that traded best the year before, and how it did."""
    bars, split = _bars_and_split(spark, data_dir)
    return portfolio.walk_forward_windows(bars, split=split)


def signal_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily growth and equity of the crossover signal over all stored symbols, equally weighted."""
    bars, split = _bars_and_split(spark, data_dir)
    return portfolio.signal_portfolio(bars, split)


def rollup_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars as daily, weekly and monthly bars."""
    return history.rollup_bars(_bars(spark, data_dir))


def missed_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossovers of the publish period that the signal log never recorded."""
    bars, split = _bars_and_split(spark, data_dir)
    log = read_table(spark, data_dir, "signal_log")
    return analytics.missed_crossings(bars, log, PUBLISH_START, PUBLISH_END, split)


def last_n_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest 400 bars."""
    return analytics.last_n_bars(_bars(spark, data_dir))


def latest_bar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest bar."""
    return analytics.latest_bar(_bars(spark, data_dir))


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored symbol's latest readable bar time."""
    use_utc(spark)
    return analytics.high_water_mark(valid_stored_lines(read_table(spark, data_dir, "price_files")))


def dedupe_keep_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars compacted to one bar per symbol and time, last line winning."""
    return _bars(spark, data_dir)


# ---------------------------------------------------------------- scans of stored lines


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _listed_lines(spark: SparkSession, data_dir: str, offset: str) -> DataFrame:
    price_files, universe = _tables(spark, data_dir, "price_files", "universe")
    lines = stored_lines(price_files, offset).join(listed_symbols(universe), "symbol", "left_semi")
    return lines.select("symbol", "line_no", "ts", "o", "h", "l", "c", "v")


def scan_symbol_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols' stored lines with a readable time (wall clock, offset discarded)."""
    return _listed_lines(spark, data_dir, OFFSET_DISCARD).where(F.col("ts").isNotNull())


def scan_csv_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols' stored lines, offsets applied, unreadable times kept as null."""
    return _listed_lines(spark, data_dir, OFFSET_APPLY)


def scan_csv_wildcard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line as one raw table, read through an external table over all files of a folder."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    root = job_folder(spark, "line-files")
    catalog.write_line_files(price_files, root)
    catalog.register_line_files(spark, FILES_NAMESPACE, root)
    return catalog.raw_lines(spark.table(f"{FILES_NAMESPACE}.prices_ext"))


def parse_ts_multi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored time parsed with the warehouse's two formats, else null."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    return price_files.select("file_name", "line_no", "time", parse_warehouse_time(F.col("time")).alias("ts"))


def prices_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed prices view over all stored lines, registered as ``prices``."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    view = catalog.prices_view(price_files)
    view.createOrReplaceTempView("prices")
    return view


def signal_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warm-up signal view over the prices view, registered as ``maco_view``."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    view = catalog.signal_view(price_files, bar_split(price_files))
    view.createOrReplaceTempView("maco_view")
    return view


def signal_view_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month, true, false and undecided flags of the warm-up signal view."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    return catalog.signal_view_rollup(price_files, bar_split(price_files))


def _register_files(spark: SparkSession, data_dir: str) -> None:
    """Write the stored lines as files, and make them and the signal log readable by name in ``FILES_NAMESPACE``."""
    price_files, log = _tables(spark, data_dir, "price_files", "signal_log")
    root = job_folder(spark, "line-files")
    catalog.write_line_files(price_files, root)
    catalog.register_line_files(spark, FILES_NAMESPACE, root)
    catalog.register_signal_log(spark, FILES_NAMESPACE, log, job_folder(spark, "registered-log"))


def register_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored files, their views and the signal log; returns what can now be read by name."""
    _register_files(spark, data_dir)
    return catalog.catalog_entries(spark, FILES_NAMESPACE)


def signal_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's current signal, last published signal and unpublished bars, in one query over registered names."""
    _register_files(spark, data_dir)
    # One row for each symbol, materialised: the names may be registered over other files later.
    return catalog.signal_dashboard(spark, FILES_NAMESPACE).checkpoint()


# ---------------------------------------------------------------- provider responses


def decode_candle_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar row per array position of every decodable landed response."""
    (responses,) = _tables(spark, data_dir, "candle_responses")
    return payloads.decode(distinct_responses(responses))


def payload_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that fail, with the first matching reason.

    The failing responses, payload and error text included, are also written to a
    quarantine table.
    """
    (responses,) = _tables(spark, data_dir, "candle_responses")
    quarantine = payloads.failures(distinct_responses(responses)).drop("_p", "_is_object", "outcome")
    quarantine.write.mode("overwrite").parquet(store_root(spark, "quarantine"))
    return quality.payload_errors(responses)


def filter_ok_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses with status ok and at least one time."""
    (responses,) = _tables(spark, data_dir, "candle_responses")
    return payloads.ok_payloads(distinct_responses(responses))


def out_of_range_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bars outside the range their request asked for."""
    (responses,) = _tables(spark, data_dir, "candle_responses")
    return quality.out_of_range_bars(responses)


def late_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that landed after the day of their update run."""
    (responses,) = _tables(spark, data_dir, "candle_responses")
    return quality.late_responses(responses)


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update run: responses by outcome and bars with a close."""
    (responses,) = _tables(spark, data_dir, "candle_responses")
    return quality.run_summary(responses)


# ---------------------------------------------------------------- vendor history


def extract_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor rows dated in 2024, renamed to bar columns, values still as text."""
    (vh,) = _tables(spark, data_dir, "vendor_history")
    return vendor.extract_history(vh, EXTRACT_START, EXTRACT_END)


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor price and volume texts as numbers, junk as null."""
    (vh,) = _tables(spark, data_dir, "vendor_history")
    cols = {"o": "open", "h": "high", "l": "low", "c": "close", "adj_close": "adj_close", "v": "volume"}
    return vendor.coerce_numeric(vh, cols)


def drop_incomplete_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vendor bars without the rows lacking a readable date or a numeric close."""
    (vh,) = _tables(spark, data_dir, "vendor_history")
    return vendor.drop_incomplete(vendor.typed_bars(vh))


def strip_tz_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dates read as wall clock, offsets discarded."""
    (vh,) = _tables(spark, data_dir, "vendor_history")
    return vendor.wall_clock_dates(vh)


def to_utc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dates read as instants, offsets applied."""
    (vh,) = _tables(spark, data_dir, "vendor_history")
    return vendor.utc_dates(vh)


def backfill_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols' bars rebuilt from their vendor downloads (first row per date wins).

    Each backfilled symbol's stored file is replaced (other symbols' files stay) and
    the per-symbol report, failures included, is written beside the store.
    """
    vh, universe = _tables(spark, data_dir, "vendor_history", "universe")
    # Computed once, then written and returned from the materialised copy.
    bars = backfill.backfill_bars(vh, universe).checkpoint()
    storage.write_symbol_csv(bars, store_root(spark, "bars"))
    backfill.backfill_report(vh, universe, bars=bars).write.mode("overwrite").parquet(store_root(spark, "backfill-report"))
    return bars


def backfill_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed symbol, the backfill's bar count or failure."""
    vh, universe = _tables(spark, data_dir, "vendor_history", "universe")
    return backfill.backfill_report(vh, universe)


def vendor_stored_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol days where vendor and stored closes disagree."""
    vh, price_files = _tables(spark, data_dir, "vendor_history", "price_files")
    return quality.vendor_stored_diff(vh, price_files)


# ---------------------------------------------------------------- incremental update


def resolve_aliases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured entry with the provider's name for it."""
    universe, aliases = _tables(spark, data_dir, "universe", "symbol_aliases")
    return incremental.resolve_aliases(universe, aliases)


def plan_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to request for every listed symbol at the run's clock."""
    universe, price_files, aliases = _tables(spark, data_dir, "universe", "price_files", "symbol_aliases")
    return incremental.plan_fetch(universe, price_files, aliases, RUN_AS_OF)


def upsert_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols' bars after merging every landed response.

    Failing responses go to a quarantine table, only the symbols that received
    bars are rewritten in the store, and the per-run update report is written.
    Rerunning gives the same store: the rewrite is a dynamic overwrite of those
    symbols with the same merged bars.
    """
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    # Each computed once, then written and returned from the materialised copies.
    incoming = incremental.incoming_bars(responses, universe).checkpoint()
    merged = incremental.merge_bars(price_files, incoming, universe).checkpoint()
    root = store_root(spark, "update")
    quarantine = payloads.failures(distinct_responses(responses)).drop("_p", "_is_object", "outcome")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    touched = incoming.select("symbol").distinct()
    storage.write_symbol_csv(merged.join(touched, "symbol", "left_semi"), store_root(spark, "bars"))
    incremental.update_report(price_files, responses, universe).write.mode("overwrite").parquet(f"{root}/report")
    return merged


def update_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed symbol and run: bars added and kept, or failed."""
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    return incremental.update_report(price_files, responses, universe)


def recompute_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest bar time per symbol whose signals the merge invalidates."""
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    return incremental.recompute_scope(price_files, responses, universe)


def bar_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that incoming data overwrites with another close."""
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    return incremental.bar_corrections(price_files, responses, universe)


def bar_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that listed symbols' bars have had across update runs."""
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    return history.bar_versions(price_files, responses, universe)


def stale_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols without a bar in the seven days before the run."""
    price_files, universe = _tables(spark, data_dir, "price_files", "universe")
    return quality.stale_symbols(price_files, universe, RUN_AS_OF)


def universe_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured list against stored files."""
    universe, price_files = _tables(spark, data_dir, "universe", "price_files")
    return quality.universe_coverage(universe, price_files)


# ---------------------------------------------------------------- stored-line quality


def bar_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per stored file."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    return quality.bar_quality_report(price_files)


def ohlc_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines whose prices contradict each other."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    return quality.ohlc_violations(price_files)


def bar_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each symbol's stored series (daily or weekday calendar, inferred per symbol)."""
    bars, split = _bars_and_split(spark, data_dir)
    return quality.bar_gaps(bars, split=split)


def duplicate_bar_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol times stored on more than one line."""
    (price_files,) = _tables(spark, data_dir, "price_files")
    return quality.duplicate_bar_times(price_files)


# ---------------------------------------------------------------- publishing


def _listed_bars(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    price_files, universe = _tables(spark, data_dir, "price_files", "universe")
    return stored_bars(price_files), universe


def _signal_table(spark: SparkSession) -> str:
    """The day-partitioned signal table, created if absent; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SIGNAL_NAMESPACE}")
    location = f"{store_root(spark, 'signals')}/log"
    spark.sql(catalog.SIGNAL_TABLE_DDL.format(table=SIGNAL_TABLE, location=location))
    return SIGNAL_TABLE


def _publish(spark: SparkSession, rows: DataFrame, universe: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append signal rows to the signal table; returns them and the report, which is written too.

    A symbol whose row can't be stored has the reason in the report; the others are published.
    """
    rows, table = rows.checkpoint(), _signal_table(spark)
    failures = publish.append_apart(rows, lambda part: publish.with_partition_day(part).write.insertInto(table))
    report = publish.publish_report(rows, universe, failures)
    report.write.mode("overwrite").parquet(store_root(spark, "publish-report"))
    return rows, report


def publish_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest signal row of every listed symbol with bars, stamped with the run's clock.

    The rows are appended to the day-partitioned signal table (created if absent)
    in one append, and the per-symbol publish report is written beside it.
    """
    bars, universe = _listed_bars(spark, data_dir)
    return _publish(spark, publish.publish_latest(bars, universe, RUN_AS_OF), universe)[0]


def publish_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest signals; per listed entry, whether its row was appended (ok, no_data or an error)."""
    bars, universe = _listed_bars(spark, data_dir)
    return _publish(spark, publish.publish_latest(bars, universe, RUN_AS_OF), universe)[1]


def publish_skip_existing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest signal rows the log does not hold yet, appended to the log.

    The log is the landed table and the day-partitioned folder that this job appends
    to.  The new rows are materialised first, so that the answer does not change once
    they are in the log.  A rerun with the same store folder yields no rows.
    """
    bars, universe = _listed_bars(spark, data_dir)
    log, root = _log_so_far(spark, data_dir)
    return _append_to_log(publish.skip_existing(publish.publish_latest(bars, universe, RUN_AS_OF), log), root)


def _log_so_far(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The landed signal log with what jobs have appended, and the folder that they append to."""
    root = store_root(spark, "signal-log")
    storage.create_signal_log(spark, root)
    appended = storage.read_signal_log(spark, root).select(*SIGNAL_LOG_COLUMNS)
    return read_table(spark, data_dir, "signal_log").select(*SIGNAL_LOG_COLUMNS).union(appended), root


def _append_to_log(rows: DataFrame, root: str) -> DataFrame:
    """Append signal rows to the log; returns them, materialised, as they may be defined by what the log lacks."""
    rows = rows.checkpoint()
    storage.append_signals(publish.with_partition_day(rows), root)
    return rows


def publish_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the publish period on which nothing was logged for a listed symbol."""
    universe, log = _tables(spark, data_dir, "universe", "signal_log")
    return log_repair.publish_gaps(universe, log, PUBLISH_START, PUBLISH_END)


def refill_signal_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append what the skipped runs of the publish period would have published; returns the appended rows.

    A rerun with the same store folder yields no rows.
    """
    price_files, universe = _tables(spark, data_dir, "price_files", "universe")
    log, root = _log_so_far(spark, data_dir)
    missing = log_repair.skipped_signals(
        stored_bars(price_files), universe, log, PUBLISH_START, PUBLISH_END, PUBLISH_TIME, bar_split(price_files)
    )
    return _append_to_log(missing, root)


def signal_log_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal log collapsed to its most recent row per symbol and bar time."""
    (log,) = _tables(spark, data_dir, "signal_log")
    return publish.signal_log_latest(log)


def signal_log_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows, copies, republished bar times and runs in the signal log."""
    (log,) = _tables(spark, data_dir, "signal_log")
    return publish.signal_log_health(log)


def signal_log_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged signals that no longer match the current stored bars."""
    log, price_files = _tables(spark, data_dir, "signal_log", "price_files")
    return publish.signal_log_drift(log, stored_bars(price_files), bar_split(price_files))


# ---------------------------------------------------------------- sinks


def sink_symbol_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every symbol's bars as one CSV file each and read them back."""
    root = job_folder(spark, "bars-csv")
    storage.write_symbol_csv(_bars(spark, data_dir), root)
    return storage.read_symbol_csv(spark, root)


def sink_summary_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dashboard summary document per symbol and read them back."""
    root = job_folder(spark, "summaries")
    storage.write_summaries(analytics.symbol_summary(_bars(spark, data_dir)), root)
    return spark.read.schema(
        "bars long, first_ts timestamp, last_ts timestamp, last_close double, null_closes long, symbol string"
    ).json(root)


def sink_signals_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run's latest signals by day; returns the log with them.  The rows it had stay where they are."""
    log, price_files, universe = _tables(spark, data_dir, "signal_log", "price_files", "universe")
    root = job_folder(spark, "signal-log")
    new_rows = publish.publish_latest(stored_bars(price_files), universe, RUN_AS_OF)
    storage.append_signals(publish.with_partition_day(new_rows), root)
    return publish.with_partition_day(log).unionByName(storage.read_signal_log(spark, root))


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: merge the run's responses, rewrite touched symbols, publish, report.

    A response that fails is reported; the others of its symbol are merged all the same.  The report and the merged bars
    are each computed once (materialised), then the touched symbols' files are
    replaced in the bar store and the latest signals are appended through the
    signal table.  Rerunning gives the same stored bars.
    """
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    run = responses.where(F.col("batch_id") == DAILY_BATCH_ID)
    report = incremental.update_report(price_files, run, universe, DAILY_BATCH_ID).checkpoint()
    incoming = incremental.incoming_bars(run, universe).checkpoint()
    merged = incremental.merge_bars(price_files, incoming, universe).checkpoint()
    touched = incoming.select("symbol").distinct()
    storage.write_symbol_csv(merged.join(touched, "symbol", "left_semi"), store_root(spark, "bars"))
    # Untouched symbols keep their stored lines, repeated times included; signals need one bar per time.
    untouched = stored_bars(price_files).join(touched, "symbol", "left_anti").select("symbol", "ts", *BAR_VALUES)
    current = untouched.unionByName(merged.join(touched, "symbol", "left_semi").select("symbol", "ts", *BAR_VALUES))
    _publish(spark, publish.publish_latest(current, universe, RUN_AS_OF), universe)
    return report


def seed_update_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cycle over one bar store; per listed symbol, what each step did.

    The store starts with the stored files.  Two trailing years of vendor history replace
    the bars of symbols that have any, the landed responses are merged into what is then
    stored, the latest signals are appended to the signal table, and the store is
    registered in the catalog.  Each step reads the files that the one before wrote.
    """
    history_rows, price_files, responses, universe = _tables(
        spark, data_dir, "vendor_history", "price_files", "candle_responses", "universe"
    )
    store = store_root(spark, "bars")
    storage.write_symbol_csv(stored_bars(price_files), store)
    downloads = vendor.flatten_headers(history_rows)
    seeded = backfill.in_period(backfill.backfill_bars(downloads, universe), RUN_AS_OF).checkpoint()
    storage.write_symbol_csv(seeded, store)
    incoming = incremental.incoming_bars(responses, universe)
    # Materialised, as it replaces the files that it is read from.
    storage.write_symbol_csv(incremental.updated_bars(storage.read_symbol_csv(spark, store), incoming).checkpoint(), store)
    current = storage.read_symbol_csv(spark, store)
    rows, report = _publish(spark, publish.publish_latest(current, universe, RUN_AS_OF), universe)
    catalog.register_bar_store(spark, STORE_NAMESPACE, store)
    backfilled = seeded.groupBy("symbol").agg(F.count(F.lit(1)).alias("backfilled"))
    bars = current.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    return (
        report.join(backfilled, "symbol", "left")
        .join(bars, "symbol", "left")
        .join(rows, "symbol", "left")
        .select(
            "symbol", "backfilled", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
            "ts", "close", "sma_s", "sma_l", "direction", "status",
        )
    )
