"""Ready-made jobs that keep stored results current: signal history, bar files, published signals and volume profiles.

Each takes ``(spark, data_dir)`` like those in ``barsignals.jobs``, writes to the store folder and returns a DataFrame.
Running a job again with the same store folder and data leaves the same results there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.jobs import STORE_NAMESPACE
from barsignals.operators.signals import PARTIAL, add_crossover
from barsignals.plans import backfill, catalog, followed, incremental, publish, refresh, upkeep
from barsignals.plans.bars import bar_split, stored_bars
from barsignals.session import job_folder, store_root, use_utc
from barsignals.sources import raw_csv, storage
from barsignals.sources.landed import listed_symbols, read_table
from barsignals.sources.versioned import VersionedBars


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    # Sets the checkpoint folder where none is set yet.
    job_folder(spark, "checkpoints")
    return [read_table(spark, data_dir, name) for name in names]


def refresh_signal_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the warm-up signal history that each update run adds or changes.

    The history is stored by run and readable as ``barsignals_store.signal_history``: the rows of the stored
    bars, overlaid by those of the runs.  Rows that no run touches are written once.
    """
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    stored = stored_bars(price_files)
    root = store_root(spark, "signal-history")
    first = add_crossover(stored, warmup=PARTIAL, split=bar_split(price_files)).withColumn("batch_id", F.lit(refresh.STORED).cast("long"))
    catalog.write_signal_history(first.withColumn("change", F.lit("new")), root)
    catalog.write_signal_history(refresh.signal_changes(stored, incremental.incoming_bars(responses, universe)), root)
    rows = catalog.register_signal_history(spark, STORE_NAMESPACE, root).where(F.col("batch_id") > refresh.STORED)
    return rows.select("symbol", "batch_id", "ts", "change", *BAR_VALUES, *refresh.SIGNAL_VALUES)


def publish_every_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed symbol's latest signal after each update run, from the bars known by then; appended to the signal log."""
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    stored = stored_bars(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    latest = refresh.latest_signals_by_run(stored, incremental.incoming_bars(responses, universe))
    # One number for each update run.
    runs = responses.groupBy("batch_id").agg(F.max("fetched_at").alias("ingested_at"))
    published = refresh.repeat_until_next(latest, sorted(r.batch_id for r in runs.select("batch_id").collect())).checkpoint()
    storage.append_signals(publish.with_partition_day(published.join(runs, "batch_id").drop("batch_id")), job_folder(spark, "signal-log"))
    return published.select("symbol", "batch_id", "ts", "close", *refresh.SIGNAL_VALUES, "direction")


def guarded_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed response as a write to its symbol's file: accepted, or refused because the file had changed since it was read.

    What the accepted writes leave is committed to the versioned bar store.
    """
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    incoming = incremental.incoming_bars(responses, universe).checkpoint()
    report = upkeep.guarded_updates(price_files, responses, universe, incoming).checkpoint()
    store = VersionedBars(spark, store_root(spark, "versioned-bars"))
    read_at = store.latest()
    # Writes to a file are merged in the order in which they were accepted.
    accepted = report.where("accepted").select("response_id", F.col("version").alias("batch_id"))
    stored = stored_bars(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    store.replace(incremental.updated_bars(stored, incoming.drop("batch_id").join(accepted, "response_id")), read_at)
    return report


def damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of raw bar files that can't be read as a bar, with the reason; kept in a quarantine table."""
    (csv_lines,) = _tables(spark, data_dir, "csv_lines")
    root = store_root(spark, "damaged-lines")
    found = raw_csv.damaged_lines(csv_lines)
    found.write.mode("overwrite").parquet(root)
    return spark.read.schema(found.schema).parquet(root)


def raw_files_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full crossover history of the bars that can be read from raw files; damaged lines go to the quarantine table."""
    damaged_lines(spark, data_dir)
    (csv_lines,) = _tables(spark, data_dir, "csv_lines")
    # Materialised, as long series are looked for before the averages are taken.
    return add_crossover(raw_csv.readable_bars(csv_lines).checkpoint())


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed symbol's number of volumes, the largest, the median and the 95th percentile, as one JSON document each.

    A digest of each run's volumes is stored, so a new run is taken in from its own bars alone.
    """
    price_files, responses, universe = _tables(spark, data_dir, "price_files", "candle_responses", "universe")
    root = store_root(spark, "volume-digests")
    digests = upkeep.volume_digests(price_files, incremental.incoming_bars(responses, universe), universe)
    digests.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root)
    profile = upkeep.volume_profile(spark.read.schema(digests.schema).parquet(root)).checkpoint()
    storage.write_summaries(profile, store_root(spark, "volume-profiles"))
    return profile


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars for the holes of the stored history, merged into the files of the symbols that gain any."""
    price_files, vendor_history, universe = _tables(spark, data_dir, "price_files", "vendor_history", "universe")
    stored = stored_bars(price_files)
    found = upkeep.gap_fillers(stored, backfill.backfill_bars(vendor_history, universe)).checkpoint()
    kept = stored.join(found.select("symbol").distinct(), "symbol", "left_semi").join(found, ["symbol", "ts"], "left_anti")
    storage.write_symbol_csv(kept.select("symbol", "ts", *BAR_VALUES).union(found.select("symbol", "ts", *BAR_VALUES)), store_root(spark, "bars"))
    return found


def follow_published_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of a reader who follows the signal log, each at the first close after a signal appeared."""
    signal_log, price_files = _tables(spark, data_dir, "signal_log", "price_files")
    return followed.follow_published_signals(signal_log, stored_bars(price_files))
