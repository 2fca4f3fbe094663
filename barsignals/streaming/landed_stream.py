"""Continuous decode, merge and publish of provider responses as they land.

Responses are read with Structured Streaming from a folder that landed Parquet
files are added to (oldest file first).  Each micro-batch is handled in
``foreachBatch``:

1. decode: decodable responses become bar rows, failing ones go to a quarantine
   table; both are written to a folder named after the micro-batch id with
   overwrite, so a micro-batch replayed after a restart replaces its own output
   instead of adding to it;
2. merge: the touched symbols' stored bars are merged with the new bars and written
   to the store as those symbols' next version; readers see each symbol's newest one.
   A version is a few files whatever the number of symbols.  The store keeps each bar's merge order
   (origin, batch_id, response_id, position), so a late response from an older
   run cannot override a newer bar, and replaying a micro-batch is harmless.  Merged
   bars are kept in ``<store>-rewrites`` for each micro-batch, so that a stop amid
   the rewrite loses none; folders of finished micro-batches may be deleted;
3. publish: touched symbols' latest signals are appended to the signal log unless
   the log already holds that symbol and bar time.

Progress is checkpointed by Spark in the given checkpoint folder; a restarted
query resumes after the last committed micro-batch.  Row windows are not allowed
on streaming DataFrames, so all windowed work happens on the static DataFrame of
each micro-batch.  A response re-landed in a later micro-batch changes nothing: the
merge order makes a second copy a no-op.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES, DEFAULTS
from barsignals.plans.bars import valid_stored_lines
from barsignals.plans.incremental import MERGE_ORDER
from barsignals.plans.publish import latest_signals, skip_existing, with_partition_day
from barsignals.session import checkpoint_root
from barsignals.sources import payloads, storage
from barsignals.sources.landed import listed_symbols

RESPONSE_SCHEMA = (
    "response_id bigint, symbol string, batch_id bigint, fetched_at timestamp, "
    "from_epoch bigint, to_epoch bigint, payload string, error string"
)
STORE_COLUMNS = ["symbol", "ts", *BAR_VALUES, *MERGE_ORDER]
STORE_SCHEMA = (
    "ts timestamp, o double, h double, l double, c double, v double, _prio int, "
    "batch_id bigint, response_id bigint, _seq bigint, symbol string"
)
# The store's partition column.
VERSION = "version"


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming deployment keeps its state and outputs."""

    landing: str
    checkpoint: str
    decoded: str
    quarantine: str
    store: str
    signal_log: str


def read_landed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of responses, however late and in whatever order they land.

    The stream keeps no state: a response landed twice passes twice, and what is made
    of it absorbs the copy (the merge by its order, the decoded rows when they are read).
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _decode_batch(batch: DataFrame, epoch: int, folders: StreamFolders) -> None:
    unique = batch.dropDuplicates(["response_id"])
    payloads.decode(unique).write.mode("overwrite").parquet(f"{folders.decoded}/epoch={epoch}")
    payloads.failures(unique).write.mode("overwrite").parquet(f"{folders.quarantine}/epoch={epoch}")


def seed_store(price_files: DataFrame, universe: DataFrame, store: str) -> None:
    """Start a bar store from the stored lines of listed symbols (repeated times kept)."""
    lines = valid_stored_lines(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    seeded = lines.select(
        "symbol", "ts", *BAR_VALUES,
        F.lit(0).alias("_prio"), F.lit(0).cast("long").alias("batch_id"),
        F.lit(0).cast("long").alias("response_id"), F.col("line_no").alias("_seq"),
    )
    _write_version(seeded, store, 0, "overwrite")


def _write_version(bars: DataFrame, store: str, version: int, mode: str) -> None:
    """Write all bars of some symbols; a symbol's are in one file, so a stop leaves all of them or none."""
    bars.repartition("symbol").withColumn(VERSION, F.lit(version)).write.mode(mode).partitionBy(VERSION).parquet(store)


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{STORE_SCHEMA}, {VERSION} int").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of each symbol's bars in the store, with their merge-order columns."""
    every = _versions(spark, store)
    newest = every.groupBy("symbol").agg(F.max(VERSION).alias(VERSION))
    return every.join(newest, ["symbol", VERSION], "left_semi").select(*STORE_COLUMNS)


def store_bars(spark: SparkSession, store: str) -> DataFrame:
    """The bars a reader sees: ``symbol, ts, o, h, l, c, v``."""
    return read_store(spark, store).select("symbol", "ts", *BAR_VALUES)


def _last_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and time, the last in merge order; comparing whole rows once is cheaper than once for each value."""
    last = F.max(F.struct(*MERGE_ORDER, *BAR_VALUES)).alias("last")
    return bars.groupBy("symbol", "ts").agg(last).select("symbol", "ts", "last.*").select(*STORE_COLUMNS)


def _current_bars(spark: SparkSession, store: str) -> DataFrame:
    """One bar per symbol and time, the last stored line of a repeated time winning."""
    return _last_bars(read_store(spark, store)).select("symbol", "ts", *BAR_VALUES)


def _merge_batch(spark: SparkSession, batch: DataFrame, epoch: int, universe: DataFrame, store: str) -> DataFrame | None:
    """Merge a micro-batch into the store; return the touched symbols (or None).

    The merged bars are first written beside the store.  When the micro-batch is
    replayed after a stop, what earlier attempts wrote is merged in again.
    """
    incoming = (
        payloads.decode(batch.dropDuplicates(["response_id"]))
        .where(F.col("c").isNotNull() & F.col("ts").isNotNull())
        .join(listed_symbols(universe), "symbol", "left_semi")
        .select(
            "symbol", "ts", *BAR_VALUES,
            F.lit(1).alias("_prio"), "batch_id", "response_id", F.col("pos").cast("long").alias("_seq"),
        )
    )
    # Materialise the (small) set of new bars before the store is rewritten.
    incoming = incoming.checkpoint()
    touched = incoming.select("symbol").distinct()
    if touched.isEmpty():
        return None
    rewrites = f"{store}-rewrites/epoch-{epoch}"
    spark.createDataFrame([], STORE_SCHEMA).write.mode("overwrite").parquet(f"{rewrites}/start")
    earlier = spark.read.schema(STORE_SCHEMA).option("recursiveFileLookup", True).parquet(rewrites)
    current = read_store(spark, store).unionByName(earlier).join(touched, "symbol", "left_semi")
    merged = _last_bars(current.unionByName(incoming))
    attempt = f"{rewrites}/{uuid.uuid4().hex}"
    merged.write.parquet(attempt)
    last = _versions(spark, store).agg(F.max(VERSION)).first()[0]
    _write_version(spark.read.schema(STORE_SCHEMA).parquet(attempt), store, (last or 0) + 1, "append")
    return touched


def _publish(spark: SparkSession, symbols: DataFrame, folders: StreamFolders, as_of) -> None:
    bars = _current_bars(spark, folders.store).join(symbols, "symbol", "left_semi")
    stamp = F.coalesce(F.lit(as_of).cast("timestamp"), F.current_timestamp())
    rows = latest_signals(bars, None).withColumn("ingested_at", stamp)
    log = storage.read_signal_log(spark, folders.signal_log)
    # Materialise before appending: the rows are defined against the log as it was.
    rows = with_partition_day(skip_existing(rows, log)).checkpoint()
    storage.append_signals(rows, folders.signal_log)


def run_stream(
    spark: SparkSession,
    folders: StreamFolders,
    universe: DataFrame,
    decode: bool = True,
    merge: bool = True,
    publish: bool = True,
    files_per_trigger: int | None = 1,
    as_of=None,
) -> None:
    """Process everything that has landed (``availableNow``) and stop.

    Call again after more files land, or after a stop: the checkpoint makes it
    resume where it left off.
    """
    checkpoint_root(spark)
    if publish:
        storage.create_signal_log(spark, folders.signal_log)
    stream = read_landed(spark, folders.landing, files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        if decode:
            _decode_batch(batch, epoch, folders)
        if merge:
            touched = _merge_batch(spark, batch, epoch, universe, folders.store)
            if publish and touched is not None:
                _publish(spark, touched, folders, as_of)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def publish_all(spark: SparkSession, universe: DataFrame, folders: StreamFolders, as_of=None) -> None:
    """Publish the latest signal of every listed symbol in the store (skipping logged ones)."""
    checkpoint_root(spark)
    storage.create_signal_log(spark, folders.signal_log)
    _publish(spark, listed_symbols(universe), folders, as_of)


def decoded_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Decoded bars written so far; a response landed twice counts once, and replays overwrite."""
    return spark.read.parquet(folders.decoded).drop("epoch").dropDuplicates(["response_id", "pos"])


def latest_published(spark: SparkSession, folders: StreamFolders, universe: DataFrame) -> DataFrame:
    """Each listed symbol's signal for its newest merged bar."""
    bars = _current_bars(spark, folders.store).join(listed_symbols(universe), "symbol", "left_semi")
    return latest_signals(bars, None, DEFAULTS.publish_lookback).drop("ingested_at")
