"""Guarded writes, volume profiles that merge, and holes filled from a second source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES
from barsignals.plans.bars import valid_stored_lines
from barsignals.sources.landed import distinct_responses, listed_symbols

# Size of the quantile sketches: ranks are off by about 0.3 % of the values at most.
SKETCH_SIZE = 1024


def guarded_updates(price_files: DataFrame, responses: DataFrame, universe: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every response with bars as a write to its symbol's file, refused if the file has changed since it was read.

    A writer read the file at ``to_epoch`` and writes at ``fetched_at``.  ``version`` counts the accepted writes to the
    file, ``bars`` its distinct bar times, both as they are after the write.
    """
    writes = distinct_responses(responses).join(incoming.select("response_id").distinct(), "response_id", "left_semi")
    writes = writes.select("symbol", "batch_id", "response_id", F.unix_micros("fetched_at").alias("at"), (F.col("to_epoch") * 1_000_000).alias("read_at"))
    # One small record for each write to a file, in order; each is judged by the last accepted one before it.
    in_order = F.sort_array(F.collect_list(F.struct("at", "response_id", "read_at", "batch_id")))
    start = F.struct(F.lit(None).cast("long").alias("last"), F.array().cast("array<boolean>").alias("accepted"))

    def judge(state, write):
        accepted = state["last"].isNull() | (state["last"] <= write["read_at"])
        return F.struct(F.when(accepted, write["at"]).otherwise(state["last"]).alias("last"), F.concat(state["accepted"], F.array(accepted)).alias("accepted"))

    files = writes.groupBy("symbol").agg(in_order.alias("writes"))
    judged = files.select("symbol", F.posexplode(F.arrays_zip("writes", F.aggregate("writes", start, judge)["accepted"].alias("accepted"))).alias("place", "w"))
    judged = judged.select("symbol", "place", "w.writes.batch_id", "w.writes.response_id", "w.accepted")

    # A bar time counts from the first accepted write that has it; stored ones are there from the start.
    stored = valid_stored_lines(price_files).join(listed_symbols(universe), "symbol", "left_semi").select("symbol", "ts", F.lit(-1).alias("place"))
    merged = incoming.select("response_id", "ts").join(judged.where("accepted"), "response_id").select("symbol", "ts", "place")
    added = stored.union(merged).groupBy("symbol", "ts").agg(F.min("place").alias("place")).groupBy("symbol", "place").agg(F.count("*").alias("added"))
    upto = Window.partitionBy("symbol").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = judged.join(added, ["symbol", "place"], "full").select(
        "*", F.sum(F.coalesce("added", F.lit(0))).over(upto).alias("bars"), F.count_if("accepted").over(upto).alias("version")
    )
    return counted.where("response_id is not null").select("response_id", "symbol", "batch_id", "accepted", "version", "bars")


def volume_digests(price_files: DataFrame, incoming: DataFrame, universe: DataFrame) -> DataFrame:
    """Per listed symbol and update run (0: the stored lines), number, maximum and quantile sketch of the volumes that came with it."""
    stored = valid_stored_lines(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    values = stored.select("symbol", F.lit(0).cast("long").alias("batch_id"), "v").union(incoming.select("symbol", "batch_id", "v"))
    sketch = F.kll_sketch_agg_double("v", F.lit(SKETCH_SIZE))
    return values.where("v is not null").groupBy("symbol", "batch_id").agg(F.count("v").alias("n"), F.max("v").alias("v_max"), sketch.alias("sketch"))


def volume_profile(digests: DataFrame) -> DataFrame:
    """Per symbol, the figures of all its digests together: ``n`` and ``v_max`` exact, ``p50`` and ``p95`` approximate."""
    merged = digests.groupBy("symbol").agg(F.sum("n").alias("n"), F.max("v_max").alias("v_max"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.select("symbol", "n", "v_max", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


def gap_fillers(bars: DataFrame, other: DataFrame) -> DataFrame:
    """Bars of ``other`` for times within a symbol's series at which ``bars`` has none (``missing``) or no close (``no_close``)."""
    span = bars.groupBy("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    stored = bars.select("symbol", "ts", F.lit(True).alias("stored"), F.col("c").alias("stored_close"))
    found = other.join(span, "symbol").where("ts between first_ts and last_ts").join(stored, ["symbol", "ts"], "left").where("stored_close is null")
    return found.select("symbol", "ts", F.when(F.col("stored"), "no_close").otherwise("missing").alias("reason"), *BAR_VALUES)
