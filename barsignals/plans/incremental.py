"""Keeping the bar table current: what to request, and how landed bars merge in.

The merge rule: for a symbol that received bars, one bar per ``ts`` survives, the
incoming bar with the largest ``(batch_id, response_id, pos)`` winning over any
stored line, and among stored lines the one with the largest ``line_no``.  A
symbol that received nothing keeps its stored lines exactly as they are.  Incoming
bars without a close are dropped before merging, so they never erase a stored bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import BAR_VALUES, DEFAULTS
from barsignals.functions import asset_class
from barsignals.operators.dedupe import keep_last
from barsignals.plans.bars import stored_bars, valid_stored_lines
from barsignals.sources import payloads
from barsignals.sources.landed import distinct_responses, listed_symbols

MERGE_ORDER = ["_prio", "batch_id", "response_id", "_seq"]


def resolve_aliases(universe: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each configured entry with its provider name; entries without an alias pass through."""
    joined = universe.join(aliases.withColumnRenamed("provider_symbol", "_ps"), "symbol", "left")
    return joined.select("list_pos", "symbol", F.coalesce(F.col("_ps"), F.col("symbol")).alias("provider_symbol"))


def plan_fetch(
    universe: DataFrame,
    price_files: DataFrame,
    aliases: DataFrame,
    as_of: dt.datetime,
    new_symbol_days: int = DEFAULTS.new_symbol_days,
    resolution: str = DEFAULTS.resolution,
) -> DataFrame:
    """One request per listed entry: provider name, asset class, resolution and epoch range.

    The range starts one second after the latest stored bar, or ``new_symbol_days``
    before ``as_of`` for a symbol with none, and ends at ``as_of``.
    """
    to_epoch = int(as_of.timestamp())
    hwm = valid_stored_lines(price_files).groupBy("symbol").agg(F.max("ts").alias("_last"))
    entries = listed_symbols(universe)
    planned = entries.join(hwm, "symbol", "left").join(
        aliases.withColumnRenamed("provider_symbol", "_ps"), "symbol", "left"
    )
    provider = F.coalesce(F.col("_ps"), F.col("symbol"))
    start = F.coalesce(F.unix_seconds(F.col("_last")) + F.lit(1), F.lit(to_epoch - new_symbol_days * 86400))
    return planned.select(
        "symbol",
        provider.alias("provider_symbol"),
        asset_class(provider).alias("asset_class"),
        F.lit(resolution).alias("resolution"),
        start.cast("long").alias("from_epoch"),
        F.lit(to_epoch).cast("long").alias("to_epoch"),
    )


def incoming_bars(candle_responses: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """Decoded bars with a close (and a time), one response counted once; listed symbols only."""
    bars = payloads.decode(distinct_responses(candle_responses)).where(
        F.col("c").isNotNull() & F.col("ts").isNotNull()
    )
    if universe is not None:
        bars = bars.join(listed_symbols(universe), "symbol", "left_semi")
    return bars


# Order given to the incoming winner of a bar time: above every stored line number.
_INCOMING_RANK = 1 << 62


def _winners(incoming: DataFrame) -> DataFrame:
    """The incoming bar that stays of each ``(symbol, ts)``, with the run and response it came from."""
    placed = incoming.withColumn("_seq", F.col("pos").cast("long"))
    return keep_last(placed, ["symbol", "ts"], ["batch_id", "response_id", "_seq"], list(BAR_VALUES))


def upsert_bars(price_files: DataFrame, candle_responses: DataFrame, universe: DataFrame) -> DataFrame:
    """The stored bars of listed symbols after merging every decodable response."""
    return merge_bars(price_files, incoming_bars(candle_responses, universe), universe)


def merge_bars(price_files: DataFrame, incoming: DataFrame, universe: DataFrame) -> DataFrame:
    """The stored bars of listed symbols after merging ``incoming`` ones (as from ``incoming_bars``).

    Incoming bars (few) are first reduced to one winner per ``(symbol, ts)``.  Then
    one aggregation over the stored lines does both cases with a single ``long``
    order, which Spark aggregates by hash: lines of symbols that received nothing
    are grouped by their own line number (so each passes through unchanged,
    repeated times included); lines of touched symbols and the incoming winner are
    grouped by time, the incoming winner ranking above every line.
    """
    listed = listed_symbols(universe)
    lines = valid_stored_lines(price_files).join(listed, "symbol", "left_semi")
    winners = _winners(incoming)
    touched = winners.select("symbol").distinct().withColumn("_touched", F.lit(True))
    stored_part = lines.join(touched, "symbol", "left").select(
        "symbol", "ts", *BAR_VALUES,
        F.when(F.col("_touched"), F.lit(0).cast("long")).otherwise(F.col("line_no")).alias("_k"),
        F.col("line_no").alias("_ord"),
    )
    incoming_part = winners.select(
        "symbol", "ts", *BAR_VALUES, F.lit(0).cast("long").alias("_k"), F.lit(_INCOMING_RANK).cast("long").alias("_ord")
    )
    merged = keep_last(stored_part.unionByName(incoming_part), ["symbol", "ts", "_k"], ["_ord"], list(BAR_VALUES))
    return merged.select("symbol", "ts", *BAR_VALUES)


def updated_bars(bars: DataFrame, incoming: DataFrame) -> DataFrame:
    """All bars of the symbols that ``incoming`` touches, after merging it into ``bars`` (one for each time)."""
    winners = _winners(incoming).select("symbol", "ts", *BAR_VALUES, F.lit(1).alias("_ord"))
    stored = bars.join(winners.select("symbol").distinct(), "symbol", "left_semi").withColumn("_ord", F.lit(0))
    return keep_last(stored.unionByName(winners), ["symbol", "ts"], ["_ord"], list(BAR_VALUES)).select("symbol", "ts", *BAR_VALUES)


def update_report(
    price_files: DataFrame, candle_responses: DataFrame, universe: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Per listed entry and update run: bars ``added`` and ``kept``, or ``failed``.

    Runs apply in increasing ``batch_id`` order.  A run in which any response of the
    symbol fails changes nothing for it (``added``/``kept`` null).  A run without a
    bar with a close keeps the rows as they were.  Otherwise ``kept`` is the number
    of distinct bar times after merging and ``added`` the change, negative when
    repeated stored times collapse.  With ``batch_id`` only that run is applied, to
    the stored bars as they are.
    """
    listed = listed_symbols(universe)
    responses = distinct_responses(candle_responses).join(listed, "symbol", "left_semi")
    if batch_id is not None:
        responses = responses.where(F.col("batch_id") == batch_id)
    # One row per bar with a close of each response (or one empty row for a response
    # without such bars), carrying whether the response failed.  Every run-level fact
    # below comes from this one frame, so each payload is parsed once.
    classified = payloads.classify(responses)
    timed = F.arrays_zip(F.col("_p.t").alias("t"), F.col("_p.c").alias("c"))
    with_close = F.when(
        F.col("outcome") == payloads.BARS, F.filter(timed, lambda b: b["t"].isNotNull() & b["c"].isNotNull())
    )
    events = classified.select(
        "symbol",
        "batch_id",
        (F.col("outcome") == payloads.FAILED).alias("_failed"),
        F.explode_outer(with_close).alias("_b"),
    ).select("symbol", "batch_id", "_failed", F.timestamp_seconds(F.col("_b.t")).alias("ts"))
    # A run fails for a symbol when any of its responses does; its bars then do not apply.
    run = Window.partitionBy("symbol", "batch_id")
    events = events.withColumn("failed", F.max("_failed").over(run))
    runs = events.groupBy("symbol", "batch_id").agg(
        F.first("failed").alias("failed"),
        F.max(F.col("ts").isNotNull() & ~F.col("failed")).alias("_applied"),
    )
    run_bars = events.where(F.col("ts").isNotNull() & ~F.col("failed")).select("symbol", "ts", "batch_id")
    # Stored lines per bar time, from one scan: both the raw line count and the
    # distinct stored times come from it (Spark reuses its exchange).
    stored = (
        valid_stored_lines(price_files)
        .join(listed, "symbol", "left_semi")
        .groupBy("symbol", "ts")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    raw = stored.groupBy("symbol").agg(F.sum("_lines").alias("_raw"))
    # The run in which each bar time first appears; stored times count as run 0.
    first_seen = (
        stored.select("symbol", "ts", F.lit(0).cast("long").alias("batch_id"))
        .unionByName(run_bars.select("symbol", "ts", "batch_id"))
        .groupBy("symbol", "ts")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("symbol", "batch_id")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    # One row per symbol and run (plus run 0, the stored state); small: symbols x runs.
    steps = (
        runs.unionByName(
            first_seen.where(F.col("batch_id") == 0).select(
                "symbol", "batch_id", F.lit(False).alias("failed"), F.lit(False).alias("_applied")
            ),
            allowMissingColumns=False,
        )
        .join(first_seen, ["symbol", "batch_id"], "left")
        .join(raw, "symbol", "left")
    )
    w = Window.partitionBy("symbol").orderBy("batch_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct_after = F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(upto)
    any_applied = F.max(F.coalesce(F.col("_applied"), F.lit(False))).over(upto)
    raw_rows = F.coalesce(F.col("_raw"), F.lit(0))
    steps = steps.withColumn("_after", F.when(any_applied, distinct_after).otherwise(raw_rows))
    steps = steps.withColumn("_before", F.coalesce(F.lag("_after").over(w), raw_rows))
    report = steps.where(F.col("batch_id") > 0)
    kept = (
        F.when(F.col("failed"), F.lit(None))
        .when(F.coalesce(F.col("_applied"), F.lit(False)), F.col("_after"))
        .otherwise(F.col("_before"))
    )
    added = F.when(F.col("failed"), F.lit(None)).otherwise(kept - F.col("_before"))
    return report.select(
        "symbol",
        "batch_id",
        added.cast("long").alias("added"),
        kept.cast("long").alias("kept"),
        F.col("failed"),
    )


def recompute_scope(price_files: DataFrame, candle_responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Per listed symbol, the earliest bar time whose bar the merge adds or changes, and how many.

    Only times with an incoming bar can change, so those alone are compared with the stored bars.
    """
    after = _winners(incoming_bars(candle_responses, universe))
    cmp = after.alias("a").join(stored_bars(price_files).alias("b"), ["symbol", "ts"], "left")
    changed = F.col("b.ts").isNull()
    for v in BAR_VALUES:
        changed = changed | ~F.col(f"a.{v}").eqNullSafe(F.col(f"b.{v}"))
    return (
        cmp.where(changed)
        .groupBy("symbol")
        .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("changed"))
    )


def bar_corrections(price_files: DataFrame, candle_responses: DataFrame, universe: DataFrame) -> DataFrame:
    """Stored bars that an incoming bar overwrites with a different close."""
    stored = stored_bars(price_files).join(listed_symbols(universe), "symbol", "left_semi")
    winners = _winners(incoming_bars(candle_responses, universe))
    pairs = winners.alias("n").join(stored.alias("s"), ["symbol", "ts"])
    return pairs.where(~F.col("n.c").eqNullSafe(F.col("s.c"))).select(
        "symbol",
        "ts",
        F.col("s.c").alias("old_close"),
        F.col("n.c").alias("new_close"),
        F.col("n.batch_id").alias("batch_id"),
        F.col("n.response_id").alias("response_id"),
    )
