"""Row-window computations over per-symbol series, with hot series split across tasks.

A window ``PARTITION BY symbol ORDER BY ts`` runs each symbol's whole series in one
task.  That is right for daily bars, but one symbol of tick-like bars can hold a
large share of all rows.  Such a *hot* series is cut into time chunks that are
processed in parallel.  A row window that looks back ``k`` rows needs, at the start
of each chunk, the ``k`` rows that precede it; those context rows are gathered
exactly (they may span several earlier chunks) and removed after the windows run.

Hot series are found by counting rows per key.  Only keys above a row threshold are
collected, and at most ``max_hot`` of them, so the driver-side list and the
broadcast chunk-width table have a fixed size bound.  Keys beyond that bound still
run correctly, just in one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.config import DEFAULTS

CHUNK = "_chunk"
IS_CONTEXT = "_is_context"


@dataclass(frozen=True)
class SplitPolicy:
    """When and how finely to split a hot series.

    ``hot`` may carry an already known list of ``(key, chunk width in
    microseconds)``; otherwise the keys are found by counting the input.
    """

    hot_rows: int = DEFAULTS.hot_series_rows
    max_hot: int = DEFAULTS.max_hot_series
    chunk_rows: int = DEFAULTS.chunk_rows
    hot: tuple[tuple[object, int], ...] | None = None


def hot_series_widths(
    df: DataFrame, key: str, time_col: str, policy: SplitPolicy, counted: bool = False
) -> list[tuple[object, int]]:
    """Keys with more than ``policy.hot_rows`` rows and a chunk width in microseconds.

    The width spreads the key's time span over about ``rows / chunk_rows`` chunks.
    A table with fewer rows than the threshold cannot hold a hot key, which a
    metadata-only count settles without reading any column (``counted=True`` when
    the caller has already checked).
    """
    if policy.hot is not None:
        return list(policy.hot)
    if not counted and df.count() <= policy.hot_rows:
        return []
    # Counting comes first and on the key alone, so the time column is only read
    # (and, for raw lines, parsed) for the few keys that turn out to be hot.
    heavy = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > policy.hot_rows)
        .orderBy(F.col("n").desc())
        .limit(policy.max_hot)
        .collect()
    )
    if not heavy:
        return []
    keys = [r[key] for r in heavy]
    named = [k for k in keys if k is not None]
    chosen = F.col(key).isin(named) if named else F.lit(False)
    if len(named) < len(keys):
        chosen = chosen | F.col(key).isNull()
    stats = (
        df.where(chosen)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.unix_micros(F.col(time_col))).alias("lo"),
            F.max(F.unix_micros(F.col(time_col))).alias("hi"),
        )
        .where(F.col("n") > policy.hot_rows)
        .orderBy(F.col("n").desc())
        .limit(policy.max_hot)
    )
    out = []
    for row in stats.collect():
        chunks = max(1, -(-row["n"] // policy.chunk_rows))
        span = max(1, (row["hi"] or 0) - (row["lo"] or 0) + 1)
        out.append((row[key], max(1, -(-span // chunks))))
    return out


def run_windows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    lookback: int,
    compute: Callable[[DataFrame, Sequence[str]], DataFrame],
    hot: Sequence[tuple[object, int]] = (),
) -> DataFrame:
    """Apply ``compute(frame, partition_cols)`` with rows looking back ``lookback`` rows.

    ``compute`` adds its window columns over ``Window.partitionBy(*partition_cols)
    .orderBy(*order)``.  Without hot keys this is one window pass per ``key``.  With
    hot keys, their rows are chunked by time (``order[0]`` must be the timestamp)
    and each chunk is given the ``lookback`` rows before it as context.
    """
    if not hot:
        return compute(df, [key])

    spark = df.sparkSession
    widths = spark.createDataFrame(
        [(k, int(w)) for k, w in hot], f"_wkey {df.schema[key].dataType.simpleString()}, _width long"
    )
    # The width table holds at most max_hot rows, so broadcasting it is bounded.
    # Keys match null-safely: a null key is one series too.
    tagged = (
        df.join(F.broadcast(widths), df[key].eqNullSafe(widths["_wkey"]), "left")
        .withColumn("_hot", F.col("_width").isNotNull())
        .withColumn(
            CHUNK,
            F.when(F.col("_hot"), F.floor(F.unix_micros(F.col(order[0])) / F.col("_width"))).otherwise(F.lit(0)).cast("long"),
        )
        .drop("_width", "_wkey")
    )
    hot_rows = tagged.where(F.col("_hot")).drop("_hot")
    # The last `lookback` rows of every chunk of a hot key.
    desc = Window.partitionBy(key, CHUNK).orderBy(*[F.col(c).desc() for c in order])
    tails = hot_rows.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= lookback).drop("_r")
    # Position of each tail row in its key's sequence of tail rows.
    pos = Window.partitionBy(key).orderBy(*order)
    tails = tails.withColumn("_p", F.row_number().over(pos))
    # q = number of tail rows before a chunk; a chunk takes the tail rows p in (q - lookback, q].
    starts = (
        tails.groupBy(key, CHUNK)
        .agg((F.min("_p") - 1).alias("_q"))
        .where(F.col("_q") >= 1)
        .withColumnRenamed(key, "_skey")
        .withColumnRenamed(CHUNK, "_schunk")
    )
    spread = tails.withColumn("_q", F.explode(F.sequence(F.col("_p"), F.col("_p") + F.lit(lookback - 1)))).drop(CHUNK)
    context = (
        spread.join(starts, spread[key].eqNullSafe(starts["_skey"]) & (spread["_q"] == starts["_q"]), "inner")
        .withColumnRenamed("_schunk", CHUNK)
        .drop("_q", "_p", "_skey")
        .withColumn(IS_CONTEXT, F.lit(True))
    )
    rows = tagged.drop("_hot").withColumn(IS_CONTEXT, F.lit(False))
    combined = rows.unionByName(context.select(*rows.columns))
    out = compute(combined, [key, CHUNK])
    return out.where(~F.col(IS_CONTEXT)).drop(CHUNK, IS_CONTEXT)
