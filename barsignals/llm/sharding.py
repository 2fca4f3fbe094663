"""A uniform random shuffle of rows into shards of exact sizes.

How many rows each block of the input gives to each shard is drawn first, from the multivariate
hypergeometric law that a uniform shuffle of all rows would follow.  Then each block permutes its
rows and deals them out by those counts, and each shard permutes what it has received.  Blocks and
permutations depend on a hash of the row's key and the seed, so a task that runs again deals out
the same rows.

Shards' row counts differ by one at most.  Rows with equal keys are dealt out one by one like any
other rows; a null key is a key like any other.  With fewer rows than shards the last shards stay
empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows in a block, about: what one task permutes at a time.
BLOCK_ROWS = 250_000
MIN_BLOCKS = 64


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block (first index) sends to each shard, drawn exactly; the sums are fixed."""
    total, random = sum(rows), np.random.default_rng(seed)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = np.zeros((len(rows), shards), np.int64)
    for block, count in enumerate(rows):
        left, beyond = count, int(room.sum())
        for shard in range(shards):
            beyond -= int(room[shard])
            # NumPy draws from populations below a billion; a larger one is halved until it fits.
            matrix[block, shard] = taken = _hypergeometric(random, int(room[shard]), beyond, left)
            left -= taken
        room -= matrix[block]
    return matrix


def _hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    if not good or not draws:
        return 0
    if not bad:
        return min(good, draws)
    if max(good, bad) < 10**9:
        return int(random.hypergeometric(good, bad, draws))
    half_good, half_bad = good // 2, bad // 2
    # Draws that fall on the first half of all rows; for so many rows the normal law is exact to a row in billions.
    total, half = good + bad, half_good + half_bad
    mean, share = draws * half / total, half / total
    spread = (draws * share * (1 - share) * (total - draws) / max(total - 1, 1)) ** 0.5
    first = int(np.clip(round(random.normal(mean, spread)), max(0, draws - (total - half)), min(draws, half)))
    return _hypergeometric(random, half_good, half_bad, first) + _hypergeometric(random, good - half_good, bad - half_bad, draws - first)


def shuffle_into_shards(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place within it, from 0 without gaps.

    All the columns of ``rows`` travel along; give it what the shards need and no more.
    """
    spark = rows.sparkSession
    hashed = lambda step: F.xxhash64(F.lit(seed), F.lit(step), F.col(key))
    total = rows.select(key).count()
    blocks = max(MIN_BLOCKS, -(-total // BLOCK_ROWS))
    block = F.pmod(hashed("block"), F.lit(blocks)).cast("int")
    counts = dict(rows.groupBy(block.alias("b")).count().collect())
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    # One row of ``shards`` numbers for each block: small, and bounded by the number of blocks.
    bounds = spark.createDataFrame([(b, row.cumsum().tolist()) for b, row in enumerate(matrix)], "_block int, _bounds array<bigint>")

    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    by_block = Window.partitionBy("_block").orderBy("_first", "_second")
    dealt = (
        rows.select(own, block.alias("_block"), hashed("first").alias("_first"), hashed("second").alias("_second"))
        .withColumn("_place", F.row_number().over(by_block))
        .join(F.broadcast(bounds), "_block")
        .select("_row", "_second", F.size(F.filter("_bounds", lambda end: end < F.col("_place"))).alias("shard"))
    )
    # A shard is permuted in pieces, by ranges of a second hash, so that it need not fit one task.
    pieces = max(1, -(-total // shards // BLOCK_ROWS))
    piece = F.floor((F.col("_second") / 2.0**64 + 0.5) * pieces).cast("int")
    dealt = dealt.withColumn("_piece", piece)
    sizes = dealt.groupBy("shard", "_piece").count()
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")) if pieces > 1 else None
    by_piece = Window.partitionBy("shard", "_piece").orderBy("_second")
    placed = dealt.withColumn("_slot", F.row_number().over(by_piece) - 1)
    placed = placed.join(starts, ["shard", "_piece"]) if starts else placed.withColumn("_start", F.lit(0))
    return placed.select("_row.*", "shard", (F.col("_start") + F.col("_slot")).cast("long").alias("slot"))
