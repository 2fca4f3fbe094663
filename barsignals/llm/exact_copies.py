"""Exact duplicates by merging sorted runs of text digests.

Every text is reduced to a digest.  Each task sorts the digests of its part of the input and folds
equal neighbours into one entry, with the identifier that stays and the number of rows: a sorted
run.  In each round, ``FAN_IN`` neighbouring runs of the same digest range are merged into one, and
the range is cut finer by as much, so that each round has as many runs as the one before and no
task ever holds more than its share.  After the last round each run holds all there is to know
about its range of digests.  Every entry is checked on the way: equal digests must come from
texts of equal length and equal second hash, else they count as different texts.

Texts are equal when they are identical after lower-casing A to Z; null counts as empty.  Rows
that share an identifier count as rows of their own and stay or go together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs that meet in one round, and rounds; the input starts as FAN_IN ** ROUNDS runs.
FAN_IN = 16
ROUNDS = 2


def normalised(text: str | Column) -> Column:
    """The text with A to Z lower-cased and all else as it is; null becomes empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the text's SHA-256 ``digest``, byte ``size`` and second hash ``proof`` of each row."""
    own = docs.select(F.col(key).alias("id"), normalised(text).alias("t"))
    return own.select("id", F.unhex(F.sha2("t", 256)).alias("digest"), F.octet_length("t").alias("size"), F.xxhash64("t").alias("proof"))


def merge_runs(runs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row for each distinct text of ``digests``: ``keep_id`` and ``group_size``."""
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    text = ["digest", "size", "proof"]
    start = FAN_IN**ROUNDS
    merged = runs.select(*text, (F.spark_partition_id() % start).alias("run"), F.struct("id").alias("keep"), F.lit(1).cast("long").alias("n"))
    # The digest's range within a round: its first ROUNDS hexadecimal digits, one more in each round.
    for done in range(1, ROUNDS + 1):
        span = F.substring(F.hex("digest"), 1, done)
        merged = (
            merged.groupBy(span.alias("span"), F.floor(F.col("run") / FAN_IN).alias("run"), *text)
            # Spark has no hash table for the least or greatest struct: it sorts both sides of the exchange and merges neighbours.
            .agg(chosen("keep").alias("keep"), F.sum("n").alias("n"))
            .drop("span")
        )
    return merged.select(*text, F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"))


def mark_copies(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``keep_id`` (the identifier that stays of its equals), ``group_size``, ``kept`` and ``text_sha256``."""
    rows = digests(docs, key, text)
    # Only groups of two and more are joined back: all other rows stay as they are.
    groups = merge_runs(rows, keep).where("group_size > 1")
    joined = rows.join(groups, ["digest", "size", "proof"], "left")
    keep_id = F.coalesce("keep_id", "id")
    return joined.select(
        F.col("id").alias(key),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
