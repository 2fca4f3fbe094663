"""Documents drawn by how much more they look like a target text collection than like the corpus.

Features are runs of one to ``longest`` words, hashed into buckets.  A bucket's gain is the logarithm of
its share among the target's features over its share among the corpus's, one feature added to each bucket
of both.  A document's weight is the mean gain of its features.  With random noise of a Gumbel law added to
the weights, taking the highest scores draws documents without replacement, each with a chance in
proportion to the exponential of its weight.

The corpus is read twice: once to count its buckets, once to weigh its documents.  Only bucket counts,
``buckets`` numbers for each side, reach the driver.  Scores are whole thousandths; as the noise does not
depend on the text, no score is that of more than a few in 10,000 documents, however many are copies.
That makes it safe to rank the documents of each score in one task.

Words are runs of ASCII digits, letters (A to Z lower-cased) and all characters beyond ASCII.  Null and
empty texts have no features and the weight 0.  Rows that share a key have the same noise and are ranked
one by one, in no set order among themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.bytes_text import LOWER, Chunk, chunks
from barsignals.llm.ngram_table import NgramTable, intern
from barsignals.llm.storage import written

# Scores and gains are counted in thousandths.
UNIT = 1000
# Words whose n-grams are interned at a time.
BLOCK_WORDS = 1 << 18

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


@dataclass(frozen=True)
class Features:
    """What a feature is: runs of one to ``longest`` words in ``buckets`` buckets."""

    longest: int = 2
    buckets: int = 10_000


def _spaced_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's words joined by single blanks, where each starts, its length, and each row's first word."""
    lowered = LOWER[chunk.data]
    inside = _WORD[lowered]
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[chunk.offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | breaks[1:-1]
    word_of = np.cumsum(opens)[inside] - 1
    count = int(word_of[-1]) + 1 if len(word_of) else 0
    lengths = np.bincount(word_of, minlength=count).astype(np.int64)
    # Each word before a byte puts one blank before it.
    joined = np.full(len(word_of) + count + 8, 32, np.uint8)
    joined[np.arange(len(word_of)) + word_of] = lowered[inside]
    starts = np.cumsum(lengths + 1) - lengths - 1
    return joined, starts, lengths, np.searchsorted(np.flatnonzero(opens), chunk.offsets)


def _tables(words: tuple[np.ndarray, ...], features: Features) -> Iterator[tuple[NgramTable, np.ndarray]]:
    """Tables of the n-grams of a chunk's ``_spaced_words``, and the row of each occurrence."""
    data, starts, lengths, first = words
    row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for begin in range(0, len(starts), BLOCK_WORDS):
        own, sizes, rows = [], [], []
        for n in range(1, features.longest + 1):
            head = np.arange(begin, min(begin + BLOCK_WORDS, len(starts) - n + 1))
            head = head[row_of[head] == row_of[head + n - 1]]
            own.append(starts[head])
            sizes.append(starts[head + n - 1] + lengths[head + n - 1] - starts[head])
            rows.append(row_of[head])
        yield intern(data, np.concatenate(own), np.concatenate(sizes), features.buckets), np.concatenate(rows)


def bucket_counts(texts: DataFrame, text: str = "text", features: Features = Features()) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                for table, _ in _tables(_spaced_words(chunk), features):
                    np.add.at(total, table.buckets, table.counts)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    found = texts.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(features.buckets, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in whole thousandths, rounded down."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: ((t + 1) * (of_corpus + buckets)) / ((s + 1) * (of_target + buckets))
    return np.array([math.floor(UNIT * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", features: Features = Features()) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features, of every row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                total, count = np.zeros((2, len(chunk)), np.int64)
                words = _spaced_words(chunk)
                for table, row_of in _tables(words, features):
                    of_slots = gains[table.buckets]
                    # Sums of fewer than 2 ** 53 thousandths are exact in doubles.
                    total += np.bincount(row_of, of_slots[table.slots], len(chunk)).astype(np.int64)
                    count += np.bincount(row_of, minlength=len(chunk))
                columns = [np.diff(words[3]), count, total // np.maximum(count, 1)]
                keys = batch.column(0).slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], names=["key", "n_words", "n_features", "weight"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(each, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in whole thousandths that depends on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-UNIT * F.log(-F.log(share)))


def draw(weighed: DataFrame, eligible: Column, percent: int, seed: int, key: str = "doc_id") -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: 1, 2, 3 and so on for the drawn rows, else null.

    Of the N ``eligible`` rows, ``percent`` * N / 100, rounded down, with the highest scores are drawn;
    ties go to the smaller key.
    """
    scored = weighed.select("*", (F.col("weight") + gumbel_noise(F.col(key), seed)).alias("score"), F.coalesce(eligible, F.lit(False)).alias("_may"))
    scored = written(scored, "scored")
    # One row for each score: their number is bounded by the range of gains and noise.
    per_score = scored.where("_may").groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n")).orderBy(F.desc("_score")).collect()
    wanted, places, above = sum(r._n for r in per_score) * percent // 100, [], 0
    for row in per_score:
        if above >= wanted:
            break
        places.append((row._score, above))
        above += row._n
    places = scored.sparkSession.createDataFrame(places, "_score long, _above long")
    placed = scored.join(F.broadcast(places), F.col("_may") & (F.col("score") == F.col("_score")), "left")
    rank = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col(key)))
    chosen = placed.where("_above is not null").withColumn("rank", rank.cast("long"))
    chosen = chosen.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.where("_above is null").withColumn("rank", F.lit(None).cast("long"))
    return chosen.union(rest).select(*weighed.columns, "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    features: Features = Features(),
) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn towards the texts of ``target``.
    """
    gains = bucket_gains(bucket_counts(docs, text, features), bucket_counts(target, text, features))
    return draw(weigh(docs, gains, key, text, features), F.col("n_words") >= min_words, percent, seed, key)
