"""Bounded feature vectors of whole texts, and bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.bytes_text import LOWER, Chunk, chunks, words

# Classes of three-byte sequences; the texture figures follow them.
TRIGRAMS = 4096
TEXTURE = 10
WIDTH = TRIGRAMS + TEXTURE
# The texture figures are few and small beside the trigrams; this brings them to a like weight.
TEXTURE_WEIGHT = 4

_DIGIT, _UPPER, _SPACE, _MARK = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58] = _UPPER[65:91] = _SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False


def vectors(chunk: Chunk) -> np.ndarray:
    """One row of ``WIDTH`` floats for each text: square roots of its trigram shares, then texture.

    Texture is: share of digits, capitals, white space and marks, how concentrated the trigrams
    are, length, words' length, share of words that repeat the word before them or the one before
    that, and 1.  An empty text has zeros but for the last figure.
    """
    lowered = LOWER[chunk.data].astype(np.uint32)
    codes = np.empty(0, np.int64)
    if len(lowered) > 2:
        sequence = lowered[:-2] << 16 | lowered[1:-1] << 8 | lowered[2:]
        codes = ((sequence * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    out = np.zeros((len(chunk), WIDTH), np.float32)
    _, hashes, first = words(chunk)
    for row, (start, end) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:])):
        size = end - start
        if size:
            text = chunk.data[start:end]
            if size > 2:
                shares = np.bincount(codes[start : end - 2], minlength=TRIGRAMS) / (size - 2)
                out[row, :TRIGRAMS] = np.sqrt(shares)
                out[row, TRIGRAMS + 4] = np.sqrt(np.square(shares).sum())
            spaces = int(_SPACE[text].sum())
            counts = [_DIGIT[text].sum(), _UPPER[text].sum(), spaces, _MARK[text].sum()]
            out[row, TRIGRAMS : TRIGRAMS + 4] = np.array(counts) / size
            out[row, TRIGRAMS + 5] = np.log10(size) / 5
            out[row, TRIGRAMS + 6] = min(size / (spaces + 1), 50) / 50
            own = hashes[first[row] : first[row + 1]]
            out[row, TRIGRAMS + 7] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
            out[row, TRIGRAMS + 8] = (own[2:] == own[:-2]).mean() if len(own) > 2 else 0
    out[:, TRIGRAMS:] *= TEXTURE_WEIGHT
    out[:, -1] = 1
    return out


def scored(
    docs: DataFrame, score: Callable[[np.ndarray], dict[str, np.ndarray]], fields: str, key: str, text: str
) -> DataFrame:
    """``key`` and the columns that ``score`` computes from the vectors of each whole text."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                columns = score(vectors(chunk))
                keys = batch.column(0).slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns.values())], names=["key", *columns])

    return rows.mapInArrow(each, f"key {kind}, {fields}").withColumnRenamed("key", key)


def sample(rows: DataFrame, per_label: int, key: str, label: str) -> DataFrame:
    """At most ``per_label`` keys of each label, chosen by a hash of the key: the same ones on every run."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit("sample"), key), key)
    return rows.select(key, label).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place")


def sample_of_all(rows: DataFrame, most: int, key: str) -> DataFrame:
    """At most ``most`` rows, chosen like those of one label in ``sample``; every task sends on no more than that."""
    return rows.orderBy(F.xxhash64(F.lit("sample"), key), key).limit(most)


def sample_vectors(docs: DataFrame, chosen: DataFrame, key: str, text: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of the chosen documents, on the driver.

    ``chosen`` must be bounded, as ``sample`` makes it; it is broadcast for that reason.
    """
    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen.select(F.col(key).alias("key"), F.col(label).alias("label"))), "key"
    )
    picked = picked.select(F.struct("key", "label").alias("key"), "text")
    found = scored(picked, lambda x: {"vector": [row.tobytes() for row in x]}, "vector binary", "key", "text")
    rows = sorted(found.select("key.key", "key.label", "vector").collect(), key=lambda r: (str(r[0]), str(r[1])))
    matrix = np.frombuffer(b"".join(r.vector for r in rows), np.float32).reshape(-1, WIDTH)
    return matrix, np.array([r.label for r in rows])


def has_letters(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")
