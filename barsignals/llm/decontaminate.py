"""Benchmark passages found in documents, also with small edits.

Windows of the benchmark's items and of the documents are embedded by a random walk (CGK): in each
step the walk notes the character that it stands on and moves on or stays, as a random function of
step and character says.  Strings at a small edit distance soon walk in step again, so their notes
differ in few places.  A window's bucket is a random sample of these notes; several walks with
several samples each make it likely that a window close to one of an item's shares a bucket with it.
Every item has a window at each of its words, so one stretch with few edits is enough.

Whatever shares a bucket is verified: the item's whole text is laid against the document there, and
the passage counts when at most ``MAX_EDITS`` of the item's length has to be edited.

A to Z are lower-cased and any white space is a blank.  Items that are null or shorter than
``MIN_CHARACTERS`` match nothing.  Null and empty documents hold no passages.  Equal items are all
reported; an item that occurs several times in a document is reported once, at its closest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.bytes_text import LOWER, WORD_BYTE, Chunk, bounds, chunks, mixed

# Measured on passages with edits to 8 in 100 characters: 98 in 100 are found.
WALKS = 2
STEPS = 48
# Notes in a sample, of the notes of a walk.
SAMPLED = 24
MAX_EDITS = 0.1
MIN_CHARACTERS = 24
# Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 16_000_000

_FOLDED = np.where(WORD_BYTE, LOWER, 0x20).astype(np.uint8)
_RANDOM = np.random.default_rng(20)
_MOVES = _RANDOM.integers(0, 2, (WALKS, STEPS, 256))
_TAKEN = np.array([np.isin(np.arange(STEPS), _RANDOM.choice(STEPS, SAMPLED, False)) for _ in range(WALKS)])
# Bits of a bucket that are looked up before the bucket itself.
_CELLS = 22
_CHUNK = 1 << 18


def buckets(data: np.ndarray, starts: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """The bucket of the window at each start, for each walk; ``data`` goes on for ``steps`` bytes."""
    for walk in range(WALKS):
        at, notes = starts.copy(), np.full(len(starts), walk, np.uint64)
        for step in range(steps):
            character = data[at]
            if _TAKEN[walk, step]:
                notes *= np.uint64(0x9E3779B97F4A7C15)
                notes += character
            at += _MOVES[walk, step][character]
        yield mixed(notes)


def least_edits(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any part of ``text``.

    One column of the distance table is held in the bits of two numbers, for its steps up and down.
    """
    if pattern in text:
        return 0
    where: dict[str, int] = {}
    for k, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << k
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = where.get(c, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return best


class Passages:
    """The items of one block of a benchmark, ready to be searched for."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.items = [(name, _FOLDED[np.frombuffer(text.encode(), np.uint8)]) for name, text in items]
        self.texts = [item.tobytes().decode() for _, item in self.items]
        self.steps = min([STEPS, *(len(item) for _, item in self.items)])
        found = []
        for k, (_, item) in enumerate(self.items):
            starts, _ = bounds(Chunk(0, item, np.array([0, len(item)])))
            starts = starts[starts <= max(len(item) - self.steps, starts[0] if len(starts) else 0)]
            padded = np.concatenate([item, np.full(self.steps, 0x20, np.uint8)])
            for bucket in buckets(padded, starts, self.steps):
                found += [(int(b), k, int(s)) for b, s in zip(bucket, starts)]
        found.sort()
        self.bucket = np.array([f[0] for f in found], np.uint64)
        self.place = [f[1:] for f in found]
        self.cells = np.zeros(1 << _CELLS, bool)
        self.cells[self.bucket >> np.uint64(64 - _CELLS)] = True

    def search(self, chunk: Chunk) -> list[tuple[int, int, int, int]]:
        """``(row, item, start, edits)`` of the closest match of each item in each text."""
        if not self.items:
            return []
        data = np.concatenate([_FOLDED[chunk.data], np.full(self.steps, 0x20, np.uint8)])
        starts, _ = bounds(chunk)
        tried, best = set(), {}
        for bucket in buckets(data, starts, self.steps):
            for k in np.flatnonzero(self.cells[bucket >> np.uint64(64 - _CELLS)]):
                first, last = np.searchsorted(self.bucket, bucket[k], "left"), np.searchsorted(self.bucket, bucket[k], "right")
                for item, offset in self.place[first:last]:
                    row = int(np.searchsorted(chunk.offsets, starts[k], "right")) - 1
                    size = len(self.items[item][1])
                    slack = int(size * MAX_EDITS) + 1
                    begin = int(starts[k]) - offset
                    if (row, item, begin // slack) in tried or best.get((row, item), (0, 1))[1] == 0:
                        continue
                    tried.add((row, item, begin // slack))
                    low, high = int(chunk.offsets[row]), int(chunk.offsets[row + 1])
                    around = data[max(low, begin - 2 * slack) : min(high, begin + size + 2 * slack)].tobytes().decode("utf-8", "ignore")
                    edits = least_edits(self.texts[item], around)
                    if edits <= MAX_EDITS * len(self.texts[item]) and edits < best.get((row, item), (0, size))[1]:
                        # Code points before the passage: all bytes but those that continue a character.
                        before = int(np.count_nonzero(data[low : max(low, begin)] & 0xC0 != 0x80))
                        best[row, item] = before, edits
        return [(row, item, *match) for (row, item), match in sorted(best.items())]


def _search(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1), _CHUNK):
            if found := passages.search(chunk):
                row, item, start, edits = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([chunk.first + r for r in row])),
                        pa.array([passages.items[i][0] for i in item]),
                        pa.array(start, pa.int64()),
                        pa.array(edits, pa.int64()),
                    ],
                    names=["key", "item", "start", "edits"],
                )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``key``, ``item``, ``start`` (code points before the passage) and ``edits`` of each item in each document.

    The benchmark is taken to the documents in blocks of at most about ``BLOCK_BYTES``, one pass each.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where(F.length("text") >= MIN_CHARACTERS)
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, start long, edits long"
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        passages = Passages([tuple(r) for r in own.collect()])
        found.append(rows.mapInArrow(lambda it, p=passages: _search(it, p), schema))
    return reduce(DataFrame.union, found).toDF(key, item, "start", "edits")
