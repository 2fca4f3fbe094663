"""Whole columns of text as numpy arrays of UTF-8 bytes, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at a time; a longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_U64 = (1 << 64) - 1

# A-Z become a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# True for bytes of words: all but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


@dataclass(frozen=True)
class Chunk:
    """Consecutive rows of a batch: their bytes, and where each row's text starts and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of ``column`` (null counts as empty) in runs of about ``chunk_bytes``."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def bounds(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends.  A word is a run of bytes other than ASCII white space in one text."""
    inside = WORD_BYTE[chunk.data]
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[chunk.offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, its 64-bit hash with A to Z lower-cased, and the index of each row's first word.

    The last array has one more entry than there are rows.  A hash depends on the word's bytes alone.
    """
    starts, ends = bounds(chunk)
    up, down = _powers(1 << max(20, len(chunk.data).bit_length()))
    sums = np.zeros(len(chunk.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[chunk.data]] * up[: len(chunk.data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return starts, hashes, np.searchsorted(starts, chunk.offsets)
