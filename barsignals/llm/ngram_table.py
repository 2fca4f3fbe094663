"""Distinct word n-grams of a piece of text, interned in an open-addressed table.

Words are joined by single blanks, so that every n-gram is one span of bytes.  The table's keys are
the spans' 64-bit xxHash values; a span joins a slot only if its bytes equal those of the span that
opened it, else it moves on to the next slot.  Each slot knows its n-gram's bucket and how often it
occurs, and each occurrence knows its slot, so whatever is worked out once for a slot can be gathered
for all its occurrences.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import xxhash

# The five 64-bit primes of xxHash.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
# Spans from this length on are hashed and compared one by one.
_LONG = 32


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lanes(data: np.ndarray, dtype: str) -> np.ndarray:
    """The little-endian numbers that start at each byte of ``data``."""
    size = np.dtype(dtype).itemsize
    return np.ndarray((len(data) - size + 1,), dtype, data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash (seed 0) of each span of ``data``, which has eight bytes or more after the last one."""
    eights, fours = _lanes(data, "<u8"), _lanes(data, "<u4")
    h = _P5 + lengths.astype(np.uint64)
    for lane in range(_LONG // 8 - 1):
        has = np.flatnonzero(lengths >= 8 * lane + 8)
        mixed = h[has] ^ (_turned(eights[starts[has] + 8 * lane] * _P2, 31) * _P1)
        h[has] = _turned(mixed, 27) * _P1 + _P4
    at, left = starts + (lengths & ~7), lengths & 7
    has = np.flatnonzero(left >= 4)
    h[has] = _turned(h[has] ^ (fours[at[has]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at, left = starts + (lengths & ~3), lengths & 3
    for byte in range(3):
        has = np.flatnonzero(left > byte)
        h[has] = _turned(h[has] ^ (data[at[has] + byte].astype(np.uint64) * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    view = memoryview(data)
    for k in np.flatnonzero(lengths >= _LONG):
        h[k] = xxhash.xxh64_intdigest(view[starts[k] : starts[k] + lengths[k]])
    return h


def _equal(data: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the spans that start at ``a`` and ``b``, of equal ``lengths``, hold the same bytes."""
    eights = _lanes(data, "<u8")
    # The last bytes of a span fill a lane in part; what follows them is shifted out.
    spare = (np.uint64(8) * (-lengths & 7).astype(np.uint64)).astype(np.uint64)
    same = np.ones(len(a), bool)
    for lane in range(_LONG // 8):
        has = np.flatnonzero(same & (lengths > 8 * lane))
        if not len(has):
            break
        differs = eights[a[has] + 8 * lane] ^ eights[b[has] + 8 * lane]
        last = lengths[has] <= 8 * lane + 8
        differs[last] <<= spare[has[last]]
        same[has] = differs == 0
    view = memoryview(data)
    for k in np.flatnonzero(same & (lengths > _LONG)):
        same[k] = view[a[k] : a[k] + lengths[k]] == view[b[k] : b[k] + lengths[k]]
    return same


@dataclass(frozen=True)
class NgramTable:
    """``slots`` of all occurrences, and the ``buckets`` and ``counts`` of the slots (0 where a slot is free)."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: int) -> NgramTable:
    """A table of the given spans of ``data``; a span's bucket is the CRC-32 of its bytes modulo ``buckets``."""
    size = 1 << (2 * len(starts) + 1).bit_length()
    hashes = span_hashes(data, starts, lengths)
    slots = (hashes & np.uint64(size - 1)).astype(np.int64)
    opened_by = np.full(size, -1, np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slots[waiting]
        free = opened_by[at] < 0
        # Of several spans that reach a free slot together, one opens it.
        opened_by[at[free]] = waiting[free]
        owner = opened_by[at]
        same = (hashes[owner] == hashes[waiting]) & (lengths[owner] == lengths[waiting])
        check = np.flatnonzero(same & (owner != waiting))
        same[check] = _equal(data, lengths[waiting[check]], starts[owner[check]], starts[waiting[check]])
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    in_use = np.flatnonzero(opened_by >= 0)
    first = opened_by[in_use]
    view = memoryview(data)
    sums = [zlib.crc32(view[s:e]) for s, e in zip(starts[first].tolist(), (starts[first] + lengths[first]).tolist())]
    slot_buckets = np.zeros(size, np.int64)
    slot_buckets[in_use] = np.array(sums, np.int64) % buckets
    return NgramTable(slots, slot_buckets, np.bincount(slots, minlength=size))
