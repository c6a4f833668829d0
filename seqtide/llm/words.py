"""Vectorized word and shingle fingerprints over Arrow text columns.

A word is a run of bytes other than space and tab to carriage return.  A
fingerprint is a 64-bit number that only depends on the word's bytes, so
equal words have equal numbers in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_draw = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _draw.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SOLID = np.ones(256, bool)
_SOLID[[32, 9, 10, 11, 12, 13]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Text bytes worked on at a time; one longer document is taken whole.  Tasks hold about a hundred times as much.
CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread one-to-one change of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of texts; a null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8) if len(column) else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + CHUNK, "right")) - 1)
        yield lo, hi, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words, each text's range among them, and the words' first and end bytes."""
    solid = _SOLID[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    first = np.flatnonzero(solid & (border[:-1] | ~before))
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    end = np.flatnonzero(solid & (border[1:] | ~after)) + 1
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), first, end
    size = end - first
    place = np.flatnonzero(solid)
    power = np.full(int(size.max()), _STEP | np.uint64(1))
    power = np.multiply.accumulate(power)
    value = (_FOLDED if fold_case else _BYTE)[data[place]] * power[place - np.repeat(first, size)]
    got = np.add.reduceat(value, np.cumsum(size) - size)
    return mix(got + size.astype(np.uint64)), np.searchsorted(first, offsets), first, end


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of all windows of ``n`` neighbouring words."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = (out + hashes[k:k + count]) * (_STEP + np.uint64(2 * k))
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingles, A-Z folded; a shorter text is one shingle."""
    hashes, at, _, _ = words(data, offsets, fold_case=True)
    grams = runs(hashes, n)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= n:
            got = np.sort(grams[lo:hi - n + 1])
            yield got[np.concatenate(([True], got[1:] != got[:-1]))]
        else:
            yield runs(hashes[lo:hi], hi - lo) + np.uint64(hi - lo) if hi > lo else grams[:0]
