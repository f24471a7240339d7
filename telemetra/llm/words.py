"""Word hashes of whole Arrow text columns, computed with numpy over the raw UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; ASCII capitals count as lower case, other letters are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2)
_BYTE_VALUES += np.uint64(1)
# Odd, so it has an inverse modulo 2**64 and a word's hash does not depend on where it stands.
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _WINDOW), _powers(pow(_BASE, -1, 2**64), _WINDOW)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = _WINDOW) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each has about ``size`` bytes of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:][:len(lengths) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes with ASCII capitals lowered, and each row's first byte (and the end).

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    raw = memoryview(data)[offsets[0]:offsets[-1]] if data is not None else b""
    return np.frombuffer(bytes(raw).lower(), np.uint8), offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word runs from one row into the next."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = int(np.searchsorted(ends, low + _WINDOW, "right"))
        if stop == at:  # one span longer than a window: hash its windows, then their hashes
            parts = np.arange(low, ends[at], _WINDOW)
            inner = span_hashes(data, parts, np.minimum(parts + _WINDOW, ends[at]))
            out[at] = mix(np.bitwise_xor.reduce(mix(inner + np.arange(len(parts), dtype=np.uint64))))
            at += 1
            continue
        high = ends[stop - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _UP[:high - low], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[b] - sums[a]) * _DOWN[a])
        at = stop
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and where each row's words begin (and the end)."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def column_as_int64(column: pa.Array, missing: int = -1) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(missing).to_numpy(zero_copy_only=False)
