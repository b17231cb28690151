"""Vectorised access to the text column of Arrow batches.

Tasks see a text column as one run of UTF-8 bytes plus offsets, in blocks of bounded size, so
that words, n-grams and hashes of thousands of documents come from a few array operations. A
single text longer than a block is a block of its own: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1024

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES,
                max_rows: int = BLOCK_ROWS) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, data, offsets)`` blocks of a batch: text ``i`` is ``data[offsets[i]:offsets[i+1]]``.
    A null text counts as empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32) if ends else np.zeros(1, np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), row + max_rows, len(texts))
        yield (batch.slice(row, stop - row), data[offsets[row]:offsets[stop]],
               offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray,
               apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, bounds)`` of the words: runs of bytes outside ``apart`` within one text.
    The words of text ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``."""
    inside = ~apart[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = apart[data[:-1]]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` reads the hash of any span of 64-bit ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_tables(len(codes) + 1)[0][:len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hashes of the spans ``[starts, ends)``."""
    inverse = _power_tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hash(running_hash(BYTE_CODES[data]), starts, ends)


def group_sizes(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first positions, sizes)`` of the runs of equal values in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return first, np.diff(np.append(first, len(ordered)))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs_of_minimum(sums: np.ndarray, offsets: np.ndarray, length: int,
                         inner: int) -> tuple[np.ndarray, ...]:
    """Starts of ``length``-byte strings within one text, in runs that share the smallest hash of
    the ``inner``-byte strings inside them.

    Returns ``(text, first start, number of starts, hash, repeats)``; ``repeats`` marks runs in
    which that inner string occurs so that two equal strings may start in the run itself."""
    n, width = len(sums) - 1, length - inner + 1
    empty = np.zeros(0, np.int64)
    fits = np.flatnonzero(np.diff(offsets) >= length)
    if not len(fits):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(bool)
    hashes = (sums[inner:] - sums[:n - inner + 1]) * _power_tables(n + 1)[1][:n - inner + 1]
    smallest = sliding_minimum(hashes, width)
    fresh = np.ones(len(smallest), bool)
    np.not_equal(smallest[1:], smallest[:-1], out=fresh[1:])
    fresh[offsets[fits]] = True
    valid = np.zeros(len(smallest) + 1, np.int8)
    valid[offsets[fits]] += 1
    np.add.at(valid, offsets[fits + 1] - length + 1, -1)
    first = np.flatnonzero(fresh & (np.cumsum(valid[:-1], dtype=np.int8) > 0))
    text = np.searchsorted(offsets, first, "right") - 1
    past = np.minimum(np.append(first[1:], n), offsets[text + 1] - length + 1)
    count, anchor = past - first, smallest[first]
    repeats = count > width
    inside = np.flatnonzero((count > 1) & ~repeats)
    if len(inside):
        a, b = first[inside], past[inside] - 1
        bounds = np.column_stack([a, b, a + width, b + width]).ravel()
        outer = np.minimum.reduceat(np.append(hashes, hashes[-1:]), bounds)
        repeats[inside] = (outer[::4] == anchor[inside]) | (outer[2::4] == anchor[inside])
    return text, first, count, anchor, repeats
