"""Whole texts as flat NumPy arrays: bytes, words and word hashes of many documents at once.

Functions that run inside ``mapInArrow`` tasks share these helpers. A text column is walked in pieces of about
a hundred kilobytes, so that memory stays bounded however long the Arrow batches or the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that are runs of anything but white space, and of words made of digits, ASCII letters and all
#: characters beyond ASCII.
NOT_SPACE = ~SPACES
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_random = np.random.default_rng(20_240_229)
#: A fixed random 64-bit code for each byte value, and an odd base with its inverse modulo 2**64.
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_random.integers(1, 2**60)) * 8 + 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and the offsets at which rows begin (one more at the end).
    A null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of successive groups of whole rows, each of about ``size`` bytes or one row."""
    data, offsets = flat(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def portions(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of ``column``, or one row."""
    for row, _, offsets in pieces(batch.column(column), size):
        yield batch.slice(row, len(offsets) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every bit depends on every other (in place)."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def words(data: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end (bytes), and the number of the first word of every row (one more at the end). A word
    is a longest run, within one row, of bytes that ``of`` marks."""
    inside = of[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers_of(value: int, n: int) -> np.ndarray:
    known = _powers.get(value)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), value, np.uint64)
        known[0] = 1
        _powers[value] = known = np.multiply.accumulate(known)
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    codes = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts]
    return mix(codes + (ends - starts).astype(np.uint64))


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive codes, built by doubling; shorter than ``codes`` by n - 1."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    size, of, joined, width = 1, codes, None, 0
    while True:
        if n & size:
            if joined is None:
                joined, width = of, size
            else:
                joined = joined[: len(codes) - width - size + 1] * np.uint64(_BASE ^ (size << 5)) + of[width:]
                width += size
        if width == n:
            return mix(joined.copy())
        factor = np.uint64(_INVERSE ^ (size << 4))
        of = of[:-size] * factor + of[size:]
        size *= 2


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every range, end to end."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie inside any of the ranges."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column with the bytes of every span."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[ranges(starts, lengths)])]
    )


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """A text for every row: those of its words that ``kept`` lists, joined by one space."""
    # Every kept word with the byte after it, which becomes the space between words.
    lengths = ends[kept] - starts[kept] + 1
    joined = np.append(data, np.uint8(32))[ranges(starts[kept], lengths)]
    after = np.cumsum(lengths)
    joined[after - 1] = 32
    bounds = np.append(0, after)[np.searchsorted(kept, firsts)]
    return slices(joined, bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])).cast(pa.binary()).cast(pa.string())
