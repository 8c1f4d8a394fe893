"""Word boundaries and word hashes of many texts at once, straight from Arrow's string buffers.

Every operator here that looks at words reads them through :func:`scan`: it takes slices of an Arrow string column, so
no Python string is made per document or per word, and a slice is bounded in bytes, so memory doesn't depend on how many
or how long the documents of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KEEP_CASE = np.arange(256, dtype=np.uint8)
#: Words are separated by the space and the controls from tab to carriage return.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, *range(9, 14)]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_powers_up, _powers_down = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Slice:
    """Neighbouring texts of one batch. Text i has the words ``first[i]:first[i + 1]``; word j has the bytes
    ``starts[j]:ends[j]`` of ``data``."""

    rows: range
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever the bytes stand."""
        down = _powers_down if len(self.data) < len(_powers_down) else _powers(_BASE_INVERSE, len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows, bytes and byte bounds of slices of at most ``limit`` bytes, or of one longer text. Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield range(at, end), data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def scan(column: pa.Array, fold: np.ndarray = LOWER, limit: int = SLICE_BYTES, inside_word: np.ndarray = _IN_WORD) -> Iterator[Slice]:
    """The words of every text in ``column``. ``fold`` maps bytes before hashing; by default it lower-cases A to Z.
    ``inside_word`` marks the bytes that words consist of, after folding; by default all but white space."""
    for rows, raw, bounds in text_slices(column, limit):
        data = fold[raw]
        inside = inside_word[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = bounds[1:] > bounds[:-1]
        opens[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
        closes[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up = _powers_up if len(data) < len(_powers_up) else _powers(_BASE, len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
        yield Slice(rows, data, bounds, starts, ends, np.searchsorted(starts, bounds), sums)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of the ``size``-word shingles of each text. A text of fewer words has its
    whole word sequence as its one shingle, a text without words has none."""
    for part in scan(column):
        words = part.words()
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * _POSITION[k]
        runs = mix(runs)
        for i, row in enumerate(part.rows):
            low, high = part.first[i], part.first[i + 1]
            if high - low >= size:
                found = np.sort(runs[low:high - size + 1])
                yield row, found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif high > low:
                few = words[low:high]
                yield row, mix(np.array([np.sum(few * _POSITION[:len(few)]) + np.uint64(len(few))], dtype=np.uint64))
            else:
                yield row, words[:0]
