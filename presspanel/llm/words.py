"""Words of Arrow text columns as 64-bit hashes, without a Python object per word.

All texts of a slice are looked at as one array of symbols (UTF-8 bytes or code
points) with the offset at which each text begins. A word is a run of wanted
symbols inside one text. Prefix sums of a polynomial over the symbols give the
hash of any run in constant time, so that whole slices are hashed by a few array
operations. Hashes depend on the symbols alone, not on where a word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is its own slice.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def text_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for consecutive runs of rows; a null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return up(_BASE), up(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any part of them can serve as a key."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Runs:
    """Hashes of runs of symbols: ``Runs(symbols)(starts, ends)``."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(20, int(len(symbols)).bit_length())
        self._inverse = _powers(size)[1]
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        values = symbols.astype(np.uint64)
        values += np.uint64(1)
        values *= _powers(size)[0][:len(symbols)]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ``inside`` symbols; a run ends where its text ends."""
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    return (np.flatnonzero(inside & (~before | edge[:-1])),
            np.flatnonzero(inside & (~after | edge[1:])) + 1)


def first_words(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first word of each text, and the number of words at the end."""
    return np.searchsorted(starts, offsets)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one text, and the index of the first word."""
    count = max(0, len(hashes) - size + 1)
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * _STEP + hashes[k:count + k]
    at = np.flatnonzero(rows[:count] == rows[size - 1:size - 1 + count])
    return mixed(total[at]), at


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` (``count`` numbers) for each pair, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def sums_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many symbols of each text are flagged."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
