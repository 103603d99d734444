"""Whole columns of text as one byte buffer, cut into words by array operations.

Scoring a corpus word by word in Python costs a microsecond or more per word.
The operators of this package that run inside Arrow tasks therefore lay the
texts of a batch end to end, find word borders with array comparisons and hash
every word at once.  A batch is worked off in slices of a few megabytes, so
memory does not depend on how many rows Spark puts into one batch; one text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive slices of a string column as (first row, UTF-8 texts); NULL counts as empty."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, column.slice(start, stop - start).cast(pa.large_binary()).fill_null(b"").to_pylist()
        start, before = stop, int(ends[stop - 1])


class Texts:
    """Texts joined by single spaces, with eight spaces of margin at both ends."""

    def __init__(self, texts: list[bytes], byte_map: np.ndarray | None = None):
        raw = np.frombuffer(b" " * 8 + b" ".join(texts) + b" " * 9, np.uint8)
        self.data = byte_map[raw] if byte_map is not None else raw
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = 8 + np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def eight(self) -> np.ndarray:
        """The eight bytes from every position on, as one little-endian number each."""
        return np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))

    def words(self, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and per text the number of words before it (one more at the end)."""
        gap = space[self.data]
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        eight, sizes = self.eight(), ends - starts
        out = mix(sizes.astype(np.uint64) + _ODD)
        rows, at = np.arange(len(starts)), 0
        while len(rows):
            left = np.minimum(sizes[rows] - at, 8).astype(np.uint64)
            chunk = eight[starts[rows] + at] & (~np.uint64(0) >> (np.uint64(64) - left * np.uint64(8)))
            out[rows] = mix((out[rows] ^ chunk) * _ODD)
            at += 8
            rows = rows[sizes[rows] > at]
        return out


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and the text of each run.

    ``first`` holds the number of words before each text, as ``Texts.words``
    returns it.  A text of fewer words is one run; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][owner]
    stop = first[1:][owner]
    out = np.full(len(owner), _ODD)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    for k in range(width):
        out = mix(out * _ODD + np.where(begin + k < stop, padded[begin + k], np.uint64(0)))
    return out, owner
