"""Ranked byte-pair merges, folded over many distinct words at once.

A word starts as one symbol per byte.  Again and again the adjacent pair of the
lowest rank (leftmost among equals) becomes one symbol, until no pair has a
rank.  Words of one length are folded together as the rows of a matrix: each
step merges one pair in every row, so all rows keep the same width and no
padding is needed.
"""

from __future__ import annotations

import heapq

import numpy as np

NO_RANK = np.int32(2**31 - 1)
MATRIX_WIDTH = 64
MATRIX_CELLS = 1 << 19


class PairMerges:
    """Merges of symbol pairs: ``left, right -> merged``, tried in the order of ``rank``."""

    def __init__(self, left, right, rank, merged):
        key = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        order = np.argsort(key)
        self.key, self.rank, self.merged = (
            key[order], np.asarray(rank, np.int32)[order], np.asarray(merged, np.int32)[order])

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_RANK``: no such merge) and merged symbol of each pair."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.rank[at], NO_RANK), self.merged[at]

    def fold(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Merge the symbols of words laid end to end, ``sizes`` symbols each.

        Returns what is left of each word as little-endian 32-bit numbers.
        """
        out: list[bytes] = [b""] * len(sizes)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if not len(rows) or not (width := int(sizes[rows[0]])):
                continue
            if width > MATRIX_WIDTH:
                for row in rows:
                    out[row] = self._fold_long(symbols[starts[row]:starts[row] + width])
                continue
            step = max(1, MATRIX_CELLS // width)
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                self._fold_matrix(part, symbols[starts[part][:, None] + np.arange(width)], out)
        return out

    def _fold_matrix(self, rows: np.ndarray, symbols: np.ndarray, out: list[bytes]) -> None:
        rank, merged = self.find(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            width = symbols.shape[1]
            best = rank.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            line = np.arange(len(rows))
            live = rank[line, best] != NO_RANK if width > 1 else np.zeros(len(rows), bool)
            if not live.all():
                done = np.ascontiguousarray(symbols[~live], "<i4").tobytes()
                for i, row in enumerate(rows[~live]):
                    out[row] = done[4 * width * i:4 * width * (i + 1)]
                rows, symbols, rank, merged, best = rows[live], symbols[live], rank[live], merged[live], best[live]
                line = np.arange(len(rows))
                if not len(rows):
                    return
            symbols[line, best] = merged[line, best]
            keep = np.arange(width) != best[:, None] + 1
            symbols = symbols[keep].reshape(len(rows), width - 1)
            keep = np.arange(width - 1) != best[:, None]
            rank, merged = (x[keep].reshape(len(rows), width - 2) for x in (rank, merged))
            for side in (best - 1, best):
                some = np.flatnonzero((side >= 0) & (side < width - 2))
                at = side[some]
                rank[some, at], merged[some, at] = self.find(symbols[some, at], symbols[some, at + 1])

    def _fold_long(self, word: np.ndarray) -> bytes:
        """The same for one very long word, in time n log n: a heap of pairs over a linked list."""
        symbols = [int(x) for x in word]
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        rank, merged = self.find(word[:-1].astype(np.int32), word[1:].astype(np.int32))
        heap = [(int(rank[i]), i, symbols[i], symbols[i + 1], int(merged[i])) for i in np.flatnonzero(rank != NO_RANK)]
        heapq.heapify(heap)
        seen: dict[tuple[int, int], tuple[int, int]] = {}

        def push(i: int, j: int) -> None:
            pair = symbols[i], symbols[j]
            if pair not in seen:
                r, m = self.find(np.array(pair[:1]), np.array(pair[1:]))
                seen[pair] = int(r[0]), int(m[0])
            if seen[pair][0] != NO_RANK:
                heapq.heappush(heap, (seen[pair][0], i, *pair, seen[pair][1]))

        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([x for x in symbols if x >= 0], "<i4").tobytes()


class WordCache:
    """Encodings of the words met so far; ``encode`` sees each new word once.

    Holds at most ``limit`` words between batches, so a worker's memory does
    not grow with the vocabulary of the corpus.
    """

    def __init__(self, encode, limit: int = 200_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def look_up(self, words_of_texts: list[list[str]]) -> dict[str, bytes | None]:
        """A dictionary that holds the encoding of every given word."""
        new = set().union(*words_of_texts) if words_of_texts else set()
        new.difference_update(self.known)
        if len(self.known) + len(new) > self.limit:
            new = set().union(*words_of_texts)
            self.known = {}
        if new:
            words = list(new)
            self.known.update(zip(words, self.encode(words)))
        return self.known
