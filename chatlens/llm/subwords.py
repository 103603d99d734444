"""Hashed character n-grams of all words of a text batch.

Words are runs of letters (any byte beyond ASCII counts as one), here without
case; an n-gram may take in the border before or after its word.  Each n-gram
has a slot in a table of fixed size, so a model over n-grams stays small however
many words a corpus has, and a misspelt word shares most slots with the word.
"""

from __future__ import annotations

import numpy as np

from chatlens.llm.textbatch import Texts, mix

SIZES = (2, 3, 4, 5)
BORDER = 0x20
HASHED_BYTES = 1 << 17  # n-grams hashed at once, as hashing takes several times their memory


def letter_map(digits: bool) -> np.ndarray:
    """Maps letters to lower case and all bytes that are no part of a word to the border."""
    out = np.full(256, BORDER, np.uint8)
    out[0x80:] = np.arange(0x80, 0x100)
    out[0x41:0x5B] = out[0x61:0x7B] = np.arange(0x61, 0x7B)
    if digits:
        out[0x30:0x3A] = np.arange(0x30, 0x3A)
    return out


def slots(grams: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The slot of the n-gram of ``size`` bytes at the start of each eight bytes."""
    grams = grams & np.uint64((1 << 8 * size) - 1)
    return (mix(grams + np.uint64(size)) >> np.uint64(64 - bits)).astype(np.int64)


def word_sums(texts: Texts, starts: np.ndarray, ends: np.ndarray, tables: list[np.ndarray],
              sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Per word: each table's sum over its n-grams (one column a table), and how many n-grams it has."""
    total, number = np.zeros((len(starts), len(tables))), np.zeros(len(starts), np.int64)
    eight, bits, first = texts.eight(), len(tables[0]).bit_length() - 1, 0
    while first < len(starts):  # words of about a megabyte at a time
        stop = max(first + 1, int(np.searchsorted(starts, starts[first] + (1 << 20))))
        low, high = starts[first] - 1, ends[stop - 1] + 1
        begin = starts[first:stop] - 1 - low
        for size in sizes:
            found = np.concatenate([slots(eight[at:min(at + HASHED_BYTES, high)], size, bits).astype(np.int32)
                                    for at in range(low, high, HASHED_BYTES)])
            last = np.maximum(ends[first:stop] + 2 - size - low, begin)
            running = np.zeros(len(found) + 1)
            for k, table in enumerate(tables):
                np.cumsum(table[found], out=running[1:])
                total[first:stop, k] += running[last] - running[begin]
            number[first:stop] += last - begin
        first = stop
    return total, number


def word_slots(texts: Texts, starts: np.ndarray, ends: np.ndarray, bits: int,
               sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the given words as (word number, slot)."""
    words, found = [], []
    for size in sizes:
        number = np.maximum(ends + 3 - size - starts, 0)
        word = np.repeat(np.arange(len(starts)), number)
        at = np.arange(len(word)) - np.repeat(np.cumsum(number) - number, number) + starts[word] - 1
        words.append(word)
        found.append(slots(texts.eight()[at], size, bits))
    return np.concatenate(words), np.concatenate(found)
