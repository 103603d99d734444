"""Token ids of a BPE tokenizer with word ends, from its ``tokenizers`` JSON file.

Such a tokenizer lower-cases a text, drops white space and encodes each run of
letters, each digit and each run of other signs by itself.  White space never
joins or parts pieces.  ASCII signs and Latin letters are cut into pieces by array
operations over a whole batch, and every distinct piece is encoded once per batch.
Stretches between spaces that hold any other character are encoded by themselves;
those with characters beyond U+024F are given to the ``tokenizers`` library, which
knows their normal forms.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from tokenizers import Tokenizer

from chatlens.llm.pairmerge import PairMerges, WordCache
from chatlens.llm.textbatch import Texts

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# All but ASCII and those letters up to U+024F that in lower case are letters of two bytes.
UNUSUAL = regex.compile("[^\x00-\x7FÀ-ÖØ-öø-įı-ȹȻ-Ƚȿ-ɏ]")
SPACE, LETTER, DIGIT, SIGN, STRETCH = range(5)
# Stands for a stretch that is encoded by itself: a lone surrogate, which becomes the byte 0xFF.
PLACEHOLDER = "\udcff"
SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def byte_kinds() -> np.ndarray:
    """What each byte of a lower-case text without unusual characters is."""
    kinds = [next((kind for kind, sign in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (DIGIT, r"\p{N}")) if regex.match(sign, chr(b))), SIGN)
             for b in range(128)]
    return np.array(kinds + [LETTER] * 127 + [STRETCH], np.uint8)


KINDS = byte_kinds()


def cut_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every match of ``PIECES``, and of every placeholder; ``data`` begins and ends with spaces."""
    kind = KINDS[data]
    begins = (kind == DIGIT) | (kind == STRETCH)
    begins[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] != SPACE)
    # An apostrophe that begins a run of signs takes the suffix after it along.
    quotes = np.flatnonzero(begins & (data == ord("'")))
    for suffix in SUFFIXES:
        own = quotes[np.logical_and.reduce([data[quotes + 1 + k] == letter for k, letter in enumerate(suffix)])]
        begins[own + 1] = False
        after = own + 1 + len(suffix)
        begins[after] = kind[after] != SPACE
    ends = np.flatnonzero((begins | (kind == SPACE))[1:] & (kind[:-1] != SPACE)) + 1
    return np.flatnonzero(begins), ends


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class WordBpe:
    """Encoder for whole texts."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        letters = byte_letters()
        self.inside = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + WORD_END] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = PairMerges([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs],
                                 range(len(pairs)), [vocab[a + b] for a, b in pairs])
        self.words = WordCache(self._encode_units, limit=100_000)

    def _encode_units(self, units: list[str]) -> list[bytes]:
        pieces: list[bytes] = []
        ends = [0]
        foreign: dict[int, bytes] = {}
        for i, unit in enumerate(units):
            if unit and max(unit) > "ɏ":
                foreign[i] = np.array(self.library.encode(unit, add_special_tokens=False).ids, "<i4").tobytes()
            elif (low := unit.lower()).isalpha():
                pieces.append(low.encode())
            else:
                pieces += [p.encode() for p in PIECES.findall(low)]
            ends.append(len(pieces))
        distinct = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        ids = self._fold(np.frombuffer(b"".join(distinct), np.uint8), np.fromiter(map(len, distinct), np.int64, len(distinct)))
        return [foreign.get(i) or b"".join([ids[distinct[p]] for p in pieces[a:b]])
                for i, (a, b) in enumerate(zip(ends, ends[1:]))]

    def _fold(self, raw: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Ids of pieces laid end to end."""
        symbols = self.inside[raw]
        tail = np.cumsum(sizes) - 1
        symbols[tail] = self.last[raw[tail]]
        return self.merges.fold(symbols, sizes)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian 32-bit numbers."""
        plain, stretches = [], []
        for text in texts:
            if not text.isascii() and UNUSUAL.search(text):
                units = text.split(" ")
                for i, unit in enumerate(units):
                    if not unit.isascii() and UNUSUAL.search(unit):
                        stretches.append(unit)
                        units[i] = PLACEHOLDER
                text = " ".join(units)
            plain.append(text.lower().encode("utf-8", "surrogateescape"))
        batch = Texts(plain)
        starts, ends = cut_pieces(batch.data)
        _, one, piece = np.unique(batch.word_hashes(starts, ends), return_index=True, return_inverse=True)
        sizes = ends[one] - starts[one]
        ids = self._fold(batch.data[spread(starts[one], sizes)], sizes)
        known = self.words.look_up([stretches])
        piece[batch.data[starts] == 0xFF] = np.arange(len(ids), len(ids) + len(stretches))
        ids += [known[unit] for unit in stretches]
        # Every piece's ids, one after the other, from those of the distinct pieces.
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        number = lengths[piece]
        out = np.frombuffer(b"".join(ids), "<i4")[spread((np.cumsum(lengths) - lengths)[piece], number)]
        before = np.append(0, np.cumsum(number))[np.append(np.searchsorted(starts, batch.starts), len(starts))]
        return [out[a:b].tobytes() for a, b in zip(before, before[1:])]
