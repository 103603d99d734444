"""Byte-level BPE: texts to token ids and back, by a public rank file.

The split pattern cuts a text into pieces that are encoded separately.  A piece
that is itself a token gets its id; any other is folded by ranked merges (see
``pairmerge``).  Each distinct word of a batch is encoded once.  Decoding looks
up the bytes of every id and puts them together.

NULL texts encode to no ids, as empty ones do.  Repeated rows and extra columns
pass through unchanged.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chatlens.llm.pairmerge import PairMerges, WordCache
from chatlens.llm.textbatch import text_slices

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: per line the base64 of a token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(pairs).T
        self.merges = PairMerges(left, right, rank, rank)
        self.inner = WordCache(lambda words: self._encode_units([" " + w for w in words], words))
        self.leading = WordCache(lambda words: self._encode_units(words, words), limit=50_000)
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that the pattern has cut, as little-endian 32-bit numbers."""
        whole = list(map(self.ranks.get, pieces))
        rest = [p for p, rank in zip(pieces, whole) if rank is None]
        folded = iter(self.merges.fold(self.first[np.frombuffer(b"".join(rest), np.uint8)],
                                       np.fromiter(map(len, rest), np.int64, len(rest))))
        return [next(folded) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _encode_units(self, units: list[str], bare: list[str]) -> list[bytes | None]:
        """Ids of stretches between single spaces; None where white space touches the border.

        Cutting a text at a space between two other characters never changes
        its pieces, as no piece holds a space after another character.
        """
        pieces: list[str] = []
        ends = [0]
        for unit, word in zip(units, bare):
            if word.isalpha():
                pieces.append(unit)
            else:
                pieces += self.pieces.findall(unit)
            ends.append(len(pieces))
        ids = self.encode_pieces([p.encode() for p in pieces])
        return [(ids[i] if j == i + 1 else b"".join(ids[i:j])) if b and not b[0].isspace() and not b[-1].isspace() else None
                for i, j, b in zip(ends, ends[1:], bare)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian 32-bit numbers."""
        units = [t.split(" ") for t in texts]
        inner = self.inner.look_up([u[1:] for u in units])
        leading = self.leading.look_up([u[:1] for u in units])
        out = []
        for text, (head, *tail) in zip(texts, units):
            parts = [leading[head], *map(inner.__getitem__, tail)]
            if None in parts:
                parts = self.encode_pieces([p.encode() for p in self.pieces.findall(text)])
            out.append(b"".join(parts))
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(name: str) -> ByteBpe:
    """The coder of a rank file that the job has sent to the executors; built once per worker."""
    return ByteBpe(read_ranks(SparkFiles.get(name)))


def _send(docs: DataFrame, rank_file: str) -> str:
    docs.sparkSession.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def encode(docs: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the column ``text`` in place of that column; a column named ``out`` is replaced."""
    name = _send(docs, rank_file)
    docs = docs.drop(out) if out != text else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for first, texts in text_slices(batch.column(at)):
                ids = coder.encode([t.decode() for t in texts])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                part = batch.slice(first, len(texts))
                columns = [c for i, c in enumerate(part.columns) if i != at]
                names = [n for i, n in enumerate(batch.schema.names) if i != at]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, values)], [*names, out])

    kept = [f for f in docs.schema if f.name != text]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(coded: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``coded`` with the bytes that its token ids stand for in a further column; a column named ``out`` is replaced."""
    name = _send(coded, rank_file)
    coded = coded.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                values = [coder.decode(x or []) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(values, pa.binary())], [*batch.schema.names, out])

    return coded.mapInArrow(run, T.StructType([*coded.schema, T.StructField(out, T.BinaryType())]))
