"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing puts documents, longest first, into the open sequence with
the least room that still holds them.  Documents of one length are alike, so
the plan is made from the number of documents per length alone: runs of
sequences with equal room are filled together, and a segment tree over the room
left finds the tightest run in logarithmic time.  The plan's size depends on
the sequence length, never on the number of documents.  Spark then numbers the
documents of each length and looks every one up in the plan.

NULL and empty texts are documents of one end token.  Repeated rows are packed
as often as they occur.  An empty table gives an empty result.  Extra columns
are not carried.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.textbatch import text_slices
from chatlens.llm.word_bpe import WordBpe

SEQUENCE_TOKENS = 4096
# Documents of one length are numbered in this many groups, as one length may hold a third of all.
NUMBERING_GROUPS = 256


class RoomTree:
    """Which amounts of room some open sequence has; finds the least one that suffices."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = np.zeros(2 * self.size, bool)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.size
        self.open[at] = is_open
        while at := at >> 1:
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest marked room of ``least`` or more."""
        at = least + self.size
        while not self.open[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.size


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, from their number per length.

    Each row (length, rank, sequence, each, offset) places the documents of that
    length from ``rank`` on: ``each`` of them in every sequence from ``sequence``
    on, the first at ``offset``.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    tree = RoomTree(capacity)
    plan, made = [], 0

    def put(room: int, first: int, number: int) -> None:
        if number and room:
            runs[room].append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, made
                number = -(-left // (capacity // length))
                made += number
            else:
                first, number = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
            each = room // length
            plan.append((length, rank, first, each, capacity - room))
            full, rest = min(divmod(left, each), (number, 0))
            put(room - each * length, first, full)
            put(room - rest * length, first + full, 1 if rest else 0)
            used = full + (1 if rest else 0)
            put(room, first + used, number - used)
            rank += full * each + rest
            left -= full * each + rest
    return np.array(plan or np.empty((0, 5)), np.int64)


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> WordBpe:
    """The tokenizer that the job has sent to the executors; built once per worker."""
    return WordBpe(SparkFiles.get(name))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` tokens, each document closed by ``end_id``.

    Columns: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, if asked
    for, ids.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for first, texts in text_slices(batch.column(1), 4 << 20):
                rows, blobs = [], []
                for i, ids in enumerate(_tokenizer(name).encode([t.decode() for t in texts])):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        blob = ids[at:at + 4 * capacity]
                        rows.append((first + i, k, at // 4, len(blob) // 4, crc32(blob)))
                        blobs.append(blob)
                doc, piece, start, length, check = (pa.array(x, pa.int64()) for x in np.array(rows, np.int64).T)
                columns = [doc_ids.take(doc), piece.cast(pa.int32()), start, length, check]
                if with_ids:
                    ends = np.cumsum([0, *(len(b) // 4 for b in blobs)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(blobs), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence each is put into (sequence_id) and its place there (offset).

    ``pieces`` needs the columns doc_id, piece and length (1 to ``capacity``) and
    is read twice, so it should be a stored table.
    """
    groups = NUMBERING_GROUPS
    grouped = pieces.withColumn(
        "numbering_group", (F.col("length") * groups + F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).cast("int"))
    # At most capacity * groups rows, whatever the number of documents.
    counted = grouped.groupBy("numbering_group").count().toPandas()
    sizes = np.zeros((capacity + 1) * groups, np.int64)
    sizes[counted["numbering_group"]] = counted["count"]
    per_length = sizes.reshape(-1, groups)
    before = (np.cumsum(per_length, axis=1) - per_length).reshape(-1)
    plan = packing_plan({n: int(c) for n, c in enumerate(per_length.sum(1)) if c}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan[:, 0] << 44 | plan[:, 1], plan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, keys, plan = shared.value
        for batch in batches:
            *kept, group, number = batch.columns
            group = group.to_numpy()
            rank = before[group] + number.to_numpy() - 1
            length = group // groups
            row = plan[np.searchsorted(keys, length.astype(np.int64) << 44 | rank, "right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
                [*batch.schema.names[:-2], "sequence_id", "offset"])

    window = Window.partitionBy("numbering_group").orderBy("doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return grouped.withColumn("numbering_number", F.row_number().over(window)).mapInArrow(
        place, schema + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents, store their pieces in the shared folder and pack them."""
    return pack(stored(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids), "token-pieces"), capacity)
