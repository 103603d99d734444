"""Passages that occur more than once in a corpus, removed byte by byte.

A byte goes if a string of ``PASSAGE`` bytes that covers it also starts anywhere
else.  Such strings are compared by suffix arrays, in a family of levels whose
sizes grow geometrically: each new batch of text gets a suffix array, which is
merged past the existing levels to find long matches, and levels of equal size
become one.

Not every suffix needs sorting.  All strings of a text whose smallest fingerprint
of ``GRAM`` bytes lies at the same place, their anchor, form a segment, and equal
strings have equal anchors.  So texts first exchange only the anchors and digests
of their segments.  A segment that occurs twice as a whole is settled by that.
What is left to the suffix arrays are different segments with a common anchor,
once each; they are dealt out by anchor.

Passages shorter than that stay in the text, but a document is marked if another
one has ``SHARED_WORDS`` words of it in a row.  For that, texts exchange the smallest
fingerprint of ``RUN_WORDS`` words in every such row of words (winnowing): every
passage of ``SHARED_WORDS`` words is found, and none below ``RUN_WORDS`` counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.textbatch import Texts, mix, text_slices

PASSAGE = 400
GRAM = 128
BLOCK_BYTES = 4 << 20
BATCH_SUFFIXES = 1 << 14
GROUP_SUFFIXES = 1 << 17
# Segments of one anchor that one task compares; the strings of an anchor with more are dealt out one by one.
ANCHOR_SEGMENTS = 1000
SHARED_WORDS = 50
RUN_WORDS = 40
# Bytes of text whose fingerprints of words one task compares.
RANGE_BYTES = 64 << 20

_PLACE = np.uint64((1 << 31) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of some megabytes, or of one longer text: doc_ids, sizes in bytes, and the texts end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), BLOCK_BYTES):
                ids, sizes = batch.column(0).slice(row, len(texts)), pa.array(list(map(len, texts)), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays([0, len(texts)], x) for x in (ids, sizes)),
                     pa.array([pa.compress(b"".join(texts) + b" ", "zstd", asbytes=True)], pa.binary())], ["doc_ids", "sizes", "texts"])

    blocks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_ids array<bigint>, sizes array<bigint>, texts binary")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _block_text(sizes: np.ndarray, blob: bytes) -> bytes:
    return pa.decompress(blob, int(sizes.sum()) + 1, "zstd", asbytes=True)[:-1]


def fingerprints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the ``GRAM`` and of the ``PASSAGE`` bytes from each place on; ``data`` has at least ``PASSAGE``."""
    prints, size, gram = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _ODD, 8, None
    while 2 * size <= PASSAGE:
        prints = prints ^ (prints >> np.uint64(32))
        prints = prints[:-size] * _ODD + prints[size:]
        size *= 2
        if size == GRAM:
            gram = mix(prints)
    rest = PASSAGE - size
    return gram, mix(mix(prints[:len(prints) - rest]) * _ODD + prints[rest:])


def smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of the ``span`` values from each place on."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (span - reach)], values[span - reach:])


def segments(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of passages, anchor and digest of every segment of some texts laid end to end."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    gram, passage = fingerprints(data)
    smallest = smallest_within(gram & ~_PLACE | np.arange(len(gram), dtype=np.uint64), PASSAGE - GRAM + 1)
    place = (smallest & _PLACE).astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= PASSAGE
    inside[(ends - sizes)[long]] += 1
    inside[(ends - PASSAGE + 1)[long]] -= 1
    at = np.flatnonzero(np.cumsum(inside)[:len(passage)])
    if not len(at):
        return at, at, gram[:0], gram[:0]
    first = np.flatnonzero(np.append(True, (np.diff(place[at]) != 0) | (np.diff(at) != 1)))
    start, number = at[first], np.diff(np.append(first, len(at)))
    digest = mix(passage[start] * _ODD + passage[start + number - 1] + number.astype(np.uint64))
    return start, number, gram[place[start]], digest


def _parts(sizes: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[slice, int, int]]:
    """Consecutive texts of about a megabyte, as their rows, first byte and end."""
    ends = np.cumsum(sizes)
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // limit)) + 1):
        if len(rows):
            yield slice(rows[0], rows[-1] + 1), int(ends[rows[0]] - sizes[rows[0]]), int(ends[rows[-1]])


def find_segments(blocks: DataFrame) -> DataFrame:
    """Every segment of every block: block, start (byte within it), passages, anchor, digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, blob in zip(*(batch.column(i) for i in range(3))):
                sizes = sizes.values.to_numpy()
                data = np.frombuffer(_block_text(sizes, blob.as_py()), np.uint8)
                for rows, begin, end in _parts(sizes):
                    start, number, anchor, digest = segments(data[begin:end], sizes[rows])
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(len(start), block.as_py()), "start": (start + begin).astype(np.int32),
                        "passages": number.astype(np.int32), "anchor": anchor.view(np.int64), "digest": digest.view(np.int64)})

    return blocks.select("block", "sizes", "texts").mapInArrow(
        run, "block bigint, start int, passages int, anchor bigint, digest bigint")


class SuffixFamily:
    """Suffix arrays of passages whose sizes grow geometrically.

    ``add`` sorts a new batch, merges it past the levels to see which of its
    passages they hold, and merges levels of equal size.  Equal passages are kept
    once.  ``repeated`` tells for each passage added, by number, whether it
    occurred more than once.
    """

    def __init__(self):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # batches, sorted passages, their numbers
        self.repeated = np.zeros(0, bool)

    def _single(self, passages: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort passages, mark those that are equal and keep one of each; the others need no further match."""
        order = np.argsort(passages, kind="stable")  # which merges sorted runs in one pass
        passages, numbers = passages[order], numbers[order]
        same = passages[1:] == passages[:-1]
        self.repeated[numbers[1:][same]] = self.repeated[numbers[:-1][same]] = True
        kept = np.append(True, ~same)
        return passages[kept], numbers[kept]

    def add(self, passages: np.ndarray) -> None:
        numbers = np.arange(len(self.repeated), len(self.repeated) + len(passages))
        self.repeated = np.append(self.repeated, np.zeros(len(passages), bool))
        if not len(passages):
            return
        self.levels.append((1, *self._single(passages, numbers)))
        for _, level, known in self.levels[:-1]:
            at = np.minimum(np.searchsorted(level, self.levels[-1][1]), len(level) - 1)
            hit = level[at] == self.levels[-1][1]
            self.repeated[self.levels[-1][2][hit]] = self.repeated[known[at[hit]]] = True
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, *new), (_, *old) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, *self._single(*(np.concatenate(pair) for pair in zip(old, new)))))


def _ranges(marked: np.ndarray) -> np.ndarray:
    """First and end of every run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).reshape(-1, 2)


FOUND = "anchor bigint, digest bigint, first int, end int"


def compare_segments(table: pa.Table) -> pa.Table:
    """Which passages of these different segments occur in more than one of them, as ranges within each segment."""
    family, batch, size = SuffixFamily(), [], 0
    for text in table["text"]:
        data = text.as_buffer()
        batch.append(np.ndarray((data.size - PASSAGE + 1,), f"S{PASSAGE}", data, strides=(1,)))
        size += len(batch[-1])
        if size >= BATCH_SUFFIXES:
            family.add(np.concatenate(batch))
            batch, size = [], 0
    if batch:
        family.add(np.concatenate(batch))
    owner = np.repeat(np.arange(len(table)), table["passages"].to_numpy())
    border = np.append(True, np.diff(owner) != 0)
    first = np.flatnonzero(border)
    runs = np.flatnonzero(family.repeated & (border | ~np.append(False, family.repeated[:-1])))
    ends = np.flatnonzero(family.repeated & np.append((border | ~family.repeated)[1:], True)) + 1
    rows = pa.array(owner[runs])
    return pa.table({"anchor": table["anchor"].take(rows), "digest": table["digest"].take(rows),
                     "first": (runs - first[owner[runs]]).astype(np.int32), "end": (ends - first[owner[runs]]).astype(np.int32)})


def cut_segments(blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of segments (block, start, passages, anchor, digest, crowded); of crowded ones their passages' fingerprints."""

    def cut(block: pa.Table, wanted: pa.Table) -> pa.Table:
        texts, prints = [], []
        data = _block_text(block["sizes"].combine_chunks().flatten().to_numpy(), block["texts"][0].as_py()) if len(wanted) and len(block) else b""
        for start, number, crowded in zip(*(wanted[name].to_pylist() for name in ("start", "passages", "crowded"))):
            text = data[start:start + number + PASSAGE - 1]
            texts.append(None if crowded else text)
            prints.append(fingerprints(np.frombuffer(text, np.uint8))[1].view(np.int64) if crowded else None)
        return pa.table({"anchor": wanted["anchor"], "digest": wanted["digest"], "passages": wanted["passages"],
                         "text": pa.array(texts, pa.binary()), "prints": pa.array(prints, pa.list_(pa.int64()))})

    return blocks.select("block", "sizes", "texts").groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        cut, "anchor bigint, digest bigint, passages int, text binary, prints array<bigint>")


def repeated_passages(found: DataFrame, blocks: DataFrame) -> DataFrame:
    """Ranges of passages that also start elsewhere, for every distinct segment (anchor, digest) that has any."""
    distinct = stored(found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("block", "start", "passages")).alias("one")), "segments")
    whole = distinct.filter("copies > 1").select("anchor", "digest", F.lit(0).alias("first"), F.col("one.passages").alias("end"))

    shared = distinct.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = distinct.join(shared, "anchor").select("one.*", "anchor", "digest", (F.col("different") > ANCHOR_SEGMENTS).alias("crowded"))
    texts = stored(cut_segments(blocks, wanted), "segment-texts")
    suffixes = texts.filter("text is not null").agg(F.sum("passages")).first()[0] or 0
    groups = F.pmod(F.xxhash64("anchor"), F.lit(1 + suffixes // GROUP_SUFFIXES)).alias("dealt")
    # The number of tasks is given, as few bytes of text take long to sort and would be put into too few tasks.
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = texts.filter("text is not null").select("anchor", "digest", "passages", "text", groups).repartition(
        tasks, "dealt").groupBy("dealt").applyInArrow(compare_segments, FOUND)

    single = texts.filter("prints is not null").select("anchor", "digest", F.posexplode("prints").alias("first", "print"))
    again = single.groupBy("anchor", "print").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    crowded = single.join(again, ["anchor", "print"]).select("anchor", "digest", "first", (F.col("first") + 1).alias("end"))
    return whole.unionByName(compared).unionByName(crowded)


def word_prints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The winnowed fingerprints of words of some texts, and the text of each; texts below ``SHARED_WORDS`` words have none."""
    joined = Texts(texts)
    starts, ends, first = joined.words()
    if len(starts) < SHARED_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.append(np.uint64(0), np.cumsum(joined.word_hashes(starts, ends) * np.cumprod(np.full(len(starts), _ODD))))
    runs = sums[RUN_WORDS:] - sums[:-RUN_WORDS]
    prints = smallest_within(mix(runs * np.cumprod(np.full(len(runs), _INVERSE))), SHARED_WORDS - RUN_WORDS + 1)
    owners = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = owners[:len(prints)] == owners[SHARED_WORDS - 1:]
    prints, owners = mix(prints[inside]), owners[:len(prints)][inside]  # mixed again, as smallest values are not spread evenly
    new = np.append(True, (np.diff(prints) != 0) | (np.diff(owners) != 0))[:len(prints)]
    return prints[new], owners[new]


def match_prints(prints: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different fingerprint in order, its first owner, and all owners of one that another owner has; owners ascend."""
    order = np.argsort(prints, kind="stable")
    prints, owners = prints[order], owners[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
    sizes = np.diff(np.append(first, len(prints)))
    several = owners[first] != owners[first + sizes - 1]
    return prints[first], owners[first], np.unique(owners[np.repeat(several, sizes)])


def find_word_prints(blocks: DataFrame, ranges: int) -> DataFrame:
    """Per block and range of fingerprints: one of each with a document that has it, and documents known to share some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, blob in zip(*(batch.column(i) for i in range(3))):
                sizes = sizes.values.to_numpy()
                data, ends, found = _block_text(sizes, blob.as_py()), np.cumsum(sizes), []
                for rows, _, _ in _parts(sizes):
                    prints, owners = word_prints([data[end - size:end] for end, size in zip(ends[rows].tolist(), sizes[rows].tolist())])
                    found.append((prints, owners + rows.start))
                prints, owners, known = match_prints(*map(np.concatenate, zip(*found)))
                dealt = ((prints >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
                first = np.flatnonzero(np.append(True, np.diff(dealt) != 0)[:len(dealt)])
                if len(first):
                    borders = pa.array(np.append(first, len(prints)), pa.int32())
                    yield pa.RecordBatch.from_pydict({
                        "range": dealt[first], "block": np.full(len(first), block.as_py()),
                        "prints": pa.ListArray.from_arrays(borders, pa.array(prints.view(np.int64))),
                        "documents": pa.ListArray.from_arrays(borders, pa.array(owners.astype(np.int32))),
                        "known": pa.array([known] + [[]] * (len(first) - 1), pa.list_(pa.int32()))})

    return blocks.select("block", "sizes", "texts").mapInArrow(
        run, "range int, block bigint, prints array<bigint>, documents array<int>, known array<int>")


def sharing_documents(blocks: DataFrame) -> DataFrame:
    """Places within each block of the documents that share a passage of words with another one; places may repeat."""

    def owners(lists: pa.ChunkedArray) -> np.ndarray:
        lists = lists.combine_chunks()
        return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()

    def compare(table: pa.Table) -> pa.Table:
        prints = table["prints"].combine_chunks().flatten().to_numpy()
        shared = np.union1d(match_prints(prints, owners(table["documents"]))[2], owners(table["known"]))
        borders = np.searchsorted(shared, np.arange(len(table) + 1) << 32)
        places = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array((shared & 0xFFFFFFFF).astype(np.int32)))
        return pa.table({"block": table["block"], "sharing": places}).filter(pa.array(np.diff(borders) > 0))

    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, one: total + one))).first()[0] or 0
    return find_word_prints(blocks, 1 + size // RANGE_BYTES).groupBy("range").applyInArrow(compare, "block bigint, sharing array<int>")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of passages that also start elsewhere in the corpus, itself included.

    Columns: doc_id, n_bytes (before), spans (start and end of every removed run of
    bytes), kept (the bytes that remain, which may cut a character in two) and shared
    (whether another document has a passage of at least ``SHARED_WORDS`` words of it,
    removed or not; one of ``RUN_WORDS`` words or more may count, too).

    Passages never cross documents, and overlapping ones count.  A NULL text counts
    as empty.  Repeated rows are copies of each other, so long ones lose all their
    text; rows without a doc_id are treated like others.  Extra columns are not
    carried.  An empty table gives no row.
    """
    blocks = text_blocks(docs)
    found = stored(find_segments(blocks), "anchors")
    # Stored, so that a segment with very many copies is a join key that Spark can split.
    ranges = stored(repeated_passages(found, blocks).groupBy("anchor", "digest").agg(
        F.collect_list(F.struct("first", "end")).alias("ranges")), "repeated-ranges")
    spans = found.join(ranges, ["anchor", "digest"]).select("block", "start", F.explode("ranges").alias("range")).select(
        "block", (F.col("start") + F.col("range.first")).alias("first"), (F.col("start") + F.col("range.end") + (PASSAGE - 1)).alias("end"))

    # Empty lists, as long runs of NULL lists take quadratic time to hand to Python.
    marks = spans.withColumn("sharing", F.array().cast("array<int>")).unionByName(sharing_documents(blocks), allowMissingColumns=True)

    def remove(block: pa.Table, marks: pa.Table) -> pa.Table:
        ids, sizes = (block[name].combine_chunks().flatten() for name in ("doc_ids", "sizes"))
        sizes = sizes.to_numpy()
        data = np.frombuffer(_block_text(sizes, block["texts"][0].as_py()), np.uint8)
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, marks["first"].drop_null().to_numpy(), 1)
        np.add.at(depth, marks["end"].drop_null().to_numpy(), -1)
        shared = np.zeros(len(sizes), bool)
        shared[marks["sharing"].combine_chunks().flatten().to_numpy()] = True
        gone, removed, kept = np.cumsum(depth[:-1]) > 0, [], []
        for end, size in zip(np.cumsum(sizes), sizes):
            own = gone[end - size:end]
            removed.append([{"start": a, "end": b} for a, b in _ranges(own).tolist()])
            kept.append(data[end - size:end][~own].tobytes())
        return pa.table({"doc_id": ids, "n_bytes": sizes, "spans": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                         "kept": pa.array(kept, pa.binary()), "shared": shared})

    return blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        remove, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, shared boolean")
