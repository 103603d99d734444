"""Exact duplicates, found by exchanging compressed fingerprints before any text moves.

Texts are equal when they are identical without ASCII white space.  Every group
of rows (a *sender*) sorts the fingerprints of its texts and sends each range of
them, Golomb-Rice coded at about ten bits a document, to the range's *owner*.
The owner answers with one bit per fingerprint: whether another sender has it
too.  Only the suspects' texts are then shuffled and compared byte by byte.

A sender names each fingerprint once, so even a text held by a third of all
rows reaches its owner once per sender.  NULL texts count as empty; all texts
without a visible character are equal.  Repeated rows are members of a group
like any others.  A NULL doc_id loses ties.  Extra columns are not carried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.textbatch import text_slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SENDER_ROWS = 1 << 18
# A fingerprint has so many values per document that about one in 256 is a false suspect.
SPARSE_BITS = 8


def rice_code(values: np.ndarray) -> bytes:
    """Ascending numbers as coded differences: unary quotients, then remainders of equal width."""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ones = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, bool)
    unary[ones] = True
    rest = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(values), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(bool)).tobytes()


def rice_decode(coded: bytes) -> np.ndarray:
    """The numbers that ``rice_code`` was given."""
    number, width, size = np.frombuffer(coded, "<i8", 3)
    body = np.frombuffer(coded, np.uint8, offset=24)
    cut = -(-int(size) // 8)
    ones = np.flatnonzero(np.unpackbits(body[:cut], count=int(size)))
    rest = np.unpackbits(body[cut:], count=int(number * width)).reshape(number, width).astype(np.int64)
    return np.cumsum((np.diff(ones, prepend=-1) - 1 << width) + rest @ (1 << np.arange(width)))


def digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, code points of the text, and the SHA-256 of the text without white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                found = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts]
                sizes = [len(t) if t.isascii() else len(t.decode()) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                    ["doc_id", "n_chars", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_chars bigint, digest binary")


def with_suspects(rows: DataFrame) -> DataFrame:
    """The rows (row_id, doc_id, n_chars, digest), with ``suspect``: whether another row may share their fingerprint."""
    total, carried = rows.count(), rows.columns
    bits = min(62, total.bit_length() + SPARSE_BITS)
    parties = max(1, -(-total // SENDER_ROWS))
    span = -(-(1 << bits) // parties)
    sent = rows.withColumn("sender", F.pmod(F.xxhash64("row_id"), F.lit(parties))).withColumn(
        "fingerprint", F.shiftrightunsigned(F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint"), 64 - bits))

    def send(table: pa.Table) -> pa.Table:
        own = np.unique(table["fingerprint"].to_numpy())
        cuts = np.searchsorted(own, np.arange(parties + 1) * span)
        some = [i for i in range(parties) if cuts[i] < cuts[i + 1]]
        return pa.table({
            "owner": pa.array(some, pa.int64()), "sender": pa.array([table["sender"][0].as_py()] * len(some), pa.int64()),
            "coded": pa.array([rice_code(own[cuts[i]:cuts[i + 1]] - i * span) for i in some], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        lists = [rice_decode(x) for x in table["coded"].to_pylist()]
        _, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = np.split(times[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"sender": table["sender"], "owner": table["owner"],
                         "shared": pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())})

    def mark(own: pa.Table, answers: pa.Table) -> pa.Table:
        values, place, times = np.unique(own["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        shared = times > 1
        cuts = np.searchsorted(values, np.arange(parties + 1) * span)
        for owner, bitmap in zip(answers["owner"].to_pylist(), answers["shared"].to_pylist()):
            a, b = cuts[owner], cuts[owner + 1]
            shared[a:b] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=b - a).astype(bool)
        return own.select(carried).append_column("suspect", pa.array(shared[place]))

    messages = sent.select("sender", "fingerprint").groupBy("sender").applyInArrow(send, "owner bigint, sender bigint, coded binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "sender bigint, owner bigint, shared binary")
    return sent.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(
        mark, "doc_id bigint, n_chars bigint, digest binary, row_id bigint, suspect boolean")


def equal_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Texts that several of the suspects' documents hold, compared byte by byte: their digest and the documents' number."""
    squeezed = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
        .join(suspects.select("doc_id").distinct(), F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
        .groupBy(squeezed.alias("squeezed")).agg(F.count("*").alias("size")).filter("size > 1")
        .select(F.unhex(F.sha2("squeezed", 256)).alias("digest"), "size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row of its group that stays, and the group's size.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id, then one of equal rows.  Rows that no other sender or row suspects
    are alone and are neither grouped nor joined.  Columns: doc_id, keep_id,
    group_size, kept, text_sha256.
    """
    rows = stored(digests(docs).withColumn("row_id", F.monotonically_increasing_id()), "text-digests")
    marked = stored(with_suspects(rows), "suspects")
    suspects = marked.filter("suspect")
    best = suspects.groupBy("digest").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row_id")).alias("row"))).alias("best"))
    groups = stored(best.join(equal_texts(docs, suspects), "digest"), "duplicate-groups")
    single = marked.filter("not suspect").withColumns({"best": F.lit(None).cast(groups.schema["best"].dataType), "size": F.lit(None).cast("bigint")})
    alone = F.col("size").isNull()
    return suspects.join(groups, "digest", "left").unionByName(single).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(-F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row_id") == -F.col("best.row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
