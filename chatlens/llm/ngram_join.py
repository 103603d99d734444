"""Near-duplicate texts: a Jaccard similarity join on word n-grams.

Texts are alike when their sets of word 5-grams have a Jaccard similarity of at
least 0.8.  MinHash values in bands bring alike texts together: the number of
bands follows from the wanted recall.  All candidates are then verified on their
full n-gram sets.

Copies (equal n-gram sets) are one class from the start.  Bands that gather the
same texts are verified once.  Pairs are counted in arrays inside a task and
never become rows: a bucket gives back, for each text, its number of alike
documents and the smallest text it is linked with.  A bucket larger than a task
may hold is cut into blocks, each pair of which is a task of its own, so no pair
is lost.

Texts of fewer than five words have one n-gram.  Texts without words (and NULLs)
are alike to none.  Repeated rows are copies.  Extra columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.llm.storage import stored
from chatlens.llm.textbatch import Texts, mix, shingles, text_slices

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 5
BLOCK_TEXTS = 512


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values so that pairs at the threshold share one with the wanted probability."""
    return max(1, ceil(log(1 - recall) / log(1 - similarity**rows))) if similarity < 1 else 1


def ngram_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Different n-gram hashes of each text in order, and the number of them before each text."""
    batch = Texts(texts)
    starts, ends, first = batch.words()
    grams, owner = shingles(batch.word_hashes(starts, ends), first, width)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_hashes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each text's whole set of n-grams; 0 for none."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def band_keys(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys of each text that has n-grams: one row per text, one column per band."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(first) - 1, bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first) - 1, band, np.uint64)
        for factor in factors[band * rows:(band + 1) * rows]:
            key = mix(key ^ np.minimum.reduceat(grams * factor, first[:-1]))
        keys[:, band] = key
    return keys.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """Per row: doc_id, the identity of its n-gram set (NULL without words) and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                grams, first = ngram_sets(texts, width)
                some = np.diff(first) > 0
                keys = band_keys(grams, np.append(first[:-1][some], len(grams)), bands, rows)
                sizes = np.where(some, bands, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(set_hashes(grams, first), mask=~some),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(keys.ravel()))],
                    ["doc_id", "set_id", "keys"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, set_id bigint, keys array<bigint>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    keep = common[column]
    row, column = row[keep], (np.cumsum(common) - 1)[column[keep]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def verify(bucket: pa.Table, similarity: float) -> pa.Table:
    """Links inside one bucket, or between two blocks of a large one.

    Returns for each linked text the documents alike to it that no earlier band
    has counted, and the smallest text it is connected with.
    """
    ids, rows = np.unique(bucket["set_id"].to_numpy(), return_index=True)
    bucket = bucket.take(rows)
    band, low, high, blocks = (bucket[name][0].as_py() for name in ("band", "low", "high", "blocks"))
    sets = [np.frombuffer(s, np.uint64) for s in bucket["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(alike, False)
    if low != high:
        block = ids % blocks
        alike &= block[:, None] != block
    fresh = alike.copy()
    buckets = np.array(bucket["buckets"].to_pylist(), np.int64).reshape(len(ids), -1)
    for earlier in buckets.T[:band]:
        fresh &= (earlier[:, None] != earlier) | (earlier == 0)
    label = np.arange(len(ids))
    while True:
        best = np.minimum(label, np.where(alike, label, len(ids)).min(1, initial=len(ids)))
        if (best == label).all():
            break
        label = best
    linked = alike.any(1)
    return pa.table({"set_id": ids[linked], "links": (fresh @ bucket["copies"].to_numpy())[linked], "least": ids[label][linked]})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    width: int = NGRAM_WORDS) -> DataFrame:
    """Per row of ``docs``: its class of alike documents and its number of links.

    Two documents share a class if a chain of alike texts connects them; class_id
    is the smallest doc_id of the class.  Columns: doc_id, class_id, n_links
    (documents alike to this one, copies included).
    """
    bands = bands_for(similarity, recall, BAND_ROWS)
    rows = stored(signatures(docs, bands, BAND_ROWS, width), "signatures")
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    sets = stored(sets, "ngram-sets")

    # Buckets of two or more different sets; of those that hold the same sets, one is enough.
    held = sets.select("set_id", F.posexplode("keys").alias("band", "key"))
    buckets = held.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.bit_xor("set_id").alias("x"), F.bit_xor(F.xxhash64("set_id")).alias("y")
    ).filter("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("band", "key")).alias("one")).select("one.*", "size")
    none = F.array_repeat(F.lit(0).cast("bigint"), bands)
    members = held.join(buckets, ["band", "key"]).groupBy("set_id").agg(
        F.collect_list(F.struct("band", "key", "size")).alias("in_buckets"))
    members = members.join(sets.select("set_id", "doc_id", "copies"), "set_id").select(
        "set_id", F.col("doc_id").alias("first_id"), "copies", "in_buckets",
        F.transform(none, lambda _, band: F.coalesce(
            F.get(F.filter("in_buckets", lambda b: b["band"] == band), 0)["key"], F.lit(0))).alias("buckets"))

    def add_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(0)):
                grams, first = ngram_sets(texts, width)
                part = batch.slice(row, len(texts))
                own = pa.array([grams[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                same = pa.array(set_hashes(grams, first) == part.column(1).to_numpy())  # a doc_id may have several texts
                yield pa.RecordBatch.from_arrays([*part.columns[1:], own], [*batch.schema.names[1:], "grams"]).filter(same)

    wanted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        members, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("text", "set_id", "copies", "in_buckets", "buckets")
    schema = "set_id bigint, copies bigint, in_buckets array<struct<band: int, key: bigint, size: bigint>>, buckets array<bigint>, grams binary"
    placed = wanted.mapInArrow(add_grams, schema).select(
        "set_id", "copies", "buckets", "grams", F.explode("in_buckets").alias("b")
    ).withColumn("blocks", F.ceil(F.col("b.size") / BLOCK_TEXTS)).withColumn("own", F.pmod("set_id", "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("set_id", "copies", "buckets", "grams", "b.band", "b.key", "blocks",
             F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = stored(placed.groupBy("band", "key", "low", "high").applyInArrow(
        lambda bucket: verify(bucket, similarity), "set_id bigint, links bigint, least bigint"), "links")

    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    classes = stored(sets.select("set_id", "copies", "doc_id").join(links, "set_id", "left").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    named = classes.join(classes.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component").filter(
        "n_links > 0").select("set_id", "class_id", "n_links")
    alone = rows.filter("set_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return rows.filter("set_id is not null").join(named, "set_id", "left").select(
        "doc_id", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")).unionAll(alone)
