"""Choosing documents: held-out folds, bounded samples of labelled ones, and those that a decision keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` groups of keys; rows without a key do, so nothing is learnt from them."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` documents (doc_id, text, label) of each label value, drawn by a hash of the key.

    NULL labels are left out; a document labelled more than once counts with its
    highest label.  The ids drawn are few by construction, so they are broadcast.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).alias("label")).dropna().groupBy(
        "doc_id").agg(F.max("label").alias("label"))
    share = F.lit(0.0)
    for row in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == row["label"], per_label / row["count"]).otherwise(share)
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20) < share)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(drawn), "doc_id")


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose doc_id is in ``kept``.

    Rows that repeat a doc_id and a text (but for white space) are one document, of which one row stays.
    """
    out = docs.alias("docs").join(kept.select("doc_id").alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return out
    squeezed = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    return out.withColumn("__text", F.sha2(squeezed, 256)).dropDuplicates(["doc_id", "__text"]).drop("__text")
