"""The corpus operators applied to a folder of tables, each with the settings meant for production.

Every function takes (spark, folder) and returns one row per document or, for
packing, one per piece.  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import (
    byte_bpe, centroids, context_tree, exact_dedup, language_id, license_scan, ngram_join, packing, quality_gam, quality_rules,
    repeated_passages, toxicity, whitening)
from chatlens.llm.samples import in_fold, labelled_sample

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    """Scores with their held-out mark and the label they predict."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the weighed quality rules keep."""
    return quality_rules.judge(table(spark, folder, "documents"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = tokenizer(BYTE_BPE_FILE)
    coded = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that are alike in their word 5-grams."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def quality_model(spark: SparkSession, folder: str, held_out: Column) -> quality_gam.AdditiveModel:
    """The additive quality model, learnt from labelled documents that are not held out."""
    return quality_gam.fit(labelled_sample(
        table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out), "quality",
        quality_gam.SAMPLE_PER_LABEL))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the additive model; a fifth of the ids is held out."""
    held_out = in_fold("doc_id", 5, 0)
    return judged(quality_gam.score(table(spark, folder, "documents"), quality_model(spark, folder, held_out)),
                  held_out, QUALITY_THRESHOLD)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer(WORD_BPE_FILE))


def toxicity_model(spark: SparkSession, folder: str, held_out: Column) -> toxicity.ToxicityModel:
    """The toxicity model, learnt from labelled documents that are not held out."""
    return toxicity.fit(labelled_sample(
        table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out), "toxic",
        toxicity.SAMPLE_PER_LABEL))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out."""
    held_out = in_fold("doc_id", 5, 0)
    return judged(toxicity.score(table(spark, folder, "documents"), toxicity_model(spark, folder, held_out)),
                  held_out, TOXICITY_THRESHOLD)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal without white space."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def language_model(spark: SparkSession, folder: str, held_out: Column) -> language_id.LanguageModel:
    """The language model, learnt from documents with a language that are not held out."""
    docs = table(spark, folder, "documents")
    return language_id.fit(labelled_sample(docs, docs.filter(~held_out), "lang", language_id.SAMPLE_PER_LANGUAGE))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out."""
    held_out = in_fold("doc_id", 4, 2)
    return language_id.identify(table(spark, folder, "documents"), language_model(spark, folder, held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by words and by the context tree; a seventh of the ids is held out."""
    return context_tree.score_documents(table(spark, folder, "documents"), in_fold("doc_id", 7, 2))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=4)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 entries in one of 16 clusters, with a digest of the cluster's centroid."""
    return centroids.cluster(table(spark, folder, "embeddings"), length=64, number=16, rounds=3).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that also start elsewhere, as counts and a digest.

    ``shares_passage`` also tells of passages of words that are too short to be removed.
    """
    rest = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), F.col("shared").alias("shares_passage"))
