"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it has kept and ``folder`` holds the tables that models are learnt from.  All
stages but the last return the rows they keep with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import exact_dedup, language_id, ngram_join, packing, queries, toxicity
from chatlens.llm.samples import keep_documents
from chatlens.llm.storage import stored

LEAST_LANGUAGE_SHARE = 0.5


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, learnt from all labels, does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, folder, F.lit(False)), queries.TOXICITY_THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with at least half of their words in the corpus's languages together."""
    return language_id.keep_identified(docs, queries.language_model(spark, folder, F.lit(False)), LEAST_LANGUAGE_SHARE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal without white space."""
    return keep_documents(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of texts that are alike in their word 5-grams."""
    return keep_documents(docs, ngram_join.near_duplicates(docs).filter("doc_id <=> class_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in pieces, and the pieces' places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer(queries.WORD_BPE_FILE), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each stored before the next one reads it."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
