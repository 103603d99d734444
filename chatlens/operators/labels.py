"""Human sentiment labels: majority consolidation and annotator agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("negative", "neutral", "positive")


def normalized_labels(labels: DataFrame) -> DataFrame:
    """Labels trimmed and lowercased."""
    return labels.withColumn("label", F.lower(F.trim("label")))


def consolidate_labels(labels: DataFrame) -> DataFrame:
    """One label per message: most votes; ties go to the latest labelled, then smallest annotator."""
    rows = normalized_labels(labels)
    per_value = rows.groupBy("room_id", "message_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        # The row deciding a tie: latest labeled_at, then smallest annotator.
        F.min_by(F.col("annotator"), F.struct(-F.unix_micros("labeled_at"), F.col("annotator"))).alias("ann"),
        F.max("labeled_at").alias("latest"),
    )
    best = per_value.groupBy("room_id", "message_id").agg(
        F.min_by("label", F.struct(-F.col("n"), -F.unix_micros("latest"), F.col("ann"))).alias("label"),
        F.sum("n").alias("votes"),
        F.max("n").alias("agreeing"),
    )
    return best.select("room_id", "message_id", "label", F.col("votes").cast("bigint"),
                       F.col("agreeing").cast("bigint"))


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: labels, labels on shared messages and how many agree with another annotator."""
    rows = normalized_labels(labels)
    per_msg = rows.groupBy("room_id", "message_id").agg(F.count_distinct("annotator").alias("annotators"))
    per_value = rows.groupBy("room_id", "message_id", "label").agg(
        F.count_distinct("annotator").alias("same_label")
    )
    joined = rows.join(per_msg, ["room_id", "message_id"]).join(per_value, ["room_id", "message_id", "label"])
    shared = F.col("annotators") >= 2
    agreed = shared & (F.col("same_label") >= 2)
    out = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(shared).cast("bigint").alias("shared_labels"),
        F.count_if(agreed).cast("bigint").alias("agreed"),
    )
    return out.withColumn("agreement", F.try_divide(F.col("agreed").cast("double"), F.col("shared_labels")))


def label_disagreements(labels: DataFrame, source: DataFrame, stopwords: DataFrame, terms: DataFrame) -> DataFrame:
    """Messages whose annotators disagree, with the majority label and the lexicon's verdict.

    For reviewing noisy labels: one row per labelled message with two or
    more distinct normalised labels, the distinct labels in order, the
    consolidated label, and the lexicon score and label of the message's
    latest written source content.
    """
    from chatlens.operators.keys import SOURCE_KEY, latest_per_key
    from chatlens.operators.text import with_sentiment

    rows = normalized_labels(labels)
    mixed = rows.groupBy("room_id", "message_id").agg(
        F.array_sort(F.collect_set("label")).alias("labels")).filter(F.size("labels") >= 2)
    chosen = consolidate_labels(labels).join(mixed, ["room_id", "message_id"])
    texts = source.select(*SOURCE_KEY, "content", "written_at").join(
        chosen.select(*SOURCE_KEY), list(SOURCE_KEY), "left_semi")
    latest = latest_per_key(texts, SOURCE_KEY, "written_at").drop("written_at")
    scored = with_sentiment(latest, stopwords, terms, key=SOURCE_KEY)
    return chosen.join(scored.select(*SOURCE_KEY, "score", F.col("label").alias("lexicon_label")),
                       list(SOURCE_KEY), "left").select(
        "room_id", "message_id", "votes", "agreeing", F.array_join("labels", ",").alias("labels"),
        F.col("label").alias("majority_label"), F.col("score").alias("lexicon_score"), "lexicon_label")
