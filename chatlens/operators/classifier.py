"""Message sentiment classifier trained on consolidated human labels.

Spark ML pipeline over content only: lowercase word and emoticon tokens, word
pairs, hashed term counts and multinomial Naive Bayes, which trains in one
distributed aggregation pass.  The fitted model is saved for scoring jobs.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import syllables
from chatlens.session import spread_for_cpu
from chatlens.operators.keys import SOURCE_KEY, latest_per_key
from chatlens.operators.labels import LABELS, consolidate_labels

log = logging.getLogger(__name__)

# Rows whose message_id ends in one of these digits are held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def model_tokens(content) -> F.Column:
    """Words and emoticons of a text for the model (stopwords kept: negations matter)."""
    return syllables(content)


def labelled_examples(labels: DataFrame, source: DataFrame) -> DataFrame:
    """Consolidated labels joined to the latest written source row of each message.

    Source rows are first reduced to labelled messages (a semi-join on the
    key), so the latest-row selection shuffles only those.
    """
    consolidated = consolidate_labels(labels)
    rows = source.select(*SOURCE_KEY, "content", "written_at").join(
        consolidated.select(*SOURCE_KEY), list(SOURCE_KEY), "left_semi")
    latest = latest_per_key(rows, SOURCE_KEY, "written_at")
    return consolidated.join(latest.drop("written_at"), list(SOURCE_KEY))


def build_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    tokens = SQLTransformer(statement="SELECT *, tokens AS words FROM __THIS__")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merge = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    index = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc",
                          handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[tokens, pairs, merge, tf, index, nb])


def fit_classifier(examples: DataFrame) -> PipelineModel:
    """Fit the pipeline on rows with ``content`` and ``label``.

    The fit makes several passes (label index, then class counts), so the
    tokenised examples are persisted for its duration; lost blocks are
    recomputed from lineage.
    """
    rows = examples.filter(F.col("label").isin(list(LABELS))).select(
        model_tokens(F.col("content")).alias("tokens"), "label"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline().fit(rows)
    finally:
        rows.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` ('negative', 'neutral' or 'positive') from content alone."""
    labels = model.stages[4].labels
    df = spread_for_cpu(df)
    scored = model.transform(df.withColumn("tokens", model_tokens(F.col("content"))).withColumn(
        "label", F.lit(labels[0])))
    names = F.array(*[F.lit(x) for x in labels])
    out = scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1))
    drop = ["tokens", "words", "pairs", "terms", "features", "y", "rawPrediction", "probability",
            "prediction", "label"]
    return out.drop(*drop)


def is_holdout(message_id) -> F.Column:
    return F.substring(F.col(message_id) if isinstance(message_id, str) else message_id, -1, 1).isin(
        list(HOLDOUT_SUFFIXES))


def train_and_evaluate(labels: DataFrame, source: DataFrame, model_path: str | None = None):
    """Train on examples outside the holdout, save the model, and log the held-out accuracy.

    Returns the held-out predictions and the fitted model.
    """
    examples = labelled_examples(labels, source).persist(StorageLevel.MEMORY_AND_DISK)
    train = examples.filter(~is_holdout("message_id"))
    test = examples.filter(is_holdout("message_id"))
    model = fit_classifier(train)
    if model_path:
        model.write().overwrite().save(model_path)
    original_label = test.withColumnRenamed("label", "gold")
    preds = predict(model, original_label).select(
        "room_id", "message_id", F.col("gold").alias("label"), "predicted"
    )
    summary = preds.agg(F.count(F.lit(1)).alias("n"),
                        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")).first()
    log.info("sentiment classifier: %d held-out examples, accuracy %s", summary["n"], summary["accuracy"])
    examples.unpersist()
    return preds, model


def score_messages(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted label of every target row."""
    rows = df.select("room_id", "bucket_id", "message_id", "content")
    return predict(model, rows).select("room_id", "bucket_id", "message_id", "predicted")
