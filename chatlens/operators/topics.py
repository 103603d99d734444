"""Subjects of messages, learnt from their words alone.

Topics are a mixture of word distributions, fitted by alternating two steps:
estimate each topic's word shares from its messages, then give every message to
the topic that makes its words likeliest.  Messages with the same words are
fitted once, with their number as weight, and always share a topic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import term_tokens
from chatlens.operators.keys import TARGET_KEY
from chatlens.operators.text import with_cleaned
from chatlens.session import stored

# Words that topics are told apart by, the commonest first; others do not count.
VOCABULARY = 20_000
SEED_WORDS = 100
ROUNDS = 6
SMOOTHING = 0.1


@dataclass
class TopicModel:
    """Word counts of messages and the topics' word shares."""

    words: CountVectorizerModel
    shares: NaiveBayesModel

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``topic`` to rows with a list of ``words``; NULL where it is empty."""
        counted = self.shares.transform(self.words.transform(df))
        return counted.withColumn("topic", F.when(F.size("words") > 0, F.col("prediction").cast("int"))).drop(
            "features", "rawPrediction", "probability", "prediction")

    def typical_words(self, k: int = 10) -> list[tuple[int, int, str, float]]:
        """(topic, rank from 1, word, share of the topic's words) of the words that set each topic apart most."""
        log_shares = self.shares.theta.toArray()
        weights = np.exp(self.shares.pi.toArray())[:, None]
        overall = np.log((np.exp(log_shares) * weights).sum(axis=0) / weights.sum())
        telling = np.exp(log_shares) * (log_shares - overall)
        return [(topic, rank + 1, self.words.vocabulary[word], float(np.exp(log_shares[topic, word])))
                for topic in range(len(telling)) for rank, word in enumerate(np.argsort(-telling[topic], kind="stable")[:k])]


def first_topic(words: Column, common: list[str], topics: int) -> Column:
    """A starting topic from the rarest of the common words in a message, so that related messages start together."""
    places = F.array(*map(F.lit, common))
    return F.pmod(F.coalesce(F.array_max(F.transform(words, lambda w: F.array_position(places, w))), F.lit(0)), F.lit(topics)).cast("double")


def learn_topics(messages: DataFrame, topics: int = 10) -> TopicModel | None:
    """Learn at most ``topics`` topics from lists of ``words``; None if no message has words."""
    distinct = stored(messages.filter(F.size("words") > 0).groupBy(F.array_sort("words").alias("words")).agg(
        F.count("*").cast("double").alias("messages")), "distinct_messages")
    if distinct.isEmpty():
        return None
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY).fit(distinct)
    counted = counter.transform(distinct).persist()
    estimator = NaiveBayes(featuresCol="features", labelCol="label", weightCol="messages", smoothing=SMOOTHING)
    common = counter.vocabulary[:SEED_WORDS]
    shares = estimator.fit(counted.withColumn("label", first_topic(F.col("words"), common, topics)))
    for _ in range(ROUNDS - 1):
        shares = estimator.fit(shares.transform(counted).select("features", "messages", F.col("prediction").alias("label")))
    counted.unpersist()
    return TopicModel(counter, shares)


def message_topics(df: DataFrame, stopwords: DataFrame, topics: int = 10) -> tuple[DataFrame, TopicModel | None]:
    """The topic of every row's cleaned words, emoticons aside, and the model that chose it."""
    messages = with_cleaned(df.select(*TARGET_KEY, "content"), stopwords).select(*TARGET_KEY, term_tokens("cleaned").alias("words"))
    model = learn_topics(messages, topics)
    if model is None:
        return messages.select(*TARGET_KEY, F.lit(None).cast("int").alias("topic")), None
    return model.assign(messages).select(*TARGET_KEY, "topic"), model
