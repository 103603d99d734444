"""How support agents answer: the time customers wait for them, and how the customers sound afterwards.

A room's messages are ordered by time, customers before agents at equal times,
then by id.  An agent's message is an answer if a customer's comes right before
it.  Rows are ordered within hours only, and each hour passes its first row on
to the hours before it, so a busy room is the work of many tasks.

Messages without a time, and authors who are neither agent nor customer, are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.keys import dedupe_chat_export
from chatlens.operators.text import with_sentiment


def author_roles(users: DataFrame) -> DataFrame:
    """Authors who are agents or customers, whatever the case of their role and the spaces around it."""
    return users.select("user_id", F.lower(F.trim("role")).alias("role")).filter(F.col("role").isin("agent", "customer"))


def with_first_from(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the first non-NULL ``value`` on the rows from each one on, among rows with equal ``keys``.

    ``value`` is a struct that begins with the row's timestamp and message_id.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", "timestamp")).withColumn("_value", value)
    # Latest first, so that the rows from each one on are those before it, which Spark sums up in one pass.
    on = Window.partitionBy(*keys, "_hour").orderBy(F.desc("timestamp"), "role", F.desc("message_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, "_hour").agg(F.min("_value").alias("_first")).withColumn("_later", F.min("_first").over(later))
    return rows.withColumn("_here", F.min("_value").over(on)).join(hours, [*keys, "_hour"]).withColumn(
        name, F.coalesce("_here", "_later")).drop("_hour", "_value", "_here", "_first", "_later")


def answers(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Every answer: room_id, ``answer`` (timestamp, message_id, user_id), ``waiting_since``, and ``asked``, the message right before it.

    ``messages`` has one row per message; ``asked`` holds its columns timestamp, message_id, user_id and, if given, label.
    """
    rows = messages.filter(F.col("timestamp").isNotNull()).join(author_roles(users), "user_id")
    agent = F.when(F.col("role") == "agent", F.struct("timestamp", "message_id", "user_id"))
    asked = [c for c in ("timestamp", "message_id", "user_id", "label") if c in messages.columns]
    return with_first_from(rows, ["room_id"], agent, "answer").filter("role = 'customer' AND answer IS NOT NULL").groupBy(
        "room_id", "answer").agg(F.min("timestamp").alias("waiting_since"), F.max(F.struct(*asked)).alias("asked"))


def agent_answer_times(chat: DataFrame, users: DataFrame) -> DataFrame:
    """Per agent and UTC day: the answers given, and the mean time since the customer's first unanswered message."""
    messages = dedupe_chat_export(chat.select("room_id", "message_id", "user_id", "timestamp", "written_at"))
    waited = F.unix_micros("answer.timestamp") - F.unix_micros("waiting_since")
    return answers(messages, users).groupBy(F.col("answer.user_id").alias("user_id"), F.to_date("answer.timestamp").alias("day")).agg(
        F.count("*").alias("answers"), (F.sum(waited) / F.count("*") / F.lit(1e6)).alias("mean_answer_seconds"))


def agent_mood_effect(chat: DataFrame, users: DataFrame, stopwords: DataFrame, terms: DataFrame) -> DataFrame:
    """Per agent: answers, those after which the customer wrote again, and how many of these sound better or worse than before.

    The mood of a message is its lexicon label.  It is found before the copies
    of a message are reduced to the latest, so that no text is shuffled.
    """
    mood = F.when(F.col("label") == "positive", 1).when(F.col("label") == "negative", -1).otherwise(0)
    labelled = with_sentiment(chat.select("room_id", "message_id", "user_id", "timestamp", "written_at", "content"), stopwords, terms)
    messages = dedupe_chat_export(labelled.select("room_id", "message_id", "user_id", "timestamp", "written_at", mood.alias("label")))
    given = answers(messages, users).select(
        "room_id", F.col("asked.user_id").alias("user_id"), F.col("answer.timestamp").alias("timestamp"),
        F.col("answer.message_id").alias("message_id"), F.lit("agent").alias("role"), F.col("asked.label").alias("label"),
        F.col("answer.user_id").alias("agent"))
    written = messages.filter(F.col("timestamp").isNotNull()).join(author_roles(users).filter("role = 'customer'"), "user_id").select(
        "room_id", "user_id", "timestamp", "message_id", "role", "label", F.lit(None).cast("string").alias("agent"))
    said = F.when(F.col("role") == "customer", F.struct("timestamp", "message_id", "label"))
    after = with_first_from(given.unionByName(written), ["room_id", "user_id"], said, "after").filter("role = 'agent'")
    return after.groupBy(F.col("agent").alias("user_id")).agg(
        F.count("*").alias("answers"), F.count("after").alias("followed"),
        F.count_if(F.col("after.label") > F.col("label")).alias("improved"),
        F.count_if(F.col("after.label") < F.col("label")).alias("worsened"))
