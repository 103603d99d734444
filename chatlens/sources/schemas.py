"""Declared schemas of the chat tables; readers pass them instead of inferring."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE_FIELDS = [
    StructField("room_id", StringType(), False),
    StructField("message_id", StringType(), False),
    StructField("user_id", StringType()),
    StructField("content", StringType()),
    StructField("msg_type", StringType()),
    StructField("device", StringType()),
    StructField("is_edited", BooleanType()),
    StructField("timestamp", TimestampType()),
]

# Raw export of the source table: message columns plus the source write time.
CHAT_MESSAGES = StructType(MESSAGE_FIELDS + [StructField("written_at", TimestampType(), False)])

# Month-bucketed target table, key (room_id, bucket_id, message_id).
BUCKETED_MESSAGES = StructType(
    [
        StructField("room_id", StringType(), False),
        StructField("bucket_id", StringType(), False),
    ]
    + MESSAGE_FIELDS[1:]
    + [StructField("written_at", TimestampType(), False)]
)

# The compacted target, with the time order of its messages as a stored column.
ORDERED_MESSAGES = StructType(BUCKETED_MESSAGES.fields + [StructField("message_order", LongType())])

# Cold archive: the bucketed columns plus the partition columns.
COLD_ARCHIVE = StructType(
    BUCKETED_MESSAGES.fields
    + [StructField("year", IntegerType(), False), StructField("month", IntegerType(), False)]
)

# Live feed of written messages.
MESSAGE_STREAM = StructType(
    [
        StructField("stream_offset", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
    ]
    + MESSAGE_FIELDS
)

SENTIMENT_LABELS = StructType(
    [
        StructField("message_id", StringType(), False),
        StructField("room_id", StringType(), False),
        StructField("annotator", StringType(), False),
        StructField("label", StringType(), False),
        StructField("labeled_at", TimestampType(), False),
    ]
)

# Directory of authors.
CHAT_USERS = StructType([StructField("user_id", StringType(), False), StructField("role", StringType())])

STOPWORDS = StructType([StructField("word", StringType(), False)])
COMPOUND_WORDS = StructType([StructField("word", StringType(), False)])
SENTIMENT_TERMS = StructType(
    [StructField("term", StringType(), False), StructField("score", DoubleType(), False)]
)

TABLE_SCHEMAS = {
    "chat_messages": CHAT_MESSAGES,
    "bucketed_messages": BUCKETED_MESSAGES,
    "cold_archive": COLD_ARCHIVE,
    "message_stream": MESSAGE_STREAM,
    "sentiment_labels": SENTIMENT_LABELS,
    "chat_users": CHAT_USERS,
    "stopwords": STOPWORDS,
    "compound_words": COMPOUND_WORDS,
    "sentiment_terms": SENTIMENT_TERMS,
}

BUCKETED_COLUMNS = [f.name for f in BUCKETED_MESSAGES.fields]
ARCHIVE_COLUMNS = [f.name for f in COLD_ARCHIVE.fields]
MESSAGE_COLUMNS = [f.name for f in CHAT_MESSAGES.fields]
# Columns compared when deciding whether two copies of a message are the same.
PAYLOAD_COLUMNS = ["user_id", "content", "msg_type", "device", "is_edited", "timestamp"]
