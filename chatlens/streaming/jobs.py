"""Streaming jobs: dedupe, late rows, windowed counts, hot rooms, cleaning, sentiment, upsert.

Windowed jobs count a row when it is the first delivery of its key, has an
event time and arrived no later than ``allowed_lateness`` after it.  The
first delivery is chosen exactly (smallest offset) before the rule is
applied, because a redelivery may differ from the first copy in its NULLs.
Each micro-batch adds partial window results under its own batch id, so the
result does not depend on how the feed is cut and a replay never double
counts.  A window can no longer change once the feed has moved more than the
allowed lateness past its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlens.functions.text import clean_text
from chatlens.functions.timeuuid import is_timeuuid
from chatlens.operators.keys import TARGET_KEY, latest_per_key, upsert_by_key
from chatlens.operators.text import stopword_list
from chatlens.sources.replacement import bucketed_table
from chatlens.sources.schemas import BUCKETED_COLUMNS, BUCKETED_MESSAGES
from chatlens.sources.sinks import path_exists, read_bucketed, write_bucketed
from chatlens.streaming.feed import FirstDeliverySink, WindowedSink, read_output, run_available

DEFAULT_LATENESS_SECONDS = 2 * 3600


def lateness(ts: str = "timestamp") -> F.Column:
    """Seconds between event time and arrival."""
    return (F.unix_micros("arrived_at") - F.unix_micros(ts)) / F.lit(1e6)


def late_rows(feed: DataFrame, allowed_lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Feed rows that cannot join event-time windows, with the reason."""
    reason = (F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
              .when(lateness() > allowed_lateness_seconds, F.lit("too_late")))
    return feed.select("stream_offset", "room_id", "message_id", "timestamp", "arrived_at",
                       reason.alias("reason")).filter(F.col("reason").isNotNull())


def counted(first: DataFrame, allowed_lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """First deliveries that join windows: an event time, and arrival within the allowed lateness."""
    return first.filter(F.col("timestamp").isNotNull() & (lateness() <= allowed_lateness_seconds)).withColumn(
        "window_start", F.date_trunc("hour", "timestamp"))


def window_partials(rows: DataFrame) -> DataFrame:
    """Rows per (room, hourly window) of one batch."""
    return rows.groupBy("room_id", "window_start").agg(F.count(F.lit(1)).alias("messages"))


# Declared, as a short feed closes no window and leaves no file to take a schema from.
WINDOW_COUNTS = "room_id string, window_start timestamp, window_end timestamp, messages bigint"


def window_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("room_id", "window_start").agg(F.sum("messages").alias("messages")).select(
        "room_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("messages").cast("bigint").alias("messages"))


def sentiment_partials(stopwords: DataFrame, terms: DataFrame):
    """Per-batch sentiment partials; the word lists are collected once, when this is called."""
    from chatlens.operators.text import lexicon_hits, polarity_lexicon, score_hits, sentiment_label
    from chatlens.functions.text import clean_tokens

    words = stopword_list(stopwords)
    lexicon = {r.term: r.score for r in polarity_lexicon(terms).collect()}

    def aggregate(rows: DataFrame) -> DataFrame:
        # Tokens are computed once per row; the scorer refers to them at every n-gram position.
        tokens = rows.withColumn("_tokens", clean_tokens(F.col("content"), words))
        hits = tokens.withColumn("_hits", lexicon_hits(F.col("_tokens"), lexicon))
        score, _ = score_hits(F.col("_hits"), lexicon)
        scored = hits.withColumn("score", score).withColumn("label", sentiment_label(F.col("score")))
        return scored.groupBy("room_id", "window_start").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score_sum"),
            F.count_if(F.col("label") == "negative").alias("negative"),
            F.count_if(F.col("label") == "neutral").alias("neutral"),
            F.count_if(F.col("label") == "positive").alias("positive"))

    return aggregate


def sentiment_totals(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("room_id", "window_start").agg(
        F.sum("messages").alias("messages"), F.sum("score_sum").alias("score_sum"),
        F.sum("negative").alias("negative"), F.sum("neutral").alias("neutral"), F.sum("positive").alias("positive"))
    return agg.select("room_id", "window_start", F.col("messages").cast("bigint"),
                      (F.col("score_sum") / F.col("messages")).alias("avg_score"),
                      F.col("negative").cast("bigint"), F.col("neutral").cast("bigint"),
                      F.col("positive").cast("bigint"))


def hot_rooms(window_counts: DataFrame) -> DataFrame:
    """Busiest room per window (smallest room_id on ties) and its share of the window."""
    per = window_counts.groupBy("window_start").agg(
        F.min_by("room_id", F.struct(-F.col("messages"), F.col("room_id"))).alias("room_id"),
        F.max("messages").alias("messages"),
        F.sum("messages").alias("window_total"),
    )
    return per.select("window_start", "room_id", "messages", "window_total",
                      (F.col("messages") / F.col("window_total")).alias("share"))


# Runners: each consumes what the feed holds now and returns the final result.

def run_dedup(spark: SparkSession, feed: DataFrame, out_path: str, checkpoint: str,
              transform=None) -> DataFrame:
    sink = FirstDeliverySink(out_path, transform)
    run_available(feed, checkpoint, sink=sink)
    return sink.result(feed)


def run_late_rows(spark: SparkSession, feed: DataFrame, out_path: str, checkpoint: str,
                  allowed_lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    late = late_rows(feed, allowed_lateness_seconds)
    run_available(late, checkpoint, path=out_path)
    return read_output(spark, out_path, late.schema)


def run_window_counts(spark: SparkSession, feed: DataFrame, out_path: str, checkpoint: str,
                      allowed_lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
                      late_path: str | None = None) -> DataFrame:
    """Hourly window counts per room; late rows, if asked, go to a side table in parallel.

    Closed windows are also emitted once, final, to ``<out_path>-final``.
    """
    sink = WindowedSink(out_path, out_path.rstrip("/") + "-keys",
                        lambda first: counted(first, allowed_lateness_seconds), window_partials,
                        final_path=out_path.rstrip("/") + "-final", lateness_seconds=allowed_lateness_seconds,
                        finish=window_totals)
    side = None
    if late_path:
        side = (late_rows(feed, allowed_lateness_seconds).writeStream
                .option("checkpointLocation", checkpoint.rstrip("/") + "-late")
                .format("parquet").option("path", late_path).trigger(availableNow=True).start())
    run_available(feed, checkpoint, sink=sink)
    if side is not None:
        side.awaitTermination()
    return window_totals(sink.partials(feed))


def closed_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Window counts emitted once each, after the window could no longer change.

    ``out_path`` is the output folder of ``run_window_counts``.
    """
    return read_output(spark, out_path.rstrip("/") + "-final", StructType.fromDDL(WINDOW_COUNTS))


def run_sentiment_windows(spark: SparkSession, feed: DataFrame, stopwords: DataFrame, terms: DataFrame,
                          out_path: str, checkpoint: str,
                          allowed_lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    sink = WindowedSink(out_path, out_path.rstrip("/") + "-keys",
                        lambda first: counted(first, allowed_lateness_seconds), sentiment_partials(stopwords, terms))
    run_available(feed, checkpoint, sink=sink)
    return sentiment_totals(sink.partials(feed))


def run_clean(spark: SparkSession, feed: DataFrame, stopwords: DataFrame, out_path: str,
              checkpoint: str) -> DataFrame:
    """Cleaned text of each message once; the stopword list is loaded once, not per batch."""
    words = stopword_list(stopwords)

    def transform(first: DataFrame) -> DataFrame:
        return first.select("stream_offset", "room_id", "message_id",
                            clean_text(F.col("content"), words).alias("cleaned"), "arrived_at")

    return run_dedup(spark, feed, out_path, checkpoint, transform=transform).drop("arrived_at")


class StreamUpsert:
    """``foreachBatch`` sink upserting valid feed rows into a bucketed table."""

    def __init__(self, target_path: str, quarantine_path: str):
        self.target_path = target_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            valid = is_timeuuid("message_id") & F.col("timestamp").isNotNull()
            bad = batch.filter(~valid).withColumn(
                "reason", F.when(~is_timeuuid("message_id"), "invalid_message_id").otherwise("null_timestamp"))
            (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine_path))
            rows = batch.filter(valid).withColumn("bucket_id", F.date_format("timestamp", "yyyy-MM"))
            rows = latest_per_key(rows, TARGET_KEY, "stream_offset").withColumn("written_at", F.col("arrived_at"))
            incoming = rows.select(*BUCKETED_COLUMNS)
            buckets = [r.bucket_id for r in incoming.select("bucket_id").distinct().collect()]
            if not buckets:
                return
            target = bucketed_table(spark, self.target_path)
            if path_exists(spark, self.target_path):
                stored = read_bucketed(spark, self.target_path).filter(F.col("bucket_id").isin(buckets))
            else:
                stored = spark.createDataFrame([], BUCKETED_MESSAGES)
            with target.replacing() as stage:
                write_bucketed(upsert_by_key(stored, incoming), stage, overwrite="static")
        finally:
            batch.unpersist()


def run_stream_migrate(spark: SparkSession, feed: DataFrame, target_path: str, checkpoint: str,
                       quarantine_path: str | None = None) -> DataFrame:
    sink = StreamUpsert(target_path, quarantine_path or target_path.rstrip("/") + "_stream_quarantine")
    run_available(feed, checkpoint, sink=sink)
    return read_bucketed(spark, target_path)
