"""Reading the live feed and the sinks shared by the streaming jobs.

The sinks are ``foreachBatch`` writers that put each micro-batch's output
in its own ``batch_id`` partition: a batch replayed after a restart from the
checkpoint replaces its own partition, so nothing is lost or counted twice.

* ``FirstDeliverySink`` emits each key once.  Inside a batch the smallest
  ``stream_offset`` wins; keys emitted by earlier batches are dropped by an
  anti-join.  Emitted keys lie in folders by the day inside the message id,
  so a batch reads only the days that its own keys name, however late a copy
  comes, and the result does not depend on how the feed is cut into batches.
* ``WindowedSink`` adds per-batch partial window results of the first
  deliveries; the result sums them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.timeuuid import id_time
from chatlens.sources.schemas import MESSAGE_STREAM
from chatlens.sources.sinks import path_exists

KEY = ["room_id", "message_id"]
EMITTED_KEYS = "room_id string, message_id string, arrived_at timestamp, batch_id bigint, key_day string"


def key_day():
    """The folder of a key: the day inside its message id, or one of 64 groups for ids that carry no time."""
    return F.coalesce(F.date_format(id_time("message_id"), "yyyy-MM-dd"),
                      F.concat(F.lit("other-"), F.pmod(F.hash("message_id"), F.lit(64)).cast("string")))


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files with a declared schema.

    ``path`` is a folder of feed files, or one file (read through its folder
    with a glob filter on its name).
    """
    reader = spark.readStream.schema(MESSAGE_STREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not path_is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def run_available(stream: DataFrame, checkpoint: str, *, mode: str = "append", sink=None,
                  fmt: str = "parquet", path: str | None = None, query_name: str | None = None):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int, part: str, value) -> None:
    """Write one batch's rows under ``part`` (a column of this value) and its ``batch_id``; a replay replaces them."""
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn(part, value)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part, "batch_id").parquet(path))


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's output with its declared schema, as an output without rows leaves no file to take one from."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class FirstDeliveries:
    """Exact first delivery of each (room_id, message_id), batch after batch.

    Inside a batch the smallest ``stream_offset`` wins.  Keys that earlier
    batches have emitted are read back from ``keys_path`` and dropped.  Earlier
    attempts of the same batch are ignored, so a replayed batch selects the
    same rows again.
    """

    def __init__(self, keys_path: str):
        self.keys_path = keys_path

    def select(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """First deliveries in ``batch`` of keys not emitted by earlier batches."""
        spark = batch.sparkSession
        w = Window.partitionBy(*KEY).orderBy("stream_offset")
        first = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        if not path_exists(spark, self.keys_path):
            return first
        days = [r[0] for r in batch.select(key_day()).distinct().collect()]
        seen = spark.read.schema(EMITTED_KEYS).parquet(self.keys_path).filter(
            F.col("key_day").isin(days) & (F.col("batch_id") < batch_id))
        return first.join(seen.select(*KEY), KEY, "left_anti")

    def record(self, first: DataFrame, batch_id: int) -> None:
        _write_batch(first.select(*KEY, "arrived_at"), self.keys_path, batch_id, "key_day", key_day())


class FirstDeliverySink:
    """``foreachBatch`` sink writing each message once, from its first delivery.

    The output table doubles as the record of emitted keys.
    """

    def __init__(self, path: str, transform=None):
        self.path = path
        self.deliveries = FirstDeliveries(path)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first = self.deliveries.select(batch, batch_id)
            if self.transform is not None:
                first = self.transform(first)
            _write_batch(first, self.path, batch_id, "key_day", key_day())
        finally:
            batch.unpersist()

    def result(self, feed: DataFrame) -> DataFrame:
        """Everything written so far, with the columns that rows of ``feed`` get; none if the feed had no rows."""
        schema = (self.transform(feed) if self.transform else feed).schema
        return read_output(feed.sparkSession, self.path, schema)


class WindowedSink:
    """``foreachBatch`` sink aggregating first deliveries into hourly event-time windows.

    ``aggregate(rows)`` turns one batch's counted rows into partial results
    keyed by (room_id, window_start); each batch's partials go to their own
    ``batch_id`` partition, so a replay replaces rather than adds.  The
    current result sums the partials of all batches.

    With ``final_path``, windows also go out once, final: a row counts only if
    it arrives within ``lateness_seconds`` of its event time, so a window is
    closed once a delivery arrived later than its end plus that lateness.  The
    windows a batch closes are written, with their totals from ``finish``,
    under that batch's id.
    """

    def __init__(self, path: str, keys_path: str, counted, aggregate,
                 final_path: str | None = None, lateness_seconds: int = 0, finish=None, window_seconds: int = 3600):
        self.path = path
        self.schema = None
        self.deliveries = FirstDeliveries(keys_path)
        self.progress_path = keys_path.rstrip("/") + "-progress"
        self.counted = counted
        self.aggregate = aggregate
        self.final_path = final_path
        self.lateness_seconds = lateness_seconds
        self.finish = finish
        self.window_seconds = window_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            previous = self._progress(spark, batch_id)
            first = self.deliveries.select(batch, batch_id).persist()
            partials = self.aggregate(self.counted(first))
            # Declared for reading back, as a batch of late rows alone leaves no file to take a schema from.
            self.schema = partials.schema.add("window_day", "date").add("batch_id", "long")
            _write_batch(partials, self.path, batch_id, "window_day", F.to_date("window_start"))
            self.deliveries.record(first, batch_id)
            self._record_progress(first, batch_id)
            first.unpersist()
            if self.final_path:
                self._emit_closed(spark, batch_id, previous)
        finally:
            batch.unpersist()

    def _progress(self, spark: SparkSession, batch_id: int):
        """Latest arrival up to the last batch before ``batch_id``; each batch leaves one row with it."""
        if not path_exists(spark, self.progress_path):
            return None
        rows = spark.read.schema("latest timestamp, batch_id bigint").parquet(self.progress_path)
        return rows.filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]

    def _record_progress(self, first: DataFrame, batch_id: int) -> None:
        row = first.agg(F.max("arrived_at").alias("latest")).coalesce(1)
        row.write.mode("overwrite").parquet(f"{self.progress_path}/batch_id={batch_id}")

    def _emit_closed(self, spark: SparkSession, batch_id: int, previous) -> None:
        current = self._progress(spark, batch_id + 1)
        if current is None:
            return
        reach = F.make_dt_interval(secs=F.lit(self.window_seconds + self.lateness_seconds))
        end = F.col("window_start") + reach
        closed = end < F.lit(current)
        if previous is not None:
            closed = closed & (end >= F.lit(previous))
        partials = spark.read.schema(self.schema).parquet(self.path).filter(F.col("batch_id") <= batch_id)
        # Only windows ending between the previous and the current progress can close now;
        # their day folders are the only ones read.
        reach_days = F.make_dt_interval(secs=F.lit(self.window_seconds + self.lateness_seconds + 86400))
        days = F.col("window_day") <= F.to_date(F.lit(current))
        if previous is not None:
            days = days & (F.col("window_day") >= F.to_date(F.lit(previous) - reach_days))
        partials = partials.filter(days).drop("batch_id", "window_day")
        final = self.finish(partials.filter(closed))
        (final.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.final_path))

    def partials(self, feed: DataFrame) -> DataFrame:
        """Partial results of all batches, with the columns that rows of ``feed`` get."""
        return read_output(feed.sparkSession, self.path, self.aggregate(self.counted(feed)).schema)
