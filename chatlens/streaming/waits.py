"""Customers who wait too long for an agent, watched over the live feed.

A wait is a run of a room's customer rows up to the next agent row.  Rows may
arrive out of order by the allowed lateness, so a wait is final once the feed
has moved past its answer by that much.  Until then its rows are carried from
batch to batch, those that no late row can come between as one.  A wait is also
reported, once, as soon as it exceeds the limit while the customer still waits.

Each batch writes its final waits, its new reports and what it carries on under
its own batch id and reads what the batch before carried, so a batch repeated
after a restart replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.operators.answers import author_roles
from chatlens.sources.sinks import file_system, path_exists
from chatlens.streaming.feed import FirstDeliveries, run_available
from chatlens.streaming.jobs import DEFAULT_LATENESS_SECONDS, counted

DEFAULT_WAIT_SECONDS = 30 * 60
WAITS = "room_id string, waiting_since timestamp, answered_at timestamp, messages bigint"
# Rows carried on: 'customer' rows (how many, and whether their wait is reported), 'agent' rows, and the feed's latest arrival.
CARRIED = "room_id string, timestamp timestamp, role string, messages bigint, reported boolean"


def seconds(number: int) -> Column:
    return F.make_dt_interval(secs=F.lit(number))


def with_next_agent(rows: DataFrame) -> DataFrame:
    """Add ``answered_at``, the time of the room's first agent row from each row on (customers come first at equal times).

    Rows are ordered within hours only, and the hours of a room pass on their
    first agent row, so a busy room is the work of many tasks.
    """
    agent = F.when(F.col("role") == "agent", F.col("timestamp"))
    rows = rows.withColumn("hour", F.date_trunc("hour", "timestamp"))
    following = Window.partitionBy("room_id", "hour").orderBy("timestamp", F.desc("role")).rowsBetween(0, Window.unboundedFollowing)
    later = Window.partitionBy("room_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = rows.groupBy("room_id", "hour").agg(F.min(agent).alias("first_agent")).select(
        "room_id", "hour", F.min("first_agent").over(later).alias("later_agent"))
    return rows.withColumn("next_agent", F.min(agent).over(following)).join(hours, ["room_id", "hour"]).withColumn(
        "answered_at", F.coalesce("next_agent", "later_agent")).drop("hour", "next_agent", "later_agent")


def waits(rows: DataFrame) -> DataFrame:
    """Every wait among rows with ``answered_at``, and whether it is reported already."""
    return rows.filter("role = 'customer'").groupBy("room_id", "answered_at").agg(
        F.min("timestamp").alias("waiting_since"), F.sum("messages").alias("messages"), F.min_by("reported", "timestamp").alias("reported"))


def exceeding(found: DataFrame, latest, limit_seconds: int) -> DataFrame:
    """Waits longer than the limit, measured to their answer or else to the feed's latest arrival."""
    return found.filter(F.coalesce("answered_at", F.lit(latest)) > F.col("waiting_since") + seconds(limit_seconds))


class WaitSink:
    """``foreachBatch`` sink that follows the waits of all rooms; ``path`` holds its tables."""

    def __init__(self, users: DataFrame, path: str, wait_seconds: int, lateness_seconds: int):
        self.path, self.roles = path.rstrip("/"), author_roles(users)
        self.wait_seconds, self.lateness_seconds = wait_seconds, lateness_seconds
        self.deliveries = FirstDeliveries(f"{self.path}/keys")

    def _table(self, name: str, batch_id: int) -> str:
        return f"{self.path}/{name}/batch_id={batch_id}"

    def carried(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """What the latest batch, or the latest one before ``before``, carried on."""
        fs, folder = file_system(spark, f"{self.path}/carried")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [int(n.split("=")[1]) for n in names if path_exists(spark, f"{self.path}/carried/{n}/_SUCCESS")]
        done = [b for b in done if before is None or b < before]
        if not done:
            return spark.createDataFrame([], CARRIED)
        return spark.read.schema(CARRIED).parquet(self._table("carried", max(done)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            first = self.deliveries.select(batch, batch_id).persist()
            before = self.carried(spark, batch_id)
            latest = batch.select(F.col("arrived_at").alias("timestamp")).unionByName(
                before.filter("role = 'feed'").select("timestamp")).agg(F.max("timestamp")).first()[0]
            if latest is None:
                return
            new = counted(first, self.lateness_seconds).join(self.roles, "user_id").select(
                "room_id", "timestamp", "role", F.lit(1).cast("bigint").alias("messages"), F.lit(False).alias("reported"))
            rows = with_next_agent(new.unionByName(before.filter("role <> 'feed'"))).persist()

            # No row older than this can still arrive.
            settled = F.lit(latest) - seconds(self.lateness_seconds)
            found = waits(rows)
            final = exceeding(found.filter(F.col("answered_at") < settled), latest, self.wait_seconds)
            self._write(final, "final", batch_id)
            told = exceeding(found.filter(F.col("answered_at").isNull()), latest, self.wait_seconds)
            self._write(told.filter("not reported"), "reports", batch_id)

            kept = rows.filter((F.col("answered_at") >= settled) | F.col("answered_at").isNull())
            place = F.when((F.col("role") == "agent") | (F.col("timestamp") >= settled), F.col("timestamp"))
            kept = kept.groupBy("room_id", "role", "answered_at", place.alias("place")).agg(
                F.min("timestamp").alias("timestamp"), F.sum("messages").alias("messages"), F.min_by("reported", "timestamp").alias("reported"))
            told = told.select("room_id", F.col("waiting_since").alias("timestamp"), F.lit(True).alias("told"))
            end = spark.range(1).select(F.lit(None).cast("string").alias("room_id"), F.lit(latest).alias("timestamp"), F.lit("feed").alias("role"),
                                        F.lit(0).cast("bigint").alias("messages"), F.lit(False).alias("reported"))
            kept = kept.join(told, ["room_id", "timestamp"], "left").withColumn(
                "reported", F.col("reported") | F.coalesce("told", F.lit(False))).select(end.columns)
            self.deliveries.record(first, batch_id)
            kept.unionByName(end).write.mode("overwrite").parquet(self._table("carried", batch_id))
            rows.unpersist()
            first.unpersist()
        finally:
            batch.unpersist()

    def _write(self, found: DataFrame, name: str, batch_id: int) -> None:
        found.select("room_id", "waiting_since", "answered_at", "messages").write.mode("overwrite").parquet(self._table(name, batch_id))

    def reports(self, spark: SparkSession) -> DataFrame:
        """Waits as they were when they exceeded the limit with the customer still waiting."""
        return self._read(spark, "reports")

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        if not path_exists(spark, f"{self.path}/{name}"):
            return spark.createDataFrame([], WAITS)
        return spark.read.schema(WAITS).parquet(f"{self.path}/{name}").select("room_id", "waiting_since", "answered_at", "messages")

    def result(self, spark: SparkSession) -> DataFrame:
        """All waits over the limit: the final ones, and those that still can change, as they stand."""
        carried = self.carried(spark)
        latest = carried.filter("role = 'feed'").agg(F.max("timestamp")).first()[0]
        open_waits = exceeding(waits(with_next_agent(carried.filter("role <> 'feed'"))), latest, self.wait_seconds)
        return self._read(spark, "final").unionByName(open_waits.select("room_id", "waiting_since", "answered_at", "messages"))


def run_unanswered(spark: SparkSession, feed: DataFrame, users: DataFrame, path: str, checkpoint: str,
                   wait_seconds: int = DEFAULT_WAIT_SECONDS, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Follow the feed as far as it goes now; returns every wait over the limit."""
    sink = WaitSink(users, path, wait_seconds, lateness_seconds)
    run_available(feed, checkpoint, sink=sink)
    return sink.result(spark)
