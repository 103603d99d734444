"""Moving the running chat service to the month-bucketed table without losing a message.

The export is migrated first.  The live feed then fills the gaps: messages that
the target has in no month, as the feed delivered them first.  Messages that
the target has stay as they are, because the export knows their later edits.

Each step can be repeated: migration upserts, the stream goes on from its
checkpoint and writes every feed row once, and a message filled in is no gap any
more.  So a run that stopped anywhere is simply started again, and it can be
repeated until the service switches, each time with what the feed has brought since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chatlens.functions.timefn import DEFAULT_AS_OF, add_time_bucket
from chatlens.operators.keys import SOURCE_KEY, invalid_reason, latest_per_key
from chatlens.plans.migrate import migrate
from chatlens.sources.replacement import bucketed_table
from chatlens.sources.schemas import BUCKETED_COLUMNS, MESSAGE_STREAM
from chatlens.sources.sinks import write_bucketed
from chatlens.streaming.feed import read_output, run_available

log = logging.getLogger(__name__)

FEED_WITH_REASON = StructType([*MESSAGE_STREAM.fields, StructField("reason", StringType())])


@dataclass
class CutoverReport:
    rows_migrated: int
    rows_filled: int
    rows_quarantined: int
    messages_missing: int


def gaps(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed messages that no month of the target has, each from its first delivery, as target rows."""
    key = list(SOURCE_KEY)
    absent = valid.join(stored.select(*key), key, "left_anti")
    first = latest_per_key(absent.withColumn("_place", -F.col("stream_offset")), key, "_place")
    return add_time_bucket(first).withColumn("written_at", F.col("arrived_at")).select(*BUCKETED_COLUMNS)


def cut_over(spark: SparkSession, export: DataFrame, feed: DataFrame, target_path: str, work_path: str, *, as_of=DEFAULT_AS_OF,
             mode: str = "optimized") -> CutoverReport:
    """Bring the target up to the export and the feed; switch the service when ``messages_missing`` is 0.

    ``feed`` is a stream.  ``work_path`` keeps its rows and its checkpoint between
    runs; rows that the target cannot accept go to folders beside the target, with the reason.
    """
    moved = migrate(spark, export, target_path, as_of=as_of, mode=mode)

    arrived, quarantine = f"{work_path.rstrip('/')}/feed", target_path.rstrip("/") + "_feed_quarantine"
    run_available(feed.withColumn("reason", invalid_reason()), f"{work_path.rstrip('/')}/checkpoint", path=arrived)
    delivered = read_output(spark, arrived, FEED_WITH_REASON)
    delivered.filter("reason IS NOT NULL").write.mode("overwrite").parquet(quarantine)
    valid = delivered.filter("reason IS NULL")

    target = bucketed_table(spark, target_path)
    stored = target.read()
    new = gaps(valid, stored).persist()
    # One month a row at most.
    per_month = {r["bucket_id"]: r["count"] for r in new.groupBy("bucket_id").count().collect()}
    if per_month:
        with target.replacing() as staged:
            write_bucketed(stored.filter(F.col("bucket_id").isin(list(per_month))).unionByName(new), staged, mode=mode, overwrite="static")
    new.unpersist()

    key = list(SOURCE_KEY)
    wanted = export.filter(invalid_reason().isNull()).select(*key).unionByName(valid.select(*key)).distinct()
    missing = wanted.join(target.read().select(*key), key, "left_anti").count()
    refused = moved.rows_quarantined + delivered.filter("reason IS NOT NULL").count()
    report = CutoverReport(moved.rows_written, sum(per_month.values()), refused, missing)
    log.info("cut-over: %s", report)
    return report
