"""Messages whose time was corrected into another month, left in one month only.

The right month is the one of the latest source row if the message is stored
there at all, else the month written last.  Rows of the right month are never
removed, so a run that stops between the two tables and starts again finds the
same month right and finishes the work.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import time_bucket
from chatlens.operators.keys import SOURCE_KEY, TARGET_KEY
from chatlens.plans.erase import erase_from
from chatlens.session import stored
from chatlens.sources.replacement import archive_table, bucketed_table

log = logging.getLogger(__name__)


def stale_copies(live: DataFrame, archive: DataFrame, source: DataFrame) -> DataFrame:
    """Keys (room_id, bucket_id, message_id) of stored rows in another month than the right one."""
    columns = [*TARGET_KEY, "written_at"]
    moved = live.select(*columns).unionByName(archive.select(*columns)).groupBy(*SOURCE_KEY).agg(
        F.collect_set("bucket_id").alias("months"),
        F.max(F.struct("written_at", "bucket_id"))["bucket_id"].alias("last_written")).filter(F.size("months") > 1)
    latest = source.select(*SOURCE_KEY, "timestamp", "written_at").join(moved, list(SOURCE_KEY), "left_semi").groupBy(*SOURCE_KEY).agg(
        time_bucket(F.max_by("timestamp", "written_at")).alias("month"))
    right = F.when(F.array_contains("months", F.col("month")), F.col("month")).otherwise(F.col("last_written"))
    return moved.join(latest, list(SOURCE_KEY), "left").withColumn("right_month", right).select(
        "room_id", F.explode("months").alias("bucket_id"), "message_id", "right_month").filter(
        "bucket_id <> right_month").drop("right_month")


def repair_moved_messages(spark: SparkSession, source: DataFrame, target_path: str, archive_path: str) -> dict[str, int]:
    """Remove the stale copies from the target and the archive; returns the rows removed from each."""
    tables = {"live": bucketed_table(spark, target_path), "archive": archive_table(spark, archive_path)}
    stale = stored(stale_copies(tables["live"].read(), tables["archive"].read(), source), "stale_copies")
    report = {tier: erase_from(table, stale) for tier, table in tables.items()}
    log.info("stale copies removed: %s", report)
    return report
