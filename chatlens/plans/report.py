"""The profiling report: every table behind the profiling charts in one job.

The target table is scanned once: a single ``GROUPING SETS`` aggregate counts
rows by room, device, UTC hour, message type, (room, bucket) and user.  The
counts are stored, and each chart is cut from them.  The raw export is scanned once
for the edited share.  The job writes one folder per chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.profile import share_pct
from chatlens.session import stored

REPORT_CHARTS = ("top_rooms", "device", "hour", "msg_type", "room_buckets", "top_users", "edited")


def _ranked(frame: DataFrame, key: str, n: int) -> DataFrame:
    return frame.orderBy(F.desc("cnt"), F.asc_nulls_last(key)).limit(n)


def profile_report(target: DataFrame, source: DataFrame, room_id: str = "room_999",
                   top_rooms: int = 10, top_users: int = 15) -> DataFrame:
    """Long table ``(chart, key, cnt, pct)`` of all profiling charts."""
    spark = target.sparkSession
    rows = target.select("room_id", "device", F.hour("timestamp").alias("hour"), "msg_type",
                         F.when(F.col("room_id") == room_id, F.col("bucket_id")).alias("room_bucket"),
                         "user_id")
    sets = [["room_id"], ["device"], ["hour"], ["msg_type"], ["room_bucket"], ["user_id"]]
    grouped = stored(rows.groupingSets(sets, "room_id", "device", "hour", "msg_type", "room_bucket", "user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.grouping_id().alias("gid")), "report_counts")
    names = ["room_id", "device", "hour", "msg_type", "room_bucket", "user_id"]

    def level(col: str) -> DataFrame:
        bits = sum(1 << (len(names) - 1 - i) for i, c in enumerate(names) if c != col)
        return grouped.filter(F.col("gid") == bits).select(F.col(col).alias("key"), "cnt")

    # One row; broadcast below.  The hour level has at most 24 rows.
    total = level("room_id").agg(F.sum("cnt").alias("total"))
    null_pct = F.lit(None).cast("double")
    parts = [
        _ranked(level("room_id"), "key", top_rooms).select(F.lit("top_rooms").alias("chart"), "key", "cnt",
                                                           null_pct.alias("pct")),
        level("device").crossJoin(F.broadcast(total)).select(
            F.lit("device").alias("chart"), "key", "cnt", share_pct(F.col("cnt"), F.col("total")).alias("pct")),
        spark.range(24).select(F.col("id").cast("int").alias("h"))
        .join(F.broadcast(level("hour").filter(F.col("key").isNotNull())),
              F.col("h") == F.col("key").cast("int"), "left")
        .select(F.lit("hour").alias("chart"), F.lpad(F.col("h").cast("string"), 2, "0").alias("key"),
                F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"), null_pct.alias("pct")),
        level("msg_type").select(F.lit("msg_type").alias("chart"), "key", "cnt", null_pct.alias("pct")),
        level("room_bucket").filter(F.col("key").isNotNull()).select(
            F.lit("room_buckets").alias("chart"), "key", "cnt", null_pct.alias("pct")),
        _ranked(level("user_id"), "key", top_users).select(F.lit("top_users").alias("chart"), "key", "cnt",
                                                           null_pct.alias("pct")),
    ]
    edited = source.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_edited")).alias("edited"))
    parts.append(edited.select(F.explode(F.array(
        F.struct(F.lit("edited").alias("key"), F.col("edited").cast("bigint").alias("cnt"), F.col("total")),
        F.struct(F.lit("unedited").alias("key"), (F.col("total") - F.col("edited")).alias("cnt"), F.col("total")),
    )).alias("e")).select(F.lit("edited").alias("chart"), "e.key", "e.cnt",
                          share_pct(F.col("e.cnt"), F.col("e.total")).alias("pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("chart", F.col("key").cast("string").alias("key"), "cnt", "pct"))
    return out.select("chart", F.col("key").cast("string"), F.col("cnt").cast("bigint"), "pct")


def write_profile_report(report: DataFrame, path: str) -> None:
    """One folder per chart (``chart=<name>``) of the report."""
    report.write.mode("overwrite").partitionBy("chart").parquet(path)
