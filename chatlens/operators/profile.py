"""Profiling aggregations: counts, shares, histograms and hot partitions.

Every operator is one declarative aggregate, so Spark combines counts on the
map side before shuffling: a room holding a third of all rows costs one
partial count per task, not a third of the rows in one task.  Rankings use a
total order (count descending, then key ascending with NULL last) so that
ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timefn import time_bucket
from chatlens.session import stored


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, all rows counted, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame, only_nonzero: bool = True) -> DataFrame:
    """Type and NULL count of every column, computed in a single aggregate."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if only_nonzero:
        out = out.filter(F.col("nulls") > 0)
    return out


def time_range(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Earliest and latest non-NULL time."""
    return df.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))


def group_counts(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """Rows per value of ``key`` as stored, NULL forming its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def room_counts(df: DataFrame) -> DataFrame:
    """Rows per room."""
    return group_counts(df, "room_id")


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` largest groups of ``key`` with ``rank`` from 1 (ties: key ascending, NULL last)."""
    counts = group_counts(df, key)
    w = Window.orderBy(F.desc("cnt"), F.asc_nulls_last(key))
    # The global sort sees one row per key after the partial aggregate; the
    # limit turns it into a bounded top-k.
    ranked = counts.orderBy(F.desc("cnt"), F.asc_nulls_last(key)).limit(k)
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def top_rooms(df: DataFrame, k: int = 10) -> DataFrame:
    """Busiest rooms."""
    return top_k(df, "room_id", k)


def top_users(df: DataFrame, k: int = 15) -> DataFrame:
    """Most active authors."""
    return top_k(df, "user_id", k)


def share_pct(cnt, total) -> F.Column:
    """Percentage with one decimal, halves to even."""
    return F.bround(F.try_divide(cnt * F.lit(100.0), total), 1)


def _with_totals(counts: DataFrame) -> DataFrame:
    """Attach the one-row total and maximum of the aggregated counts (a broadcast of one row)."""
    totals = counts.agg(F.sum("cnt").alias("total"), F.max("cnt").alias("top"))
    return counts.crossJoin(F.broadcast(totals))


def device_share(df: DataFrame) -> DataFrame:
    """Count and percentage per device."""
    counts = _with_totals(group_counts(df, "device"))
    return counts.select("device", "cnt", share_pct(F.col("cnt"), F.col("total")).alias("pct"))


def hourly_histogram(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Exactly 24 rows of UTC hour counts; NULL times are skipped."""
    counts = (
        df.filter(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    # The right side has at most 24 rows.
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


def msg_type_counts(df: DataFrame) -> DataFrame:
    """Rows per message type exactly as stored."""
    return group_counts(df, "msg_type")


def room_bucket_counts(df: DataFrame, room_id: str = "room_999") -> DataFrame:
    """One room's rows per month bucket, buckets ascending."""
    return group_counts(df.filter(F.col("room_id") == room_id), "bucket_id").orderBy("bucket_id")


def edited_ratio(df: DataFrame) -> DataFrame:
    """Edited and unedited counts and shares; NULL counts as unedited."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_edited")).alias("edited"))
    return agg.select(
        "total",
        F.col("edited").cast("bigint").alias("edited"),
        (F.col("total") - F.col("edited")).alias("unedited"),
        F.try_divide(F.col("edited").cast("double"), F.col("total")).alias("edited_share"),
        F.try_divide((F.col("total") - F.col("edited")).cast("double"), F.col("total")).alias("unedited_share"),
    )


def distinct_counts(df: DataFrame, room_id: str = "room_999") -> DataFrame:
    """Exact distinct rooms and distinct buckets of one room."""
    return df.agg(
        F.count_distinct("room_id").alias("rooms"),
        F.count_distinct(F.when(F.col("room_id") == room_id, F.col("bucket_id"))).alias("buckets"),
    )


def dataset_summary(df: DataFrame, room_id: str = "room_999", top_n: int = 5) -> DataFrame:
    """Long ``(metric, key, value)`` summary of the target table from one grouped pass.

    A single ``GROUPING SETS`` aggregate counts by room, device, message type,
    user and (room, bucket).  The counts are stored, so that the table is scanned
    once for all metrics, and then ranked.
    """
    grouped = stored(
        df.select("room_id", "device", "msg_type", "user_id", "bucket_id")
        .groupingSets(
            [["room_id"], ["device"], ["msg_type"], ["user_id"], ["room_id", "bucket_id"]],
            "room_id", "device", "msg_type", "user_id", "bucket_id",
        )
        .agg(F.count(F.lit(1)).alias("value"), F.grouping_id().alias("gid")),
        "summary_counts",
    )
    # grouping_id bits follow the column order: room_id, device, msg_type, user_id, bucket_id.
    gid = {"room_id": 0b01111, "device": 0b10111, "msg_type": 0b11011, "user_id": 0b11101, "room_bucket": 0b01110}
    rooms = grouped.filter(F.col("gid") == gid["room_id"])
    total = rooms.agg(F.lit("total").alias("metric"), F.lit(None).cast("string").alias("key"),
                      F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("value"))
    n_rooms = rooms.agg(F.lit("rooms").alias("metric"), F.lit(None).cast("string").alias("key"),
                        F.count(F.lit(1)).alias("value"))
    largest = (
        rooms.orderBy(F.desc("value"), F.asc("room_id")).limit(1)
        .select(F.lit("largest_room").alias("metric"), F.col("room_id").alias("key"), "value")
    )
    devices = grouped.filter(F.col("gid") == gid["device"]).select(
        F.lit("device").alias("metric"), F.col("device").alias("key"), "value")
    types = grouped.filter(F.col("gid") == gid["msg_type"]).select(
        F.lit("msg_type").alias("metric"), F.col("msg_type").alias("key"), "value")
    buckets = (
        grouped.filter((F.col("gid") == gid["room_bucket"]) & (F.col("room_id") == room_id))
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("buckets").alias("metric"), F.lit(room_id).alias("key"), "value")
    )
    users = (
        grouped.filter(F.col("gid") == gid["user_id"])
        .orderBy(F.desc("value"), F.asc_nulls_last("user_id")).limit(top_n)
        .select(F.lit("top_user").alias("metric"), F.col("user_id").alias("key"), "value")
    )
    out = total
    for part in (n_rooms, largest, devices, types, buckets, users):
        out = out.unionByName(part)
    return out.select("metric", "key", F.col("value").cast("bigint").alias("value"))


def hot_partitions(df: DataFrame, key: str = "room_id", min_share: float | None = None) -> DataFrame:
    """Share of rows per key and a hot flag: the largest (all ties) or at least ``min_share``."""
    out = _with_totals(group_counts(df, key))
    hot = F.col("cnt") == F.col("top")
    if min_share is not None:
        hot = hot | (F.col("cnt") / F.col("total") >= F.lit(float(min_share)))
    return out.select(key, "cnt", (F.col("cnt") / F.col("total")).alias("share"), hot.alias("is_hot"))


def bucketing_effect(df: DataFrame) -> DataFrame:
    """Partition count and largest partition by room, then by (room, month bucket)."""
    pairs = df.groupBy("room_id", "bucket_id").agg(F.count(F.lit(1)).alias("n"))
    by_room = pairs.groupBy("room_id").agg(F.sum("n").alias("n"))
    total = F.sum("n")
    room = by_room.agg(F.lit("room").alias("layout"), F.count(F.lit(1)).alias("partitions"),
                       F.max("n").alias("max_rows"), total.alias("total"))
    pair = pairs.agg(F.lit("room_bucket").alias("layout"), F.count(F.lit(1)).alias("partitions"),
                     F.max("n").alias("max_rows"), total.alias("total"))
    return room.unionByName(pair).select(
        "layout", "partitions", F.col("max_rows").cast("bigint").alias("max_rows"),
        F.try_divide(F.col("max_rows").cast("double"), F.col("total")).alias("max_share"),
    )


def daily_message_counts(df: DataFrame) -> DataFrame:
    """Per UTC date: rows, distinct rooms, distinct non-NULL users."""
    return df.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("room_id").alias("rooms"),
        F.count_distinct("user_id").alias("users"),
    )


def room_month_activity(df: DataFrame) -> DataFrame:
    """Per (room, bucket): rows, authors, time span and edited rows."""
    return df.groupBy("room_id", "bucket_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("is_edited")).cast("bigint").alias("edited"),
    )


def user_activity(df: DataFrame) -> DataFrame:
    """Per author: rows, rooms, active period and most used device."""
    users = df.filter(F.col("user_id").isNotNull())
    summary = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("room_id").alias("rooms"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    per_device = (
        users.filter(F.col("device").isNotNull()).groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n"))
    )
    # Largest count first, then the smallest device.
    top = per_device.groupBy("user_id").agg(
        F.min_by("device", F.struct(-F.col("n"), F.col("device"))).alias("top_device"),
    )
    return summary.join(top, "user_id", "left")


def user_cohorts(df: DataFrame) -> DataFrame:
    """Users first seen in each month and how many of them are active in each later month."""
    months = (
        df.filter(F.col("user_id").isNotNull())
        .select("user_id", time_bucket("timestamp").alias("active_month"))
        .distinct()
    )
    first = months.groupBy("user_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(first, "user_id").groupBy("cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("users")
    )
    # One row per calendar month of the data: small whatever the table size.
    return active.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "active_month", "users", "cohort_size"
    )


def hour_device_matrix(df: DataFrame) -> DataFrame:
    """Rows per (UTC hour, device) pair that occurs."""
    return df.groupBy(F.hour("timestamp").alias("hour"), "device").agg(F.count(F.lit(1)).alias("cnt"))


def room_peak_hour(df: DataFrame) -> DataFrame:
    """Busiest UTC hour of every room (smallest hour on ties) and its share."""
    per_hour = df.groupBy("room_id", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("room_id").agg(
        F.min_by("hour", F.struct(-F.col("n"), F.col("hour"))).alias("peak_hour"),
        F.max("n").alias("peak_cnt"),
        F.sum("n").alias("rows"),
    ).select("room_id", "peak_hour", "peak_cnt", (F.col("peak_cnt") / F.col("rows")).alias("share"))


def edit_rate_by_device(df: DataFrame) -> DataFrame:
    """Per device: rows, edited, unknown edit state and edit rate among known rows."""
    agg = df.groupBy("device").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_edited")).cast("bigint").alias("edited"),
        F.count_if(F.col("is_edited").isNull()).cast("bigint").alias("unknown"),
    )
    known = F.col("rows") - F.col("unknown")
    return agg.withColumn("edit_rate", F.try_divide(F.col("edited").cast("double"), known))


def message_length_stats(df: DataFrame) -> DataFrame:
    """Per message type: rows, blank rows and code-point length of non-NULL content."""
    length = F.char_length("content")
    return df.groupBy("msg_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("content").isNull() | (F.col("content") == "")).cast("bigint").alias("blank_rows"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("bigint").alias("max_chars"),
    )


def top_room_share_by_month(df: DataFrame) -> DataFrame:
    """Per month bucket: rows, the busiest room (smallest on ties) and its share."""
    per_room = df.groupBy("bucket_id", "room_id").agg(F.count(F.lit(1)).alias("n"))
    return per_room.groupBy("bucket_id").agg(
        F.sum("n").alias("rows"),
        F.min_by("room_id", F.struct(-F.col("n"), F.col("room_id"))).alias("top_room"),
        F.max("n").alias("top_rows"),
    ).select("bucket_id", "rows", "top_room", "top_rows", (F.col("top_rows") / F.col("rows")).alias("top_share"))


def duplicate_report(df: DataFrame, key: tuple[str, ...] = ("room_id", "message_id")) -> DataFrame:
    """Repeated rows and keys stored in several versions; rows with one key and write time are copies."""
    distinct_rows = df.groupBy(*key, "written_at").agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    agg = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("versioned_keys"),
    )
    return agg.select("rows", "distinct_rows", "distinct_keys",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "versioned_keys")
