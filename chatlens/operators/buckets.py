"""Partition sizes: the coarsest time bucket per room that bounds them, and how rooms will grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.timefn import DAY_PATTERN, HOUR_PATTERN, MONTH_PATTERN
from chatlens.operators.keys import dedupe_chat_export
from chatlens.session import stored

GRANULARITIES = (("month", MONTH_PATTERN), ("day", DAY_PATTERN), ("hour", HOUR_PATTERN))


def adaptive_bucket_plan(df: DataFrame, max_rows: int = 100) -> DataFrame:
    """Per room: first of month, day, hour whose largest partition stays within ``max_rows``.

    One pass counts rows per (room, hour); day and month counts roll up from
    those small partial counts, never from the raw rows again.
    """
    hourly = df.groupBy("room_id", F.date_format("timestamp", HOUR_PATTERN).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    daily = hourly.groupBy("room_id", F.substring("hour", 1, 10).alias("day")).agg(F.sum("n").alias("n"))
    monthly = daily.groupBy("room_id", F.substring("day", 1, 7).alias("month")).agg(F.sum("n").alias("n"))

    def stats(frame, name):
        return frame.groupBy("room_id").agg(
            F.count(F.lit(1)).alias(f"{name}_parts"), F.max("n").alias(f"{name}_max")
        )

    plan = stats(monthly, "month").join(stats(daily, "day"), "room_id").join(stats(hourly, "hour"), "room_id")
    choice = (
        F.when(F.col("month_max") <= max_rows, F.lit("month"))
        .when(F.col("day_max") <= max_rows, F.lit("day"))
        .otherwise(F.lit("hour"))
    )
    plan = plan.withColumn("granularity", choice)

    def pick(suffix):
        return (
            F.when(F.col("granularity") == "month", F.col(f"month_{suffix}"))
            .when(F.col("granularity") == "day", F.col(f"day_{suffix}"))
            .otherwise(F.col(f"hour_{suffix}"))
        )

    return plan.select(
        "room_id", "granularity",
        pick("parts").cast("bigint").alias("partitions"),
        pick("max").cast("bigint").alias("max_partition_rows"),
    )


def partition_size_report(df: DataFrame, max_rows: int = 100) -> DataFrame:
    """Per (room, bucket): rows, share of the room and of the table, and whether it exceeds ``max_rows``.

    The check to run after a migration: the month bucket should spread a hot
    room over many partitions, each under the size the store handles well.
    """
    sizes = df.groupBy("room_id", "bucket_id").agg(F.count(F.lit(1)).alias("rows"))
    room = sizes.groupBy("room_id").agg(F.sum("rows").alias("room_rows"))
    total = sizes.agg(F.sum("rows").alias("total_rows"))  # one row
    out = sizes.join(room, "room_id").crossJoin(F.broadcast(total))
    return out.select(
        "room_id", "bucket_id", "rows",
        (F.col("rows") / F.col("room_rows")).alias("room_share"),
        (F.col("rows") / F.col("total_rows")).alias("table_share"),
        (F.col("rows") > max_rows).alias("over_limit"),
    )


def forecast_room_growth(chat: DataFrame, month: str = "2026-12", history: int = 6) -> DataFrame:
    """Messages expected per room in a calendar month (UTC), from the ``history`` months before it, and those it got.

    Most rooms write so few messages a month that their own trend is chance.  The
    trend is therefore a straight line through the months of all rooms, and a
    room takes part in it by its share of these months.
    """
    start = F.lit(f"{month}-01").cast("date")
    messages = dedupe_chat_export(chat.select("room_id", "message_id", "timestamp", "written_at"))
    ahead = F.months_between(start, F.trunc("timestamp", "month")).cast("int").alias("ahead")
    counts = stored(messages.filter(F.to_date("timestamp") < F.add_months(start, 1)).groupBy("room_id", ahead).agg(
        F.count("*").alias("cnt")), "room_months")
    recent = F.col("ahead").between(1, history)
    # One row a month: the line's value at the month itself, or the mean where one month is no line.
    level, total = counts.filter(recent).groupBy("ahead").agg(F.sum("cnt").alias("cnt")).agg(
        F.coalesce(F.regr_intercept("cnt", "ahead"), F.avg("cnt")), F.sum("cnt")).first()
    growth = max(level, 0.0) / total if total else 0.0
    known = F.max("ahead") > 0
    return counts.groupBy("room_id").agg(
        known.alias("known"), (F.coalesce(F.sum(F.when(recent, F.col("cnt"))), F.lit(0)) * F.lit(growth)).alias("predicted"),
        F.coalesce(F.sum(F.when(F.col("ahead") == 0, F.col("cnt"))), F.lit(0)).alias("actual")).filter("known").drop("known")
