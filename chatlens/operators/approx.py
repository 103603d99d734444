"""Bounded-memory estimates and uniform samples.

Sketch aggregates merge partial states from every task, so their memory per
group is fixed whatever the size of the group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_users_by_room(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per room: exact rows and a HyperLogLog++ estimate of distinct non-NULL authors."""
    return df.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
    )


def approx_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per message type: rows with content and p50, p90, p99 of code-point length.

    ``percentile_approx`` returns values that occur in the group, with a rank
    error of at most ``1 / accuracy`` of the group.
    """
    length = F.char_length("content").cast("bigint")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("msg_type").agg(F.count("content").alias("rows"), q.alias("q"))
    return agg.select(
        "msg_type", "rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_rooms(df: DataFrame, phi: float = 0.01, key: str = "room_id",
                     max_items: int = 65536) -> DataFrame:
    """Heavy-hitter rooms in one pass with a frequent-items sketch of fixed size.

    The sketch tracks ``max_items`` counters; its count error is at most
    about 3.5 / (0.75 * max_items) of all rows, far below 0.001 of them.  A
    room is reported when its estimate reaches ``phi * N`` minus that error,
    so every room with at least ``phi * N`` rows is reported and none with
    fewer than ``phi * N / 2``.
    """
    k = int(math.ceil(2.0 / phi)) + 1
    sketch = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({key}, {k}, {max_items})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("est_cnt")
    )
    margin = F.col("n") * F.lit(3.5 / (0.75 * max_items))
    return items.filter(F.col("est_cnt") >= F.col("n") * F.lit(phi) - margin).select(key, "est_cnt")


def sample_messages_per_room(df: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """``min(k, rows)`` rows per room chosen uniformly without replacement.

    Each row gets a pseudo-random key hashed from the seed and the row's own
    key, so the sample does not depend on partitioning.  ``row_number() <= k``
    lets Spark keep at most ``k`` rows per room in every task before the
    shuffle, so a hot room sends only ``k`` rows per task.
    """
    draw = F.xxhash64(F.lit(seed), "room_id", "bucket_id", "message_id")
    w = Window.partitionBy("room_id").orderBy(draw, "bucket_id", "message_id")
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return ranked.select("room_id", "bucket_id", "message_id", "user_id", "content", "timestamp")
