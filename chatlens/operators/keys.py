"""Key semantics of keyed chat tables, made explicit.

A keyed store keeps one row per primary key and the last write wins; files
do not.  These operators give Parquet tables the same behaviour: latest row
per key, upsert, insert-if-absent, validation of keys and minting of new
time-ordered ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timefn import add_time_bucket, ts_literal
from chatlens.functions.timeuuid import (
    clock_sequence,
    format_timeuuid,
    is_timeuuid,
    message_order,
    timestamp_to_order,
)
from chatlens.sources.schemas import BUCKETED_COLUMNS

SOURCE_KEY = ("room_id", "message_id")
# Hash buckets used to number new ids that share one instant.
NODE_BUCKETS = 1024
TARGET_KEY = ("room_id", "bucket_id", "message_id")


def latest_per_key(df: DataFrame, key, version: str = "written_at", tie=None) -> DataFrame:
    """One row per key: the greatest ``version`` (then the greatest ``tie``, if given).

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so repeated copies collapse on the map side.
    """
    order = [F.desc_nulls_last(version)]
    if tie is not None:
        order.append(F.desc_nulls_last(tie))
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_chat_export(df: DataFrame) -> DataFrame:
    """Latest written row per (room_id, message_id) of a raw export; repeats collapse."""
    return latest_per_key(df, SOURCE_KEY, "written_at")


def invalid_reason(message_id: str = "message_id", ts: str = "timestamp") -> F.Column:
    """Why a row cannot enter the keyed target, or NULL if it can."""
    return (
        F.when(~is_timeuuid(message_id), F.lit("invalid_message_id"))
        .when(F.col(ts).isNull(), F.lit("null_timestamp"))
    )


def validate_chat_export(df: DataFrame) -> DataFrame:
    """Quarantine rows: one per failing input row, with the reason."""
    return (
        df.select("room_id", "message_id", "written_at", invalid_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def incoming_rows(source: DataFrame, as_of, written_at: str = "written_at") -> DataFrame:
    """Valid source rows, month-bucketed, latest write per target key, stamped ``as_of``."""
    valid = source.filter(is_timeuuid("message_id") & F.col("timestamp").isNotNull())
    bucketed = add_time_bucket(valid)
    latest = latest_per_key(bucketed, TARGET_KEY, written_at)
    return latest.withColumn("written_at", ts_literal(as_of)).select(*BUCKETED_COLUMNS)


def merge_by_key(existing: DataFrame, incoming: DataFrame, key=TARGET_KEY, prefer: str = "incoming",
                 version: str = "written_at") -> DataFrame:
    """One row per key from stored and incoming rows, in a single shuffle on the key.

    ``prefer='incoming'`` lets an incoming row replace the stored one (upsert);
    ``'stored'`` keeps a stored row and adds only absent keys.  Among incoming
    rows of one key the greatest ``version`` wins.  The result carries ``_new``
    (1 for rows taken from ``incoming``).
    """
    cols = existing.columns
    both = existing.select(*cols).withColumn("_new", F.lit(0)).unionByName(
        incoming.select(*cols).withColumn("_new", F.lit(1)))
    first = F.desc("_new") if prefer == "incoming" else F.asc("_new")
    w = Window.partitionBy(*key).orderBy(first, F.desc_nulls_last(version))
    return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key=TARGET_KEY) -> DataFrame:
    """Incoming rows replace stored rows with the same key whole; other rows stay."""
    return merge_by_key(existing, incoming, key, "incoming").drop("_new")


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key=TARGET_KEY) -> DataFrame:
    """Only keys the target lacks are added; stored rows are never touched."""
    return merge_by_key(existing, incoming, key, "stored").drop("_new")


def migrated_rows(existing: DataFrame, source: DataFrame, as_of, on_conflict: str = "upsert") -> DataFrame:
    """The target after migrating ``source``, with ``_new`` marking rows that came from it.

    Validation, bucketing, latest-write-per-key among source rows and the
    merge with stored rows happen in one window over the target key, so the
    source is scanned and shuffled once.  Source rows that win are stamped
    ``written_at = as_of``.
    """
    valid = source.filter(is_timeuuid("message_id") & F.col("timestamp").isNotNull())
    bucketed = add_time_bucket(valid).select(*BUCKETED_COLUMNS)
    prefer = "incoming" if on_conflict == "upsert" else "stored"
    merged = merge_by_key(existing.select(*BUCKETED_COLUMNS), bucketed, TARGET_KEY, prefer)
    stamped = F.when(F.col("_new") == 1, ts_literal(as_of)).otherwise(F.col("written_at"))
    return merged.withColumn("written_at", stamped).select(*BUCKETED_COLUMNS, "_new")


def new_keys(existing: DataFrame, incoming: DataFrame, key=TARGET_KEY) -> DataFrame:
    """Incoming rows whose key the target lacks."""
    return incoming.join(existing.select(*key), list(key), "left_anti")


def assign_message_ids(rows: DataFrame, existing_ids: DataFrame, written_at: str = "written_at") -> DataFrame:
    """Mint unique version-1 ids for rows whose id carries no time.

    The id's time is ``written_at``.  All new ids of one instant share a clock
    field that no existing id of that instant uses, and differ in the node
    field, which numbers them; ids of different instants differ in time.  So
    new ids never collide with each other or with ``existing_ids`` (a column
    ``message_id``), compared without case.
    """
    need = (
        rows.filter(~is_timeuuid("message_id"))
        .select("room_id", F.col("message_id").alias("old_message_id"), written_at)
        .distinct()
        .withColumn("_t", timestamp_to_order(written_at))
    )
    taken = (
        existing_ids.filter(is_timeuuid("message_id"))
        .select(message_order("message_id").alias("_t"), clock_sequence(F.lower("message_id")).alias("_c"))
        .join(need.select("_t").distinct(), "_t", "left_semi")
        .groupBy("_t")
        .agg(F.collect_set("_c").alias("_taken"))
    )
    # Candidate clock values 0x8000, 0x8001, ...: one more than are taken, so one is free.
    free_clock = F.array_min(
        F.filter(
            F.sequence(F.lit(0x8000), F.lit(0x8000) + F.size("_taken")),
            lambda c: ~F.array_contains(F.col("_taken"), c),
        )
    )
    # Nodes number the new ids of one instant.  Rows are ranked inside hash
    # buckets of the instant and offset by the sizes of the earlier buckets, so
    # an instant shared by many rows is numbered by many tasks.
    need = need.withColumn("_h", F.pmod(F.xxhash64("room_id", "old_message_id"), F.lit(NODE_BUCKETS)))
    ranked = need.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_t", "_h").orderBy("room_id", "old_message_id")))
    sizes = need.groupBy("_t", "_h").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_t").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = ranked.join(sizes, ["_t", "_h"]).withColumn("_node", F.col("_off") + F.col("_r"))
    joined = numbered.join(taken, "_t", "left").withColumn(
        "_taken", F.coalesce("_taken", F.array().cast("array<int>"))
    )
    return joined.select(
        "room_id", "old_message_id", written_at,
        format_timeuuid(F.col("_t"), free_clock, F.col("_node")).alias("message_id"),
    )
