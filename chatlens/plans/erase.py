"""Erasure requests: every message of given users leaves the source, the target and the archive.

The keys of the messages are stored before any table changes.  A run that stops
and starts again therefore still finds copies whose author is unknown, although
the row that named the author is gone by then.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.keys import SOURCE_KEY
from chatlens.sources.replacement import ReplaceableTable, archive_table, bucketed_table, source_table
from chatlens.sources.sinks import path_exists, touch

log = logging.getLogger(__name__)


def messages_of(tables: list[DataFrame], user_ids: list[str]) -> DataFrame:
    """Keys of the messages that any row of any table gives to one of the users."""
    found = [df.filter(F.col("user_id").isin(user_ids)).select(*SOURCE_KEY) for df in tables]
    return functools.reduce(DataFrame.unionByName, found).distinct()


def same_partition(row, names: tuple[str, ...]) -> Column:
    return functools.reduce(operator.and_, [F.col(n).eqNullSafe(F.lit(row[n])) for n in names])


def erase_from(table: ReplaceableTable, keys: DataFrame) -> int:
    """Rewrite the partitions that hold any of the keys without their rows; returns the number of rows erased."""
    rows, key, parts = table.read(), keys.columns, table.partitions
    marked = rows.select(*dict.fromkeys([*key, *parts])).join(keys.withColumn("erased", F.lit(1)), key, "left")
    # One row per month at most.
    found = marked.groupBy(*parts).agg(F.count("*").alias("rows"), F.count("erased").alias("gone")).filter("gone > 0").collect()
    if not found:
        return 0
    # A partition without any row left only goes when the whole table is replaced.
    whole = not parts or any(r["rows"] == r["gone"] for r in found)
    if not whole:
        rows = rows.filter(functools.reduce(operator.or_, [same_partition(r, parts) for r in found]))
    left = rows.join(keys, key, "left_anti")
    with table.replacing(whole) as staged:
        (left.hint("rebalance", *parts) if parts else left).write.partitionBy(*parts).parquet(staged)
    return sum(r["gone"] for r in found)


def erase_user_messages(spark: SparkSession, user_ids: list[str], source_path: str, target_path: str, archive_path: str,
                        work_path: str) -> dict[str, int]:
    """Erase every message of the users from the three tables; returns the rows erased from each.

    ``work_path`` keeps the keys of each request.  An unfinished request for the
    same users goes on with its keys; a finished one starts afresh.
    """
    tables = {"source": source_table(spark, source_path), "live": bucketed_table(spark, target_path),
              "archive": archive_table(spark, archive_path)}
    request = f"{work_path.rstrip('/')}/{hashlib.sha256(repr(sorted(set(user_ids))).encode()).hexdigest()}"
    number = 0
    while path_exists(spark, f"{request}-{number}/_FINISHED"):
        number += 1
    stored = f"{request}-{number}"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        messages_of([t.read() for t in tables.values()], user_ids).write.mode("overwrite").parquet(stored)
    keys = spark.read.schema("room_id string, message_id string").parquet(stored)
    report = {tier: erase_from(table, keys) for tier, table in tables.items()}
    touch(spark, f"{stored}/_FINISHED")
    log.info("erasure of %d users: %s", len(user_ids), report)
    return report
