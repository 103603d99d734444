"""Bringing archived months back into the target table, with a new lifetime."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import DEFAULT_AS_OF, DEFAULT_TTL_SECONDS, is_live, ts_literal
from chatlens.operators.keys import TARGET_KEY, latest_per_key
from chatlens.sources.replacement import bucketed_table
from chatlens.sources.schemas import BUCKETED_COLUMNS
from chatlens.sources.sinks import write_bucketed

log = logging.getLogger(__name__)


@dataclass
class RestoreReport:
    rows_restored: int
    rows_kept: int


def restored_rows(stored: DataFrame, archived: DataFrame, as_of, ttl_seconds: int) -> DataFrame:
    """Stored and archived rows, one per key: a live stored row, else the archived one, else the expired one.

    ``_rank`` tells which it is: 2, 1 or 0.
    """
    stored = stored.select(*BUCKETED_COLUMNS).withColumn("_rank", F.when(is_live(as_of, ttl_seconds), 2).otherwise(0))
    archived = archived.withColumn("written_at", ts_literal(as_of)).select(*BUCKETED_COLUMNS, F.lit(1).alias("_rank"))
    return latest_per_key(stored.unionByName(archived), TARGET_KEY, "_rank")


def restore_archived_messages(spark: SparkSession, archive: DataFrame, target_path: str, buckets: list[str], *,
                              as_of=DEFAULT_AS_OF, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> RestoreReport:
    """Write the archived rows of the given months into the target; the archive stays as it is.

    Rows still live in the target are kept, so a second run changes nothing.
    """
    target = bucketed_table(spark, target_path)
    wanted = F.col("bucket_id").isin(buckets)
    merged = restored_rows(target.read().filter(wanted), archive.filter(wanted), as_of, ttl_seconds)
    with target.replacing() as staged:
        write_bucketed(merged, staged, overwrite="static", extra=("_rank",))
        ranks = spark.read.schema("_rank int").parquet(staged)
        restored, kept = ranks.agg(F.count_if(F.col("_rank") == 1), F.count_if(F.col("_rank") != 1)).first()
    report = RestoreReport(restored, kept)
    log.info("restore of %s: %s", buckets, report)
    return report
