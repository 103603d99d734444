"""Row lifetimes and cold archiving, as pure DataFrame operators.

The jobs in ``chatlens.plans.archive`` write their results; these functions
only say which rows are live, cold or archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.timefn import (
    DEFAULT_AS_OF,
    DEFAULT_TTL_SECONDS,
    add_year_month,
    archive_cutoff,
    is_live,
    row_end,
    ts_literal,
)
from chatlens.operators.keys import TARGET_KEY, latest_per_key
from chatlens.sources.schemas import ARCHIVE_COLUMNS, PAYLOAD_COLUMNS


def expire_ttl(df: DataFrame, as_of=DEFAULT_AS_OF, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Rows whose lifetime has not ended at ``as_of``; exactly TTL old is expired."""
    return df.filter(is_live(as_of, ttl_seconds))


def cold_rows(df: DataFrame, cutoff, ts: str = "timestamp") -> DataFrame:
    """Rows strictly before the cutoff; NULL times drop out.

    The comparison is on a literal, so Parquet row groups after the cutoff are
    skipped at the scan.
    """
    return df.filter(F.col(ts) < ts_literal(cutoff))


def new_cold_rows(live_table: DataFrame, as_of=DEFAULT_AS_OF, months_old: int = 6,
                  ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Live rows older than the archive cutoff, with year and month added."""
    cutoff = archive_cutoff(as_of, months_old)
    rows = cold_rows(expire_ttl(live_table, as_of, ttl_seconds), cutoff)
    return add_year_month(rows).select(*ARCHIVE_COLUMNS)


def merge_archive(archive: DataFrame, cold: DataFrame) -> DataFrame:
    """Archive rows plus new cold rows, one per key: later written_at wins, the new row on ties."""
    both = archive.select(*ARCHIVE_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        cold.select(*ARCHIVE_COLUMNS).withColumn("_new", F.lit(1))
    )
    return latest_per_key(both, TARGET_KEY, "written_at", tie="_new").drop("_new")


def expiring_soon(df: DataFrame, as_of=DEFAULT_AS_OF, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                  horizon_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Per (room, bucket): live rows, rows ending within the horizon, earliest end."""
    end = row_end("written_at", ttl_seconds)
    now = ts_literal(as_of)
    live = df.filter(end > now) if ttl_seconds else df.filter(F.lit(False))
    soon = end <= now + F.make_dt_interval(secs=F.lit(horizon_seconds))
    return live.groupBy("room_id", "bucket_id").agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.count_if(soon).cast("bigint").alias("expiring_rows"),
        F.min(end).alias("first_end"),
    )


def retention_summary(live_table: DataFrame, archive: DataFrame, as_of=DEFAULT_AS_OF,
                      ttl_seconds: int = DEFAULT_TTL_SECONDS, months_old: int = 6) -> DataFrame:
    """Per room: stored, live, expired and cold-live rows, and rows already archived."""
    cutoff = ts_literal(archive_cutoff(as_of, months_old))
    live = is_live(as_of, ttl_seconds)
    target = live_table.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(live).cast("bigint").alias("live_rows"),
        F.count_if(live & (F.col("timestamp") < cutoff)).cast("bigint").alias("cold_live_rows"),
    )
    archived = archive.groupBy("room_id").agg(F.count(F.lit(1)).alias("archived_rows"))
    out = target.join(archived, "room_id", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "room_id",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("live_rows", zero).alias("live_rows"),
        (F.coalesce("rows", zero) - F.coalesce("live_rows", zero)).alias("expired_rows"),
        F.coalesce("cold_live_rows", zero).alias("cold_live_rows"),
        F.coalesce("archived_rows", zero).alias("archived_rows"),
    )


def archive_partition_counts(archive: DataFrame) -> DataFrame:
    """Per stored (year, month): rows, rooms and time range."""
    return archive.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("room_id").alias("rooms"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def same_payload(left: str, right: str) -> F.Column:
    """All payload columns equal, NULL equal to NULL."""
    cond = F.lit(True)
    for c in PAYLOAD_COLUMNS:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def status_counts(keyed: DataFrame, statuses: list[str]) -> DataFrame:
    """Rows per status, every status present (zero included)."""
    counts = keyed.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
    names = keyed.sparkSession.createDataFrame([(s,) for s in statuses], "status string")
    # At most one row per status on each side.
    return names.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def compare_keyed(left: DataFrame, right: DataFrame, left_only: str, right_only: str) -> DataFrame:
    """Status per key of two keyed tables: only on one side, same or different."""
    key = list(TARGET_KEY)
    a = left.select(*key, *PAYLOAD_COLUMNS).alias("a")
    b = right.select(*key, *PAYLOAD_COLUMNS).alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key]
    joined = a.join(b, cond, "full")
    status = (
        F.when(F.col("b.room_id").isNull(), F.lit(left_only))
        .when(F.col("a.room_id").isNull(), F.lit(right_only))
        .when(same_payload("a", "b"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select(status.alias("status"))


def archive_reconciliation(live_table: DataFrame, archive: DataFrame, as_of=DEFAULT_AS_OF,
                           months_old: int = 6, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Keys an archive run would hold now against the existing archive, by status."""
    cold = new_cold_rows(live_table, as_of, months_old, ttl_seconds)
    keyed = compare_keyed(cold, archive, "only_live", "only_archive")
    return status_counts(keyed, ["only_live", "only_archive", "same", "different"])
