"""Lifecycle jobs: archive cold rows, expire old rows, and the scheduled run of both.

Archive first, expire second: a row that is live and cold at ``as_of`` is in
the archive before it can leave the target.  Each step writes its complete
result beside the table before it replaces anything, and any later run first
completes a replacement that was stopped, so no row is lost or doubled.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import DEFAULT_AS_OF, DEFAULT_TTL_SECONDS, archive_cutoff
from chatlens.operators.lifecycle import expire_ttl, merge_archive, new_cold_rows
from chatlens.session import observed_count
from chatlens.sources.replacement import archive_table, bucketed_table
from chatlens.sources.schemas import COLD_ARCHIVE
from chatlens.sources.sinks import read_archive, read_bucketed, write_archive, write_bucketed

log = logging.getLogger(__name__)


@dataclass
class ArchiveReport:
    cutoff: str
    rows_archived: int
    months: int


@dataclass
class ExpiryReport:
    rows_kept: int
    rows_expired: int


def archive_cold(spark: SparkSession, live_table: DataFrame, archive_path: str, *, as_of=DEFAULT_AS_OF,
                 months_old: int = 6, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                 mode: str = "overwrite") -> ArchiveReport:
    """Export live rows older than the cutoff to Parquet partitioned by year and month.

    ``overwrite`` replaces the whole archive.  ``merge`` keeps every archived
    row, adds the new cold rows (later ``written_at`` wins per key, the new row
    on ties) and rewrites only the months that receive rows.  The target
    table is never changed.
    """
    cutoff = archive_cutoff(as_of, months_old)
    obs = Observation("archived")
    cold = new_cold_rows(live_table, as_of, months_old, ttl_seconds).observe(
        obs, F.count(F.lit(1)).alias("rows"))
    if mode not in ("merge", "overwrite"):
        raise ValueError(f"unknown archive mode {mode!r}")
    archive = archive_table(spark, archive_path)
    if mode == "overwrite":
        with archive.replacing(whole=True) as staged:
            write_archive(cold, staged)
            rows = observed_count(obs, "rows", read_archive(spark, staged))
        report = ArchiveReport(cutoff.isoformat(), rows, -1)
        log.info("archive (overwrite): %s", report)
        return report

    months = [(r.year, r.month) for r in cold.select("year", "month").distinct().collect()]
    existing = archive.read()
    touched = F.lit(False)
    for y in {y for y, _ in months}:
        touched = touched | ((F.col("year") == y) & F.col("month").isin([m for of, m in months if of == y]))
    with archive.replacing() as staged:
        write_archive(merge_archive(existing.filter(touched), cold), staged)
    rows = observed_count(obs, "rows", new_cold_rows(live_table, as_of, months_old, ttl_seconds))
    report = ArchiveReport(cutoff.isoformat(), rows, len(months))
    log.info("archive (merge): %s", report)
    return report


def expire_table(spark: SparkSession, target_path: str, *, as_of=DEFAULT_AS_OF,
                 ttl_seconds: int = DEFAULT_TTL_SECONDS, mode: str = "optimized") -> ExpiryReport:
    """Rewrite the bucketed table at ``target_path`` without its expired rows."""
    target = bucketed_table(spark, target_path)
    current = read_bucketed(spark, target_path)
    obs = Observation("expiry")
    counted = current.observe(obs, F.count(F.lit(1)).alias("rows"))
    with target.replacing(whole=True) as staged:
        write_bucketed(expire_ttl(counted, as_of, ttl_seconds), staged, mode=mode, overwrite="static")
        total = observed_count(obs, "rows", current)
        kept = read_bucketed(spark, staged).count()
    report = ExpiryReport(kept, total - kept)
    log.info("expiry: %s", report)
    return report


def retention_run(spark: SparkSession, target_path: str, archive_path: str, *, as_of=DEFAULT_AS_OF,
                  months_old: int = 6, ttl_seconds: int = DEFAULT_TTL_SECONDS):
    """The scheduled lifecycle job: merge cold live rows into the archive, then expire the target."""
    bucketed_table(spark, target_path)  # completes a stopped replacement before the archive reads the target
    archived = archive_cold(spark, read_bucketed(spark, target_path), archive_path, as_of=as_of,
                            months_old=months_old, ttl_seconds=ttl_seconds, mode="merge")
    expired = expire_table(spark, target_path, as_of=as_of, ttl_seconds=ttl_seconds)
    return archived, expired


def tiered_state(spark: SparkSession, target_path: str, archive_path: str) -> DataFrame:
    """Both lifecycle states as one table: tier 'archive' with year and month, tier 'live' without."""
    archive = read_archive(spark, archive_path).withColumn("tier", F.lit("archive"))
    live = (read_bucketed(spark, target_path).withColumn("year", F.lit(None).cast("int"))
            .withColumn("month", F.lit(None).cast("int")).withColumn("tier", F.lit("live")))
    cols = ["tier"] + [f.name for f in COLD_ARCHIVE.fields]
    return archive.select(*cols).unionByName(live.select(*cols))


__all__ = ["archive_cold", "expire_table", "retention_run", "tiered_state"]
