"""The nightly job: migrate the latest export, archive cold rows, then drop expired ones.

Each finished step is recorded with its counts.  A run that stops and starts
again with the same ``as_of`` goes on after the last finished step; the step it
stopped in is safe to repeat, and then counts the rows that were left to do.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.timefn import DEFAULT_TTL_SECONDS, as_utc
from chatlens.plans.archive import archive_cold, expire_table
from chatlens.plans.migrate import migrate
from chatlens.sources.replacement import bucketed_table
from chatlens.sources.sinks import path_exists

log = logging.getLogger(__name__)


def once(spark: SparkSession, path: str, step: Callable[[], object]) -> dict:
    """The report of ``step``, from ``path`` if an earlier run finished it."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        return json.loads(spark.read.text(path).first()[0])
    report = dataclasses.asdict(step())
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(path)
    return report


def nightly_maintenance(spark: SparkSession, export: DataFrame, target_path: str, archive_path: str, work_path: str, *, as_of,
                        mode: str = "optimized", months_old: int = 6, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                        quarantine_path: str | None = None) -> dict[str, int]:
    """Run the three steps and return the rows read, quarantined, migrated, archived and expired.

    ``work_path`` keeps the record of finished steps, one folder per ``as_of``.
    Export rows that the target cannot accept go to ``quarantine_path``, beside
    the target by default.
    """
    done = f"{work_path.rstrip('/')}/{as_utc(as_of):%Y%m%dT%H%M%S}"
    migrated = once(spark, f"{done}/1-migrate", lambda: migrate(
        spark, export, target_path, as_of=as_of, mode=mode, quarantine_path=quarantine_path))
    archived = once(spark, f"{done}/2-archive", lambda: archive_cold(
        spark, bucketed_table(spark, target_path).read(), archive_path, as_of=as_of, months_old=months_old, ttl_seconds=ttl_seconds,
        mode="merge"))
    expired = once(spark, f"{done}/3-expire", lambda: expire_table(spark, target_path, as_of=as_of, ttl_seconds=ttl_seconds, mode=mode))
    report = {"read": migrated["rows_read"], "quarantined": migrated["rows_quarantined"], "migrated": migrated["rows_written"],
              "archived": archived["rows_archived"], "expired": expired["rows_expired"]}
    log.info("nightly maintenance: %s", report)
    return report
