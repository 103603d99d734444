"""Migration of the raw chat export into the month-bucketed target table.

Source rows are validated (invalid ids and missing times go to a quarantine
table), month-bucketed, reduced to the latest write per target key and
merged into the target.  Only the buckets that receive rows are rewritten;
the merged rows are written beside the target first, so a stop at any point
loses no stored row (see ``replacement``).  Upsert and insert-if-absent
are idempotent, so a rerun or a restart after a stop leaves one row per key.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import DEFAULT_AS_OF
from chatlens.functions.timeuuid import is_timeuuid
from chatlens.operators.keys import (
    incoming_rows,
    invalid_reason,
    migrated_rows,
    validate_chat_export,
)
from chatlens.session import observed_count, scratch_path
from chatlens.sources.replacement import bucketed_table
from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES
from chatlens.sources.sinks import (
    append_table,
    path_exists,
    read_bucketed,
    tuned_write,
    write_bucketed,
)

log = logging.getLogger(__name__)


class InvalidRowsError(RuntimeError):
    """The export holds rows the keyed target cannot accept and the job was told to stop."""


@dataclass
class MigrationReport:
    rows_read: int
    rows_written: int
    rows_quarantined: int
    buckets: int


def touched_buckets(source: DataFrame) -> list[str]:
    """Distinct month buckets of the valid source rows; the calendar bounds their number.

    Only the id and time columns are read, and the distinct months combine on
    the map side, so this costs a narrow scan, not a second deduplication.
    """
    valid = source.filter(is_timeuuid("message_id") & F.col("timestamp").isNotNull())
    months = valid.select(F.date_format("timestamp", "yyyy-MM").alias("bucket_id")).distinct()
    return [r[0] for r in months.collect()]


def migrate(spark: SparkSession, source: DataFrame, target_path: str, *, as_of=DEFAULT_AS_OF,
            mode: str = "optimized", on_conflict: str = "upsert", on_invalid: str = "quarantine",
            quarantine_path: str | None = None) -> MigrationReport:
    """Copy ``source`` into the bucketed table at ``target_path``.

    ``on_conflict``: ``upsert`` (incoming rows replace stored ones whole) or
    ``insert_if_absent`` (stored rows are never touched).  ``on_invalid``:
    ``quarantine`` (write failing rows to ``quarantine_path``, next to the
    target by default) or ``fail`` (raise and write nothing).  ``mode``:
    ``default`` or ``optimized`` file layout; both write the same rows.
    """
    if on_conflict not in ("upsert", "insert_if_absent"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"unknown on_invalid {on_invalid!r}")
    source = source.select(*[f.name for f in CHAT_MESSAGES.fields])
    quarantine_path = quarantine_path or target_path.rstrip("/") + "_quarantine"

    if on_invalid == "fail":
        # One pass counts the rows and the invalid rows before anything is written.
        check = source.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(invalid_reason().isNotNull()).alias("bad")).first()
        if check["bad"]:
            raise InvalidRowsError(f"{check['bad']} rows with NULL timestamp or invalid message_id")
        rows_read, quarantined = int(check["rows"]), 0
    else:
        read_obs, q_obs = Observation("read"), Observation("quarantine")
        observed = source.observe(read_obs, F.count(F.lit(1)).alias("rows"))
        invalid = validate_chat_export(observed).observe(q_obs, F.count(F.lit(1)).alias("rows"))
        invalid.write.mode("overwrite").parquet(quarantine_path)
        rows_read = observed_count(read_obs, "rows", source)
        quarantined = observed_count(q_obs, "rows", spark.read.parquet(quarantine_path))

    buckets = touched_buckets(source)
    target = bucketed_table(spark, target_path)
    if path_exists(spark, target_path):
        stored = read_bucketed(spark, target_path)
    else:
        stored = spark.createDataFrame([], BUCKETED_MESSAGES)
    stored = stored.filter(F.col("bucket_id").isin(buckets))

    merged = migrated_rows(stored, source, as_of, on_conflict)
    if on_conflict == "insert_if_absent":
        # Only new keys are appended; stored rows are never rewritten.
        staged_path = scratch_path(spark, "migrate-stage")
        write_bucketed(merged.filter(F.col("_new") == 1), staged_path, mode=mode)
        staged = read_bucketed(spark, staged_path)
        rows_written = staged.count()
        append_table(staged, target_path, partition_by=["bucket_id"])
    else:
        with target.replacing() as staged_path:
            write_bucketed(merged, staged_path, mode=mode, overwrite="static", extra=("_new",))
            # The declared schema also reads a stage without rows.
            staged = spark.read.schema(merged.select("_new").schema).parquet(staged_path)
            rows_written = staged.filter(F.col("_new") == 1).count()
    report = MigrationReport(rows_read, rows_written, quarantined, len(buckets))
    log.info("migration: %s", report)
    return report


def migrate_to_store(spark: SparkSession, source: DataFrame, fmt: str, options: dict, *, as_of=DEFAULT_AS_OF,
                     mode: str = "optimized", quarantine_path: str | None = None) -> MigrationReport:
    """Migration into a keyed store reached through a Spark connector (the store upserts by key).

    Valid rows are bucketed, reduced to the latest write per key and appended
    with the default or tuned connector settings; invalid rows go to
    ``quarantine_path`` when given.
    """
    source = source.select(*[f.name for f in CHAT_MESSAGES.fields])
    read_obs, in_obs = Observation("read"), Observation("incoming")
    observed = source.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    quarantined = 0
    if quarantine_path:
        q_obs = Observation("quarantine")
        validate_chat_export(observed).observe(q_obs, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite").parquet(quarantine_path)
        quarantined = observed_count(q_obs, "rows", spark.read.parquet(quarantine_path))
        observed = source
    incoming = incoming_rows(observed, as_of).observe(in_obs, F.count(F.lit(1)).alias("rows"))
    tuned_write(incoming, fmt, options, mode)
    rows_read = observed_count(read_obs, "rows", source) if quarantine_path else source.count()
    return MigrationReport(rows_read, observed_count(in_obs, "rows", incoming), quarantined, -1)
