"""Replacing partitions of a Parquet table so that a job stopped at any point loses no row.

The new partitions are written whole to a folder beside the table before the
table is touched, then copied over the old ones.  If a job stops while copying,
the folder remains, and the next job on the table copies it again before it
reads anything.  One job at a time may replace partitions of a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES, COLD_ARCHIVE
from chatlens.sources.sinks import file_system, path_exists, touch

WHOLE, PARTS = ".next-whole-", ".next-parts-"


def copy_over(rows: DataFrame, path: str, partitions: tuple[str, ...], whole: bool) -> None:
    """Replace the table at ``path``, or only its partitions that ``rows`` has, by ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*partitions).parquet(path))


class ReplaceableTable:
    """A partitioned Parquet table whose partitions jobs replace."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partitions: tuple[str, ...]):
        self.spark, self.path, self.schema, self.partitions = spark, path.rstrip("/"), schema, partitions

    def read(self) -> DataFrame:
        """The table's rows; none if it does not exist yet."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def _apply(self, stage: str) -> None:
        rows = self.spark.read.schema(self.schema).parquet(stage)
        copy_over(rows, self.path, self.partitions, whole=stage.startswith(self.path + WHOLE))

    def finish(self) -> "ReplaceableTable":
        """Complete the replacement that an earlier job was stopped in, if any."""
        folder, name = os.path.split(self.path)
        fs, hadoop_path = file_system(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
        for stage in (os.path.join(folder, n) for n in sorted(names) if n.startswith((name + WHOLE, name + PARTS))):
            if path_exists(self.spark, f"{stage}/_SUCCESS") and not path_exists(self.spark, f"{stage}/_APPLIED"):
                self._apply(stage)
                touch(self.spark, f"{stage}/_APPLIED")
        return self

    @contextmanager
    def replacing(self, whole: bool = False) -> Iterator[str]:
        """Gives a new folder to write the new partitions to; they replace the old ones at the end.

        ``whole`` replaces the whole table, so partitions without new rows disappear.
        """
        stage = f"{self.path}{WHOLE if whole else PARTS}{uuid.uuid4().hex}"
        yield stage
        if not path_exists(self.spark, f"{stage}/_SUCCESS"):
            raise ValueError("write the new partitions with a static overwrite, which marks the folder as complete")
        self._apply(stage)
        # Without its success marker the folder counts as unfinished, so a stop while deleting does no harm.
        for made in (f"{stage}/_SUCCESS", stage):
            fs, hadoop_path = file_system(self.spark, made)
            fs.delete(hadoop_path, True)


def bucketed_table(spark: SparkSession, path: str) -> ReplaceableTable:
    """The month-bucketed target at ``path``, with any stopped replacement completed."""
    return ReplaceableTable(spark, path, BUCKETED_MESSAGES, ("bucket_id",)).finish()


def archive_table(spark: SparkSession, path: str) -> ReplaceableTable:
    """The archive at ``path``, with any stopped replacement completed."""
    return ReplaceableTable(spark, path, COLD_ARCHIVE, ("year", "month")).finish()


def source_table(spark: SparkSession, path: str) -> ReplaceableTable:
    """The raw export at ``path``, with any stopped replacement completed."""
    return ReplaceableTable(spark, path, CHAT_MESSAGES, ()).finish()
