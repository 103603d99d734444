"""Compaction: the target table rewritten in the order in which clients read it.

Each run writes a new folder with few, sorted files and then points the table's
view at it.  That is one step in the catalog, so a reader sees the old table or
the new one.  Readers that began before it finish on the old files, which stay
until their owner removes them.  A run that stops earlier changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timeuuid import message_order
from chatlens.sources.schemas import BUCKETED_COLUMNS, ORDERED_MESSAGES
from chatlens.sources.sinks import MAX_RECORDS_PER_FILE

log = logging.getLogger(__name__)


def in_reading_order(df: DataFrame) -> DataFrame:
    """Rows of a room and month together, newest message first, with ``message_order`` as a column.

    Ranges of that order go to different tasks, so a busy room is cut into
    consecutive files and small months share a task.
    """
    ordered = df.select(*BUCKETED_COLUMNS, message_order("message_id").alias("message_order"))
    order = ["bucket_id", "room_id", F.desc_nulls_last("message_order"), F.desc(F.lower("message_id"))]
    return ordered.repartitionByRange(*order).sortWithinPartitions(*order)


def publish(spark: SparkSession, view: str, path: str) -> None:
    """Make ``view`` show the compacted table at ``path``, in one step."""
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in ORDERED_MESSAGES.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")


def compact_table(spark: SparkSession, rows: DataFrame, view: str, location: str) -> str:
    """Write ``rows`` to a new folder below ``location``, publish it as ``view`` and return the folder.

    ``rows`` may be the table behind ``view`` itself; expired rows stay.
    """
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    in_reading_order(rows).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("bucket_id").parquet(path)
    publish(spark, view, path)
    log.info("compaction: %s now shows %s", view, path)
    return path
