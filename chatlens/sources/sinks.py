"""Writers: bucketed target, archive, appends and table DDL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timeuuid import message_order
from chatlens.sources.schemas import ARCHIVE_COLUMNS, BUCKETED_COLUMNS, BUCKETED_MESSAGES, CHAT_MESSAGES

# Writer settings of the tuned mode for a keyed-store connector (batch size in
# bytes, concurrent writes per task, connection keep-alive in milliseconds).
TUNED_CONNECTOR_OPTIONS = {
    "spark.cassandra.output.batch.size.bytes": "65536",
    "spark.cassandra.output.concurrent.writes": "10",
    "spark.cassandra.connection.keepAliveMS": "10000",
}
# File-layout setting of the tuned mode for Parquet targets.
MAX_RECORDS_PER_FILE = 1_000_000


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` (local, HDFS or object store), and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, hpath = file_system(spark, path)
    fs.create(hpath, True).close()


def append_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Append rows to a target whose connection may differ from the source's."""
    writer = df.write.format(fmt).options(**(options or {})).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def tuned_write(df: DataFrame, fmt: str, options: dict | None = None, mode: str = "optimized",
                path: str | None = None) -> None:
    """Append rows to a keyed store through its Spark connector.

    A keyed store upserts by primary key on write, so appending is the
    migration.  ``optimized`` adds the tuned batch size, concurrency and
    keep-alive settings to the connector options; ``default`` passes the
    options unchanged.  Both write the same rows.
    """
    if mode not in ("default", "optimized"):
        raise ValueError(f"unknown write mode {mode!r}")
    opts = dict(options or {})
    if mode == "optimized":
        opts = {**TUNED_CONNECTOR_OPTIONS, **opts}
    writer = df.write.format(fmt).options(**opts).mode("append")
    writer.save(path) if path else writer.save()


def layout_for_bucketed(df: DataFrame, mode: str = "optimized") -> DataFrame:
    """Row layout of a bucketed write.

    ``default`` writes rows as they come.  ``optimized`` rebalances by bucket
    (adaptive execution splits a hot bucket into several tasks) and sorts each
    file by room and newest message first, which is the order readers ask
    for.  Both modes write the same rows.
    """
    if mode == "default":
        return df
    if mode != "optimized":
        raise ValueError(f"unknown write mode {mode!r}")
    return (
        df.hint("rebalance", "bucket_id")
        .sortWithinPartitions("bucket_id", "room_id", F.desc_nulls_last(message_order("message_id")))
    )


def write_bucketed(df: DataFrame, path: str, mode: str = "optimized", save_mode: str = "overwrite",
                   overwrite: str = "dynamic", extra: tuple[str, ...] = ()) -> None:
    """Write a bucketed table partitioned by ``bucket_id``.

    ``overwrite='dynamic'`` replaces only the buckets present in ``df``;
    ``'static'`` replaces the whole table.  ``extra`` columns are kept (for
    staging tables); readers of the table ignore them.
    """
    writer = layout_for_bucketed(df.select(*BUCKETED_COLUMNS, *extra), mode).write.mode(save_mode)
    writer = writer.option("partitionOverwriteMode", overwrite).partitionBy("bucket_id")
    if mode == "optimized":
        writer = writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.parquet(path)


def write_archive(df: DataFrame, path: str, overwrite: str = "static") -> None:
    """Write archive rows as Parquet partitioned by year and month.

    ``static`` replaces the whole archive; ``dynamic`` only the months present.
    """
    rows = df.select(*ARCHIVE_COLUMNS).hint("rebalance", "year", "month")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy("year", "month").parquet(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table written by ``write_bucketed`` with its declared schema."""
    return spark.read.schema(BUCKETED_MESSAGES).parquet(path).select(*BUCKETED_COLUMNS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    from chatlens.sources.schemas import COLD_ARCHIVE

    return spark.read.schema(COLD_ARCHIVE).parquet(path).select(*ARCHIVE_COLUMNS)


def create_tables(spark: SparkSession, database: str, location: str,
                  ttl_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Create the namespace, the source table and the bucketed target if missing.

    The target is partitioned by ``bucket_id``; its row lifetime is recorded
    as a table property and applied by the expiry job.  Returns the catalog's
    description of both tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    source_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CHAT_MESSAGES.fields)
    target_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BUCKETED_MESSAGES.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.chat_messages ({source_cols}) USING parquet "
        f"LOCATION '{os.path.join(location, 'chat_messages')}' "
        "TBLPROPERTIES ('primary_key' = 'room_id,message_id', 'clustering_order' = 'message_id DESC')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.chat_messages_bucketed ({target_cols}) USING parquet "
        f"PARTITIONED BY (bucket_id) LOCATION '{os.path.join(location, 'chat_messages_bucketed')}' "
        "TBLPROPERTIES ('primary_key' = 'room_id,bucket_id,message_id', "
        f"'clustering_order' = 'message_id DESC', 'ttl_seconds' = '{int(ttl_seconds)}')"
    )
    return describe_tables(spark, database)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database with their columns, partition flag and properties."""
    rows = []
    for t in spark.catalog.listTables(database):
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{t.name}").collect()}
        for c in spark.catalog.listColumns(t.name, database):
            rows.append((database, t.name, c.name, c.dataType, bool(c.isPartition),
                         props.get("primary_key"), props.get("ttl_seconds")))
    return spark.createDataFrame(
        rows, "database string, table_name string, column_name string, data_type string, "
              "is_partition boolean, primary_key string, ttl_seconds string")
