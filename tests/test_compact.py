"""Compaction: stored order, fewer files, and a switch that no reader sees half of."""

import datetime as dt
from itertools import groupby

import pytest

from chatlens.plans import compact
from chatlens.sources.sinks import read_bucketed, write_bucketed
from chatlens.sources.tables import read_table
from compare import normalized

VIEW = "compact_test"


def files(spark, path):
    return sorted(r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect())


def test_order_files_and_second_run(spark, sf001, scratch):
    scattered = f"{scratch}/scattered"
    for part in read_table(spark, sf001, "bucketed_messages").randomSplit([1.0] * 6, 1):
        write_bucketed(part, scattered, mode="default", save_mode="append")
    path = compact.compact_table(spark, read_bucketed(spark, scattered), VIEW, f"{scratch}/new")
    once = normalized(spark.table(VIEW).collect())
    assert [r[:-1] for r in once] == normalized(read_bucketed(spark, scattered).collect())
    assert len(files(spark, path)) < len(files(spark, scattered)) / 2

    # Every file by itself, in the order of their names.
    stored = [(f.split("bucket_id=")[1][:7], r.room_id, r.message_order, r.message_id.lower())
              for f in files(spark, path) for r in spark.read.parquet(f).collect()]
    assert stored == sorted(stored, key=lambda r: (r[0], r[1], r[2] is None, -(r[2] or 0), [-ord(c) for c in r[3]]))
    assert len(list(groupby(stored, key=lambda r: r[:2]))) == len({r[:2] for r in stored})

    compact.compact_table(spark, spark.table(VIEW), VIEW, f"{scratch}/new")
    assert normalized(spark.table(VIEW).collect()) == once


def test_readers_see_the_old_or_the_new_table(spark, scratch, monkeypatch):
    at = dt.datetime(2026, 3, 5)
    row = lambda i: f"'r' room_id, '2026-03' bucket_id, 'm{i}' message_id, null user_id, '' content, '' msg_type, null device, false is_edited, timestamp'{at}' timestamp, timestamp'{at}' written_at"
    compact.compact_table(spark, spark.sql(f"select {row(1)}"), VIEW, f"{scratch}/new")
    reading = spark.table(VIEW)
    both = reading.select("room_id", "bucket_id").count()
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        stopped.setattr(compact, "publish", stop)
        compact.compact_table(spark, spark.sql(f"select {row(1)} union all select {row(2)}"), VIEW, f"{scratch}/new")
    assert spark.table(VIEW).count() == both == 1
    compact.compact_table(spark, spark.sql(f"select {row(1)} union all select {row(2)}"), VIEW, f"{scratch}/new")
    assert spark.table(VIEW).count() == 2 and [r.message_id for r in reading.collect()] == ["m1"]
