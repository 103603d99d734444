"""Lifecycle and migration jobs: boundaries, merge safety, idempotence and restarts."""

import datetime as dt

import pytest

from chatlens.operators import lifecycle
from chatlens.plans import archive as jobs
from chatlens.plans import migrate as mig
from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES
from chatlens.sources.sinks import read_archive, read_bucketed, write_bucketed
from chatlens.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)
TTL = 2592000


def row(mid, ts, written, bucket=None, room="r1", content="hi"):
    bucket = bucket or ts.strftime("%Y-%m")
    return (room, bucket, mid, "u", content, "text", "ios", False, ts, written)


def test_ttl_boundary_and_zero(spark):
    exactly = AS_OF - dt.timedelta(seconds=TTL)
    rows = [row("a", AS_OF, exactly), row("b", AS_OF, exactly + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, BUCKETED_MESSAGES)
    assert [r.message_id for r in lifecycle.expire_ttl(df, AS_OF, TTL).collect()] == ["b"]
    assert lifecycle.expire_ttl(df, AS_OF, 0).count() == 2


def test_cold_rows_exclude_cutoff_and_null(spark):
    cutoff = dt.datetime(2026, 7, 1, tzinfo=UTC)
    live = AS_OF - dt.timedelta(days=1)
    rows = [row("at", cutoff, live), row("before", cutoff - dt.timedelta(microseconds=1), live),
            ("r1", "2026-06", "null", "u", "x", "text", "ios", False, None, live)]
    df = spark.createDataFrame(rows, BUCKETED_MESSAGES)
    cold = lifecycle.new_cold_rows(df, AS_OF, 6, TTL).collect()
    assert [(r.message_id, r.year, r.month) for r in cold] == [("before", 2026, 6)]


def test_month_boundary_buckets(spark):
    from chatlens.functions.timefn import add_time_bucket

    rows = [(dt.datetime(2026, 1, 31, 23, 59, 59, 999999),), (dt.datetime(2026, 2, 1),)]
    df = add_time_bucket(spark.createDataFrame(rows, "timestamp timestamp"))
    assert [r.bucket_id for r in df.collect()] == ["2026-01", "2026-02"]


def test_merge_keeps_earlier_archive_and_restart_is_safe(spark, scratch):
    old = dt.datetime(2026, 3, 5, tzinfo=UTC)
    archive_rows = [row("gone", old, dt.datetime(2026, 4, 1, tzinfo=UTC)) + (2026, 3),
                    row("both", old, dt.datetime(2026, 12, 20, tzinfo=UTC), content="archived") + (2026, 3)]
    live_rows = [row("both", old, dt.datetime(2026, 12, 20, tzinfo=UTC), content="live"),
                 row("new", old, dt.datetime(2026, 12, 21, tzinfo=UTC))]
    from chatlens.sources.schemas import COLD_ARCHIVE
    from chatlens.sources.sinks import write_archive

    path = f"{scratch}/archive"
    write_archive(spark.createDataFrame(archive_rows, COLD_ARCHIVE), path)
    live = spark.createDataFrame(live_rows, BUCKETED_MESSAGES)
    jobs.archive_cold(spark, live, path, as_of=AS_OF, mode="merge")
    first = sorted((r.message_id, r.content) for r in read_archive(spark, path).collect())
    assert first == [("both", "live"), ("gone", "hi"), ("new", "hi")]
    # Running again with the same as_of resumes from the complete stage and changes nothing.
    jobs.archive_cold(spark, live, path, as_of=AS_OF, mode="merge")
    assert sorted((r.message_id, r.content) for r in read_archive(spark, path).collect()) == first


def test_retention_run_archives_before_expiry(spark, scratch):
    old = dt.datetime(2026, 3, 5, tzinfo=UTC)
    target = f"{scratch}/target"
    rows = [row("cold_live", old, dt.datetime(2026, 12, 20, tzinfo=UTC)),
            row("expired", old, dt.datetime(2026, 10, 1, tzinfo=UTC)),
            row("hot", dt.datetime(2026, 12, 1, tzinfo=UTC), dt.datetime(2026, 12, 20, tzinfo=UTC))]
    write_bucketed(spark.createDataFrame(rows, BUCKETED_MESSAGES), target, overwrite="static")
    archive = f"{scratch}/archive"
    jobs.retention_run(spark, target, archive, as_of=AS_OF)
    state = jobs.tiered_state(spark, target, archive).collect()
    assert sorted((r.tier, r.message_id) for r in state) == [
        ("archive", "cold_live"), ("live", "cold_live"), ("live", "hot")]


def test_migration_rerun_adds_nothing_and_modes_agree(spark, sf001, scratch):
    source = read_table(spark, sf001, "chat_messages")
    stored = read_table(spark, sf001, "bucketed_messages")
    results = {}
    for mode in ("default", "optimized"):
        target = f"{scratch}/{mode}"
        write_bucketed(stored, target, overwrite="static")
        report = mig.migrate(spark, source, target, as_of=AS_OF, mode=mode)
        once = sorted(map(tuple, read_bucketed(spark, target).collect()), key=repr)
        mig.migrate(spark, source, target, as_of=AS_OF, mode=mode)
        twice = sorted(map(tuple, read_bucketed(spark, target).collect()), key=repr)
        assert once == twice
        keys = [(r[0], r[1], r[2]) for r in once]
        assert len(keys) == len(set(keys))
        results[mode] = once
        assert report.rows_read == source.count() and report.rows_quarantined > 0
    assert results["default"] == results["optimized"]


def test_insert_if_absent_rerun_and_fail_mode(spark, sf001, scratch):
    source = read_table(spark, sf001, "chat_messages")
    target = f"{scratch}/insert"
    write_bucketed(read_table(spark, sf001, "bucketed_messages"), target, overwrite="static")
    mig.migrate(spark, source, target, as_of=AS_OF, on_conflict="insert_if_absent")
    once = read_bucketed(spark, target).count()
    mig.migrate(spark, source, target, as_of=AS_OF, on_conflict="insert_if_absent")
    assert read_bucketed(spark, target).count() == once
    fresh = f"{scratch}/fail"
    with pytest.raises(mig.InvalidRowsError):
        mig.migrate(spark, source, fresh, as_of=AS_OF, on_invalid="fail")
    from chatlens.sources.sinks import path_exists

    assert not path_exists(spark, fresh)


def test_quarantine_reasons(spark):
    from chatlens.operators.keys import validate_chat_export

    w = dt.datetime(2026, 12, 1, tzinfo=UTC)
    good = "adc29245-90db-11f1-ae79-0000000025c1"
    rows = [("r", good, None, None, None, None, None, None, w),
            ("r", "xyz", None, None, None, None, None, w, w),
            ("r", " " + good, None, None, None, None, None, w, w),
            ("r", good.upper(), None, "", "Text ", None, None, w, w)]
    df = spark.createDataFrame(rows, CHAT_MESSAGES)
    got = [(r.message_id, r.reason) for r in validate_chat_export(df).collect()]
    assert got == [(good, "null_timestamp"), ("xyz", "invalid_message_id"), (" " + good, "invalid_message_id")]


def test_store_migration_modes_write_same_rows(spark, sf001, scratch):
    source = read_table(spark, sf001, "chat_messages")
    got = {}
    for mode in ("default", "optimized"):
        path = f"{scratch}/store-{mode}"
        # Parquet stands in for a connector format here; options pass through.
        report = mig.migrate_to_store(spark, source, "parquet", {"path": path}, as_of=AS_OF, mode=mode,
                                      quarantine_path=f"{scratch}/q-{mode}")
        got[mode] = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
        assert report.rows_written == len(got[mode]) and report.rows_quarantined > 0
    assert got["default"] == got["optimized"]


def test_expiry_rerun_keeps_rows_written_in_between(spark, scratch):
    target = f"{scratch}/t2"
    fresh = dt.datetime(2026, 12, 20, tzinfo=UTC)
    rows = [row("old", dt.datetime(2026, 9, 1, tzinfo=UTC), dt.datetime(2026, 9, 2, tzinfo=UTC)),
            row("live", dt.datetime(2026, 12, 1, tzinfo=UTC), fresh)]
    write_bucketed(spark.createDataFrame(rows, BUCKETED_MESSAGES), target, overwrite="static")
    jobs.expire_table(spark, target, as_of=AS_OF)
    assert sorted(r.message_id for r in read_bucketed(spark, target).collect()) == ["live"]
    later = spark.createDataFrame([row("new", dt.datetime(2026, 12, 2, tzinfo=UTC), fresh)], BUCKETED_MESSAGES)
    write_bucketed(later, target, save_mode="append")
    jobs.expire_table(spark, target, as_of=AS_OF)
    assert sorted(r.message_id for r in read_bucketed(spark, target).collect()) == ["live", "new"]
