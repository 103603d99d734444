"""Jobs that are stopped while they replace a table, then run again later."""

import datetime as dt

import pytest

from chatlens.plans import archive as jobs
from chatlens.plans import migrate as mig
from chatlens.sources import replacement
from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES, COLD_ARCHIVE
from chatlens.sources.sinks import read_archive, read_bucketed, write_archive, write_bucketed
from chatlens.streaming.jobs import StreamUpsert

UTC = dt.timezone.utc
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)
NEXT_DAY = AS_OF + dt.timedelta(days=1)
COLD = dt.datetime(2026, 3, 5, tzinfo=UTC)
RECENT = dt.datetime(2026, 12, 20, tzinfo=UTC)
IDS = [f"adc2924{i}-90db-11f1-ae79-0000000025c1" for i in range(4)]


def message(mid, ts, written=RECENT, content="hi"):
    return ("r1", ts.strftime("%Y-%m"), mid, "u", content, "text", "ios", False, ts, written)


@pytest.fixture()
def stopped(monkeypatch):
    """Within this context, a replacement removes the old rows and then stops before the new ones are in place."""
    whole_copy = replacement.copy_over

    def stop(rows, path, partitions, whole):
        whole_copy(rows.limit(0), path, partitions, True)
        raise InterruptedError

    class Stopped:
        def __enter__(self):
            monkeypatch.setattr(replacement, "copy_over", stop)

        def __exit__(self, kind, *_):
            monkeypatch.setattr(replacement, "copy_over", whole_copy)
            return kind is InterruptedError

    return Stopped()


def ids(df):
    return sorted(r.message_id for r in df.collect())


def test_expiry_stopped_while_replacing(spark, scratch, stopped):
    target = f"{scratch}/target"
    rows = [message("old", COLD, dt.datetime(2026, 9, 2, tzinfo=UTC)), message("live", COLD), message("new", RECENT)]
    write_bucketed(spark.createDataFrame(rows, BUCKETED_MESSAGES), target)
    with stopped:
        jobs.expire_table(spark, target, as_of=AS_OF)
    assert ids(read_bucketed(spark, target)) == []
    report = jobs.expire_table(spark, target, as_of=NEXT_DAY)
    assert ids(read_bucketed(spark, target)) == ["live", "new"]
    assert (report.rows_kept, report.rows_expired) == (2, 0)


def test_archive_merge_stopped_while_replacing(spark, scratch, stopped):
    archive, target = f"{scratch}/archive", f"{scratch}/target"
    write_archive(spark.createDataFrame([message("gone", COLD) + (2026, 3)], COLD_ARCHIVE), archive)
    write_bucketed(spark.createDataFrame([message("cold", COLD), message("hot", RECENT)], BUCKETED_MESSAGES), target)
    with stopped:
        jobs.retention_run(spark, target, archive, as_of=AS_OF)
    assert ids(read_archive(spark, archive)) == []
    jobs.retention_run(spark, target, archive, as_of=NEXT_DAY)
    assert ids(read_archive(spark, archive)) == ["cold", "gone"]
    assert ids(read_bucketed(spark, target)) == ["cold", "hot"]


def test_migration_stopped_while_replacing(spark, scratch, stopped):
    target = f"{scratch}/target"
    write_bucketed(spark.createDataFrame([message(IDS[0], RECENT), message(IDS[1], RECENT)], BUCKETED_MESSAGES), target)
    source = spark.createDataFrame(
        [("r1", i, "u", "new", "text", "ios", False, RECENT, RECENT) for i in IDS[1:3]], CHAT_MESSAGES)
    with stopped:
        mig.migrate(spark, source, target, as_of=AS_OF)
    mig.migrate(spark, source, target, as_of=NEXT_DAY)
    got = {r.message_id: r.content for r in read_bucketed(spark, target).collect()}
    assert got == {IDS[0]: "hi", IDS[1]: "new", IDS[2]: "new"}
    assert read_bucketed(spark, target).count() == 3


def test_stream_upsert_batch_stopped_while_replacing(spark, scratch, stopped):
    target = f"{scratch}/target"
    write_bucketed(spark.createDataFrame([message(IDS[0], RECENT)], BUCKETED_MESSAGES), target)
    feed = spark.createDataFrame(
        [(1, RECENT, "r1", IDS[1], "u", "new", "text", "ios", False, RECENT)],
        "stream_offset long, arrived_at timestamp, room_id string, message_id string, user_id string, "
        "content string, msg_type string, device string, is_edited boolean, timestamp timestamp")
    with stopped:
        StreamUpsert(target, f"{scratch}/q")(feed, 0)
    StreamUpsert(target, f"{scratch}/q")(feed, 0)
    assert ids(read_bucketed(spark, target)) == IDS[:2]


def test_finished_replacement_leaves_no_copy(spark, scratch):
    target = f"{scratch}/target"
    write_bucketed(spark.createDataFrame([message("live", RECENT)], BUCKETED_MESSAGES), target)
    jobs.expire_table(spark, target, as_of=AS_OF)
    files = spark.sparkContext._jvm.java.io.File(scratch).list()
    assert list(files) == ["target"]
