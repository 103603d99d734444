"""Jobs that leave each message in one month, and that move a running service, stopped and started again."""

import datetime as dt

import pytest

from chatlens.plans import cutover, repair
from chatlens.plans.archive import tiered_state
from chatlens.sources import replacement
from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES, COLD_ARCHIVE, MESSAGE_STREAM
from chatlens.sources.sinks import read_bucketed, write_archive, write_bucketed
from chatlens.sources.tables import read_table
from chatlens.streaming.feed import read_feed
from compare import normalized

WRITTEN = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def at(month):
    return dt.datetime(2026, month, 5, tzinfo=dt.timezone.utc)


def stored(mid, month, written=WRITTEN):
    return ("r1", f"2026-{month:02}", mid, "u", "hi", "text", "ios", False, at(month), written)


def stop_after(monkeypatch, module, name, call):
    """Makes a function fail after its n-th call; returns how to undo that."""
    whole, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        result = whole(*args, **kwargs)
        calls.append(1)
        if len(calls) == call:
            raise InterruptedError
        return result

    monkeypatch.setattr(module, name, stopping)
    return lambda: monkeypatch.setattr(module, name, whole)


@pytest.mark.parametrize("stop", [None, (repair, "erase_from", 1), (replacement, "copy_over", 1), (replacement, "copy_over", 2)])
def test_moved_messages_stay_in_one_month(spark, scratch, monkeypatch, stop):
    later = WRITTEN + dt.timedelta(days=1)
    write_bucketed(spark.createDataFrame(
        [stored("source says 3", 3), stored("source says 3", 4, later), stored("source unknown", 3, later), stored("single", 5),
         stored("source elsewhere", 6)], BUCKETED_MESSAGES), f"{scratch}/target")
    write_archive(spark.createDataFrame(
        [stored("source says 3", 4) + (2026, 4), stored("source unknown", 4) + (2026, 4), stored("single", 5) + (2026, 5),
         stored("source elsewhere", 7) + (2026, 7)], COLD_ARCHIVE), f"{scratch}/archive")
    source = spark.createDataFrame([("r1", m, "u", "hi", "text", "ios", False, t, w) for m, t, w in [
        ("source says 3", at(4), WRITTEN), ("source says 3", at(3), later), ("source elsewhere", at(9), WRITTEN), ("single", None, WRITTEN)]],
        CHAT_MESSAGES)
    run = lambda: repair.repair_moved_messages(spark, source, f"{scratch}/target", f"{scratch}/archive")
    if stop:
        again = stop_after(monkeypatch, *stop)
        with pytest.raises(InterruptedError):
            run()
        again()
        run()
    else:
        assert run() == {"live": 2, "archive": 2}
    left = {(r.tier, r.message_id, r.bucket_id) for r in tiered_state(spark, f"{scratch}/target", f"{scratch}/archive").collect()}
    assert left == {("live", "source says 3", "2026-03"), ("live", "source unknown", "2026-03"), ("live", "single", "2026-05"),
                    ("archive", "single", "2026-05"), ("archive", "source elsewhere", "2026-07")}
    assert run() == {"live": 0, "archive": 0}


def test_cut_over_is_the_same_in_batches_and_after_stops(spark, sf001, tmp_path, monkeypatch):
    export, feed = read_table(spark, sf001, "chat_messages"), f"{tmp_path}/feed"
    read_table(spark, sf001, "message_stream").repartition(5).write.parquet(feed)
    states = []
    for n, (files, stop) in enumerate([
            (None, None), (1, None), (2, (cutover, "migrate", 1)), (2, (cutover, "run_available", 1)), (2, (replacement, "copy_over", 2))]):
        target = f"{tmp_path}/{n}/target"
        write_bucketed(read_table(spark, sf001, "bucketed_messages"), target, mode="default")
        run = lambda: cutover.cut_over(spark, export, read_feed(spark, feed, files), target, f"{tmp_path}/{n}/work")
        if stop:
            again = stop_after(monkeypatch, *stop)
            with pytest.raises(InterruptedError):
                run()
            again()
        report = run()
        assert report.messages_missing == 0 and report.rows_migrated and report.rows_quarantined
        states.append(normalized(read_bucketed(spark, target).collect()))
    assert all(s == states[0] for s in states)
    assert run().rows_filled == 0 and normalized(read_bucketed(spark, target).collect()) == states[0]


def test_cut_over_without_a_feed(spark, sf001, scratch):
    spark.createDataFrame([], MESSAGE_STREAM).write.parquet(f"{scratch}/feed")
    report = cutover.cut_over(spark, read_table(spark, sf001, "chat_messages"), read_feed(spark, f"{scratch}/feed"), f"{scratch}/t", f"{scratch}/w")
    assert report.rows_filled == report.messages_missing == 0
