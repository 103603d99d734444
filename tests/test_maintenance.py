"""Nightly, restore and erasure jobs: stops at every point, second runs and the command line."""

import dataclasses
import datetime as dt

import pytest

from chatlens import cli
from chatlens.plans import erase, nightly
from chatlens.plans.archive import tiered_state
from chatlens.plans.restore import restore_archived_messages
from chatlens.sources import replacement
from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES, COLD_ARCHIVE
from chatlens.sources.sinks import read_archive, read_bucketed, write_archive, write_bucketed
from chatlens.sources.tables import read_table, table_path
from compare import normalized

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def stop_at(monkeypatch):
    """Makes the n-th call of a function fail before or after its work."""

    def stop(module, name, call, after):
        whole, calls = getattr(module, name), []

        def stopping(*args, **kwargs):
            calls.append(1)
            if len(calls) == call and not after:
                raise InterruptedError
            result = whole(*args, **kwargs)
            if len(calls) == call:
                raise InterruptedError
            return result

        monkeypatch.setattr(module, name, stopping)
        return lambda: monkeypatch.setattr(module, name, whole)

    return stop


def tables(spark, base, scratch):
    """Copies of the target and the archive that a job may change."""
    target, archive = f"{scratch}/target", f"{scratch}/archive"
    write_bucketed(read_table(spark, base, "bucketed_messages"), target, mode="default")
    write_archive(read_table(spark, base, "cold_archive"), archive)
    return target, archive


def test_nightly_resumes_after_a_stop_anywhere(spark, sf001, tmp_path, stop_at):
    export, states, reports = read_table(spark, sf001, "chat_messages"), [], []
    # The three replacements are those of migration, archive and expiry; "once" records each finished step.
    for n, (module, name, call, after) in enumerate([
            (None, "", 0, False), (nightly, "migrate", 1, True), (replacement, "copy_over", 1, True), (replacement, "copy_over", 2, False),
            (nightly, "once", 2, True), (replacement, "copy_over", 3, True)]):
        target, archive = tables(spark, sf001, tmp_path / str(n))
        run = lambda: nightly.nightly_maintenance(spark, export, target, archive, f"{tmp_path}/{n}/work", as_of=AS_OF)
        if module:
            again = stop_at(module, name, call, after)
            with pytest.raises(InterruptedError):
                run()
            again()
        reports.append(run())
        states.append(normalized(tiered_state(spark, target, archive).collect()))
        assert run() == reports[-1]
    assert all(s == states[0] for s in states)
    assert all(reports[0].values()) and all(r["read"] == export.count() for r in reports)


def message(mid, written, content="hi", user="u", bucket="2026-03"):
    at = dt.datetime(int(bucket[:4]), int(bucket[5:]), 5, tzinfo=dt.timezone.utc)
    return ("r1", bucket, mid, user, content, "text", "ios", False, at, written)


def test_restore_keeps_live_rows_and_replaces_expired_ones(spark, scratch):
    fresh, old = AS_OF - dt.timedelta(days=30) + dt.timedelta(microseconds=1), AS_OF - dt.timedelta(days=30)
    write_bucketed(spark.createDataFrame(
        [message("live", fresh), message("expired", old), message("other", old)], BUCKETED_MESSAGES), f"{scratch}/t")
    archive = spark.createDataFrame([message(m, old, "archived") + (2026, 3) for m in ("live", "expired", "gone")]
                                    + [message("april", old, bucket="2026-04") + (2026, 4)], COLD_ARCHIVE)
    report = restore_archived_messages(spark, archive, f"{scratch}/t", ["2026-03"], as_of=AS_OF)
    once = normalized(read_bucketed(spark, f"{scratch}/t").collect())
    assert dataclasses.astuple(report) == (2, 2)
    assert {r.message_id: r.content for r in read_bucketed(spark, f"{scratch}/t").collect()} == {
        "live": "hi", "expired": "archived", "gone": "archived", "other": "hi"}
    report = restore_archived_messages(spark, archive, f"{scratch}/t", ["2026-03"], as_of=AS_OF)
    assert normalized(read_bucketed(spark, f"{scratch}/t").collect()) == once and dataclasses.astuple(report) == (0, 4)
    restore_archived_messages(spark, archive, f"{scratch}/new", ["2026-04"], as_of=AS_OF)
    assert [r.message_id for r in read_bucketed(spark, f"{scratch}/new").collect()] == ["april"]


@pytest.mark.parametrize("stops_after", [0, 1, 2, 3])
def test_erasure_finds_copies_without_author_after_a_stop(spark, scratch, stop_at, stops_after):
    """Made-up tables: one message names its author in the export only, one month loses all its rows."""
    at = AS_OF - dt.timedelta(days=9)
    export = [("r1", m, user, "x", "text", "ios", False, at, at) for m, user in (("a", "gone"), ("a", None), ("b", "stays"), ("b", "stays"))]
    spark.createDataFrame(export, CHAT_MESSAGES).write.parquet(f"{scratch}/source")
    write_bucketed(spark.createDataFrame([message("a", at, user=None), message("b", at), message("c", at, user="gone", bucket="2026-04")],
                                         BUCKETED_MESSAGES), f"{scratch}/target")
    write_archive(spark.createDataFrame([message("a", at, user=None) + (2026, 3), message("b", at) + (2026, 3)], COLD_ARCHIVE), f"{scratch}/archive")
    run = lambda users=("gone",): erase.erase_user_messages(spark, list(users), *(f"{scratch}/{t}" for t in ("source", "target", "archive", "work")))
    if stops_after:
        again = stop_at(erase, "erase_from", stops_after, True)
        with pytest.raises(InterruptedError):
            run()
        again()
    report = run()
    if not stops_after:
        assert report == {"source": 2, "live": 2, "archive": 1}
    left = [spark.read.parquet(f"{scratch}/source"), read_bucketed(spark, f"{scratch}/target"), read_archive(spark, f"{scratch}/archive")]
    assert [[r.message_id for r in df.collect()] for df in left] == [["b", "b"], ["b"], ["b"]]
    assert run() == run(["nobody"]) == {"source": 0, "live": 0, "archive": 0}


def test_command_line(spark, sf001, scratch):
    target, archive = tables(spark, sf001, scratch)
    source = table_path(sf001, "chat_messages")
    paths = ["--target", target, "--archive", archive]
    time = ["--as-of", "2027-01-01"]
    assert cli.run(spark, ["migrate", "--source", source, "--target", target, "--mode", "default", *time])["rows_quarantined"] > 0
    assert cli.run(spark, ["archive", *paths, "--months-old", "3", *time])["rows_archived"] > 0
    assert set(cli.run(spark, ["nightly", "--source", source, *paths, "--work", f"{scratch}/work", *time])) == {
        "read", "quarantined", "migrated", "archived", "expired"}
    assert cli.run(spark, ["restore", *paths, "--buckets", "2026-01", *time])["rows_restored"] >= 0
    with pytest.raises(SystemExit):
        cli.run(spark, ["migrate"])
