"""Streaming jobs: results do not depend on batch cuts, and replays change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.sources.tables import read_table
from chatlens.streaming import jobs
from chatlens.streaming.feed import FirstDeliverySink, read_feed
from compare import diff, normalized


def split_feed(spark, base, folder, parts):
    """Write the feed as several files in offset order, so a stream reads it in several batches."""
    feed = read_table(spark, base, "message_stream")
    n = feed.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    ordered = feed.withColumn("_i", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("stream_offset")) - 1)
    for i in range(parts):
        chunk = ordered.filter((F.col("_i") >= bounds[i]) & (F.col("_i") < bounds[i + 1])).drop("_i")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def _feed_dir(spark, sf001, scratch, parts):
    return split_feed(spark, sf001, os.path.join(scratch, f"feed{parts}"), parts)


def read_parts(spark, folder):
    return (spark.readStream.schema(read_feed.__globals__["MESSAGE_STREAM"])
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder))


@pytest.mark.parametrize("job", ["dedup", "windows"])
def test_batch_cuts_do_not_change_results(spark, sf001, scratch, job):
    results = []
    for parts in (1, 5):
        folder = _feed_dir(spark, sf001, scratch, parts)
        feed = read_parts(spark, folder)
        out, ck = os.path.join(scratch, f"{job}-out{parts}"), os.path.join(scratch, f"{job}-ck{parts}")
        if job == "dedup":
            df = jobs.run_dedup(spark, feed, out, ck)
        else:
            df = jobs.run_window_counts(spark, feed, out, ck)
        results.append(normalized(df.collect()))
    assert results[0] == results[1], diff(results[0], results[1])


def test_replayed_batch_changes_nothing(spark, sf001, scratch):
    feed = read_table(spark, sf001, "message_stream")
    out = os.path.join(scratch, "replay")
    sink = FirstDeliverySink(out)
    half = feed.filter(F.col("stream_offset") < 100)
    rest = feed.filter(F.col("stream_offset") >= 100)
    sink(half, 0)
    sink(rest, 1)
    once = normalized(sink.result(feed).collect())
    sink(rest, 1)
    assert normalized(sink.result(feed).collect()) == once
    keys = [(r.room_id, r.message_id) for r in sink.result(feed).collect()]
    assert len(keys) == len(set(keys))


def test_late_rows_reasons(spark, sf001, scratch):
    from chatlens.sources.tables import table_path

    feed = read_feed(spark, table_path(sf001, "message_stream"))
    got = jobs.run_late_rows(spark, feed, os.path.join(scratch, "late"), os.path.join(scratch, "late-ck"))
    rows = got.collect()
    assert all(r.reason in ("null_timestamp", "too_late") for r in rows)
    assert all((r.timestamp is None) == (r.reason == "null_timestamp") for r in rows)


def test_closed_windows_are_final_and_emitted_once(spark, sf001, scratch):
    folder = _feed_dir(spark, sf001, scratch, 4)
    out = os.path.join(scratch, "w")
    counts = jobs.run_window_counts(spark, read_parts(spark, folder), out, os.path.join(scratch, "w-ck"))
    final = jobs.closed_windows(spark, out).collect()
    totals = {(r.room_id, r.window_start): r.messages for r in counts.collect()}
    keys = [(r.room_id, r.window_start) for r in final]
    assert final and len(keys) == len(set(keys))
    assert all(totals[(r.room_id, r.window_start)] == r.messages for r in final)
    latest = read_table(spark, sf001, "message_stream").agg(F.max("arrived_at")).first()[0]
    import datetime as dt

    assert all(r.window_end + dt.timedelta(hours=2) < latest for r in final)


def test_stream_upsert_replay_changes_nothing(spark, sf001, scratch):
    from chatlens.sources.sinks import read_bucketed, write_bucketed
    from chatlens.streaming.jobs import StreamUpsert

    target = os.path.join(scratch, "target")
    write_bucketed(read_table(spark, sf001, "bucketed_messages"), target, overwrite="static")
    sink = StreamUpsert(target, os.path.join(scratch, "q"))
    feed = read_table(spark, sf001, "message_stream")
    sink(feed.filter(F.col("stream_offset") < 150), 0)
    sink(feed.filter(F.col("stream_offset") >= 150), 1)
    once = normalized(read_bucketed(spark, target).collect())
    sink(feed.filter(F.col("stream_offset") >= 150), 1)
    assert normalized(read_bucketed(spark, target).collect()) == once
    keys = [(r.room_id, r.bucket_id, r.message_id) for r in read_bucketed(spark, target).collect()]
    assert len(keys) == len(set(keys))


def test_window_run_writes_late_rows_side_table(spark, sf001, scratch):
    from chatlens.sources.tables import table_path

    feed = read_feed(spark, table_path(sf001, "message_stream"))
    late = os.path.join(scratch, "late-side")
    jobs.run_window_counts(spark, feed, os.path.join(scratch, "wl"), os.path.join(scratch, "wl-ck"), late_path=late)
    side = spark.read.parquet(late)
    raw = read_table(spark, sf001, "message_stream")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    want = raw.filter(F.col("timestamp").isNull() | (lag > 7200)).count()
    assert side.count() == want and want > 0


def test_copy_delivered_weeks_later_is_dropped(spark, scratch):
    """A made-up message delivered again after 20 days, in a later batch, counts once."""
    row = "'r' room_id, '5d2f3c00-56ae-11f0-8000-0123456789ab' message_id"
    sink = FirstDeliverySink(f"{scratch}/out")
    for batch, day in enumerate(("2026-12-01", "2026-12-21")):
        feed = spark.sql(f"select {batch} stream_offset, {row}, timestamp'{day}' arrived_at")
        sink(feed, batch)
    assert sink.result(feed).count() == 1


def test_feed_without_rows(spark, sf001, scratch):
    """Every job over a feed that has a file but no row gives its columns and no row."""
    from chatlens.streaming.waits import run_unanswered

    read_table(spark, sf001, "message_stream").limit(0).coalesce(1).write.parquet(f"{scratch}/feed")
    feed, paths = read_feed(spark, f"{scratch}/feed"), (f"{scratch}/{n}" for n in range(99))
    words, terms, users = (read_table(spark, sf001, t) for t in ("stopwords", "sentiment_terms", "chat_users"))
    out = f"{scratch}/windows"
    results = [jobs.run_dedup(spark, feed, next(paths), next(paths)), jobs.run_late_rows(spark, feed, next(paths), next(paths)),
               jobs.run_clean(spark, feed, words, next(paths), next(paths)), jobs.run_window_counts(spark, feed, out, next(paths)),
               jobs.closed_windows(spark, out), jobs.run_sentiment_windows(spark, feed, words, terms, next(paths), next(paths)),
               run_unanswered(spark, feed, users, next(paths), next(paths))]
    assert all(df.columns and df.count() == 0 for df in results)


def waits_of(spark, scratch, name, sf001, batches):
    """The waits that a sink finds in the feed cut at the given offsets, and what it reported on the way."""
    from chatlens.streaming.waits import WaitSink

    feed = read_table(spark, sf001, "message_stream")
    sink = WaitSink(read_table(spark, sf001, "chat_users"), os.path.join(scratch, name), 1800, 7200)
    for batch_id, (low, high) in enumerate(zip([0, *batches], [*batches, 1 << 60])):
        sink(feed.filter(F.col("stream_offset").between(low, high - 1)), batch_id)
        if batch_id == 1:  # as after a stop before the batch was recorded
            sink(feed.filter(F.col("stream_offset").between(low, high - 1)), batch_id)
    return normalized(sink.result(spark).collect()), sink.reports(spark).collect()


def test_waits_do_not_depend_on_batches_or_restarts(spark, sf001, scratch):
    offsets = sorted(r[0] for r in read_table(spark, sf001, "message_stream").select("stream_offset").collect())
    once, _ = waits_of(spark, scratch, "one", sf001, [])
    cut, reports = waits_of(spark, scratch, "eight", sf001, [offsets[len(offsets) * i // 8] for i in range(1, 8)])
    assert once and cut == once, diff(cut, once)
    assert len({(r.room_id, r.waiting_since) for r in reports}) == len(reports) > 0


def test_wait_is_reported_while_open_and_split_by_a_late_answer(spark, scratch):
    """Made-up feed: a customer writes twice and is reported; then an answer that was given in between arrives."""
    import datetime as dt

    from chatlens.streaming.waits import WaitSink

    start = dt.datetime(2026, 12, 20, 10, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)

    def feed(*rows):
        return spark.createDataFrame([(n, at(arrived), "r", f"m{n}", user, at(ts)) for n, arrived, user, ts in rows],
                                     "stream_offset long, arrived_at timestamp, room_id string, message_id string, user_id string, timestamp timestamp")

    users = spark.createDataFrame([("c", "Customer"), ("a", " agent"), ("b", "bot")], "user_id string, role string")
    sink = WaitSink(users, f"{scratch}/waits", 1800, 7200)
    found = lambda df: sorted((r.waiting_since, r.answered_at, r.messages) for r in df.collect())
    utc = lambda *minutes: tuple(None if m is None else at(m).astimezone().replace(tzinfo=None) for m in minutes)
    sink(feed((1, 0, "c", 0), (2, 20, "c", 20), (3, 25, "b", 25)), 0)
    assert found(sink.result(spark)) == []
    sink(feed((4, 40, "b", 40)), 1)
    assert found(sink.result(spark)) == [(*utc(0, None), 2)]
    sink(feed((5, 60, "a", 10)), 2)
    assert found(sink.result(spark)) == [(*utc(20, None), 1)]
    sink(feed((6, 300, "a", 280)), 3)
    assert found(sink.result(spark)) == [(*utc(20, 280), 1)]
    assert [r[0] for r in found(sink.reports(spark))] == [*utc(0, 20)]
