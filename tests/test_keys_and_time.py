"""Message-id decoding, cutoffs, lifetimes and key operators on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.functions.timefn import archive_cutoff
from chatlens.functions.timeuuid import id_time, is_timeuuid, message_order
from chatlens.operators import keys
from chatlens.sources.schemas import BUCKETED_MESSAGES

UTC = dt.timezone.utc


@pytest.mark.parametrize("as_of, months, want", [
    ("2026-07-15 10:30:00", 6, "2026-01-15 10:30:00"),
    ("2026-06-15 10:30:00", 6, "2025-12-15 10:30:00"),
    ("2026-10-31 10:30:00", 6, "2026-04-28 10:30:00"),
    ("2024-08-31 10:30:00", 6, "2024-02-28 10:30:00"),
    ("2024-08-29 10:30:00", 6, "2024-02-29 10:30:00"),
    ("2026-03-31 10:30:00", 14, "2025-01-31 10:30:00"),
])
def test_archive_cutoff(as_of, months, want):
    got = archive_cutoff(as_of, months)
    assert got == dt.datetime.fromisoformat(want).replace(tzinfo=UTC)


def test_newest_first_follows_id_time_not_text(spark):
    ids = ["ffffffff-0001-11f1-8000-000000000001", "00000000-0002-11f1-8000-000000000001",
           "00000001-0000-11f2-8000-000000000001", "00000000-0002-11f1-8000-000000000002"]
    df = spark.createDataFrame([(i,) for i in ids], "message_id string")
    ordered = [r.message_id for r in df.orderBy(F.desc(message_order("message_id")),
                                                F.desc(F.lower(F.col("message_id")))).collect()]
    assert ordered == ["00000001-0000-11f2-8000-000000000001", "00000000-0002-11f1-8000-000000000002",
                       "00000000-0002-11f1-8000-000000000001", "ffffffff-0001-11f1-8000-000000000001"]


def test_id_time_and_invalid_ids(spark):
    cursor = "15552000-e0ec-11f1-8000-000000000000"
    rows = [(cursor,), ("15552000-E0EC-11F1-8000-000000000000",), ("not-an-id",), (cursor + "\n",),
            ("15552000-e0ec-41f1-8000-000000000000",), (None,)]
    df = spark.createDataFrame(rows, "message_id string")
    got = df.select(message_order("message_id").alias("o"), id_time("message_id").alias("t"),
                    is_timeuuid("message_id").alias("v")).collect()
    assert got[0].o == int("1f1" + "e0ec" + "15552000", 16) == got[1].o
    assert got[0].t == dt.datetime(2026, 11, 15, 12, 0)
    assert [r.v for r in got] == [True, True, False, False, False, False]
    assert all(r.o is None and r.t is None for r in got[2:])


def _bucketed(spark, rows):
    return spark.createDataFrame(rows, BUCKETED_MESSAGES)


def _row(mid, content, written, bucket="2026-11", room="r1"):
    ts = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
    return (room, bucket, mid, "u", content, "text", "ios", False, ts, written)


def test_upsert_replaces_and_insert_keeps(spark):
    w1 = dt.datetime(2026, 11, 20, tzinfo=UTC)
    w2 = dt.datetime(2026, 12, 1, tzinfo=UTC)
    stored = _bucketed(spark, [_row("a", "old", w1), _row("b", "keep", w1)])
    incoming = _bucketed(spark, [_row("a", "new", w2), _row("c", "added", w2)])
    up = {r.message_id: r.content for r in keys.upsert_by_key(stored, incoming).collect()}
    ins = {r.message_id: r.content for r in keys.insert_if_absent(stored, incoming).collect()}
    assert up == {"a": "new", "b": "keep", "c": "added"}
    assert ins == {"a": "old", "b": "keep", "c": "added"}


def test_assign_message_ids_unique_and_time_ordered(spark):
    w = dt.datetime(2026, 12, 1, 8, 0, 0, 123456, tzinfo=UTC)
    t = int((w - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1_000_000) * 10 + 122192928000000000
    hex_t = f"{t:015x}"
    # A made-up existing id already using clock 0x8000 and node 1 at the same instant.
    taken = f"{hex_t[7:]}-{hex_t[3:7]}-1{hex_t[:3]}-8000-000000000001"
    rows = [("r1", "bad-1", w), ("r1", "bad-1", w), ("r2", "bad-1", w), ("r1", "BAD 2", w)]
    src = spark.createDataFrame(rows, "room_id string, message_id string, written_at timestamp")
    existing = spark.createDataFrame([(taken,), ("bad-1",)], "message_id string")
    out = keys.assign_message_ids(src, existing).withColumn("o", message_order("message_id")).collect()
    assert len(out) == 3
    ids = [r.message_id for r in out]
    assert len(set(ids)) == 3 and taken not in ids
    assert all(r.o == t for r in out)
    assert all(i == i.lower() and i[19] in "89ab" for i in ids)


def test_latest_per_key_collapses_repeats(spark):
    w1 = dt.datetime(2026, 11, 20, tzinfo=UTC)
    w2 = dt.datetime(2026, 12, 1, tzinfo=UTC)
    rows = [("r", "a", "x", w1), ("r", "a", "y", w2), ("r", "a", "y", w2), ("r", "b", None, w1)]
    df = spark.createDataFrame(rows, "room_id string, message_id string, content string, written_at timestamp")
    got = {r.message_id: r.content for r in keys.latest_per_key(df, ("room_id", "message_id")).collect()}
    assert got == {"a": "y", "b": None}


def test_assign_message_ids_many_rows_one_instant(spark):
    w = dt.datetime(2026, 12, 1, 8, 0, tzinfo=UTC)
    src = spark.range(5000).select(F.concat(F.lit("r"), (F.col("id") % 7).cast("string")).alias("room_id"),
                                   F.concat(F.lit("legacy-"), F.col("id").cast("string")).alias("message_id"),
                                   F.lit(w).cast("timestamp").alias("written_at"))
    out = keys.assign_message_ids(src, src.select("message_id"))
    assert out.count() == 5000
    assert out.select("message_id").distinct().count() == 5000


def test_random_ids_decode_like_python_uuid(spark):
    import random
    import uuid

    rng = random.Random(3)
    ids = []
    for _ in range(400):
        u = uuid.UUID(int=rng.getrandbits(128), version=rng.choice([1, 1, 1, 4]))
        text = str(u)
        ids.append(text.upper() if rng.random() < 0.2 else text)
    ids += ["", "x" * 36, str(uuid.uuid1()) + " ", "{" + str(uuid.uuid1()) + "}"]
    df = spark.createDataFrame([(i,) for i in ids], "message_id string")
    got = {r.message_id: r.o for r in df.select("message_id", message_order("message_id").alias("o")).collect()}
    for text in ids:
        try:
            u = uuid.UUID(text)
            want = u.time if (u.version == 1 and len(text) == 36) else None
        except ValueError:
            want = None
        assert got[text] == want, text


def test_id_time_is_exact_after_2027(spark):
    """Every microsecond of an instant late in the range comes back unchanged."""
    from chatlens.functions.timeuuid import order_to_timestamp

    start = 1_803_900_000_000_001  # 2027-03-01, in microseconds since 1970
    df = spark.range(1000).withColumn("us", F.col("id") + start)
    back = F.unix_micros(order_to_timestamp(F.col("us") * 10 + 122_192_928_000_000_000 + 9))
    assert df.filter(back != F.col("us")).count() == 0
