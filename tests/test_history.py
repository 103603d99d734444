"""Room history reads: paging chains, numbering and sessions against brute force."""

import datetime as dt

from pyspark.sql import functions as F

from chatlens.functions.timeuuid import message_order
from chatlens.operators import history
from chatlens.sources.tables import read_table


def test_page_chain_covers_partition_once(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    room, bucket = "room_999", "2026-11"
    cursor, seen = "ffffffff-ffff-1fff-ffff-ffffffffffff", []
    while True:
        page = history.page_messages(df, room, bucket, cursor, n=7).orderBy("position").collect()
        if not page:
            break
        seen += [r.message_id for r in page]
        cursor = page[-1].message_id
    full = history.room_partition(df, room, bucket).withColumn("o", message_order("message_id"))
    want = [r.message_id for r in full.orderBy(F.desc("o"), F.desc(F.lower(F.col("message_id")))).collect()]
    assert seen == want and len(set(seen)) == len(seen)


def test_room_history_pages_restart_per_bucket(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    got = history.room_history_pages(df, "room_999", n=10).collect()
    rows = history.room_partition(df, "room_999").withColumn("o", message_order("message_id")).collect()
    rows.sort(key=lambda r: (r.bucket_id, r.o if r.o is not None else -1, r.message_id.lower()), reverse=True)
    want_pos = {(r.bucket_id, r.message_id): i + 1 for i, r in enumerate(rows)}
    per_bucket = {}
    for r in rows:
        per_bucket.setdefault(r.bucket_id, []).append(r.message_id)
    for r in got:
        assert r.position == want_pos[(r.bucket_id, r.message_id)]
        assert r.page_position == per_bucket[r.bucket_id].index(r.message_id) + 1
        assert r.page == (r.page_position - 1) // 10 + 1


def brute_sessions(rows, gap):
    out = []
    by_room = {}
    for room, user, ts in rows:
        by_room.setdefault(room, []).append((ts, user))
    for room, items in by_room.items():
        items.sort(key=lambda x: x[0])
        current = None
        for ts, user in items:
            if current is None or ts > current["end"] + gap:
                current = {"room": room, "start": ts, "end": ts, "n": 0, "users": set()}
                out.append(current)
            current["end"] = ts
            current["n"] += 1
            if user is not None:
                current["users"].add(user)
    return sorted((s["room"], s["start"], s["end"], s["n"], len(s["users"])) for s in out)


def test_sessions_match_brute_force_across_days(spark):
    base = dt.datetime(2026, 11, 3, 23, 20)
    minutes = [0, 10, 30, 30, 60, 61, 91, 121.5, 200, 229, 259, 290, 320, 2000]
    rows = [("r1", f"u{i % 3}" if i % 4 else None, base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [("r2", "u9", base), ("r2", "u9", base)]
    df = spark.createDataFrame(rows, "room_id string, user_id string, timestamp timestamp")
    got = sorted(tuple(r) for r in history.room_sessions(df).collect())
    assert got == brute_sessions(rows, dt.timedelta(minutes=30))


def test_response_times_across_hours_match_brute_force(spark):
    base = dt.datetime(2026, 11, 3, 22, 50)
    spec = [(0, "a"), (5, "b"), (5, "c"), (9, None), (15, "c"), (70, "c"), (130, "a"), (131, "a"), (190, "b")]
    rows = [("r1", f"m{i:02d}", u, base + dt.timedelta(minutes=m)) for i, (m, u) in enumerate(spec)]
    df = spark.createDataFrame(rows, "room_id string, message_id string, user_id string, timestamp timestamp")
    ordered = sorted(rows, key=lambda r: (r[3], r[1]))
    want = {}
    for cur, nxt in zip(ordered, ordered[1:] + [None]):
        day = cur[3].date()
        entry = want.setdefault(day, [0, []])
        entry[0] += 1
        if nxt and cur[2] and nxt[2] and nxt[2] != cur[2]:
            entry[1].append((nxt[3] - cur[3]).total_seconds())
    got = {r.day: r for r in history.room_response_times(df).collect()}
    for day, (n, gaps) in want.items():
        assert got[day].messages == n and got[day].answered == len(gaps)
        assert got[day].max_answer_seconds == (max(gaps) if gaps else None)
