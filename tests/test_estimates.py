"""Estimates stay inside their stated error bounds; samples are uniform in size and stable."""

from pyspark.sql import functions as F

from chatlens.operators import approx
from chatlens.sources.tables import read_table


def test_distinct_users_error_bound(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    exact = {r.room_id: r.n for r in df.groupBy("room_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = approx.approx_distinct_users_by_room(df).collect()
    errs = [abs(r.approx_users - exact[r.room_id]) for r in got]
    assert all(e <= max(3, 0.06 * exact[r.room_id]) for e, r in zip(errs, got))
    tight = sum(e <= max(2, 0.03 * exact[r.room_id]) for e, r in zip(errs, got))
    assert tight >= 0.95 * len(got)


def test_length_quantiles_rank_bound(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    got = approx.approx_length_quantiles(df).collect()
    lengths = {}
    for r in df.select("msg_type", F.char_length("content").alias("n")).collect():
        if r.n is not None:
            lengths.setdefault(r.msg_type, []).append(r.n)
    for r in got:
        values = lengths.get(r.msg_type, [])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= q * len(values) + 0.01 * len(values)
            assert sum(x <= v for x in values) >= q * len(values) - 0.01 * len(values)


def test_heavy_hitters(spark, sf01):
    df = read_table(spark, sf01, "chat_messages")
    n = df.count()
    exact = {r.room_id: r.c for r in df.groupBy("room_id").agg(F.count("*").alias("c")).collect()}
    got = {r.room_id: r.est_cnt for r in approx.approx_top_rooms(df, 0.01).collect()}
    assert all(room in got for room, c in exact.items() if c >= 0.01 * n)
    assert all(exact[room] >= 0.005 * n for room in got)
    assert all(abs(est - exact[room]) <= 0.001 * n for room, est in got.items())


def test_sample_sizes_and_partition_independence(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    sizes = {r.room_id: r.n for r in df.groupBy("room_id").agg(F.count("*").alias("n")).collect()}
    a = approx.sample_messages_per_room(df, 20, seed=7)
    b = approx.sample_messages_per_room(df.repartition(13), 20, seed=7)
    got = {r.room_id: r.n for r in a.groupBy("room_id").agg(F.count("*").alias("n")).collect()}
    assert got == {room: min(20, n) for room, n in sizes.items()}
    key = ["room_id", "bucket_id", "message_id"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.select(*key).distinct().count() == a.count()
