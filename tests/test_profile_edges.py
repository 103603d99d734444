"""Profiling and label operators on small hand-made tables with ties, NULLs and unknown keys."""

import datetime as dt

from chatlens.operators import history, labels, profile
from chatlens.sources.schemas import BUCKETED_MESSAGES, SENTIMENT_LABELS

UTC = dt.timezone.utc
T = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)


def rows(spark, spec):
    """spec: (room, bucket, id, user, device, edited) tuples."""
    data = [(r, b, i, u, "hi", "text", d, e, T, T) for r, b, i, u, d, e in spec]
    return spark.createDataFrame(data, BUCKETED_MESSAGES)


def test_top_k_ties_keep_smaller_key_and_null_last(spark):
    df = rows(spark, [("b", "m", "1", None, "ios", None), ("b", "m", "2", None, "ios", None),
                      ("a", "m", "3", "u1", "ios", None), ("a", "m", "4", "u1", "ios", None),
                      ("c", "m", "5", "u2", "ios", None)])
    assert [(r.room_id, r.cnt, r.rank) for r in profile.top_rooms(df, 2).orderBy("rank").collect()] == [
        ("a", 2, 1), ("b", 2, 2)]
    assert [(r.user_id, r.rank) for r in profile.top_users(df, 2).orderBy("rank").collect()] == [
        ("u1", 1), (None, 2)]


def test_unknown_room_gives_empty_or_zero(spark):
    df = rows(spark, [("a", "2026-11", "1", "u", "ios", True)])
    assert profile.room_bucket_counts(df, "nope").count() == 0
    assert history.latest_messages(df, "nope", "2026-11").count() == 0
    assert profile.distinct_counts(df, "nope").first().buckets == 0


def test_hot_partitions_ties_and_threshold(spark):
    df = rows(spark, [("a", "m", "1", "u", "ios", None), ("b", "m", "2", "u", "ios", None),
                      ("c", "m", "3", "u", "ios", None), ("c", "m", "4", "u", "ios", None),
                      ("d", "m", "5", "u", "ios", None), ("d", "m", "6", "u", "ios", None)])
    flags = {r.room_id: r.is_hot for r in profile.hot_partitions(df).collect()}
    assert flags == {"a": False, "b": False, "c": True, "d": True}
    flags = {r.room_id: r.is_hot for r in profile.hot_partitions(df, min_share=1 / 6).collect()}
    assert all(flags.values())


def test_user_activity_device_ties_and_all_null(spark):
    df = rows(spark, [("a", "m", "1", "u1", "web", None), ("a", "m", "2", "u1", "ios", None),
                      ("a", "m", "3", "u2", None, None), ("a", "m", "4", None, "ios", None)])
    got = {r.user_id: r.top_device for r in profile.user_activity(df).collect()}
    assert got == {"u1": "ios", "u2": None}


def test_null_profile_all_columns(spark):
    df = rows(spark, [("a", "m", "1", None, None, None)])
    out = profile.null_profile(df, only_nonzero=False).orderBy("ordinal").collect()
    assert [r.column_name for r in out] == [f.name for f in BUCKETED_MESSAGES.fields]
    assert {r.column_name: r.nulls for r in out}["user_id"] == 1
    assert {r.column_name: r.data_type for r in out}["is_edited"] == "boolean"


def test_label_majority_and_tie_rule(spark):
    t1, t2 = dt.datetime(2026, 6, 1, tzinfo=UTC), dt.datetime(2026, 6, 2, tzinfo=UTC)
    data = [("m1", "r", "ann_a", " Positive", t1), ("m1", "r", "ann_b", "negative", t2),
            ("m2", "r", "ann_a", "neutral", t1), ("m2", "r", "ann_b", "neutral", t1),
            ("m2", "r", "ann_c", "positive", t2), ("m3", "r", "ann_c", "negative", t1),
            ("m3", "r", "ann_b", "positive", t1)]
    df = spark.createDataFrame(data, SENTIMENT_LABELS)
    got = {r.message_id: (r.label, r.votes, r.agreeing) for r in labels.consolidate_labels(df).collect()}
    assert got == {"m1": ("negative", 2, 1), "m2": ("neutral", 3, 2), "m3": ("positive", 2, 1)}
    agree = {r.annotator: (r.labels, r.shared_labels, r.agreed) for r in labels.annotator_agreement(df).collect()}
    assert agree == {"ann_a": (2, 2, 1), "ann_b": (3, 3, 1), "ann_c": (2, 2, 0)}
