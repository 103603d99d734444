"""The skewed generator: same rows under any partitioning, sizes and shares as specified."""

from pyspark.sql import functions as F

from chatlens.functions.timeuuid import is_timeuuid
from chatlens.operators import profile
from chatlens.sources.synthetic import generate_messages


def test_same_rows_under_any_partitioning(spark):
    a = generate_messages(spark, 2000, seed=5)
    b = generate_messages(spark, 2000, seed=5).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sizes_hot_room_and_fields(spark):
    df = generate_messages(spark, 5000, 0.8, 20, seed=3).cache()
    counts = {r.room_id: r.cnt for r in profile.room_counts(df).collect()}
    assert counts.pop("room_999") == 4000
    assert len(counts) == 20 and all(50 <= c <= 150 for c in counts.values())
    assert df.filter(~is_timeuuid("message_id")).count() == 0
    assert df.select("message_id").distinct().count() == df.count()
    hours = {r.hour for r in df.select(F.hour("timestamp").alias("hour")).distinct().collect()}
    assert not hours & {2, 3, 4}
    share = {r.device: r.pct for r in profile.device_share(df).collect()}
    assert 55 < share["ios"] < 65 and 25 < share["android"] < 35
