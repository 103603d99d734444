"""Forecasts of room volumes: better than the month before, and blind to what comes later."""

import os

import pytest
from pyspark.sql import functions as F

from chatlens.operators.buckets import forecast_room_growth
from chatlens.sources.tables import read_table
from compare import normalized


@pytest.mark.parametrize("month", ["2026-06", "2026-09", "2026-12"])
def test_forecast_beats_the_month_before(spark, data_root, month):
    chat = read_table(spark, os.path.join(data_root, "sf0.1"), "chat_messages")
    rows = {r.room_id: r for r in forecast_room_growth(chat, month).collect()}
    before = f"{month[:5]}{int(month[5:]) - 1:02}"
    last = {r.room_id: r.n for r in chat.filter(F.date_format("timestamp", "yyyy-MM") == before).groupBy("room_id").agg(
        F.count_distinct("message_id").alias("n")).collect()}
    error = sum(abs(r.predicted - r.actual) for r in rows.values())
    assert error <= 0.9 * sum(abs(last.get(room, 0) - r.actual) for room, r in rows.items())


def test_later_messages_change_no_forecast(spark, odd):
    chat = read_table(spark, odd, "chat_messages").filter(F.col("timestamp").isNotNull())
    predicted = lambda df: normalized(forecast_room_growth(df).select("room_id", "predicted").collect())
    assert predicted(chat) == predicted(chat.filter("timestamp < '2026-12-01'"))
    assert forecast_room_growth(chat, "2020-01").count() == 0


def test_one_month_of_history_is_repeated(spark):
    chat = spark.sql("""SELECT * FROM VALUES ('a', '1', '2026-11-03'), ('a', '2', '2026-11-04'), ('b', '3', '2026-02-01'), ('c', '4', '2026-12-31'),
        ('a', '5', '2026-12-01'), ('a', '6', NULL), ('a', '7', '2027-01-01') AS t (room_id, message_id, at)""").selectExpr(
        "room_id", "message_id", "CAST(at AS timestamp) AS timestamp", "current_timestamp() AS written_at")
    assert {tuple(r) for r in forecast_room_growth(chat).collect()} == {("a", 2.0, 1), ("b", 0.0, 0)}
