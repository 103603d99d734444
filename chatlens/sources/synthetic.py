"""Skewed synthetic message tables, for load tests of the hot-partition operators.

Rows are a pure function of ``(seed, row id)``: every field is drawn from
``xxhash64(seed, id, field)``, so the table is the same under any partition
count.  One hot room holds ``hot_fraction`` of ``msg_limit`` rows; each other
room holds 50 to 150 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.timefn import ts_literal
from chatlens.functions.timeuuid import format_timeuuid, timestamp_to_order

# Relative weight of each UTC hour of day 0..23 (evening peak).
HOUR_WEIGHTS = [1, 1, 0, 0, 0, 1, 3, 5, 8, 8, 7, 6, 6, 5, 5, 6, 7, 8, 9, 10, 10, 8, 5, 2]
# Device shares in percent.
DEVICE_WEIGHTS = [("ios", 60), ("android", 30), ("web", 5), ("desktop", 5)]
MSG_TYPES = ["text", "image", "file", "link"]
# Short support-chat lines the generator draws from.
CONTENTS = [
    "Mạng nhà mình chập chờn từ sáng tới giờ",
    "Cho mình hỏi giá gói cước mới",
    "Nhân viên tư vấn rất nhiệt tình, cảm ơn shop <3",
    "Wifi chậm quá???",
    "Mình muốn đổi địa chỉ lắp đặt",
    "Hóa đơn tháng này bị sai rồi",
    "Ứng dụng không đăng nhập được",
    "Khi nào kỹ thuật viên tới vậy?",
    "Dịch vụ tốt lắm =)))",
    "Camera không kết nối được với điện thoại",
    "Bên mình có gói truyền hình không",
    "My internet keeps dropping",
    "Thanks for the quick help!!!",
    "Please check my ticket number",
    "Tổng đài không ai nghe máy :(",
    "Ok mình đã thanh toán xong",
    "Tốc độ mạng ổn định rồi, cảm ơn",
]


def _draw(seed: int, field: str, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(modulus))


def _weighted(seed: int, field: str, choices: list) -> Column:
    total = sum(w for _, w in choices)
    u = _draw(seed, field, total)
    expr, upper = None, 0
    for value, weight in choices:
        if weight <= 0:
            continue
        upper += weight
        expr = F.when(u < upper, F.lit(value)) if expr is None else expr.when(u < upper, F.lit(value))
    return expr


def generate_messages(spark: SparkSession, msg_limit: int = 20000, hot_fraction: float = 0.8, rooms: int = 20,
                      *, seed: int = 42, as_of=dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
                      hot_room: str = "room_999") -> DataFrame:
    """A skewed chat table in the source schema plus ``written_at`` (the insert time)."""
    hot_rows = int(hot_fraction * msg_limit)
    room_ids = spark.range(1, rooms + 1).select(
        F.concat(F.lit("room_"), F.col("id").cast("string")).alias("room_id"),
        (F.lit(50) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("size")), F.lit(101))).alias("n"),
    )
    normal = room_ids.select("room_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    normal = normal.select("room_id", (F.xxhash64(F.lit(seed), "room_id", "k")).alias("id"))
    hot = spark.range(hot_rows).select(F.lit(hot_room).alias("room_id"),
                                       F.xxhash64(F.lit(seed), F.lit(hot_room), F.col("id")).alias("id"))
    rows = hot.unionByName(normal)
    hour = _weighted(seed, "hour", list(enumerate(HOUR_WEIGHTS))).cast("int")
    day_start = F.date_trunc("day", ts_literal(as_of))
    days_back = _draw(seed, "day", 151).cast("int")
    ts = (day_start - F.make_dt_interval(days=days_back) + F.make_dt_interval(
        hours=hour, mins=_draw(seed, "minute", 60).cast("int"), secs=_draw(seed, "second", 60).cast("int")))
    contents = F.array(*[F.lit(c) for c in CONTENTS])
    out = rows.select(
        "room_id",
        "id",
        F.concat(F.lit("user_"), (_draw(seed, "user", 99) + 1).cast("string")).alias("user_id"),
        F.element_at(contents, (_draw(seed, "content", len(CONTENTS)) + 1).cast("int")).alias("content"),
        F.element_at(F.array(*[F.lit(t) for t in MSG_TYPES]),
                     (_draw(seed, "type", len(MSG_TYPES)) + 1).cast("int")).alias("msg_type"),
        _weighted(seed, "device", DEVICE_WEIGHTS).alias("device"),
        (_draw(seed, "edited", 100) < 5).alias("is_edited"),
        ts.alias("timestamp"),
    )
    insert = F.col("timestamp") + F.make_dt_interval(secs=(_draw(seed, "lag", 5000) / F.lit(1000.0)))
    out = out.withColumn("written_at", insert)
    node = F.col("id").bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    clock = F.lit(0x8000) + _draw(seed, "clock", 0x4000)
    out = out.withColumn("message_id", format_timeuuid(timestamp_to_order("written_at"), clock, node))
    return out.select("room_id", "message_id", "user_id", "content", "msg_type", "device", "is_edited",
                      "timestamp", "written_at")
