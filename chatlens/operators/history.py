"""Room history reads: partitions, newest-first screens, cursor pages, sessions.

Order follows the time inside the message id (``message_order``) and then the
lowercase id text, newest first.  Whole-room numbering never puts a room in
one task: rows are ranked inside hour-long chunks of their id time and offset
by the row counts of newer chunks, which come from a small per-chunk
aggregate (one row per room and hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.timeuuid import id_time, is_timeuuid, message_order, timestamp_to_order

HISTORY_COLUMNS = ["room_id", "bucket_id", "message_id", "user_id", "content", "timestamp"]

# Width of a numbering chunk in id-time units (100 ns): one hour.
CHUNK_STEPS = 3600 * 10_000_000


def _chunk() -> F.Column:
    """Hour of the id time; ids without time form chunk -1, which sorts after all others."""
    return F.coalesce(F.floor(F.col("message_order") / F.lit(CHUNK_STEPS)), F.lit(-1)).cast("bigint")


def _number_in_chunks(rows: DataFrame, order: list, scopes: dict) -> DataFrame:
    """Add one running number per scope without ranking a whole scope in one task.

    ``rows`` carry ``_c`` (the chunk); ``order`` sorts rows newest first inside
    a chunk; ``scopes`` maps an output column to (partition columns, ordering
    of chunks within the scope), the chunk ordering being consistent with
    ``order``.  Each row's number is its rank inside its chunk plus the rows
    of the chunks before it in the scope.
    """
    chunk_key = ["room_id", "bucket_id", "_c"]
    ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy(*chunk_key).orderBy(*order)))
    sizes = rows.groupBy(*chunk_key).agg(F.count(F.lit(1)).alias("_n"))
    for name, (parts, chunk_order) in scopes.items():
        before = Window.partitionBy(*parts).orderBy(*chunk_order).rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.withColumn(f"_off_{name}", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = ranked.join(sizes.drop("_n"), chunk_key)
    for name in scopes:
        out = out.withColumn(name, (F.col(f"_off_{name}") + F.col("_r")).cast("bigint"))
    return out


def room_partition(df: DataFrame, room_id: str = "room_999", bucket_id: str | None = None) -> DataFrame:
    """All rows of one room, or of one (room, bucket); exact matching, pushed to the scan."""
    cond = F.col("room_id") == room_id
    if bucket_id is not None:
        cond = cond & (F.col("bucket_id") == bucket_id)
    return df.filter(cond)


def filter_attributes(df: DataFrame, msg_types: list[str] | None = None,
                      devices: list[str] | None = None) -> DataFrame:
    """Rows whose msg_type and device are in the given lists; NULL never matches."""
    out = df
    if msg_types is not None:
        out = out.filter(F.col("msg_type").isin(list(msg_types)))
    if devices is not None:
        out = out.filter(F.col("device").isin(list(devices)))
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few unchanged rows of a table, as a connection and schema check."""
    return df.limit(n)


def with_message_order(df: DataFrame) -> DataFrame:
    return df.withColumn("message_order", message_order("message_id"))


def _newest_first():
    return [F.desc_nulls_last("message_order"), F.desc(F.lower(F.col("message_id")))]


def latest_messages(df: DataFrame, room_id: str = "room_999", bucket_id: str = "2026-11",
                    n: int = 50) -> DataFrame:
    """Newest ``n`` rows of one (room, bucket), position 1 the newest (a bounded top-n)."""
    part = with_message_order(room_partition(df, room_id, bucket_id))
    top = part.orderBy(*_newest_first()).limit(n)
    w = Window.orderBy(*_newest_first())
    return top.select(*HISTORY_COLUMNS, "message_order", F.row_number().over(w).cast("int").alias("position"))


def older_than(cursor_id: str) -> F.Column:
    """Rows whose (message_order, lowercase id) is below the cursor's."""
    cur_order = message_order(F.lit(cursor_id))
    cur_text = F.lower(F.lit(cursor_id))
    order = F.col("message_order")
    text = F.lower(F.col("message_id"))
    return (order < cur_order) | ((order == cur_order) & (text < cur_text))


def page_messages(df: DataFrame, room_id: str = "room_999", bucket_id: str = "2026-11",
                  before_id: str = "15552000-e0ec-11f1-8000-000000000000", n: int = 50) -> DataFrame:
    """Next page strictly older than ``before_id`` inside one (room, bucket)."""
    part = with_message_order(room_partition(df, room_id, bucket_id)).filter(older_than(before_id))
    top = part.orderBy(*_newest_first()).limit(n)
    w = Window.orderBy(*_newest_first())
    return top.select(*HISTORY_COLUMNS, "message_order", F.row_number().over(w).cast("int").alias("position"))


def room_history_pages(df: DataFrame, room_id: str = "room_999", n: int = 50) -> DataFrame:
    """Number a room's rows newest bucket and message first, into pages that restart per bucket."""
    rows = with_message_order(room_partition(df, room_id)).withColumn("_c", _chunk())
    newest = [F.desc("_c")]
    numbered = _number_in_chunks(rows, _newest_first(), {
        "position": (["room_id"], [F.desc("bucket_id")] + newest),
        "page_position": (["room_id", "bucket_id"], newest),
    })
    return numbered.select(
        "room_id", "bucket_id", "message_id", "position", "page_position",
        (F.floor((F.col("page_position") - 1) / F.lit(n)) + 1).cast("bigint").alias("page"),
    )


def room_history_all_tiers(live: DataFrame, archive: DataFrame, room_id: str = "room_999") -> DataFrame:
    """One room newest first across the live table and the archive, each key once (live wins)."""
    key = ["room_id", "bucket_id", "message_id"]
    cols = key + ["user_id", "content", "timestamp"]
    hot = room_partition(live, room_id).select(*cols).withColumn("tier", F.lit("live"))
    cold = room_partition(archive, room_id).select(*cols).withColumn("tier", F.lit("archive"))
    cold = cold.join(hot.select(*key), key, "left_anti")
    rows = with_message_order(hot.unionByName(cold)).withColumn("_c", _chunk())
    # Chunks here span buckets: the id time, not the bucket, leads the order.
    rows = rows.withColumn("_b", F.col("bucket_id")).withColumn("bucket_id", F.lit(""))
    order = _newest_first() + [F.desc("_b")]
    numbered = _number_in_chunks(rows, order, {"position": (["room_id"], [F.desc("_c")])})
    return numbered.withColumn("bucket_id", F.col("_b")).select(*cols, "tier", "position")


def session_rows(df: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Every timed row with the ``session_start`` of its room's conversation session.

    A session starts at a room's first row and wherever a row comes more than
    ``gap_seconds`` after the previous one; equal times never split.  Rows
    are ordered inside (room, UTC hour) chunks, so a hot room is spread over
    many tasks.  The previous row of a chunk's first row and the session
    still open when a chunk starts come from small per-chunk aggregates.
    """
    ts = F.col("timestamp")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    rows = df.filter(ts.isNotNull()).withColumn("_chunk", F.date_trunc("hour", ts))
    in_chunk = Window.partitionBy("room_id", "_chunk").orderBy("timestamp")
    # A range frame includes every row with the same time, so ties see the same start.
    upto_time = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_chunk = Window.partitionBy("room_id").orderBy("_chunk")
    before_chunk = by_chunk.rowsBetween(Window.unboundedPreceding, -1)

    rows = rows.withColumn("_prev", F.lag("timestamp").over(in_chunk))
    chunks = rows.groupBy("room_id", "_chunk").agg(F.max("timestamp").alias("_last"))
    chunks = chunks.withColumn("_before", F.lag("_last").over(by_chunk)).drop("_last")
    rows = rows.join(chunks, ["room_id", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    rows = rows.withColumn("_start_here", F.when(prev.isNull() | (ts > prev + gap), ts))
    starts = rows.groupBy("room_id", "_chunk").agg(F.max("_start_here").alias("_last_start"))
    starts = starts.withColumn("_carry", F.last("_last_start", ignorenulls=True).over(before_chunk))
    rows = rows.join(starts.drop("_last_start"), ["room_id", "_chunk"])
    rows = rows.withColumn(
        "session_start",
        F.coalesce(F.max("_start_here").over(upto_time), F.col("_carry")),
    )
    return rows.drop("_chunk", "_prev", "_before", "_start_here", "_carry")


def room_sessions(df: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Conversation sessions per room, split where the silence exceeds ``gap_seconds``."""
    rows = session_rows(df.select("room_id", "user_id", "timestamp"), gap_seconds)
    return rows.groupBy("room_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
    ).select("room_id", "session_start", "session_end", "messages", "users")


def session_first_answer(df: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per session: who opened it and how long until a second author first wrote.

    The opener is the author of the session's first row (by time, then id);
    the answer is the earliest row of the session by another non-NULL author.
    Per-session aggregates combine on the map side; the opener is attached to
    the rows by a join on the session key, which adaptive execution splits
    if one session is very large.
    """
    rows = session_rows(df.select("room_id", "message_id", "user_id", "timestamp"), gap_seconds)
    key = ["room_id", "session_start"]
    openers = rows.groupBy(*key).agg(
        F.min(F.struct("timestamp", "message_id", "user_id"))["user_id"].alias("opener"),
        F.count(F.lit(1)).alias("messages"))
    answered = rows.join(openers.select(*key, "opener"), key).filter(
        F.col("user_id").isNotNull() & (F.col("opener").isNull() | (F.col("user_id") != F.col("opener"))))
    firsts = answered.groupBy(*key).agg(F.min("timestamp").alias("first_answer_at"))
    out = openers.join(firsts, key, "left")
    wait = (F.unix_micros("first_answer_at") - F.unix_micros("session_start")) / F.lit(1e6)
    return out.select("room_id", "session_start", "opener", "messages", "first_answer_at",
                      wait.alias("first_answer_seconds"))


def room_response_times(df: DataFrame) -> DataFrame:
    """Per room and UTC day: how fast another author answers.

    Rows of a room are ordered by (timestamp, message_id).  A row is answered
    when the next row of the room has a different non-NULL author (its own
    author non-NULL too); the answer time is the gap between the two
    timestamps.  The next row is found inside (room, UTC hour) chunks; for a
    chunk's last row it is the first row of the room's next non-empty chunk,
    from a per-chunk aggregate, so a hot room is spread over many tasks.
    """
    ts = F.col("timestamp")
    rows = df.filter(ts.isNotNull()).select("room_id", "message_id", "user_id", "timestamp").withColumn(
        "_chunk", F.date_trunc("hour", ts))
    in_chunk = Window.partitionBy("room_id", "_chunk").orderBy("timestamp", "message_id")
    nxt = F.struct(F.col("timestamp").alias("ts"), F.col("user_id").alias("user"))
    rows = rows.withColumn("_next", F.lead(nxt).over(in_chunk))
    firsts = rows.groupBy("room_id", "_chunk").agg(
        F.min(F.struct("timestamp", "message_id", "user_id")).alias("_f"))
    firsts = firsts.withColumn(
        "_after", F.lead(F.struct(F.col("_f.timestamp").alias("ts"), F.col("_f.user_id").alias("user"))).over(
            Window.partitionBy("room_id").orderBy("_chunk"))).drop("_f")
    rows = rows.join(firsts, ["room_id", "_chunk"]).withColumn("_next", F.coalesce("_next", "_after"))
    answered = (F.col("user_id").isNotNull() & F.col("_next.user").isNotNull()
                & (F.col("_next.user") != F.col("user_id")))
    gap = (F.unix_micros(F.col("_next.ts")) - F.unix_micros(ts)) / F.lit(1e6)
    rows = rows.withColumn("_gap", F.when(answered, gap))
    return rows.groupBy("room_id", F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_gap").alias("answered"),
        F.avg("_gap").alias("avg_answer_seconds"),
        F.max("_gap").alias("max_answer_seconds"),
    )


def message_order_table(df: DataFrame) -> DataFrame:
    """Time order and insert instant of every distinct (room, id); NULL for ids without time."""
    keys = df.select("room_id", "message_id").distinct()
    return keys.select("room_id", "message_id", message_order("message_id").alias("message_order"),
                       id_time("message_id").alias("id_time"))


def late_message_report(df: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per event month: how long after the event time the ids were written."""
    rows = df.filter(F.col("timestamp").isNotNull() & is_timeuuid("message_id"))
    # Id times count steps of 100 nanoseconds.
    lag = (message_order("message_id") - timestamp_to_order("timestamp")) / F.lit(1e7)
    return rows.groupBy(F.date_format("timestamp", "yyyy-MM").alias("bucket_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_seconds).cast("bigint").alias("late_rows"),
        F.count_if(lag < 0).cast("bigint").alias("early_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )
