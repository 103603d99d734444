"""Reference SQL for the named queries, written for DuckDB over the same tables.

Each constant states, independently of the Spark code, what one query
returns; the tests run it with DuckDB (tables registered as views under
their names) and compare the rows.  Parameters are the queries' defaults:
``as_of`` 2027-01-01 00:00 UTC, a 30-day row lifetime, a 6-month archive
cutoff (2026-07-01 00:00 UTC), room ``room_999``.
"""

# Version-1 id: 8-4-4-4-12 hex digits, any case, third group starting with 1.
_VALID = ("regexp_full_match(message_id, "
          "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')")
# 60-bit id time: digits 2-4 of group three, group two, group one, as hexadecimal.
_ORDER = ("CASE WHEN {valid} THEN ('0x' || substr(message_id, 16, 3) || substr(message_id, 10, 4) "
          "|| substr(message_id, 1, 8))::UBIGINT::BIGINT END").format(valid=_VALID)
_MONTH = "strftime(timezone('UTC', \"timestamp\"), '%Y-%m')"
_HOUR = "hour(timezone('UTC', \"timestamp\"))"
_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_CUTOFF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_LIVE = f"written_at + INTERVAL 2592000 SECOND > {_AS_OF}"
_COLS = "room_id, bucket_id, message_id, user_id, content, msg_type, device, is_edited, \"timestamp\", written_at"

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM chat_messages"

NULL_PROFILE_SQL = """
SELECT * FROM (
  SELECT 1 AS ordinal, 'room_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE room_id IS NULL)::BIGINT AS nulls FROM chat_messages
  UNION ALL SELECT 2, 'message_id', 'string', count(*) FILTER (WHERE message_id IS NULL) FROM chat_messages
  UNION ALL SELECT 3, 'user_id', 'string', count(*) FILTER (WHERE user_id IS NULL) FROM chat_messages
  UNION ALL SELECT 4, 'content', 'string', count(*) FILTER (WHERE content IS NULL) FROM chat_messages
  UNION ALL SELECT 5, 'msg_type', 'string', count(*) FILTER (WHERE msg_type IS NULL) FROM chat_messages
  UNION ALL SELECT 6, 'device', 'string', count(*) FILTER (WHERE device IS NULL) FROM chat_messages
  UNION ALL SELECT 7, 'is_edited', 'boolean', count(*) FILTER (WHERE is_edited IS NULL) FROM chat_messages
  UNION ALL SELECT 8, 'timestamp', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM chat_messages
  UNION ALL SELECT 9, 'written_at', 'timestamp', count(*) FILTER (WHERE written_at IS NULL) FROM chat_messages
) WHERE nulls > 0
"""

TIME_RANGE_SQL = 'SELECT min("timestamp") AS min_ts, max("timestamp") AS max_ts FROM chat_messages'

ROOM_COUNTS_SQL = "SELECT room_id, count(*)::BIGINT AS cnt FROM chat_messages GROUP BY room_id"

TOP_ROOMS_SQL = """
SELECT room_id, cnt, rank FROM (
  SELECT room_id, count(*)::BIGINT AS cnt,
         row_number() OVER (ORDER BY count(*) DESC, room_id ASC)::INT AS rank
  FROM chat_messages GROUP BY room_id) WHERE rank <= 10
"""

TOP_USERS_SQL = """
SELECT user_id, cnt, rank FROM (
  SELECT user_id, count(*)::BIGINT AS cnt,
         row_number() OVER (ORDER BY count(*) DESC, user_id ASC NULLS LAST)::INT AS rank
  FROM bucketed_messages GROUP BY user_id) WHERE rank <= 15
"""

DEVICE_SHARE_SQL = """
SELECT device, count(*)::BIGINT AS cnt,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM bucketed_messages GROUP BY device
"""

HOURLY_HISTOGRAM_SQL = f"""
SELECT h.range::INT AS hour, coalesce(c.cnt, 0)::BIGINT AS cnt
FROM range(24) h LEFT JOIN (
  SELECT {_HOUR} AS hour, count(*) AS cnt FROM bucketed_messages WHERE "timestamp" IS NOT NULL GROUP BY 1
) c ON c.hour = h.range
"""

MSG_TYPE_COUNTS_SQL = "SELECT msg_type, count(*)::BIGINT AS cnt FROM bucketed_messages GROUP BY msg_type"

ROOM_BUCKET_COUNTS_SQL = """
SELECT bucket_id, count(*)::BIGINT AS cnt FROM bucketed_messages WHERE room_id = 'room_999' GROUP BY bucket_id
"""

EDITED_RATIO_SQL = """
SELECT total, edited, total - edited AS unedited,
       CASE WHEN total > 0 THEN edited / total END::DOUBLE AS edited_share,
       CASE WHEN total > 0 THEN (total - edited) / total END::DOUBLE AS unedited_share
FROM (SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE is_edited)::BIGINT AS edited FROM chat_messages)
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT room_id)::BIGINT AS rooms,
       count(DISTINCT CASE WHEN room_id = 'room_999' THEN bucket_id END)::BIGINT AS buckets
FROM bucketed_messages
"""

DATASET_SUMMARY_SQL = """
WITH rooms AS (SELECT room_id, count(*) AS n FROM bucketed_messages GROUP BY room_id),
users AS (SELECT user_id, count(*) AS n FROM bucketed_messages GROUP BY user_id)
SELECT 'total' AS metric, NULL::VARCHAR AS key, (SELECT count(*) FROM bucketed_messages)::BIGINT AS value
UNION ALL SELECT 'rooms', NULL, (SELECT count(*) FROM rooms)
UNION ALL (SELECT 'largest_room', room_id, n FROM rooms ORDER BY n DESC, room_id LIMIT 1)
UNION ALL SELECT 'device', device, count(*) FROM bucketed_messages GROUP BY device
UNION ALL SELECT 'msg_type', msg_type, count(*) FROM bucketed_messages GROUP BY msg_type
UNION ALL SELECT 'buckets', 'room_999', count(DISTINCT bucket_id) FROM bucketed_messages WHERE room_id = 'room_999'
UNION ALL (SELECT 'top_user', user_id, n FROM users ORDER BY n DESC, user_id ASC NULLS LAST LIMIT 5)
"""

HOT_PARTITIONS_SQL = """
SELECT room_id, cnt, cnt / sum(cnt) OVER () AS share, cnt = max(cnt) OVER () AS is_hot
FROM (SELECT room_id, count(*)::BIGINT AS cnt FROM chat_messages GROUP BY room_id)
"""

BUCKETING_EFFECT_SQL = """
WITH pairs AS (SELECT room_id, bucket_id, count(*) AS n FROM bucketed_messages GROUP BY ALL),
rooms AS (SELECT room_id, sum(n) AS n FROM pairs GROUP BY room_id),
total AS (SELECT sum(n) AS t FROM pairs)
SELECT 'room' AS layout, count(*)::BIGINT AS partitions, max(n)::BIGINT AS max_rows,
       (max(n) / (SELECT t FROM total))::DOUBLE AS max_share FROM rooms
UNION ALL
SELECT 'room_bucket', count(*)::BIGINT, max(n)::BIGINT, (max(n) / (SELECT t FROM total))::DOUBLE FROM pairs
"""

PROFILE_REPORT_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM bucketed_messages),
rooms AS (SELECT room_id AS key, count(*) AS cnt FROM bucketed_messages GROUP BY 1),
users AS (SELECT user_id AS key, count(*) AS cnt FROM bucketed_messages GROUP BY 1),
e AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_edited) AS edited FROM chat_messages)
(SELECT 'top_rooms' AS chart, key, cnt::BIGINT AS cnt, NULL::DOUBLE AS pct FROM rooms ORDER BY cnt DESC, key LIMIT 10)
UNION ALL SELECT 'device', device, count(*), round_even(100.0 * count(*) / any_value(t.n), 1)
  FROM bucketed_messages, t GROUP BY device
UNION ALL SELECT 'hour', lpad(h.range::VARCHAR, 2, '0'), coalesce(c.cnt, 0), NULL
  FROM range(24) h LEFT JOIN (SELECT {_HOUR} AS hour, count(*) AS cnt FROM bucketed_messages
                              WHERE "timestamp" IS NOT NULL GROUP BY 1) c ON c.hour = h.range
UNION ALL SELECT 'msg_type', msg_type, count(*), NULL FROM bucketed_messages GROUP BY msg_type
UNION ALL SELECT 'room_buckets', bucket_id, count(*), NULL FROM bucketed_messages WHERE room_id = 'room_999' GROUP BY bucket_id
UNION ALL (SELECT 'top_users', key, cnt, NULL FROM users ORDER BY cnt DESC, key ASC NULLS LAST LIMIT 15)
UNION ALL SELECT 'edited', 'edited', edited, round_even(100.0 * edited / n, 1) FROM e
UNION ALL SELECT 'edited', 'unedited', n - edited, round_even(100.0 * (n - edited) / n, 1) FROM e
"""

DAILY_MESSAGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*)::BIGINT AS messages,
       count(DISTINCT room_id)::BIGINT AS rooms, count(DISTINCT user_id)::BIGINT AS users
FROM bucketed_messages GROUP BY 1
"""

ROOM_MONTH_ACTIVITY_SQL = """
SELECT room_id, bucket_id, count(*)::BIGINT AS messages, count(DISTINCT user_id)::BIGINT AS users,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE is_edited)::BIGINT AS edited
FROM bucketed_messages GROUP BY room_id, bucket_id
"""

USER_ACTIVITY_SQL = """
WITH dev AS (
  SELECT user_id, device, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) AS rn
  FROM bucketed_messages WHERE user_id IS NOT NULL AND device IS NOT NULL GROUP BY user_id, device)
SELECT b.user_id, count(*)::BIGINT AS messages, count(DISTINCT room_id)::BIGINT AS rooms,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, any_value(d.device) AS top_device
FROM bucketed_messages b LEFT JOIN dev d ON d.user_id = b.user_id AND d.rn = 1
WHERE b.user_id IS NOT NULL GROUP BY b.user_id
"""

USER_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, {_MONTH} AS active_month FROM bucketed_messages WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(active_month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, m.active_month, count(*)::BIGINT AS users, any_value(s.cohort_size)::BIGINT AS cohort_size
FROM m JOIN f USING (user_id) JOIN s USING (cohort_month) GROUP BY f.cohort_month, m.active_month
"""

HOUR_DEVICE_MATRIX_SQL = f"""
SELECT {_HOUR} AS hour, device, count(*)::BIGINT AS cnt FROM bucketed_messages GROUP BY 1, 2
"""

ROOM_PEAK_HOUR_SQL = f"""
WITH h AS (SELECT room_id, {_HOUR} AS hour, count(*) AS n FROM bucketed_messages GROUP BY 1, 2)
SELECT room_id, arg_min(hour, (-n, hour))::INT AS peak_hour, max(n)::BIGINT AS peak_cnt,
       (max(n) / sum(n))::DOUBLE AS share
FROM h GROUP BY room_id
"""

EDIT_RATE_BY_DEVICE_SQL = """
SELECT device, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_edited)::BIGINT AS edited,
       count(*) FILTER (WHERE is_edited IS NULL)::BIGINT AS unknown,
       CASE WHEN count(is_edited) > 0 THEN count(*) FILTER (WHERE is_edited) / count(is_edited) END::DOUBLE AS edit_rate
FROM bucketed_messages GROUP BY device
"""

MESSAGE_LENGTH_STATS_SQL = """
SELECT msg_type, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE content IS NULL OR content = '')::BIGINT AS blank_rows,
       avg(length(content))::DOUBLE AS avg_chars, max(length(content))::BIGINT AS max_chars
FROM bucketed_messages GROUP BY msg_type
"""

TOP_ROOM_SHARE_BY_MONTH_SQL = """
WITH r AS (SELECT bucket_id, room_id, count(*) AS n FROM bucketed_messages GROUP BY 1, 2)
SELECT bucket_id, sum(n)::BIGINT AS rows, arg_min(room_id, (-n, room_id)) AS top_room,
       max(n)::BIGINT AS top_rows, (max(n) / sum(n))::DOUBLE AS top_share
FROM r GROUP BY bucket_id
"""

DUPLICATE_REPORT_SQL = """
WITH d AS (
  SELECT room_id, message_id, user_id, content, msg_type, device, is_edited, "timestamp", written_at,
         count(*) AS copies
  FROM chat_messages GROUP BY ALL),
k AS (SELECT room_id, message_id, count(*) AS versions, sum(copies) AS rows FROM d GROUP BY 1, 2)
SELECT sum(rows)::BIGINT AS rows, sum(versions)::BIGINT AS distinct_rows, count(*)::BIGINT AS distinct_keys,
       (sum(rows) - sum(versions))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS versioned_keys
FROM k
"""

ADAPTIVE_BUCKET_PLAN_SQL = """
WITH g AS (
  SELECT room_id, 1 AS lvl, 'month' AS granularity, strftime(timezone('UTC', "timestamp"), '%Y-%m') AS b FROM bucketed_messages
  UNION ALL SELECT room_id, 2, 'day', strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') FROM bucketed_messages
  UNION ALL SELECT room_id, 3, 'hour', strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H') FROM bucketed_messages),
p AS (SELECT room_id, lvl, granularity, b, count(*) AS n FROM g GROUP BY ALL),
s AS (SELECT room_id, lvl, granularity, count(*) AS parts, max(n) AS mx FROM p GROUP BY ALL),
c AS (SELECT room_id, coalesce(min(lvl) FILTER (WHERE mx <= 100), 3) AS lvl FROM s GROUP BY room_id)
SELECT s.room_id, s.granularity, s.parts::BIGINT AS partitions, s.mx::BIGINT AS max_partition_rows
FROM s JOIN c USING (room_id, lvl)
"""

PARTITION_SIZE_REPORT_SQL = """
WITH p AS (SELECT room_id, bucket_id, count(*) AS rows FROM bucketed_messages GROUP BY 1, 2)
SELECT room_id, bucket_id, rows::BIGINT AS rows, (rows / sum(rows) OVER (PARTITION BY room_id))::DOUBLE AS room_share,
       (rows / sum(rows) OVER ())::DOUBLE AS table_share, rows > 100 AS over_limit
FROM p
"""

CONSOLIDATE_LABELS_SQL = """
WITH l AS (SELECT room_id, message_id, annotator, lower(trim(label)) AS label, labeled_at FROM sentiment_labels),
v AS (SELECT room_id, message_id, label, count(*) AS n, max(labeled_at) AS latest,
             arg_min(annotator, (-epoch_us(labeled_at), annotator)) AS ann FROM l GROUP BY 1, 2, 3)
SELECT room_id, message_id, arg_min(label, (-n, -epoch_us(latest), ann)) AS label,
       sum(n)::BIGINT AS votes, max(n)::BIGINT AS agreeing
FROM v GROUP BY room_id, message_id
"""

ANNOTATOR_AGREEMENT_SQL = """
WITH l AS (SELECT room_id, message_id, annotator, lower(trim(label)) AS label FROM sentiment_labels),
x AS (SELECT *, count(DISTINCT annotator) OVER (PARTITION BY room_id, message_id) AS anns,
             count(DISTINCT annotator) OVER (PARTITION BY room_id, message_id, label) AS same FROM l)
SELECT annotator, count(*)::BIGINT AS labels, count(*) FILTER (WHERE anns >= 2)::BIGINT AS shared_labels,
       count(*) FILTER (WHERE anns >= 2 AND same >= 2)::BIGINT AS agreed,
       CASE WHEN count(*) FILTER (WHERE anns >= 2) > 0
            THEN count(*) FILTER (WHERE anns >= 2 AND same >= 2) / count(*) FILTER (WHERE anns >= 2) END::DOUBLE AS agreement
FROM x GROUP BY annotator
"""

LATEST_MESSAGES_SQL = f"""
SELECT * FROM (
  SELECT room_id, bucket_id, message_id, user_id, content, "timestamp", {_ORDER} AS message_order,
         row_number() OVER (ORDER BY {_ORDER} DESC NULLS LAST, lower(message_id) DESC)::INT AS position
  FROM bucketed_messages WHERE room_id = 'room_999' AND bucket_id = '2026-11') WHERE position <= 50
"""

PAGE_MESSAGES_SQL = f"""
WITH r AS (SELECT *, {_ORDER} AS message_order FROM bucketed_messages
           WHERE room_id = 'room_999' AND bucket_id = '2026-11'),
c AS (SELECT ('0x' || '1f1' || 'e0ec' || '15552000')::UBIGINT::BIGINT AS o, '15552000-e0ec-11f1-8000-000000000000' AS t)
SELECT * FROM (
  SELECT room_id, bucket_id, message_id, user_id, content, "timestamp", message_order,
         row_number() OVER (ORDER BY message_order DESC, lower(message_id) DESC)::INT AS position
  FROM r, c WHERE message_order < c.o OR (message_order = c.o AND lower(message_id) < c.t)) WHERE position <= 50
"""

ROOM_HISTORY_PAGES_SQL = f"""
SELECT room_id, bucket_id, message_id,
       row_number() OVER (ORDER BY bucket_id DESC, {_ORDER} DESC NULLS LAST, lower(message_id) DESC)::BIGINT AS position,
       row_number() OVER (PARTITION BY bucket_id ORDER BY {_ORDER} DESC NULLS LAST, lower(message_id) DESC)::BIGINT AS page_position,
       (floor((page_position - 1) / 50) + 1)::BIGINT AS page
FROM bucketed_messages WHERE room_id = 'room_999'
"""

MESSAGE_ORDER_SQL = f"""
SELECT room_id, message_id, {_ORDER} AS message_order,
       make_timestamptz((({_ORDER}) - 122192928000000000) // 10) AS id_time
FROM (SELECT DISTINCT room_id, message_id FROM chat_messages)
"""

ROOM_PARTITION_SQL = f"SELECT {_COLS} FROM bucketed_messages WHERE room_id = 'room_999' AND bucket_id = '2026-07'"

FILTER_ATTRIBUTES_SQL = f"""
SELECT {_COLS} FROM bucketed_messages WHERE msg_type IN ('image', 'file') AND device IN ('ios')
"""

ROOM_SESSIONS_SQL = """
WITH r AS (SELECT room_id, user_id, "timestamp",
                  lag("timestamp") OVER (PARTITION BY room_id ORDER BY "timestamp") AS prev
           FROM bucketed_messages WHERE "timestamp" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY room_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT room_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*)::BIGINT AS messages, count(DISTINCT user_id)::BIGINT AS users
FROM s GROUP BY room_id, sid
"""

SESSION_FIRST_ANSWER_SQL = """
WITH r AS (SELECT room_id, message_id, user_id, "timestamp",
                  lag("timestamp") OVER (PARTITION BY room_id ORDER BY "timestamp") AS prev
           FROM bucketed_messages WHERE "timestamp" IS NOT NULL),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR "timestamp" > prev + INTERVAL 30 MINUTE THEN "timestamp" END)
                 OVER (PARTITION BY room_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session_start FROM r),
o AS (SELECT room_id, session_start, arg_min({'u': user_id}, ("timestamp", message_id)).u AS opener,
             count(*) AS messages
      FROM s GROUP BY 1, 2),
a AS (SELECT s.room_id, s.session_start, min(s."timestamp") AS first_answer_at
      FROM s JOIN o USING (room_id, session_start)
      WHERE s.user_id IS NOT NULL AND (o.opener IS NULL OR s.user_id <> o.opener) GROUP BY 1, 2)
SELECT o.room_id, o.session_start, o.opener, o.messages::BIGINT AS messages, a.first_answer_at,
       ((epoch_us(a.first_answer_at) - epoch_us(o.session_start)) / 1e6)::DOUBLE AS first_answer_seconds
FROM o LEFT JOIN a USING (room_id, session_start)
"""

ROOM_RESPONSE_TIMES_SQL = """
WITH r AS (SELECT room_id, user_id, "timestamp",
                  lead(user_id) OVER (PARTITION BY room_id ORDER BY "timestamp", message_id) AS next_user,
                  lead("timestamp") OVER (PARTITION BY room_id ORDER BY "timestamp", message_id) AS next_ts
           FROM bucketed_messages WHERE "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN user_id IS NOT NULL AND next_user IS NOT NULL AND next_user <> user_id
                     THEN (epoch_us(next_ts) - epoch_us("timestamp")) / 1e6 END AS gap FROM r)
SELECT room_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*)::BIGINT AS messages,
       count(gap)::BIGINT AS answered, avg(gap)::DOUBLE AS avg_answer_seconds, max(gap)::DOUBLE AS max_answer_seconds
FROM g GROUP BY 1, 2
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH r AS (SELECT {_MONTH} AS bucket_id,
                  (({_ORDER}) - 122192928000000000 - epoch_us("timestamp") * 10) / 1e7 AS lag
           FROM chat_messages WHERE "timestamp" IS NOT NULL AND {_VALID})
SELECT bucket_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows, max(lag)::DOUBLE AS max_lag_seconds
FROM r GROUP BY bucket_id
"""

EXPIRE_TTL_SQL = f"SELECT {_COLS} FROM bucketed_messages WHERE {_LIVE}"

_NEW_COLD = f"""SELECT {_COLS}, year(timezone('UTC', "timestamp"))::INT AS year,
       month(timezone('UTC', "timestamp"))::INT AS month
FROM bucketed_messages WHERE {_LIVE} AND "timestamp" < {_CUTOFF}"""

ARCHIVE_COLD_OVERWRITE_SQL = _NEW_COLD

_MERGED_ARCHIVE = f"""
SELECT {_COLS}, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, bucket_id, message_id ORDER BY written_at DESC, is_new DESC) AS rn
  FROM (SELECT *, 1 AS is_new FROM ({_NEW_COLD}) UNION ALL SELECT {_COLS}, year, month, 0 FROM cold_archive))
WHERE rn = 1"""

ARCHIVE_COLD_MERGE_SQL = _MERGED_ARCHIVE

EXPIRING_SOON_SQL = f"""
SELECT room_id, bucket_id, count(*)::BIGINT AS live_rows,
       count(*) FILTER (WHERE written_at + INTERVAL 2592000 SECOND <= {_AS_OF} + INTERVAL 7 DAY)::BIGINT AS expiring_rows,
       min(written_at + INTERVAL 2592000 SECOND) AS first_end
FROM bucketed_messages WHERE {_LIVE} GROUP BY room_id, bucket_id
"""

RETENTION_SUMMARY_SQL = f"""
WITH t AS (SELECT room_id, count(*) AS rows, count(*) FILTER (WHERE {_LIVE}) AS live_rows,
                  count(*) FILTER (WHERE {_LIVE} AND "timestamp" < {_CUTOFF}) AS cold_live_rows
           FROM bucketed_messages GROUP BY room_id),
a AS (SELECT room_id, count(*) AS archived_rows FROM cold_archive GROUP BY room_id)
SELECT coalesce(t.room_id, a.room_id) AS room_id, coalesce(rows, 0)::BIGINT AS rows,
       coalesce(live_rows, 0)::BIGINT AS live_rows, (coalesce(rows, 0) - coalesce(live_rows, 0))::BIGINT AS expired_rows,
       coalesce(cold_live_rows, 0)::BIGINT AS cold_live_rows, coalesce(archived_rows, 0)::BIGINT AS archived_rows
FROM t FULL OUTER JOIN a ON t.room_id = a.room_id
"""

ARCHIVE_PARTITION_COUNTS_SQL = """
SELECT year, month, count(*)::BIGINT AS rows, count(DISTINCT room_id)::BIGINT AS rooms,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM cold_archive GROUP BY year, month
"""

_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in
                     ["user_id", "content", "msg_type", "device", "is_edited", '"timestamp"'])

ARCHIVE_RECONCILIATION_SQL = f"""
WITH a AS ({_NEW_COLD}),
s AS (SELECT CASE WHEN b.room_id IS NULL THEN 'only_live' WHEN a.room_id IS NULL THEN 'only_archive'
                  WHEN {_SAME} THEN 'same' ELSE 'different' END AS status
      FROM a FULL OUTER JOIN cold_archive b
        ON a.room_id = b.room_id AND a.bucket_id = b.bucket_id AND a.message_id = b.message_id)
SELECT n.status, count(s.status)::BIGINT AS messages
FROM (VALUES ('only_live'), ('only_archive'), ('same'), ('different')) n(status)
LEFT JOIN s ON s.status = n.status GROUP BY n.status
"""

ROOM_HISTORY_ALL_TIERS_SQL = f"""
WITH l AS (SELECT room_id, bucket_id, message_id, user_id, content, "timestamp", 'live' AS tier
           FROM bucketed_messages WHERE room_id = 'room_999'),
a AS (SELECT room_id, bucket_id, message_id, user_id, content, "timestamp", 'archive' AS tier
      FROM cold_archive c WHERE room_id = 'room_999' AND NOT EXISTS (
        SELECT 1 FROM l WHERE l.room_id = c.room_id AND l.bucket_id = c.bucket_id AND l.message_id = c.message_id)),
u AS (SELECT * FROM l UNION ALL SELECT * FROM a)
SELECT *, row_number() OVER (ORDER BY {_ORDER} DESC NULLS LAST, lower(message_id) DESC, bucket_id DESC)::BIGINT AS position
FROM u
"""

RETENTION_RUN_SQL = f"""
SELECT 'archive' AS tier, * FROM ({_MERGED_ARCHIVE})
UNION ALL
SELECT 'live', {_COLS}, NULL::INT, NULL::INT FROM bucketed_messages WHERE {_LIVE}
"""

_INCOMING = f"""
SELECT room_id, bucket_id, message_id, user_id, content, msg_type, device, is_edited, "timestamp",
       {_AS_OF} AS written_at FROM (
  SELECT *, {_MONTH} AS bucket_id,
         row_number() OVER (PARTITION BY room_id, {_MONTH}, message_id ORDER BY written_at DESC) AS rn
  FROM chat_messages WHERE "timestamp" IS NOT NULL AND {_VALID}) WHERE rn = 1"""

MIGRATE_UPSERT_SQL = f"""
WITH i AS ({_INCOMING})
SELECT * FROM i
UNION ALL
SELECT {_COLS} FROM bucketed_messages b WHERE NOT EXISTS (
  SELECT 1 FROM i WHERE i.room_id = b.room_id AND i.bucket_id = b.bucket_id AND i.message_id = b.message_id)
"""

MIGRATE_INSERT_IF_ABSENT_SQL = f"""
WITH i AS ({_INCOMING})
SELECT {_COLS} FROM bucketed_messages
UNION ALL
SELECT * FROM i WHERE NOT EXISTS (
  SELECT 1 FROM bucketed_messages b WHERE i.room_id = b.room_id AND i.bucket_id = b.bucket_id AND i.message_id = b.message_id)
"""

VALIDATE_CHAT_EXPORT_SQL = f"""
SELECT room_id, message_id, written_at,
       CASE WHEN NOT {_VALID} THEN 'invalid_message_id' ELSE 'null_timestamp' END AS reason
FROM chat_messages WHERE NOT {_VALID} OR "timestamp" IS NULL
"""

DEDUPE_CHAT_EXPORT_SQL = """
SELECT room_id, message_id, user_id, content, msg_type, device, is_edited, "timestamp", written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, message_id ORDER BY written_at DESC) AS rn FROM chat_messages)
WHERE rn = 1
"""

MIGRATION_RECONCILIATION_SQL = f"""
WITH src AS ({DEDUPE_CHAT_EXPORT_SQL}),
v AS (SELECT *, {_MONTH} AS bucket_id FROM src WHERE "timestamp" IS NOT NULL AND {_VALID}),
s AS (SELECT CASE WHEN b.room_id IS NULL THEN 'only_source' WHEN a.room_id IS NULL THEN 'only_target'
                  WHEN {_SAME} THEN 'same' ELSE 'different' END AS status
      FROM v a FULL OUTER JOIN bucketed_messages b
        ON a.room_id = b.room_id AND a.bucket_id = b.bucket_id AND a.message_id = b.message_id
      UNION ALL SELECT 'invalid' FROM src WHERE "timestamp" IS NULL OR NOT {_VALID})
SELECT n.status, count(s.status)::BIGINT AS messages
FROM (VALUES ('only_source'), ('only_target'), ('same'), ('different'), ('invalid')) n(status)
LEFT JOIN s ON s.status = n.status GROUP BY n.status
"""

LOAD_STOPWORDS_SQL = r"""
SELECT DISTINCT w AS word FROM (
  SELECT trim(regexp_replace(lower(replace(word, '_', ' ')), '[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS w
  FROM stopwords) WHERE w <> ''
"""

_EMO = r"=[)(]+|:\)|:\(|<3|\?{2,}|!{2,}"
_WS = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}"
_URL = rf"https?://[^{_WS}]+|www\.[^{_WS}]+"
_LOWER_NO_URL = f"regexp_replace(lower(coalesce(content, '')), '{_URL}', '', 'g')"

EXTRACT_EMOTICONS_SQL = f"""
SELECT room_id, bucket_id, message_id, regexp_extract_all({_LOWER_NO_URL}, '({_EMO})', 1) AS emoticons
FROM bucketed_messages
"""

EMOTICON_COUNTS_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS r, unnest(regexp_extract_all({_LOWER_NO_URL}, '({_EMO})', 1)) AS emoticon
           FROM bucketed_messages)
SELECT emoticon, count(*)::BIGINT AS occurrences, count(DISTINCT r)::BIGINT AS messages FROM e GROUP BY emoticon
"""

# Cleaned tokens of a text: emoticons set apart and kept, other punctuation deleted.
_SYLLABLES = (
    "list_filter(list_transform(string_split(trim(regexp_replace(regexp_replace("
    f"{_LOWER_NO_URL}, '({_EMO})', ' \\1 ', 'g'), '[{_WS}]+', ' ', 'g')), ' '), "
    f"lambda t: CASE WHEN regexp_full_match(t, '{_EMO}') THEN t "
    f"ELSE regexp_replace(t, '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g') END), lambda t: t <> '')"
)
_CLEAN_TOKENS = (
    f"list_filter({_SYLLABLES}, lambda t: regexp_full_match(t, '{_EMO}') "
    "OR (length(t) >= 2 AND NOT list_contains(sw.words, t)))"
)
_STOP = f"(SELECT coalesce(list(word), []) AS words FROM ({LOAD_STOPWORDS_SQL})) sw"

CLEAN_MESSAGES_SQL = f"""
SELECT room_id, user_id, content, array_to_string({_CLEAN_TOKENS}, ' ') AS cleaned
FROM bucketed_messages, {_STOP}
"""

TERM_FREQUENCIES_BY_ROOM_SQL = f"""
WITH t AS (SELECT room_id, unnest(list_filter({_CLEAN_TOKENS}, lambda x: NOT regexp_full_match(x, '{_EMO}'))) AS term
           FROM bucketed_messages, {_STOP}),
c AS (SELECT room_id, term, count(*)::BIGINT AS cnt FROM t GROUP BY 1, 2)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY cnt DESC, term COLLATE "C")::INT AS rank FROM c)
WHERE rank <= 20
"""

TOP_TERMS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS r,
                  list_filter({_CLEAN_TOKENS}, lambda x: NOT regexp_full_match(x, '{_EMO}')) AS terms
           FROM bucketed_messages, {_STOP}),
u AS (SELECT r, unnest(terms) AS term FROM t),
c AS (SELECT term, count(*)::BIGINT AS cnt, count(DISTINCT r)::BIGINT AS messages FROM u GROUP BY term)
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY cnt DESC, term COLLATE "C")::INT AS rank FROM c) WHERE rank <= 100
"""

_LEXICON = rf"""
SELECT term, avg(score) AS score, len(string_split(term, ' ')) AS m FROM (
  SELECT trim(regexp_replace(lower(term), '[{_WS}]+', ' ', 'g')) AS term, score FROM sentiment_terms)
WHERE term <> '' GROUP BY term"""


def _scored(rows_sql: str, keys: str) -> str:
    """Score, matches and label of rows with a ``content`` column, keyed by ``keys``."""
    return f"""
WITH lex AS ({_LEXICON}),
r AS (SELECT {keys}, {_CLEAN_TOKENS} AS t FROM ({rows_sql}), {_STOP}),
g AS (SELECT {keys}, array_to_string(list_slice(t, i, i + m - 1), ' ') AS gram
      FROM r, (SELECT DISTINCT m FROM lex) ms, LATERAL (SELECT unnest(range(1, len(t) - m + 2)) AS i)),
h AS (SELECT {keys}, sum(lex.score) AS score, count(*) AS matched FROM g JOIN lex ON lex.term = g.gram GROUP BY ALL)
SELECT {keys}, coalesce(h.score, 0.0)::DOUBLE AS score, coalesce(h.matched, 0)::BIGINT AS matched,
       CASE WHEN coalesce(h.score, 0) > 0 THEN 'positive' WHEN coalesce(h.score, 0) < 0 THEN 'negative'
            ELSE 'neutral' END AS label
FROM r LEFT JOIN h USING ({keys})"""


LEXICON_SENTIMENT_SQL = _scored("SELECT room_id, bucket_id, message_id, content FROM bucketed_messages",
                                "room_id, bucket_id, message_id")

ROOM_SENTIMENT_DAILY_SQL = f"""
WITH s AS ({_scored("SELECT room_id, bucket_id, message_id, content FROM bucketed_messages",
                    "room_id, bucket_id, message_id")}),
d AS (SELECT room_id, bucket_id, message_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM bucketed_messages)
SELECT room_id, day, count(*)::BIGINT AS messages, avg(score)::DOUBLE AS avg_score,
       count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive
FROM s JOIN d USING (room_id, bucket_id, message_id) GROUP BY room_id, day
"""

LABEL_DISAGREEMENTS_SQL = f"""
WITH l AS (SELECT room_id, message_id, lower(trim(label)) AS label FROM sentiment_labels),
m AS (SELECT room_id, message_id, list_sort(list(DISTINCT label)) AS labels FROM l GROUP BY 1, 2
      HAVING count(DISTINCT label) >= 2),
c AS ({CONSOLIDATE_LABELS_SQL}),
src AS (SELECT room_id, message_id, content FROM (
          SELECT *, row_number() OVER (PARTITION BY room_id, message_id ORDER BY written_at DESC) AS rn
          FROM chat_messages WHERE (room_id, message_id) IN (SELECT room_id, message_id FROM m)) WHERE rn = 1),
s AS ({_scored("SELECT room_id, message_id, content FROM src", "room_id, message_id")})
SELECT c.room_id, c.message_id, c.votes, c.agreeing, array_to_string(m.labels, ',') AS labels,
       c.label AS majority_label, s.score AS lexicon_score, s.label AS lexicon_label
FROM c JOIN m USING (room_id, message_id) LEFT JOIN s USING (room_id, message_id)
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT stream_offset, arrived_at, room_id, message_id, user_id, content, msg_type, device, is_edited, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, message_id ORDER BY stream_offset) AS rn FROM message_stream)
WHERE rn = 1
"""

STREAM_LATE_ROWS_SQL = """
SELECT stream_offset, room_id, message_id, "timestamp", arrived_at,
       CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' ELSE 'too_late' END AS reason
FROM message_stream WHERE "timestamp" IS NULL OR arrived_at - "timestamp" > INTERVAL 2 HOUR
"""

_COUNTED = f"""
SELECT * FROM ({STREAM_DEDUP_MESSAGES_SQL})
WHERE "timestamp" IS NOT NULL AND arrived_at - "timestamp" <= INTERVAL 2 HOUR"""

STREAM_ROOM_WINDOW_COUNTS_SQL = f"""
SELECT room_id, date_trunc('hour', timezone('UTC', "timestamp")) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', timezone('UTC', "timestamp")) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*)::BIGINT AS messages
FROM ({_COUNTED}) GROUP BY ALL
"""

STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT w.* FROM ({STREAM_ROOM_WINDOW_COUNTS_SQL}) w
WHERE w.window_end + INTERVAL 2 HOUR < (SELECT max(arrived_at) FROM ({STREAM_DEDUP_MESSAGES_SQL}))
"""

STREAM_HOT_ROOMS_SQL = f"""
SELECT window_start, arg_min(room_id, (-messages, room_id)) AS room_id, max(messages)::BIGINT AS messages,
       sum(messages)::BIGINT AS window_total, (max(messages) / sum(messages))::DOUBLE AS share
FROM ({STREAM_ROOM_WINDOW_COUNTS_SQL}) GROUP BY window_start
"""

STREAM_CLEAN_MESSAGES_SQL = f"""
SELECT stream_offset, room_id, message_id, array_to_string({_CLEAN_TOKENS}, ' ') AS cleaned
FROM ({STREAM_DEDUP_MESSAGES_SQL}), {_STOP}
"""

STREAM_SENTIMENT_WINDOWS_SQL = f"""
WITH c AS ({_COUNTED}),
s AS ({_scored(f"SELECT room_id, message_id, content FROM ({_COUNTED})", "room_id, message_id")})
SELECT room_id, date_trunc('hour', timezone('UTC', "timestamp")) AT TIME ZONE 'UTC' AS window_start,
       count(*)::BIGINT AS messages, avg(score)::DOUBLE AS avg_score,
       count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative,
       count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive
FROM c JOIN s USING (room_id, message_id) GROUP BY ALL
"""

STREAM_MIGRATE_TO_BUCKETED_SQL = f"""
WITH i AS (
  SELECT room_id, bucket_id, message_id, user_id, content, msg_type, device, is_edited, "timestamp",
         arrived_at AS written_at FROM (
    SELECT *, {_MONTH} AS bucket_id,
           row_number() OVER (PARTITION BY room_id, {_MONTH}, message_id ORDER BY stream_offset DESC) AS rn
    FROM message_stream WHERE "timestamp" IS NOT NULL AND {_VALID}) WHERE rn = 1)
SELECT * FROM i
UNION ALL
SELECT {_COLS} FROM bucketed_messages b WHERE NOT EXISTS (
  SELECT 1 FROM i WHERE i.room_id = b.room_id AND i.bucket_id = b.bucket_id AND i.message_id = b.message_id)
"""

# Query name -> reference SQL.
NIGHTLY_MAINTENANCE_SQL = f"""
WITH migrated AS ({MIGRATE_UPSERT_SQL}) {RETENTION_RUN_SQL.replace("bucketed_messages", "migrated")}
"""

RESTORE_ARCHIVED_MESSAGES_SQL = f"""
WITH live AS (SELECT room_id, bucket_id, message_id FROM bucketed_messages WHERE {_LIVE}),
back AS (
  SELECT * EXCLUDE (year, month, written_at), {_AS_OF} AS written_at FROM cold_archive
  ANTI JOIN live USING (room_id, bucket_id, message_id) WHERE bucket_id IN ('2026-01', '2026-02', '2026-03'))
SELECT {_COLS} FROM back
UNION ALL
SELECT {_COLS} FROM bucketed_messages ANTI JOIN back USING (room_id, bucket_id, message_id)
"""

_ALL_ROWS = """
SELECT 'source' AS tier, * FROM chat_messages
UNION ALL BY NAME SELECT 'live' AS tier, * FROM bucketed_messages
UNION ALL BY NAME SELECT 'archive' AS tier, * FROM cold_archive
"""

ERASE_USER_MESSAGES_SQL = f"""
WITH r AS ({_ALL_ROWS})
SELECT * FROM r ANTI JOIN (SELECT room_id, message_id FROM r WHERE user_id = 'user_1') USING (room_id, message_id)
"""

COMPACT_TARGET_TABLE_SQL = f"SELECT *, {_ORDER} AS message_order FROM bucketed_messages"

_AUTHORS = "SELECT user_id, lower(trim(role)) AS role FROM chat_users"

STREAM_UNANSWERED_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT room_id, "timestamp" AS ts, role, sum(CASE WHEN role = 'agent' THEN 1 ELSE 0 END) OVER (
           PARTITION BY room_id ORDER BY "timestamp", role DESC ROWS UNBOUNDED PRECEDING) AS agents
  FROM ({_COUNTED}) JOIN ({_AUTHORS}) USING (user_id) WHERE role IN ('agent', 'customer')),
waits AS (
  SELECT room_id, agents, min(ts) AS waiting_since, count(*)::BIGINT AS messages
  FROM r WHERE role = 'customer' GROUP BY ALL)
SELECT w.room_id, waiting_since, a.ts AS answered_at, messages
FROM waits w LEFT JOIN r a ON a.room_id = w.room_id AND a.role = 'agent' AND a.agents = w.agents + 1
WHERE coalesce(a.ts, (SELECT max(arrived_at) FROM message_stream)) - waiting_since > INTERVAL 30 MINUTE
"""

SEARCH_MESSAGES_SQL = r"""
WITH m AS (
  SELECT room_id, bucket_id, message_id, content, "timestamp" FROM bucketed_messages
  UNION
  SELECT room_id, bucket_id, message_id, content, "timestamp" FROM cold_archive
  ANTI JOIN bucketed_messages USING (room_id, bucket_id, message_id)),
w AS (SELECT *, coalesce(regexp_extract_all(lower(nfc_normalize(content)), '[\p{L}\p{M}\p{N}]+'), []) AS words FROM m),
q AS (SELECT unnest(['mất', 'mạng']) AS word),
s AS (SELECT count(*) AS n, avg(len(words)) AS a FROM w),
d AS (SELECT word, count(*) FILTER (WHERE list_contains(words, word)) AS d FROM w, q GROUP BY word),
scored AS (
  SELECT room_id, bucket_id, message_id, any_value(content) AS content, "timestamp",
         round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / a)), 6) AS score
  FROM (SELECT *, len(list_filter(words, lambda x: x = word)) AS f FROM w, d, s) WHERE f > 0 GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY score DESC, "timestamp" DESC, room_id, bucket_id, message_id)::INT AS rank
FROM scored QUALIFY rank <= 20
"""

# Messages of agents and customers in their room's order, each with the role before it and the number of agent messages up to it.
_LATEST = """SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY room_id, message_id ORDER BY written_at DESC) = 1"""
_TALK = f"""
SELECT room_id, message_id, user_id, role, "timestamp" AS ts, row_number() OVER o AS place, lag(role) OVER o AS role_before,
       lag(user_id) OVER o AS user_before, lag(message_id) OVER o AS id_before, count(*) FILTER (WHERE role = 'agent') OVER o AS agents
FROM ({_LATEST}) JOIN ({_AUTHORS}) USING (user_id) WHERE role IN ('agent', 'customer') AND "timestamp" IS NOT NULL
WINDOW o AS (PARTITION BY room_id ORDER BY "timestamp", role DESC, message_id ROWS UNBOUNDED PRECEDING)"""

AGENT_ANSWER_TIMES_SQL = f"""
WITH t AS ({_TALK}),
asked AS (SELECT room_id, agents, min(ts) AS since FROM t WHERE role = 'customer' GROUP BY ALL)
SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*)::BIGINT AS answers,
       sum(epoch_us(ts) - epoch_us(since)) / count(*) / 1e6 AS mean_answer_seconds
FROM t JOIN asked ON asked.room_id = t.room_id AND asked.agents = t.agents - 1
WHERE role = 'agent' AND role_before = 'customer' GROUP BY ALL
"""

AGENT_MOOD_EFFECT_SQL = f"""
WITH t AS ({_TALK}),
mood AS (SELECT room_id, message_id, CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS mood
         FROM ({_scored(f"SELECT room_id, message_id, content FROM ({_LATEST})", "room_id, message_id")})),
said AS (SELECT room_id, user_id, place, mood FROM t JOIN mood USING (room_id, message_id) WHERE role = 'customer'),
a AS (SELECT t.room_id, t.user_id, t.user_before, t.place, mood AS before FROM t
      JOIN mood ON mood.room_id = t.room_id AND mood.message_id = t.id_before WHERE role = 'agent' AND role_before = 'customer'),
f AS (SELECT a.room_id, a.user_id, a.place, any_value(before) AS before, arg_min(mood, said.place) AS after
      FROM a LEFT JOIN said ON said.room_id = a.room_id AND said.user_id = a.user_before AND said.place > a.place GROUP BY ALL)
SELECT user_id, count(*)::BIGINT AS answers, count(after)::BIGINT AS followed,
       count(*) FILTER (WHERE after > before)::BIGINT AS improved, count(*) FILTER (WHERE after < before)::BIGINT AS worsened
FROM f GROUP BY user_id
"""

TRENDING_TERMS_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start,
                  unnest(list_filter({_CLEAN_TOKENS}, lambda x: NOT regexp_full_match(x, '{_EMO}'))) AS term
           FROM bucketed_messages, {_STOP}),
cnts AS (SELECT week_start, term, count(*) AS cnt FROM t GROUP BY ALL),
w AS (SELECT week_start, sum(cnt) AS n FROM cnts GROUP BY ALL),
earlier AS (SELECT w.week_start, any_value(w.n)::DOUBLE AS n, sum(v.n)::DOUBLE AS m FROM w
            JOIN w v ON v.week_start < w.week_start AND v.week_start >= w.week_start - 28 GROUP BY w.week_start),
b AS (SELECT c.week_start, c.term, any_value(c.cnt)::BIGINT AS cnt, coalesce(sum(e.cnt), 0)::BIGINT AS b
      FROM cnts c LEFT JOIN cnts e ON e.term = c.term AND e.week_start < c.week_start AND e.week_start >= c.week_start - 28 GROUP BY ALL),
s AS (SELECT week_start, term, cnt, b AS earlier_cnt, round(2 * (cnt * ln(cnt * (n + m) / (n * (cnt + b)))
             + CASE WHEN b = 0 THEN 0 ELSE b * ln(greatest(b, 1) * (n + m) / (m * (cnt + b))) END), 6) AS score
      FROM b JOIN earlier USING (week_start) WHERE cnt / n > b / m)
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY score DESC, term COLLATE "C")::INT AS rank FROM s QUALIFY rank <= 20
"""

REPAIR_MOVED_MESSAGES_SQL = f"""
WITH r AS (
  SELECT 'live' AS tier, {_COLS}, NULL::INT AS year, NULL::INT AS month FROM bucketed_messages
  UNION ALL SELECT 'archive', {_COLS}, year, month FROM cold_archive),
src AS (SELECT room_id, message_id, {_MONTH} AS source_month FROM ({_LATEST})),
choice AS (
  SELECT room_id, message_id, bucket_id AS right_month FROM r LEFT JOIN src USING (room_id, message_id)
  QUALIFY row_number() OVER (PARTITION BY room_id, message_id
    ORDER BY coalesce(bucket_id = source_month, false) DESC, written_at DESC, bucket_id DESC) = 1)
SELECT r.* FROM r JOIN choice USING (room_id, message_id) WHERE bucket_id = right_month
"""

CUT_OVER_LIVE_CHAT_SQL = f"""
WITH moved AS ({MIGRATE_UPSERT_SQL})
SELECT {_COLS} FROM moved
UNION ALL
SELECT {_COLS} FROM (
  SELECT *, {_MONTH} AS bucket_id, arrived_at AS written_at FROM message_stream WHERE {_VALID} AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY room_id, message_id ORDER BY stream_offset) = 1)
ANTI JOIN moved USING (room_id, message_id)
"""

REFERENCE_SQL = {
    "row_count": ROW_COUNT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "time_range": TIME_RANGE_SQL,
    "room_counts": ROOM_COUNTS_SQL,
    "top_rooms": TOP_ROOMS_SQL,
    "top_users": TOP_USERS_SQL,
    "device_share": DEVICE_SHARE_SQL,
    "hourly_histogram": HOURLY_HISTOGRAM_SQL,
    "msg_type_counts": MSG_TYPE_COUNTS_SQL,
    "room_bucket_counts": ROOM_BUCKET_COUNTS_SQL,
    "edited_ratio": EDITED_RATIO_SQL,
    "distinct_counts": DISTINCT_COUNTS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "hot_partitions": HOT_PARTITIONS_SQL,
    "bucketing_effect": BUCKETING_EFFECT_SQL,
    "profile_report": PROFILE_REPORT_SQL,
    "daily_message_counts": DAILY_MESSAGE_COUNTS_SQL,
    "room_month_activity": ROOM_MONTH_ACTIVITY_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "user_cohorts": USER_COHORTS_SQL,
    "hour_device_matrix": HOUR_DEVICE_MATRIX_SQL,
    "room_peak_hour": ROOM_PEAK_HOUR_SQL,
    "edit_rate_by_device": EDIT_RATE_BY_DEVICE_SQL,
    "message_length_stats": MESSAGE_LENGTH_STATS_SQL,
    "top_room_share_by_month": TOP_ROOM_SHARE_BY_MONTH_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
    "adaptive_bucket_plan": ADAPTIVE_BUCKET_PLAN_SQL,
    "partition_size_report": PARTITION_SIZE_REPORT_SQL,
    "consolidate_labels": CONSOLIDATE_LABELS_SQL,
    "label_disagreements": LABEL_DISAGREEMENTS_SQL,
    "annotator_agreement": ANNOTATOR_AGREEMENT_SQL,
    "latest_messages": LATEST_MESSAGES_SQL,
    "page_messages": PAGE_MESSAGES_SQL,
    "room_history_pages": ROOM_HISTORY_PAGES_SQL,
    "message_order": MESSAGE_ORDER_SQL,
    "room_partition": ROOM_PARTITION_SQL,
    "filter_attributes": FILTER_ATTRIBUTES_SQL,
    "room_sessions": ROOM_SESSIONS_SQL,
    "room_response_times": ROOM_RESPONSE_TIMES_SQL,
    "session_first_answer": SESSION_FIRST_ANSWER_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "expire_ttl": EXPIRE_TTL_SQL,
    "archive_cold_overwrite": ARCHIVE_COLD_OVERWRITE_SQL,
    "archive_cold_merge": ARCHIVE_COLD_MERGE_SQL,
    "expiring_soon": EXPIRING_SOON_SQL,
    "retention_summary": RETENTION_SUMMARY_SQL,
    "archive_partition_counts": ARCHIVE_PARTITION_COUNTS_SQL,
    "archive_reconciliation": ARCHIVE_RECONCILIATION_SQL,
    "room_history_all_tiers": ROOM_HISTORY_ALL_TIERS_SQL,
    "retention_run": RETENTION_RUN_SQL,
    "migrate_upsert": MIGRATE_UPSERT_SQL,
    "migrate_insert_if_absent": MIGRATE_INSERT_IF_ABSENT_SQL,
    "validate_chat_export": VALIDATE_CHAT_EXPORT_SQL,
    "dedupe_chat_export": DEDUPE_CHAT_EXPORT_SQL,
    "migration_reconciliation": MIGRATION_RECONCILIATION_SQL,
    "load_stopwords": LOAD_STOPWORDS_SQL,
    "extract_emoticons": EXTRACT_EMOTICONS_SQL,
    "emoticon_counts": EMOTICON_COUNTS_SQL,
    "clean_messages": CLEAN_MESSAGES_SQL,
    "term_frequencies_by_room": TERM_FREQUENCIES_BY_ROOM_SQL,
    "top_terms": TOP_TERMS_SQL,
    "lexicon_sentiment": LEXICON_SENTIMENT_SQL,
    "room_sentiment_daily": ROOM_SENTIMENT_DAILY_SQL,
    "stream_sentiment_windows": STREAM_SENTIMENT_WINDOWS_SQL,
    "stream_dedup_messages": STREAM_DEDUP_MESSAGES_SQL,
    "stream_late_rows": STREAM_LATE_ROWS_SQL,
    "stream_room_window_counts": STREAM_ROOM_WINDOW_COUNTS_SQL,
    "stream_hot_rooms": STREAM_HOT_ROOMS_SQL,
    "stream_closed_windows": STREAM_CLOSED_WINDOWS_SQL,
    "stream_clean_messages": STREAM_CLEAN_MESSAGES_SQL,
    "stream_migrate_to_bucketed": STREAM_MIGRATE_TO_BUCKETED_SQL,
    "stream_unanswered_customers": STREAM_UNANSWERED_CUSTOMERS_SQL,
    "search_messages": SEARCH_MESSAGES_SQL,
    "compact_target_table": COMPACT_TARGET_TABLE_SQL,
    "nightly_maintenance": NIGHTLY_MAINTENANCE_SQL,
    "restore_archived_messages": RESTORE_ARCHIVED_MESSAGES_SQL,
    "erase_user_messages": ERASE_USER_MESSAGES_SQL,
    "agent_answer_times": AGENT_ANSWER_TIMES_SQL,
    "agent_mood_effect": AGENT_MOOD_EFFECT_SQL,
    "trending_terms": TRENDING_TERMS_SQL,
    "repair_moved_messages": REPAIR_MOVED_MESSAGES_SQL,
    "cut_over_live_chat": CUT_OVER_LIVE_CHAT_SQL,
}
