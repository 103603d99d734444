"""Search over both tiers: scores against a plain version, encodings, ties and odd queries."""

import datetime as dt
import math
import unicodedata

from chatlens.operators.search import search_messages
from chatlens.sources.schemas import BUCKETED_MESSAGES, COLD_ARCHIVE
from chatlens.sources.tables import read_table

DAY = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def words(text):
    """Longest runs of letters, marks and numbers, by Unicode category."""
    text = unicodedata.normalize("NFC", text or "").lower()
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split()


def plain_search(rows, query, k):
    """rows: {key: (content, timestamp)}; every match scored in Python."""
    split = {key: words(content) for key, (content, _) in rows.items()}
    mean = sum(map(len, split.values())) / len(split)
    scores = {}
    for word in set(words(query)):
        having = sum(word in s for s in split.values())
        for key, s in split.items():
            if word in s:
                f = s.count(word)
                scores[key] = scores.get(key, 0) + math.log(1 + (len(split) - having + 0.5) / (having + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(s) / mean)
    order = sorted(scores, key=lambda key: (-round(scores[key], 6), -rows[key][1].timestamp(), key))[:k]
    return [(i + 1, *key, round(scores[key], 6)) for i, key in enumerate(order)]


def found(df):
    return sorted((r["rank"], r.room_id, r.bucket_id, r.message_id, round(r.score, 6)) for r in df.collect())


def row(mid, content, written=DAY, ts=DAY):
    return ("r1", "2026-03", mid, "u", content, "text", "ios", False, ts, written)


def test_scores_equal_plain_version_on_the_tables(spark, odd):
    live, archive = read_table(spark, odd, "bucketed_messages"), read_table(spark, odd, "cold_archive")
    rows = {(r.room_id, r.bucket_id, r.message_id): (r.content, r.timestamp) for df in (archive, live) for r in df.collect()}
    for query in ("mất mạng", "Cảm ơn, CẢM ƠN shop!", "server 500"):
        assert found(search_messages(live, archive, query, 30)) == plain_search(rows, query, 30)


def test_accents_case_and_tiers(spark):
    """Made-up messages: one text in two encodings, and an archived version that the live table has replaced."""
    composed, split = unicodedata.normalize("NFC", "MẤT mạng"), unicodedata.normalize("NFD", "mất Mạng")
    live = spark.createDataFrame([row("a", composed), row("b", split), row("c", "ok"), row("d", None), row("e", "")], BUCKETED_MESSAGES)
    archive = spark.createDataFrame([row("c", "mất mạng") + (2026, 3), row("f", "mạng yếu") + (2026, 3)], COLD_ARCHIVE)
    got = search_messages(live, archive, unicodedata.normalize("NFD", "Mất MẠNG")).collect()
    assert [(r["rank"], r.message_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, "a"), (2, "b"), (3, "f")]
    assert got[0].score == got[1].score and {r.message_id: r.content for r in got}["b"] == split


def test_queries_without_words_and_empty_tables(spark):
    live, archive = spark.createDataFrame([row("a", "?!")], BUCKETED_MESSAGES), spark.createDataFrame([], COLD_ARCHIVE)
    assert search_messages(live, archive, " ?! ").count() == search_messages(live, archive, "absent").count() == 0
    assert search_messages(live.limit(0), archive, "word").count() == 0
