"""Compound candidates against a brute-force count, and terms on the rise over made-up weeks."""

import datetime as dt
import math
from collections import Counter

import pytest

from chatlens.functions.text import EMOTICON_CHARS
from chatlens.operators.text import segment_words
from chatlens.operators.trends import discover_compound_words, trending_terms
from chatlens.sources.tables import read_table

CHAT = "room_id string, bucket_id string, message_id string, content string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_compound_candidates_equal_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    messages, lexicon = read_table(spark, base, "bucketed_messages"), read_table(spark, base, "compound_words")
    pairs = Counter()
    for row in segment_words(messages, lexicon).collect():
        pairs.update(p for p in zip(row.tokens, row.tokens[1:]) if not set(p[0] + p[1]) & set(EMOTICON_CHARS))
    left, right, n = Counter(), Counter(), sum(pairs.values())
    for (a, b), c in pairs.items():
        left[a] += c
        right[b] += c
    want = {}
    for (a, b), c in pairs.items():
        score = math.log(c * n / (left[a] * right[b])) / math.log(n / c)
        if c >= 5 and score >= 0.4:
            want[a, b] = (c, pytest.approx(score))
    got = {(r.left_word, r.right_word): (r.cnt, r.score) for r in discover_compound_words(messages, lexicon, 5, 0.4).collect()}
    assert got == want and want


def test_a_single_pair_scores_one(spark):
    lexicon = spark.createDataFrame([], "word string")
    messages = spark.createDataFrame([("r", "b", str(i), t) for i, t in enumerate(["Ha Noi", "ha noi", "=)) ha", "ha", "", None])], CHAT)
    assert [tuple(r) for r in discover_compound_words(messages, lexicon, 1).collect()] == [("ha", "noi", 2, 1.0)]
    assert discover_compound_words(messages.limit(0), lexicon).count() == 0


def test_terms_rise_against_the_four_weeks_before(spark):
    monday = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    said = [(0, "router"), (0, "invoice"), (3, "router"), (4, "router outage outage"), (9, "invoice"), (10, "invoice")]
    messages = spark.createDataFrame([(monday + dt.timedelta(weeks=w, hours=5), t) for w, t in said], "timestamp timestamp, content string")
    rows = trending_terms(messages, spark.createDataFrame([], "word string")).collect()
    # Week 9 has nothing in the four weeks before it; in week 10 the only word keeps its share.
    assert {(r.week_start, r.rank, r.term, r.cnt, r.earlier_cnt) for r in rows} == {
        (dt.date(2026, 3, 23), 1, "router", 1, 1), (dt.date(2026, 3, 30), 1, "outage", 2, 0)}
    assert trending_terms(messages.limit(0), spark.createDataFrame([], "word string")).count() == 0
