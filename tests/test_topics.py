"""Topics: equal words share one, words tell much about them, and odd tables give a result."""

import math
from collections import Counter, defaultdict

from chatlens.operators.text import with_cleaned
from chatlens.operators.topics import learn_topics, message_topics
from chatlens.functions.text import term_tokens
from chatlens.sources.tables import read_table


def test_words_tell_the_topic(spark, data_root):
    base = f"{data_root}/sf0.1"
    df, stopwords = read_table(spark, base, "bucketed_messages"), read_table(spark, base, "stopwords")
    topics, model = message_topics(df, stopwords)
    key = ["room_id", "bucket_id", "message_id"]
    words = with_cleaned(df, stopwords).select(*key, term_tokens("cleaned").alias("words"))
    rows = topics.join(words, key).groupBy("topic", "words").count().collect()
    assert sum(r["count"] for r in rows) == df.count()
    by_words, per_topic, overall = defaultdict(set), defaultdict(Counter), Counter()
    for r in rows:
        by_words[tuple(sorted(r.words))].add(r.topic)
        for w in r.words:
            per_topic[r.topic][w] += r["count"]
            overall[w] += r["count"]
    assert all(len(t) == 1 for t in by_words.values()) and by_words.get((), {None}) == {None}
    assert set(per_topic) <= set(range(10)) and len(per_topic) > 5
    total = sum(overall.values())
    gain = sum(n * math.log(n / sum(c.values()) / (overall[w] / total)) for c in per_topic.values() for w, n in c.items()) / total
    assert gain > 1.2
    assert all(per_topic[t][w] / sum(per_topic[t].values()) > overall[w] / total for t, rank, w, _ in model.typical_words(3))


def test_made_up_subjects_are_separated(spark):
    subjects = ["mạng chậm lag wifi", "hóa đơn tiền cước", "giao hàng trễ shipper"]
    rows = [([w for i, w in enumerate(s.split()) if i != k % 5],) for s in subjects for k in range(25)] + [([],)]
    df = spark.createDataFrame(rows, "words array<string>")
    found = [r.topic for r in learn_topics(df, 8).assign(df).collect()]
    first, second, third = (set(found[i:i + 25]) for i in (0, 25, 50))
    assert found[-1] is None and not (first & second or first & third or second & third)


def test_tables_without_words(spark, sf001):
    df, stopwords = read_table(spark, sf001, "bucketed_messages"), read_table(spark, sf001, "stopwords")
    assert message_topics(df.limit(0), stopwords)[0].count() == 0
    assert message_topics(df.filter("content is null or content = ''"), stopwords)[0].filter("topic is not null").isEmpty()
