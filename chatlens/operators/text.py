"""Table-level text operators: cleaning, emoticons, segmentation, terms, lexicon sentiment.

Word lists (stopwords, compound words, polarity terms) are dictionaries: they do
not grow with the messages.  Each is normalised with Spark and becomes part of
the plan, so cleaning and scoring stay inside one projection with no shuffle.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import (
    FULL_EMOTICON,
    clean_text,
    extract_emoticons,
    is_listed,
    split_tokens,
    syllables,
    term_tokens,
)
from chatlens.session import spread_for_cpu
from chatlens.sources.tables import load_stopwords, normalize_words


def stopword_list(stopwords: DataFrame) -> list[str]:
    """Normalised stopwords as a Python list; a word list is a dictionary's size at most, whatever the messages' number."""
    return [r.word for r in load_stopwords(stopwords).collect()]


def with_cleaned(df: DataFrame, stopwords: DataFrame, text_col: str = "content", out: str = "cleaned") -> DataFrame:
    """Add the cleaned text of ``text_col``; the stopword list is loaded once for the table."""
    words = stopword_list(stopwords)
    df = spread_for_cpu(df)
    return df.withColumn(out, clean_text(F.col(text_col), words))


def clean_messages(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Room, author, raw and cleaned text of every row."""
    return with_cleaned(df.select("room_id", "user_id", "content"), stopwords)


def emoticons_table(df: DataFrame) -> DataFrame:
    """Emoticons of every row, in order with repeats."""
    return spread_for_cpu(df).select("room_id", "bucket_id", "message_id",
                                     extract_emoticons("content").alias("emoticons"))


def occurrence_counts(arrays: DataFrame, col: str, name: str, counts=("occurrences", "messages")) -> DataFrame:
    """Per distinct element of an array column: every occurrence, and the rows holding it.

    One explode emits each element with weight (1, 0) and each distinct
    element of the row with (0, 1); sums per element then give occurrences
    and rows.  Both partial-aggregate before the shuffle, and no row ids are
    needed.  ``col`` is read from an earlier projection, so the array is
    computed once per row.
    """
    tagged = F.concat(
        F.transform(F.col(col), lambda x: F.struct(x.alias("v"), F.lit(1).alias("o"), F.lit(0).alias("m"))),
        F.transform(F.array_distinct(F.col(col)),
                    lambda x: F.struct(x.alias("v"), F.lit(0).alias("o"), F.lit(1).alias("m"))),
    )
    items = arrays.select(F.explode(tagged).alias("_e")).select(
        F.col("_e.v").alias(name), F.col("_e.o").alias("_o"), F.col("_e.m").alias("_m"))
    return items.groupBy(name).agg(
        F.sum("_o").cast("bigint").alias(counts[0]), F.sum("_m").cast("bigint").alias(counts[1]))


def emoticon_counts(df: DataFrame) -> DataFrame:
    """Occurrences of each emoticon and the number of rows using it."""
    rows = spread_for_cpu(df.select("content")).select(extract_emoticons("content").alias("e"))
    return occurrence_counts(rows, "e", "emoticon")


def compound_lexicon(compound_words: DataFrame) -> DataFrame:
    """Distinct normalised entries of two or more syllables."""
    words = compound_words.select(normalize_words(F.col("word")).alias("word")).distinct()
    return words.filter(F.size(F.split("word", " ")) >= 2)


def greedy_segment(syls: list, entries: set, longest: int, emoticon) -> list:
    """Greedy longest match of two or more syllables against a set of compounds."""
    out = []
    i, n = 0, len(syls)
    while i < n:
        step = 1
        for m in range(min(longest, n - i), 1, -1):
            window = syls[i:i + m]
            if " ".join(window) in entries and not any(emoticon.match(t) for t in window):
                step = m
                break
        out.append("_".join(syls[i:i + step]))
        i += step
    return out


def segment_column(tokens: F.Column, entries: list[str]) -> F.Column:
    """Syllable arrays segmented against a compound lexicon, in Arrow batches.

    The syllables come from the JVM-side cleaning steps; only the greedy scan
    runs in Python, one batch of rows at a time, against a lexicon whose size
    was checked before it was shipped to the workers.
    """
    if not entries:
        return tokens
    lexicon = frozenset(entries)
    longest = max(len(e.split(" ")) for e in entries)
    emoticon_re = FULL_EMOTICON.replace("$", r"\Z")

    @F.pandas_udf("array<string>")
    def segment(batch: pd.Series) -> pd.Series:
        emoticon = re.compile(emoticon_re)
        return batch.map(lambda syls: greedy_segment(list(syls), lexicon, longest, emoticon))

    return segment(tokens)


def segment_words(df: DataFrame, compound_words: DataFrame) -> DataFrame:
    """Words of every row, syllables of known compounds joined by '_'."""
    entries = [r.word for r in compound_lexicon(compound_words).collect()]
    return spread_for_cpu(df).select("room_id", "bucket_id", "message_id",
                     segment_column(syllables(F.col("content")), entries).alias("tokens"))


def term_frequencies_by_room(df: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """Per room, the ``k`` most frequent cleaned words (no emoticons), rank from 1."""
    cleaned = with_cleaned(df.select("room_id", "content"), stopwords)
    terms = cleaned.select("room_id", F.explode(term_tokens(F.col("cleaned"))).alias("term"))
    counts = terms.groupBy("room_id", "term").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("room_id").orderBy(F.desc("cnt"), F.asc("term"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_terms(df: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cleaned words overall and the rows using each."""
    cleaned = with_cleaned(df.select("content"), stopwords).select(term_tokens(F.col("cleaned")).alias("t"))
    counts = occurrence_counts(cleaned, "t", "term", ("cnt", "messages"))
    top = counts.orderBy(F.desc("cnt"), F.asc("term")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("term"))).cast("int"))


def polarity_lexicon(terms: DataFrame) -> DataFrame:
    """Normalised terms with the mean score of their copies and their word count."""
    norm = F.trim(F.regexp_replace(F.lower("term"), r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+", " "))
    lex = terms.select(norm.alias("term"), "score").filter(F.col("term") != "")
    lex = lex.groupBy("term").agg(F.avg("score").alias("score"))
    return lex.withColumn("words", F.size(F.split("term", " ")))


def lexicon_hits(tokens: F.Column, lexicon: dict[str, float]) -> F.Column:
    """Every n-gram of the tokens that is a lexicon term, in order (overlaps included)."""
    if not lexicon:
        return F.array().cast("array<string>")
    by_len: dict[int, list[str]] = {}
    for term in lexicon:
        by_len.setdefault(len(term.split(" ")), []).append(term)
    n = F.size(tokens)
    parts = []
    for m, terms in sorted(by_len.items()):
        grams = F.transform(
            F.sequence(F.lit(1), F.greatest(n - F.lit(m - 1), F.lit(1))),
            lambda i: F.when(i + F.lit(m - 1) <= n, F.array_join(F.slice(tokens, i, m), " ")),
        )
        parts.append(F.filter(grams, lambda g: is_listed(g, terms)))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def score_hits(hits: F.Column, lexicon: dict[str, float]) -> tuple[F.Column, F.Column]:
    """Sum of the scores of the hits, and their number."""
    if not lexicon:
        return F.lit(0.0), F.lit(0).cast("bigint")
    lookup = F.from_json(F.lit(json.dumps(lexicon)), "map<string,double>")
    score = F.aggregate(hits, F.lit(0.0), lambda acc, g: acc + F.element_at(lookup, g))
    return score, F.size(hits).cast("bigint")


def sentiment_label(score: F.Column) -> F.Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def with_sentiment(df: DataFrame, stopwords: DataFrame, terms: DataFrame,
                   key=("room_id", "bucket_id", "message_id")) -> DataFrame:
    """Add ``score``, ``matched`` and ``label`` from the cleaned words and emoticons."""
    cleaned = with_cleaned(df, stopwords, out="_cleaned").withColumn("_tokens", split_tokens(F.col("_cleaned")))
    entries = {r.term: r.score for r in polarity_lexicon(terms).collect()}
    # Hits are computed once per row; score and count both read them.
    hits = cleaned.withColumn("_hits", lexicon_hits(F.col("_tokens"), entries))
    score, matched = score_hits(F.col("_hits"), entries)
    return (
        hits.withColumn("score", score).withColumn("matched", matched)
        .withColumn("label", sentiment_label(F.col("score"))).drop("_cleaned", "_tokens", "_hits")
    )


def lexicon_sentiment(df: DataFrame, stopwords: DataFrame, terms: DataFrame) -> DataFrame:
    """Score and label of every row."""
    rows = df.select("room_id", "bucket_id", "message_id", "content")
    return with_sentiment(rows, stopwords, terms).select(
        "room_id", "bucket_id", "message_id", "score", "matched", "label"
    )


def sentiment_mix(scored: DataFrame, keys: list) -> DataFrame:
    """Rows, mean score and label counts per group of scored rows."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("label") == "negative").cast("bigint").alias("negative"),
        F.count_if(F.col("label") == "neutral").cast("bigint").alias("neutral"),
        F.count_if(F.col("label") == "positive").cast("bigint").alias("positive"),
    )


def room_sentiment_daily(df: DataFrame, stopwords: DataFrame, terms: DataFrame) -> DataFrame:
    """Per room and UTC day: the label mix and the mean lexicon score."""
    rows = df.select("room_id", "bucket_id", "message_id", "content", "timestamp")
    scored = with_sentiment(rows, stopwords, terms).withColumn("day", F.to_date("timestamp"))
    return sentiment_mix(scored, ["room_id", "day"])
