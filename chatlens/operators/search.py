"""Full-text search over the live table and the archive, best matches first.

Matches are ranked by BM25: rare words weigh more, repeats count less and less,
and long messages are held against a message of mean length.  Every message is
reduced to its length and the counts of the query's words before anything is
shuffled; the texts of the best matches are fetched at the end.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chatlens.operators.keys import TARGET_KEY, latest_per_key
from chatlens.session import spread_for_cpu, stored
from chatlens.sources.schemas import BUCKETED_COLUMNS

WORD_PATTERN = r"([\p{L}\p{M}\p{N}]+)"
# BM25: how soon repeats stop counting, and how much the length of a message matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode form NFC, so that differently encoded accents are equal."""
    return pc.utf8_normalize(text, form="NFC")


def search_words(text: str | Column) -> Column:
    """Words of a text as search compares them: composed, lowercase runs of letters, marks and numbers; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD_PATTERN), 1), F.array().cast("array<string>"))


def occurrences(words: str, word: str) -> Column:
    """How often a list of words has ``word``."""
    return F.size(F.filter(words, lambda w: w == word))


def both_tiers(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows of both tables with ``live`` (1 or 0); a message can be in both."""
    return live.select(*BUCKETED_COLUMNS, F.lit(1).alias("live")).unionByName(
        archive.select(*BUCKETED_COLUMNS, F.lit(0).alias("live")))


def search_messages(live: DataFrame, archive: DataFrame, query: str = "mất mạng", k: int = 20) -> DataFrame:
    """The ``k`` messages that match ``query`` best, ranked from 1; the live row where both tables have a message.

    Equal scores are ordered newest first, then by key.  A query without words finds nothing.
    """
    spark, key = live.sparkSession, list(TARGET_KEY)
    found = spark.createDataFrame([(query,)], "query string").select(F.array_distinct(search_words("query")).alias("words")).first()
    words = found["words"]
    rows = both_tiers(live, archive)
    if not words:
        return rows.limit(0).select(F.lit(0).alias("rank"), *key, "content", "timestamp", F.lit(0.0).alias("score"))

    split = spread_for_cpu(rows.select(*key, "timestamp", "live", "content")).withColumn("words", search_words("content"))
    uses = [occurrences("words", word).alias(f"uses_{i}") for i, word in enumerate(words)]
    counted = stored(latest_per_key(split.select(*key, "timestamp", "live", F.size("words").alias("length"), *uses), key, "live"), "search")

    stats = counted.agg(F.count("*").alias("messages"), F.avg("length").alias("length"),
                        *(F.count_if(F.col(f"uses_{i}") > 0).alias(f"with_{i}") for i in range(len(words)))).first()
    score = F.lit(0.0)
    for i in range(len(words)):
        used, having = F.col(f"uses_{i}"), stats[f"with_{i}"]
        rarity = F.log1p(F.lit((stats["messages"] - having + 0.5) / (having + 0.5)))
        norm = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / F.lit(stats["length"] or 1.0)
        score = score + rarity * (SATURATION + 1) * used / (used + norm)
    order = [F.desc("score"), F.desc("timestamp"), *key]
    hits = counted.filter(" or ".join(f"uses_{i} > 0" for i in range(len(words))))
    best = hits.withColumn("score", F.round(score, 6)).orderBy(*order).limit(k).select(*key, "live", "score")
    # At most k rows are broadcast; their months are the only ones read.
    texts = rows.join(F.broadcast(best), [*key, "live"]).dropDuplicates(key)
    return texts.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", *key, "content", "timestamp", "score")
