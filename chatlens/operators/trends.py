"""What the words of all messages tell together: terms on the rise, and words that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import is_emoticon_token, term_tokens
from chatlens.operators.text import segment_words, with_cleaned
from chatlens.session import stored

EARLIER_WEEKS = 4


def trending_terms(df: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """Per week from Monday (UTC), the ``k`` cleaned words whose share has grown most surely over the four weeks before.

    The score is the log-likelihood ratio of the two shares, so a rare word that
    doubles by chance stays behind a common one that grows.  Weeks without any
    word in the four weeks before are left out.
    """
    week = F.datediff(F.date_trunc("week", "timestamp"), F.lit("1970-01-05").cast("date")) / 7
    words = with_cleaned(df.select("timestamp", "content"), stopwords).select(
        week.cast("int").alias("week"), F.explode(term_tokens(F.col("cleaned"))).alias("term"))
    counts = stored(words.groupBy("week", "term").agg(F.count("*").alias("cnt")), "weekly_terms")

    # One row per week: its words, and those of the weeks before.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(EARLIER_WEEKS))).alias("ahead")
    totals = counts.groupBy("week").agg(F.sum("cnt").alias("n")).select("week", "n", ahead).groupBy(
        (F.col("week") + F.col("ahead")).alias("week")).agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("n"))).alias("n"), F.sum(F.when(F.col("ahead") > 0, F.col("n"))).alias("m"))

    before = Window.partitionBy("term").orderBy("week").rangeBetween(-EARLIER_WEEKS, -1)
    both = counts.withColumn("earlier_cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0))).join(
        F.broadcast(totals.dropna()), "week")
    c, b, n, m = (F.col(x).cast("double") for x in ("cnt", "earlier_cnt", "n", "m"))
    earlier = F.when(b > 0, b * F.ln(b * (n + m) / (m * (c + b)))).otherwise(0.0)
    rising = both.filter(c / n > b / m).withColumn("score", F.round(2 * (c * F.ln(c * (n + m) / (n * (c + b))) + earlier), 6))
    first = Window.partitionBy("week").orderBy(F.desc("score"), "term")
    return rising.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).select(
        F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("week_start"), "rank", "term", "cnt", "earlier_cnt", "score")


def discover_compound_words(df: DataFrame, compound_words: DataFrame, min_count: int = 10, min_score: float = 0.6) -> DataFrame:
    """Pairs of neighbouring words that occur together far more often than by chance, as candidates for the compound lexicon.

    The score is normalised pointwise mutual information: 1 if the two words
    only occur together, about 0 if they meet by chance.  Known compounds are
    one word, so longer ones are found from their parts.
    """
    tokens = F.col("tokens")
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.size(tokens)),
                       lambda a, b: F.struct(a.alias("left_word"), b.alias("right_word")))
    words = segment_words(df, compound_words).select(F.explode(pairs).alias("pair")).select("pair.*").filter(
        ~is_emoticon_token(F.col("left_word")) & ~is_emoticon_token(F.col("right_word")))
    counts = stored(words.groupBy("left_word", "right_word").agg(F.count("*").alias("cnt")), "word_pairs")
    n = F.lit(float(counts.agg(F.sum("cnt")).first()[0] or 0))
    lefts = counts.groupBy("left_word").agg(F.sum("cnt").cast("double").alias("l"))
    rights = counts.groupBy("right_word").agg(F.sum("cnt").cast("double").alias("r"))
    c = F.col("cnt").cast("double")
    score = F.when(c == n, 1.0).otherwise(F.ln(c * n / (F.col("l") * F.col("r"))) / F.ln(n / c))
    return counts.filter(F.col("cnt") >= min_count).join(lefts, "left_word").join(rights, "right_word").select(
        "left_word", "right_word", "cnt", score.alias("score")).filter(F.col("score") >= min_score)
