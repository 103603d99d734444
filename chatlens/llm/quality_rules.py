"""Quality filtering by weak supervision: rules vote, and their votes are weighed by how right they tend to be.

Each rule says good (1), bad (-1) or nothing (0) about a text.  No labels are
needed: expectation-maximisation over the vote patterns finds how often each
rule is right about good and about bad texts, and from that the probability that
a text with given votes is good.  There are at most 3 to the power of the number
of rules patterns, so the estimation runs over one small row.  Everything is
built-in Spark expressions.

NULL texts have no words, and texts of fewer than ten words fail.  Repeated rows
get equal results.  An empty table gives an empty result.  Extra columns are not
carried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# From a word's first symbol to its end: one match for each word with a symbol in it.
MARKED_WORD = r"[#*$%&|<>][^\x20\x09-\x0D]*+"
# A word's end in a sign that closes no sentence, bracket or quote.
RAGGED_END = r"[-#$%&*+/<=>@\\^_`{|}~(\[][.,;:!?'\")\]]*+(?![^\x20\x09-\x0D])"
WINDOW_WORDS = 5
ITERATIONS = 20
# Where the estimation starts: a good text passes nearly every rule, a bad one breaks half of them.
ON_GOOD, ON_BAD = 0.95, 0.5


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and further counts.

    n_repeat_words counts the words covered by runs of five words that occur
    twice or more in the text: the runs' hashes are sorted, equal neighbours
    found, and the places of the repeated runs walked in order.
    """
    text = F.coalesce("text", F.lit(""))
    width = WINDOW_WORDS
    cut = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    runs = F.transform(
        F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(width)]))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    count = lambda others: F.length(F.regexp_replace("text", others, "")).cast("bigint")
    found = cut.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), count(r"[\x20\x09-\x0D]+").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"[^\p{Lu}]+").alias("n_capitals"), count("[^!?]+").alias("n_marks"),
        F.regexp_count("text", F.lit(MARKED_WORD)).cast("bigint").alias("n_marked_words"),
        F.regexp_count("text", F.lit(RAGGED_END)).cast("bigint").alias("n_ragged_ends"),
        lines.alias("lines"), runs.alias("runs"))
    # Most texts repeat no run at all and need no sorting.
    repeats = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    found = found.withColumn("sorted", repeats)
    same = lambda x, i: F.coalesce(F.get("sorted", i)["run"] == x["run"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-width).alias("last")),
        lambda s, at: F.struct((s["words"] + F.least(F.lit(width), at - s["last"])).alias("words"), at.alias("last")),
        lambda s: s["words"])
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"), "n_capitals", "n_marks",
        "n_marked_words", "n_ragged_ends")


def vote(value: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
    """Good inside the first range, bad outside the second, nothing in between."""
    return F.when(value.between(*good), 1).when(~value.between(*bad), -1).otherwise(0)


def votes() -> Column:
    """The rules' votes on a row of measures, always in this order.

    Three rules see stray symbols from different sides: how many there are, how
    many words they touch, and how many words they end.  A fault
    that only one rule could see would pass for that rule's mistake.
    """
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    return F.array(
        vote(per_word("n_symbols"), (0, 0.05), (0, 0.3)),
        vote(per_word("word_chars"), (3, 10), (2, 15)),
        vote(per_word("n_repeat_words"), (0, 0.05), (0, 0.2)),
        vote(per_word("n_dup_lines"), (0, 0.001), (0, 0.02)),
        vote(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), (0, 0.15), (0, 0.4)),
        vote(per_word("n_marks"), (0, 0.05), (0, 0.3)),
        vote(F.col("n_words"), (40, 1e12), (15, 1e12)),
        vote(per_word("n_marked_words"), (0, 0.05), (0, 0.15)),
        vote(per_word("n_ragged_ends"), (0, 0.1), (0, 0.2)))


RULES = 9


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def posterior(model: Column, cast: Column) -> Column:
    """Probability that a text with these votes is good."""
    def evidence(j: int) -> Column:
        right_on_good, right_on_bad = model["on_good"][j], model["on_bad"][j]
        return F.when(cast[j] == 1, F.log(right_on_good / (1 - right_on_bad))).when(
            cast[j] == -1, F.log((1 - right_on_good) / right_on_bad)).otherwise(0.0)

    odds = reduce(Column.__add__, map(evidence, range(RULES)), F.log(model["good"] / (1 - model["good"])))
    return 1 / (1 + F.exp(-odds))


def rule_accuracies(cast: DataFrame) -> DataFrame:
    """One row: the share of good texts, and each rule's accuracy on good and on bad ones, from the column ``votes``."""
    patterns = cast.groupBy("votes").count().agg(
        F.sort_array(F.collect_list(F.struct("votes", F.col("count").cast("double").alias("n")))).alias("patterns"))
    model = lambda good, on_good, on_bad: F.struct(good.alias("good"), on_good.alias("on_good"), on_bad.alias("on_bad"))

    def improve(old: Column, _: Column) -> Column:
        weighed = F.transform("patterns", lambda p: F.struct(
            p["votes"].alias("votes"), (p["n"] * posterior(old, p["votes"])).alias("good"),
            (p["n"] * (1 - posterior(old, p["votes"]))).alias("bad")))

        def total(rows: Column, side: str, when) -> Column:
            return F.aggregate(rows, F.lit(0.0), lambda s, p: s + F.when(when(p["votes"]), p[side]).otherwise(0.0))

        def accuracy(rows: Column, side: str, right: int, start: float) -> Column:
            # Ten votes as good as at the start keep a rule that hardly votes near it.
            return F.array(*[(total(rows, side, lambda v: v[j] == right) + 10 * start) / (total(rows, side, lambda v: v[j] != 0) + 10)
                             for j in range(RULES)])

        every = lambda v: F.lit(True)
        return _let(weighed, lambda rows: model(
            (total(rows, "good", every) + 8) / (total(rows, "good", every) + total(rows, "bad", every) + 10),
            accuracy(rows, "good", 1, ON_GOOD), accuracy(rows, "bad", -1, ON_BAD)))

    start = [F.array(*[F.lit(share)] * RULES) for share in (ON_GOOD, ON_BAD)]
    return patterns.select(F.aggregate(
        F.sequence(F.lit(1), F.lit(ITERATIONS)), model(F.lit(0.8), *start), improve).alias("model"))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row: the measures, base_failed, the probability of good quality and whether the text is kept.

    base_failed marks texts that are too short or repeat themselves for more than
    a fifth of their words.
    """
    measured = stored(measures(docs).withColumn("votes", votes()), "text-measures")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.crossJoin(F.broadcast(rule_accuracies(measured))).select(
        *[c for c in measured.columns if c != "votes"], base_failed.alias("base_failed"),
        posterior(F.col("model"), F.col("votes")).alias("quality")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
