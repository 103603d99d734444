"""Random texts: the Spark cleaning chain agrees with a plain statement of the rules."""

import random

import regex
from pyspark.sql import functions as F

from chatlens.functions.text import clean_text, extract_emoticons

WS = r"\s\x0b\x1c-\x1f\x85\p{Z}"
URL = regex.compile(rf"https?://[^{WS}]+|www\.[^{WS}]+")
EMO = regex.compile(r"=[)(]+|:\)|:\(|<3|\?{2,}|!{2,}")
PUNCT = regex.compile(rf"[^\p{{L}}\p{{N}}_{WS}]")
SPLIT = regex.compile(rf"[{WS}]+")

# Pieces random texts are made of: words, emoticon parts, links, punctuation, odd spaces and marks.
PIECES = ["mạng", "chậm", "quá", "wifi", "OK", "the", "cho", "a", "e", "x", "3", "45", "_", "snake_case",
          "=", ")", "(", ":", "<", "<3", "?", "??", "!", "!!!", "-", ".", ",", "/", "http://", "https://a.b/c",
          "www.", " ", "\t", "\n", "\r\n", "  ", "̣", "\U0001F600", "²", "ß", "Đ", " "]
STOP = ["the", "cho", "quá"]


def spec_clean(text, stopwords):
    """The cleaning rules, stated directly in Python."""
    if not text:
        return ""
    text = URL.sub("", text.lower())
    out, pos = [], 0
    for m in EMO.finditer(text):
        out.append(PUNCT.sub("", text[pos:m.start()]))
        out.append(f" {m.group(0)} ")
        pos = m.end()
    out.append(PUNCT.sub("", text[pos:]))
    tokens = [t for t in SPLIT.split("".join(out)) if t]
    kept = [t for t in tokens if EMO.fullmatch(t) or (len(t) >= 2 and t not in stopwords)]
    return " ".join(kept)


def spec_emoticons(text):
    return [m.group(0) for m in EMO.finditer(URL.sub("", (text or "").lower()))]


def test_random_texts_match_the_rules(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randint(0, 14)))
             for _ in range(600)] + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", clean_text(F.col("t"), STOP).alias("c"), extract_emoticons("t").alias("e")).collect()
    for r in got:
        text = texts[r.i]
        assert r.c == spec_clean(text, set(STOP)), repr(text)
        assert r.e == spec_emoticons(text), repr(text)
