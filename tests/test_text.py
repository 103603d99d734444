"""Text cleaning, emoticons, segmentation and lexicon scoring on small hand-made rows."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from chatlens.functions.text import EMOTICON_PATTERN, clean_text, extract_emoticons
from chatlens.operators import text

STOPWORDS = "này cho có với đã rồi the".split()

CASES = [
    ("Gói cước HẾT HẠN, có gia hạn được không?", "gói cước hết hạn gia hạn được không"),
    ("http://a.vn/x?y=1 đã mở :(", "mở :("),
    (None, ""),
    ("", ""),
    ("The a b", ""),
    ("go go snake_case", "go go snake_case"),
    ("ok,fine e-mail", "okfine email"),
    ("x<30 hi?!! :)))", "<3 hi !! :)"),
    ("a.b!!c www.x.y/z:) end", "ab !! end"),
    ("==) :-) ?", "=)"),
    ("mạng ok \U0001F600", "mang ok"),
    (":) <3 :) :) :) :) :) :) :) :) :(", ":) <3 :) :) :) :) :) :) :) :) :("),
    ("line one\r\nline\ttwo    three", "line one line two three"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CASES], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t"), STOPWORDS).alias("c")).collect()]
    assert got == [b for _, b in CASES]


def test_emoticons_in_order_with_repeats(spark):
    df = spark.createDataFrame([("<3 =))) hi <3 www.a.b/:) ??!!",), (None,)], "t string")
    got = [r.e for r in df.select(extract_emoticons("t").alias("e")).collect()]
    assert got == [["<3", "=)))", "<3", "??", "!!"], []]


def test_nfd_text_loses_only_the_combining_mark(spark):
    nfd = unicodedata.normalize("NFD", "Mạng chậm")
    df = spark.createDataFrame([(nfd,)], "t string")
    assert df.select(clean_text(F.col("t"), []).alias("c")).first().c == "mang cham"


def brute_segment(syllables, lexicon):
    emo = re.compile(rf"^(?:{EMOTICON_PATTERN})\Z")
    longest = max(len(e.split()) for e in lexicon)
    out, i = [], 0
    while i < len(syllables):
        best = 1
        for m in range(2, longest + 1):
            w = syllables[i:i + m]
            if len(w) == m and " ".join(w) in lexicon and not any(emo.match(t) for t in w):
                best = m
        out.append("_".join(syllables[i:i + best]))
        i += best
    return out


def test_segmentation_matches_brute_force(spark):
    lexicon_rows = [("kỹ thuật",), ("Kỹ_Thuật viên",), ("  hỗ trợ ",), ("khách hàng",), ("mã khách hàng",),
                    ("xin",)]
    rows = [("r", "b", "1", "Kỹ thuật viên hỗ trợ khách hàng!"),
            ("r", "b", "2", "mã khách hàng <3 khách <3 hàng"),
            ("r", "b", "3", None),
            ("r", "b", "4", "kỹ thuật kỹ thuật viên viên")]
    df = spark.createDataFrame(rows, "room_id string, bucket_id string, message_id string, content string")
    lex = spark.createDataFrame(lexicon_rows, "word string")
    got = {r.message_id: r.tokens for r in text.segment_words(df, lex).collect()}
    entries = {"kỹ thuật", "kỹ thuật viên", "hỗ trợ", "khách hàng", "mã khách hàng"}
    syl = {r.message_id: r.s for r in df.select(
        "message_id", __import__("chatlens.functions.text", fromlist=["syllables"]).syllables("content").alias("s")
    ).collect()}
    for mid, s in syl.items():
        assert got[mid] == brute_segment(s, entries)
    assert got["1"] == ["kỹ_thuật_viên", "hỗ_trợ", "khách_hàng"]
    assert got["2"] == ["mã_khách_hàng", "<3", "khách", "<3", "hàng"]


def brute_score(tokens, lexicon):
    score, matched = 0.0, 0
    for term, value in lexicon.items():
        words = term.split(" ")
        for i in range(len(tokens) - len(words) + 1):
            if tokens[i:i + len(words)] == words:
                score += value
                matched += 1
    return score, matched


def test_lexicon_scores_match_brute_force(spark):
    terms = spark.createDataFrame([("tuyệt vời", 1.0), ("Tuyệt  Vời", 0.8), ("lỗi", -0.7), ("<3", 0.7),
                                   ("vời", 0.1), ("không ai", -0.5)], "term string, score double")
    rows = [("r", "b", "1", "Tuyệt vời, tuyệt vời <3"), ("r", "b", "2", "lỗi lỗi mạng"),
            ("r", "b", "3", None), ("r", "b", "4", "không ai trả lời")]
    df = spark.createDataFrame(rows, "room_id string, bucket_id string, message_id string, content string")
    stop = spark.createDataFrame([("không",)], "word string")
    got = {r.message_id: (r.score, r.matched, r.label) for r in text.lexicon_sentiment(df, stop, terms).collect()}
    lexicon = {"tuyệt vời": 0.9, "lỗi": -0.7, "<3": 0.7, "vời": 0.1, "không ai": -0.5}
    cleaned = {"1": "tuyệt vời tuyệt vời <3", "2": "lỗi lỗi mạng", "3": "", "4": "ai trả lời"}
    for mid, c in cleaned.items():
        score, matched = brute_score(c.split(" ") if c else [], lexicon)
        assert got[mid][0] == pytest.approx(score)
        assert got[mid][1] == matched
    assert got["1"][2] == "positive" and got["2"][2] == "negative" and got["3"][2] == "neutral"


def test_long_word_lists(spark):
    """Lists of more than 20,000 made-up words work like short ones."""
    words = [f"w{i}" for i in range(20_001)]
    df = spark.createDataFrame([("r", "b", "1", "W7 mạng w20000 lag")], "room_id string, bucket_id string, message_id string, content string")
    stop = spark.createDataFrame([(w,) for w in words], "word string")
    assert text.with_cleaned(df, stop).first().cleaned == "mạng lag"
    compounds = spark.createDataFrame([(f"{w} mạng",) for w in words], "word string")
    assert text.segment_words(df, compounds).first().tokens == ["w7_mạng", "w20000", "lag"]


def test_stopwords_from_text_file(spark, scratch):
    from chatlens.sources.tables import load_stopwords, read_stopword_lines

    path = f"{scratch}/stopwords.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Này\n  cho \n\n   \nbởi_vì\nbởi  vì\nTHE\t\nthe\n")
    words = sorted(r.word for r in load_stopwords(read_stopword_lines(spark, path)).collect())
    assert words == ["bởi vì", "cho", "này", "the"]
