"""Chat-text cleaning as Spark column expressions.

The chain is: lowercase (NULL or empty gives ''), delete URLs, set emoticons
apart as tokens of their own, delete other punctuation, split on whitespace,
drop stopwords and one-character tokens (emoticons always stay), join with
single spaces.  Everything runs inside the JVM as built-in and higher-order
functions; the stopword list is one literal of the plan, cut into hash buckets.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's Unicode-aware \s understands it (used inside a class).
WS_CLASS = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}"
# Links: from http://, https:// or www. up to the next whitespace.
URL_PATTERN = rf"https?://[^{WS_CLASS}]+|www\.[^{WS_CLASS}]+"
# Emoticons kept through cleaning: '=' with brackets, :) :( <3, ?? and !! runs.
EMOTICON_PATTERN = r"=[)(]+|:\)|:\(|<3|\?{2,}|!{2,}"
# Everything that is not a letter, a number, '_' or whitespace.
PUNCT_PATTERN = rf"[^\p{{L}}\p{{N}}_{WS_CLASS}]"

FULL_EMOTICON = rf"^(?:{EMOTICON_PATTERN})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_text(c) -> Column:
    """NULL becomes ''; everything else is lowercased."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def strip_urls(c) -> Column:
    """Delete links through the last character before the next whitespace."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def extract_emoticons(c) -> Column:
    """Emoticons left to right, longest match, repeats kept; URLs removed first."""
    return F.regexp_extract_all(strip_urls(lowercase_text(c)), F.lit(f"({EMOTICON_PATTERN})"), 0)


def protect_emoticons(c) -> Column:
    """Surround every emoticon with spaces so that it becomes a token of its own."""
    return F.regexp_replace(_col(c), f"({EMOTICON_PATTERN})", " $1 ")


def strip_punctuation(c) -> Column:
    """Delete all but letters, numbers, '_' and whitespace."""
    return F.regexp_replace(_col(c), PUNCT_PATTERN, "")


def collapse_whitespace(c) -> Column:
    """Reduce whitespace runs to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), f"[{WS_CLASS}]+", " "))


# Characters emoticons are made of, besides the digit of '<3'.
EMOTICON_CHARS = "=():<?!"


def is_emoticon_token(token: Column) -> Column:
    """True for an emoticon among tokens produced by ``syllables``.

    Those tokens are either one emoticon or letters, digits and '_' only, so
    any emoticon character marks an emoticon; this avoids a regex per token.
    """
    return F.length(F.translate(token, EMOTICON_CHARS, "")) < F.length(token)


def split_tokens(c) -> Column:
    """Split on single spaces, an empty string giving an empty array."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def syllables(c) -> Column:
    """Steps 1-4 of cleaning, as an array of tokens: emoticons kept, punctuation gone.

    Emoticon tokens are kept as written; every other token loses its
    punctuation, and tokens left empty disappear.
    """
    text = protect_emoticons(strip_urls(lowercase_text(c)))
    # One left-to-right scan: an emoticon is kept as written, any other punctuation is deleted.
    kept = F.regexp_replace(text, f"({EMOTICON_PATTERN})|{PUNCT_PATTERN}", "$1")
    return F.filter(F.split(kept, f"[{WS_CLASS}]+"), lambda t: t != "")


def is_listed(token: Column, words: list[str]) -> Column:
    """True if ``token`` is one of ``words``; NULL for a NULL token.

    The list is a single literal with about one word per CRC-32 bucket, so
    planning and look-ups take the same time for long lists as for short ones.
    """
    buckets: list[list[str]] = [[] for _ in range(max(1, len(words)))]
    for word in words:
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<string>>")
    bucket = F.pmod(F.crc32(token), F.lit(len(buckets))).cast("int")
    return F.array_contains(F.get(table, bucket), token)


def remove_stopwords(tokens: Column, stopwords: list[str] | None, min_len: int = 2) -> Column:
    """Drop stopwords and tokens shorter than ``min_len``; emoticons, order and repeats stay."""
    words = sorted(set(stopwords or []))

    def keep(t: Column) -> Column:
        cond = F.length(t) >= min_len
        if words:
            cond = cond & ~is_listed(t, words)
        return is_emoticon_token(t) | cond

    return F.filter(tokens, keep)


def clean_tokens(c, stopwords: list[str] | None) -> Column:
    """Cleaned token array of a text column."""
    return remove_stopwords(syllables(c), stopwords)


def clean_text(c, stopwords: list[str] | None) -> Column:
    """The whole cleaning chain; the result is never NULL."""
    return F.array_join(clean_tokens(c, stopwords), " ")


def term_tokens(cleaned) -> Column:
    """Words of a cleaned text without its emoticons."""
    return F.filter(split_tokens(_col(cleaned)), lambda t: ~is_emoticon_token(t))
