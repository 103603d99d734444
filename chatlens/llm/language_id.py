"""Language of texts, word by word: script ranges, subword scores and Viterbi.

The script of a word narrows its languages to those that were seen in this
script.  Each remaining language scores the word by its character n-grams.  The
best sequence of languages over a text, where every change of language costs a
penalty, labels spans of mixed-language texts; the text's language is the one
with the most words.  For dropping texts in other languages, an unknown language
can compete, too: it takes words in scripts that no learnt language uses, and runs
of words whose n-grams are rarer in every learnt language than that language's own
text has them.

NULL texts and texts without a letter are ``und`` with score 0; every other text
gets the learnt language that suits it best.  Ties go to the
language that sorts first.  Repeated rows get equal results.  Without any
training text, every text is ``und``.  Extra columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.subwords import letter_map, slots, word_sums
from chatlens.llm.textbatch import Texts, text_slices

SLOT_BITS = 18
GRAMS = (2, 3, 4)
SWITCH_PENALTY = 4.0
SAMPLE_PER_LANGUAGE = 500
LEAST_SCRIPT_SHARE = 0.005
UNKNOWN = "und"
UNKNOWN_MARGIN = 2.0  # how much rarer, as a natural logarithm per n-gram
WORDS = letter_map(digits=False)

# First code point of each range and its script; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Other Indic"), (0x0E00, "Thai"), (0x0E80, "Other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "Signs"), (0x2C00, "Other"), (0x2E00, "Signs"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
    (0x1F000, "Signs"), (0x20000, "Han")]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
SIGNS = SCRIPT_NAMES.index("Signs")


def word_scripts(batch: Texts, starts: np.ndarray) -> np.ndarray:
    """Script number of each word, by its first character."""
    lead, b1, b2, b3 = (batch.data[starts + k].astype(np.int64) for k in range(4))
    point = np.select(
        [lead < 0xC0, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 31) << 6 | b1 & 63, (lead & 15) << 12 | (b1 & 63) << 6 | b2 & 63],
        (lead & 7) << 18 | (b1 & 63) << 12 | (b2 & 63) << 6 | b3 & 63)
    return SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, point, "right") - 1]


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on the best path of its text.

    All texts advance together, the longest first, so a step is a few array
    operations over the texts that still have words.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, ordered = first[:-1][order], counts[order]
    alive = np.searchsorted(-ordered, -np.arange(int(ordered[0]) if len(ordered) else 0), "left")
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    state = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(alive):
        now = state[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        stay = now >= switched[:, None]
        came[begin[:n] + step] = np.where(stay, own, best[:, None])
        state[:n] = np.where(stay, now, switched[:, None]) + scores[begin[:n] + step]
    path = np.empty(len(scores), np.int16)
    at = state.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        rows = begin[:n] + step
        path[rows] = at[:n]
        at[:n] = came[rows, at[:n]]
    return path


@dataclass
class LanguageModel:
    """Evidence for each language, and last for an unknown one, by n-gram slot; the languages seen in each script."""

    languages: list[str]
    tables: np.ndarray
    in_script: np.ndarray

    def spans(self, texts: list[bytes], unknown: bool) -> tuple[np.ndarray, np.ndarray]:
        """Language number of every word (the last: unknown, if allowed), and the number of words before each text."""
        batch = Texts(texts, WORDS)
        starts, ends, first = batch.words()
        scores = word_sums(batch, starts, ends, list(self.tables), GRAMS)[0]
        scores /= len(GRAMS)
        script = word_scripts(batch, starts)
        allowed = np.pad(self.in_script[script], ((0, 0), (0, 1)), constant_values=unknown)
        # Signs that stand alone belong to the words around them.
        neutral = (script == SIGNS) & ~self.in_script[script].any(1)
        scores[~allowed] = -1e3
        scores[neutral] = 0.0
        return best_path(scores, first, SWITCH_PENALTY), first


def train(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Count n-grams and scripts of each language."""
    languages = sorted(set(labels))
    tables = np.zeros((len(languages), 1 << SLOT_BITS))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for k, language in enumerate(languages):
        own = [t for t, label in zip(texts, labels) if label == language]
        for i in range(0, len(own), 200):
            batch = Texts(own[i:i + 200], WORDS)
            starts, _, _ = batch.words()
            scripts[:, k] += np.bincount(word_scripts(batch, starts), minlength=len(SCRIPT_NAMES))
            letter = batch.data != 0x20
            for size in GRAMS:
                found = slots(batch.eight(), size, SLOT_BITS)
                inside = np.ones(len(found), bool)
                for back in range(1, max(2, size - 1)):
                    inside &= letter[back:back + len(found)]
                tables[k] += np.bincount(found[inside], minlength=1 << SLOT_BITS)
    if languages:
        shares = tables / np.maximum(tables.sum(1, keepdims=True), 1)
        tables = np.log((tables + 0.5) / (tables.sum(1, keepdims=True) + 0.5 * (1 << SLOT_BITS)))
        usual = (shares * tables).sum(1).min()
        tables = np.vstack([tables, np.full(1 << SLOT_BITS, usual - UNKNOWN_MARGIN)]) - tables.mean(0)
    in_script = scripts > LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, tables.astype(np.float32), in_script)


def fit(sample: DataFrame) -> LanguageModel:
    """Fit to a bounded sample with the columns text and label."""
    table = sample.select("text", "label").toArrow()
    texts = [t for _, part in text_slices(table["text"].combine_chunks(), 1 << 62) for t in part]
    return train(texts, table["label"].to_pylist())


SPANS = "array<struct<lang: string, words: int>>"


def text_languages(model: LanguageModel, texts: list[bytes], others: bool) -> tuple[np.ndarray, ...]:
    """Per text: language number (the last: unknown) and share of words in it, share of words in any known one;
    then every word's language and text, and the words before each text.  Words can be in ``others`` than the known ones."""
    unknown, number = len(model.languages), len(texts)
    if unknown:
        path, first = model.spans(texts, others)
    else:
        path, first = np.zeros(0, np.int16), np.zeros(number + 1, np.int64)
    counts = np.diff(first)
    owner = np.repeat(np.arange(number), counts)
    votes = np.bincount(owner * (unknown + 1) + path, minlength=number * (unknown + 1)).reshape(number, -1)
    best = np.where(counts > 0, votes.argmax(1), unknown)
    known = votes[:, :unknown].sum(1) / np.maximum(counts, 1)
    for i in np.flatnonzero(counts):
        # Any sign beyond ASCII is part of a word here, so texts of signs alone are told apart by their characters.
        if not any(map(str.isalpha, texts[i].decode())):
            best[i], known[i] = unknown, 0
    return best, np.where(best < unknown, votes.max(1) / np.maximum(counts, 1), 0.0), known, path, owner, first


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, the text's language, the share of its words in it, and its spans in order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.struct([("lang", pa.string()), ("words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            for row, texts in text_slices(batch.column(1), 4 << 20):
                best, share, _, path, owner, first = text_languages(model, texts, others=False)
                new = np.flatnonzero(np.diff(owner * len(names) + path, prepend=-1))
                spans = pa.StructArray.from_arrays(
                    [names.take(pa.array(path[new])), pa.array(np.diff(np.append(new, len(path))).astype(np.int32))],
                    fields=list(span_type))
                ends = np.searchsorted(new, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), names.take(pa.array(best)), pa.array(share),
                     pa.ListArray.from_arrays(ends, spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, f"doc_id bigint, lang_pred string, score double, spans {SPANS}")


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with at least this share of words in known languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.names.index("text"))
            found = [text_languages(shared.value, texts, others=True)[2] for _, texts in text_slices(column, 4 << 20)]
            keep = [(known > 0) & (known >= least_share) for known in found]
            yield batch.filter(pa.array(np.concatenate(keep or [np.zeros(0, bool)])))

    return docs.mapInArrow(run, docs.schema)
