"""Toxicity scores from averaged subword embeddings under a linear softmax.

A few insults make a long text toxic, and averaging over the whole text would
drown them.  The classifier therefore averages over short spans of words and a
text is as toxic as its worst span.  Embeddings and softmax are trained together
on spans: the worst span of each toxic text against random and hardest spans of
clean ones, chosen anew in each round.  After training only the product of
embedding and softmax weights is needed, one number per n-gram slot.

Texts without a word get the score of a span without evidence.  NULL texts count
as empty.  Repeated rows get equal scores.  Extra columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.subwords import letter_map, word_slots, word_sums
from chatlens.llm.textbatch import Texts, text_slices

SPAN_WORDS = 3
SLOT_BITS = 18
GRAMS = (3, 4, 5)
SAMPLE_PER_LABEL = 1500
WORDS = letter_map(digits=True)


@dataclass
class ToxicityModel:
    """Evidence per n-gram slot, and how a text's worst span becomes a probability."""

    evidence: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def worst_spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: evidence of its worst span, and the number of the span's first word in the batch."""
        batch = Texts(texts, WORDS)
        starts, ends, first = batch.words()
        total, number = word_sums(batch, starts, ends, [self.evidence], GRAMS)
        return worst(span_means(total[:, 0], number, first), first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_spans(texts)[0] + self.shift, -30, 30)))


def span_means(total: np.ndarray, number: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean over the n-grams of the span that begins at each word and ends with its text at the latest."""
    stop = np.minimum(np.arange(len(total)) + SPAN_WORDS, np.repeat(first[1:], np.diff(first)))
    sums, counts = np.append(0.0, np.cumsum(total)), np.append(0, np.cumsum(number))
    begin = np.arange(len(total))
    return (sums[stop] - sums[begin]) / np.maximum(counts[stop] - counts[begin], 1)


def worst(means: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest mean of each text, 0 for texts without words, and where it is."""
    counts = np.diff(first)
    high, at = np.zeros(len(counts)), np.full(len(counts), -1)
    some = np.flatnonzero(counts)
    if len(some):
        high[some] = np.maximum.reduceat(means, first[some])
        owner = np.repeat(np.arange(len(counts)), counts)
        hits = np.flatnonzero(means == high[owner])
        at[owner[hits[::-1]]] = hits[::-1]
    return high, at


def train(texts: list[bytes], toxic: np.ndarray, dims: int = 8, rounds: int = 3, epochs: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit the classifier to whole texts and their labels."""
    model = ToxicityModel(np.zeros(1 << SLOT_BITS))
    if not 0 < toxic.sum() < len(toxic):
        model.shift = 5.0 if len(toxic) and toxic.all() else -5.0
        return model
    rng = np.random.default_rng(seed)
    batch = Texts(texts, WORDS)
    starts, ends, first = batch.words()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    check = np.arange(len(texts)) % 5 == 4  # not trained on: fits the step from evidence to probability

    # The first guess at the worst spans: words that more toxic than clean texts hold.
    _, word = np.unique(batch.word_hashes(starts, ends), return_inverse=True)
    pairs = np.unique(word.astype(np.int64) << 32 | owner)
    ours = ~check[pairs & 0xFFFFFFFF]
    by_label = [np.bincount(pairs[ours & (toxic[pairs & 0xFFFFFFFF] == k)] >> 32, minlength=word.max() + 1) for k in (0, 1)]
    share = [(n + 0.5) / ((toxic[~check] == k).sum() + 1) for k, n in enumerate(by_label)]
    odds = np.where(by_label[1] >= 2, np.log(share[1] / share[0]) * np.sqrt(by_label[1]), 0.0)[word]
    means = span_means(odds, np.ones(len(odds), int), first)

    vectors = rng.normal(0, 0.1, (1 << SLOT_BITS, dims))
    weights = rng.normal(0, 0.1, (dims, 2))
    seen_v, seen_w = np.full(1 << SLOT_BITS, 1e-6), 1e-6
    for _ in range(rounds):
        _, at = worst(means, first)
        ours = np.flatnonzero(~check & (at >= 0))
        chance = rng.integers(0, len(starts), 8 * len(texts))
        chance = chance[~check[owner[chance]] & (toxic[owner[chance]] == 0)]
        spans = np.concatenate([at[ours], chance])
        labels = np.concatenate([toxic[ours], np.zeros(len(chance), int)])
        stop = np.minimum(spans + SPAN_WORDS, first[1:][owner[spans]])
        size = stop - spans
        member = np.repeat(np.arange(len(spans)), size)
        words = np.arange(len(member)) - np.repeat(np.cumsum(size) - size, size) + spans[member]
        gram_word, slot = word_slots(batch, starts[words], ends[words], SLOT_BITS, GRAMS)
        order = np.argsort(member[gram_word], kind="stable")
        slot = slot[order]
        count = np.bincount(member[gram_word], minlength=len(spans))
        begin = np.cumsum(count) - count
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(spans)), max(1, len(spans) // 256)):
                part = part[count[part] > 0]
                row = np.repeat(np.arange(len(part)), count[part])
                some = slot[np.arange(len(row)) - np.repeat(np.cumsum(count[part]) - count[part], count[part]) + begin[part][row]]
                mean = np.zeros((len(part), dims))
                np.add.at(mean, row, vectors[some])
                mean /= count[part][:, None]
                logits = mean @ weights
                odds_ = np.exp(logits - logits.max(1, keepdims=True))
                error = odds_ / odds_.sum(1, keepdims=True) - np.eye(2)[labels[part]]
                step = error @ weights.T
                seen_w += np.square(mean.T @ error).mean()
                weights -= 0.5 * (mean.T @ error) / np.sqrt(seen_w)
                np.add.at(seen_v, some, np.square(step).mean(1)[row])
                np.add.at(vectors, some, -0.2 * step[row] / np.sqrt(seen_v[some])[:, None] / np.sqrt(count[part])[row][:, None])
        model.evidence = vectors @ (weights[:, 1] - weights[:, 0])
        total, number = word_sums(batch, starts, ends, [model.evidence], GRAMS)
        means = span_means(total[:, 0], number, first)

    high, _ = worst(means, first)
    x, y = high[check], toxic[check]
    scale = x.std() or 1.0
    slope, shift = 1.0, 0.0
    middle = x.mean()
    for _ in range(2000):
        gap = 1 / (1 + np.exp(-np.clip(slope * (x - middle) / scale + shift, -30, 30))) - y
        slope -= 0.5 * ((gap * (x - middle) / scale).mean() + 0.001 * slope)
        shift -= 0.5 * gap.mean()
    model.slope, model.shift = slope / scale, shift - slope * middle / scale
    return model


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit to a bounded sample with the columns text and label."""
    table = sample.select("text", "label").toArrow()
    texts = [t for _, part in text_slices(table["text"].combine_chunks(), 1 << 62) for t in part]
    return train(texts, table["label"].to_numpy().astype(int))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability that the text is toxic, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(texts) for _, texts in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [[]]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(texts) for _, texts in text_slices(batch.column(batch.schema.names.index("text")))]
            yield batch.filter(pa.array(np.concatenate(found or [[]]) < threshold))

    return docs.mapInArrow(run, docs.schema)
