"""Text quality as a generalised additive model with pairwise interactions.

A text is described by a dozen shares and rates.  Each of them, and each chosen
pair, adds the value of a lookup table to the text's log odds, so every score
can be read as a sum of parts.  The tables are learnt by boosting shallow trees
on one feature after another, round by round; the pairs are those that explain
most of what the single features leave.  Scoring is one addition per table.

NULL texts count as empty; these have all shares at 0 and a defined score.
Repeated rows get equal scores.  Extra columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.textbatch import Texts, shingles, text_slices

SAMPLE_PER_LABEL = 3000
BINS, PAIR_BINS, PAIRS = 32, 8, 6

FEATURES = ["log_words", "word_bytes", "capitals", "digits", "symbols", "marks", "beyond_ascii", "lines",
            "different_words", "same_as_previous", "different_runs"]


def _bytes(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


BYTE_GROUPS = [_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("#*$%&|<>"), _bytes(".,;:!?'\""),
               np.arange(256) >= 0x80, _bytes("\n")]


def features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    batch = Texts(texts)
    starts, ends, first = batch.words()
    words = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), words)
    hashes = batch.word_hashes(starts, ends)
    runs, run_owner = shingles(hashes, first, 3)

    def different(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Share of different values in each text."""
        order = np.lexsort((values, of))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(of[order]) != 0) | (values[order][1:] != values[order][:-1])
        return np.bincount(of[order][new], minlength=len(texts)) / np.maximum(np.bincount(of, minlength=len(texts)), 1)

    sizes = np.maximum(batch.ends - batch.starts, 1)
    shares = []
    for group in BYTE_GROUPS:
        running = np.append(0, np.cumsum(group[batch.data]))
        shares.append((running[batch.ends] - running[batch.starts]) / sizes)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    return np.stack([
        np.log1p(words), np.bincount(owner, ends - starts, len(texts)) / np.maximum(words, 1), *shares,
        different(hashes, owner), np.bincount(owner[again], minlength=len(texts)) / np.maximum(words, 1),
        different(runs, run_owner)], 1)


@dataclass
class AdditiveModel:
    """Bin borders per feature, and the lookup tables of features and pairs."""

    borders: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, x[:, i], "right") for i, b in enumerate(self.borders)], 1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is of good quality."""
        return _chance(self.log_odds(self.bins(features(texts))))


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 5.0)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> int:
    """The border between bins at which two leaves explain the gradient best."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    return int((g * _leaf(g, w) + (gradient.sum() - g) * _leaf(gradient.sum() - g, weight.sum() - w)).argmax()) + 1


def shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per bin of a tree of depth two over one feature."""
    middle = _cut(gradient, weight)
    cuts = [0, middle, len(gradient)]
    cuts += [a + _cut(gradient[a:b], weight[a:b]) for a, b in ((0, middle), (middle, len(gradient))) if b - a > 1]
    cuts = np.unique(cuts)
    leaves = _leaf(np.add.reduceat(gradient, cuts[:-1]), np.add.reduceat(weight, cuts[:-1]))
    return np.repeat(leaves, np.diff(cuts))


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per bin of a tree over two features with one cut on each, and how much it explains."""
    a, b = _cut(gradient.sum(1), weight.sum(1)), _cut(gradient.sum(0), weight.sum(0))
    out, gain = np.empty(gradient.shape), 0.0
    for where in product((slice(a), slice(a, None)), (slice(b), slice(b, None))):
        g = gradient[where].sum()
        out[where] = leaf = _leaf(g, weight[where].sum())
        gain += g * leaf
    return out, gain


def train(x: np.ndarray, good: np.ndarray, rounds: int = 60, rate: float = 0.3) -> AdditiveModel:
    """Boost the tables of single features, then those of the most telling pairs."""
    steps = np.arange(1, BINS) / BINS
    model = AdditiveModel([np.unique(np.quantile(x[:, i], steps)) if len(x) else np.zeros(0) for i in range(len(FEATURES))])
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    model.base = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return model
    bins = model.bins(x)
    coarse = bins * PAIR_BINS // BINS
    odds = model.log_odds(bins)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(odds)
        return np.bincount(index, good - chance, size), np.bincount(index, chance * (1 - chance), size)

    for _ in range(rounds):
        for i in range(len(FEATURES)):
            step = rate * shallow_tree(*sums(bins[:, i], BINS))
            model.tables[i] += step
            odds += step[bins[:, i]]

    def pair_tree(a: int, b: int) -> tuple[np.ndarray, float]:
        return quadrant_tree(*(s.reshape(PAIR_BINS, -1) for s in sums(coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS**2)))

    chosen = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -pair_tree(*p)[1])[:PAIRS]
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            step = rate * pair_tree(a, b)[0]
            table += step
            odds += step[coarse[:, a], coarse[:, b]]
    return model


def fit(sample: DataFrame) -> AdditiveModel:
    """Fit to a bounded sample with the columns text and label; only its features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(0)):
                found = pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), pa.array(features(texts).ravel()))
                yield pa.RecordBatch.from_arrays([found, batch.column(1).slice(row, len(texts))], ["x", "good"])

    table = sample.select("text", F.col("label").cast("double")).mapInArrow(run, "x array<double>, good double").toArrow()
    return train(table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES)), table["good"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and the probability that the text is of good quality, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(texts) for _, texts in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [[]]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
