"""Removal of repeated passages against brute force over all strings of 400 bytes."""

import random
from collections import Counter

import numpy as np
import pytest

from chatlens.llm import repeated_passages
from chatlens.llm.repeated_passages import PASSAGE, SuffixFamily, remove_repeated_passages

from .conftest import ODD


def brute_force(texts):
    """(spans, kept bytes) of every text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + PASSAGE] for t in texts for i in range(len(t) - PASSAGE + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - PASSAGE + 1):
            if seen[t[i:i + PASSAGE]] > 1:
                gone[i:i + PASSAGE] = [True] * PASSAGE
        edges = [i for i in range(len(t) + 1) if (i < len(t) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts():
    """Texts that share passages of many lengths, at both ends and inside, with edits, and with themselves."""
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    passage, other = prose(900), prose(401)
    texts = [prose(draw.randrange(900)) + passage[draw.randrange(300):900 - draw.randrange(300)] + prose(draw.randrange(700)) for _ in range(40)]
    texts += [passage[:450] + "X" + passage[451:], passage, passage, prose(399), other[:400], other[1:] + "end", other + prose(50) + other]
    texts += ["ab" * 700, "ba" * 300, "a" * 399, "a" * 400, "b" * 401, "b" * 1000, None, "", prose(20_000)]
    return texts + [texts[-1][:10_000] + "!" + texts[-1][10_000:]]


@pytest.mark.parametrize("crowd", [1000, 3])  # with 3, most anchors have too many segments for one task
def test_removal_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "ANCHOR_SEGMENTS", crowd)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(6)
    got = {r.doc_id: (tuple(map(tuple, r.spans)), bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_odd_and_empty_tables(odd_docs, no_docs):
    short = [r for r in ODD if len(r[1] or "") < 1000]
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeated_passages(odd_docs).collect() if r.n_bytes < 1000)
    assert got == Counter((i, len((t or "").encode()), (t or "").encode()) for i, t, _, _ in short)
    left = {r.doc_id: r.n_bytes - len(r.kept) for r in remove_repeated_passages(odd_docs).collect()}
    assert left[8] == len(ODD[8][1]) and left[9] == left[8]  # one text is the other with " end" added
    assert remove_repeated_passages(no_docs).count() == 0


def test_documents_that_share_fifty_words_are_marked(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)  # so that some share within a block and some across blocks
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 5000)
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choice("abcdefgh\u00e9") for _ in range(draw.randrange(3, 7))) for _ in range(n)]  # made up for the test
    fifty, short, own, texts = words(50), words(39), words(60), []
    for i in range(60):
        passage = {0: fifty, 1: short, 2: own + words(3) + own if i == 2 else words(55)}[i % 3]
        texts.append(" ".join(words(draw.randrange(60)) + passage[:25]) + draw.choice([" ", "\n", " \t "]) + " ".join(passage[25:] + words(draw.randrange(60))))
    texts += [" ".join(fifty), " ".join(fifty[1:40]), None, "", " "]
    assert len(" ".join(fifty).encode()) < PASSAGE
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.shared, len(r.spans)) for r in remove_repeated_passages(docs).collect()}
    assert {i for i, (shared, _) in got.items() if shared} == {*range(0, 60, 3), 60}
    assert not any(spans for _, spans in got.values())


def test_levels_grow_geometrically():
    draw = np.random.default_rng(1)
    family, added = SuffixFamily(), []
    for _ in range(11):
        batch = np.array([b"%0400d" % x for x in draw.integers(0, 900, 40)], f"S{PASSAGE}")
        family.add(batch)
        added += batch.tolist()
    seen = Counter(added)
    assert [size for size, *_ in family.levels] == [8, 2, 1]
    assert family.repeated.tolist() == [seen[x] > 1 for x in added]
