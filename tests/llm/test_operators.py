"""Corpus operators against brute force, round trips and held-out rows, on odd and empty tables."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chatlens.llm import (
    byte_bpe, context_tree, exact_dedup, language_id, license_scan, ngram_join, packing, quality_gam, quality_rules, toxicity)
from chatlens.llm.components import connected_components
from chatlens.llm.samples import keep_documents
from chatlens.llm.textbatch import text_slices
from chatlens.llm.word_bpe import WordBpe

from .conftest import ODD

SPACE = r"[\x20\x09-\x0D]+"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures_equal_brute_force(spark, odd_docs):
    more = spark.createDataFrame([(20, "a b c d e f a b c d e x a b c d e\nq\nq\n\n#|<"), (21, "z " * 9)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    want = []
    for doc_id, text in docs.collect():
        w = split(text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)))
    got = [tuple(r)[:6] for r in quality_rules.measures(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rules_find_the_bad_texts(spark, no_docs):
    good = [(i, " ".join(f"plain{(i * 7 + k) % 97}" for k in range(60))) for i in range(40)]
    bad = [(100 + i, " ".join(f"JUNK{k}###!!" for k in range(60))) for i in range(10)]
    bad += [(110 + i, " | ".join(f"menu{(i * 5 + k) % 89}" for k in range(60))) for i in range(5)]  # one fault alone
    got = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(good + bad, "doc_id bigint, text string")).collect()}
    assert all(kept == (i < 100) for i, kept in got.items())
    assert quality_rules.judge(no_docs).count() == 0


def test_byte_bpe_equals_library_and_round_trips(odd_docs, no_docs):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    texts = Counter((t or "").encode() for _, t, _, _ in ODD)
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, RANKS), RANKS).collect()
    assert Counter(bytes(r.decoded) for r in rows) == texts
    assert all(r.token_ids == library.encode_ordinary(bytes(r.decoded).decode()) for r in rows)
    assert byte_bpe.encode(no_docs, RANKS).count() == 0
    named = byte_bpe.encode(odd_docs.selectExpr("doc_id", "text", "'old' AS token_ids", "'old' AS decoded"), RANKS)
    assert {type(r.token_ids) for r in named.collect()} == {list}
    assert Counter(bytes(r.decoded) for r in byte_bpe.decode(named, RANKS).collect()) == texts


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    rows = [(r[0], r[1]) for r in odd_docs.select("doc_id", "text").filter("doc_id is not null").collect()]
    for i in range(12):  # made-up families of texts that differ in a few words
        base = [f"w{x}" for x in rng.integers(0, 500, 120)]
        for k in range(6):
            own = list(base)
            for at in rng.integers(0, 120, k):
                own[at] = f"n{rng.integers(1e6)}"
            rows.append((100 + 10 * i + k, " ".join(own)))
    sets = [{tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := split(t)) else set() for _, t in rows]
    links, parent = Counter(), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(len(rows)):
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = [new if p == old else p for p in parent]
    name = {p: min(rows[i][0] for i in range(len(rows)) if parent[i] == p) for p in set(parent)}
    want = sorted((rows[i][0], name[parent[i]], links[i]) for i in range(len(rows)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == want
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_quality_and_toxicity_models_on_held_out_rows():
    rng = np.random.default_rng(5)
    clean = [" ".join(f"term{x}" for x in rng.integers(0, 300, 80)).encode() for _ in range(300)]
    junk = [t.replace(b" ", b"### ") for t in clean]  # made-up junk and a made-up insult, misspelt in the held-out rows
    model = quality_gam.train(quality_gam.features(clean[:200] + junk[:200]), np.repeat([1.0, 0.0], 200))
    assert (model.score(clean[200:]) > 0.7).all() and (model.score(junk[200:]) < 0.3).all()
    rude = [t.replace(b" term1", b" blockhead term1", 1) for t in clean if b" term1" in t]
    cut = len(rude) * 2 // 3
    model = toxicity.train(clean[:200] + rude[:cut], np.repeat([0, 1], [200, cut]))
    unseen = [t.replace(b"blockhead", b"blockheads") for t in rude[cut:]]
    assert (model.score(unseen) > 0.5).mean() > 0.9 and (model.score(clean[200:]) < 0.5).mean() > 0.95


def test_models_on_odd_rows(spark, odd_docs, no_docs):
    quality, toxic = quality_gam.train(np.zeros((0, len(quality_gam.FEATURES))), np.zeros(0)), toxicity.train([], np.zeros(0, int))
    for scored in (quality_gam.score(odd_docs, quality), toxicity.score(odd_docs, toxic)):
        assert scored.filter("score between 0 and 1").count() == len(ODD)
    assert toxicity.drop_toxic(odd_docs, toxic).columns == odd_docs.columns
    assert toxicity.score(no_docs, toxic).count() == 0


def test_word_ids_equal_library():
    library, encoder, rng = Tokenizer.from_file(WORDS), WordBpe(WORDS), random.Random(5)
    for signs in ("abstrevmld''  \n\t.,!?$_-0159ABSTÉéüßñŁ", "abst'  \n.,09ÉéЖд中—’"):
        texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(500)]
        got = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.encode(texts)]
        assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]
        if "Ж" not in signs:  # Latin text is encoded batch by batch and leaves no words in the worker's memory
            assert not encoder.words.known


def test_packing_is_complete_and_gapless(odd_docs, no_docs):
    library = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(odd_docs, WORDS, capacity=256, with_ids=True).collect()
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids) + 1) for i, t, _, _ in ODD)
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.length
    assert sum(total.values()) == sum(n * k for (_, n), k in want.items())
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at and len(r.ids) == r.length
            at += r.length
        assert at <= 256
    assert packing.pack_documents(no_docs, WORDS).count() == 0


def test_training_sequences_hold_their_tokens(spark, odd_docs):
    library = Tokenizer.from_file(WORDS)
    rows = corpus_pipeline.pack_sequences(spark, odd_docs.filter("doc_id in (1, 5, 10)"), "").collect()
    assert {r.doc_id: r.ids for r in rows} == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t, _, _ in ODD if i in (1, 5, 10)}


@pytest.mark.parametrize("sender_rows", [3, 1 << 18])
def test_exact_duplicates(odd_docs, no_docs, monkeypatch, sender_rows):
    monkeypatch.setattr(exact_dedup, "SENDER_ROWS", sender_rows)
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    squeezed = Counter(re.sub(SPACE, "", t or "") for _, t, _, _ in ODD)
    sizes = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in squeezed.items()}
    assert len(rows) == len(ODD) and all(r.group_size == sizes[r.text_sha256] for r in rows)
    assert sum(r.kept for r in rows) == len(sizes)
    assert {r.keep_id for r in rows if r.doc_id in (1, 2)} == {2} and {r.keep_id for r in rows if r.doc_id in (3, 5, 6)} == {6}
    assert keep_documents(odd_docs, exact_dedup.exact_duplicates(odd_docs).filter("kept")).count() == len(sizes)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_rice_code_round_trip():
    for values in ([0], [5, 6, 7], np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000))):
        assert (exact_dedup.rice_decode(exact_dedup.rice_code(np.array(values))) == np.array(values)).all()


def test_languages_and_spans(spark, odd_docs, no_docs):
    english, french = b"the house and the garden were there that day ", "le jardin et la maison étaient là ce jour ".encode()
    model = language_id.train([english * 5, french * 5], ["en", "fr"])
    mixed = spark.createDataFrame([(1, (english * 3 + french * 2).decode())], "doc_id bigint, text string")
    row = language_id.identify(mixed, model).first()
    assert row.lang_pred == "en" and [(s.lang, s.words) for s in row.spans] == [("en", 27), ("fr", 18)]
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, model).collect()}
    assert got[3] == got[5] == got[6] == got[7] == "und" and got[1] == "en"
    assert language_id.identify(no_docs, model).count() == 0


def test_unknown_languages_are_dropped_and_mixed_texts_kept(spark):
    known = {"en": "the house and the garden were there that day and she said it would rain before the evening came ",
             "fr": "le jardin et la maison étaient là ce jour et elle a dit que la pluie viendrait avant le soir ",
             "de": "das haus und der garten waren an diesem tag dort und sie sagte dass es vor dem abend regnen werde "}
    model = language_id.train([t.encode() * 5 for t in known.values()], list(known))
    texts = ["".join(known.values()), "Дом и сад были там в тот день", "房子 和 花园 那天 在 那里",
             "talo ja puutarha olivat siellä sinä päivänä ja hän sanoi että sataa ennen iltaa"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.doc_id for r in language_id.keep_identified(docs, model, 0.5).collect()] == [0]
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} <= set(known)  # the best of the learnt ones


def test_memory_follows_the_slice():
    column = pa.array(["the quick brown fox " * 2500] * 400 + [None, ""])
    model = language_id.train([b"the quick brown fox", "der schnelle Fuchs läuft".encode()], ["en", "de"])
    tracemalloc.start()
    try:
        slices = text_slices(column, 1 << 20)
        _, texts = next(slices)
        assert tracemalloc.get_traced_memory()[1] < 4 << 20  # not all 20 MB of the column
        tracemalloc.reset_peak()
        model.spans(texts, unknown=True)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert texts + [t for _, more in slices for t in more] == [(t or "").encode() for t in column.to_pylist()]


def test_many_languages(spark):
    """Made-up languages, each with words of its own."""
    words = lambda k: " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}q{chr(97 + (k * 7 + i) % 26)}" for i in range(8))
    model = language_id.train([(words(k) + " ").encode() * 4 for k in range(200)], [f"l{k:03}" for k in range(200)])
    docs = spark.createDataFrame([(k, words(k)) for k in range(200)], "doc_id bigint, text string")
    assert all(r.lang_pred == f"l{r.doc_id:03}" for r in language_id.identify(docs, model).collect())


def brute_force_path(scores, penalty):
    """The best of all sequences of languages for one text."""
    from itertools import product

    worth = lambda path: sum(scores[i][k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
    return max(product(range(len(scores[0])), repeat=len(scores)), key=worth)


def test_paths_equal_brute_force():
    draw = np.random.default_rng(4)
    sizes = [5, 0, 1, 7, 3]
    scores = draw.standard_normal((sum(sizes), 3)) * 3
    first = np.cumsum([0, *sizes])
    path = language_id.best_path(scores, first, 2.0)
    for a, b in zip(first, first[1:]):
        assert a == b or tuple(path[a:b]) == brute_force_path(scores[a:b], 2.0)


def test_kept_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", "z")], "doc_id bigint, text string, kept_id string")
    kept = spark.createDataFrame([(2,), (None,)], "doc_id bigint")
    assert sorted(r.text for r in keep_documents(docs, kept).collect()) == ["b", "c"]


def test_licences_by_ordered_sentences(spark, odd_docs):
    known = {i: s for s, i in license_scan.SENTENCES.items()}
    bsd = [known[f"bsd-{x}"] for x in ("grant", "source", "binary", "names")]
    texts = [". ".join(bsd), ". ".join(bsd[:3]), ". ".join(bsd[::-1]), "Hello\nReleased under the MIT License.\nBye", None]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    assert [r.licenses for r in got.collect()] == [["BSD-3-Clause"], ["BSD-2-Clause"], [], ["MIT"], []]
    assert license_scan.scan_licenses(odd_docs).filter("size(licenses) > 0").count() == 0


def test_licences_in_common_use_and_from_both_cuts(spark):
    known = {i: s for s, i in license_scan.SENTENCES.items()}
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    cases = [
        (f"{known['mit-grant'].replace(' to any', chr(10) + 'to any')}:\n\n{known['mit-keep'].replace(' and this', chr(10) + 'and this')}.\n\n"
         "Pictures\nLicensed under CC BY 4.0\nThanks", ["CC-BY-4.0", "MIT"]),
        ("Copyright 2020 A. All rights reserved.", [license_scan.RESERVED]),
        ("All rights reserved. Licensed under the MIT License.", ["MIT"]),
        ("Released under the GNU Lesser General Public License v3.0.", ["LGPL-3.0-only"]), ("Licensed under AGPL-3.0-or-later.", ["AGPL-3.0-or-later"]),
        (gnu.format("program", "General Public License").replace("; you", ": you").replace("Foundation; ", "Foundation, either version 3 of the License, or (at your option) any later version."), ["GPL-3.0-or-later"]),
        ("Licensed under the GNU General Public License version 2.", ["GPL-2.0-only"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("This project is licensed under the ISC License.", ["ISC"]), ("Released under CC0 1.0 Universal.", ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("This program is made available under the terms of the Eclipse Public License 2.0.", ["EPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", ["CC-BY-NC-ND-3.0"]),
        ("SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: GPL-2.0-only\nint main() {}", ["GPL-2.0-only"]),
        ("MIT License\n\nCopyright 2020 A", ["MIT"]), ("# License: MIT\nx = 1", ["MIT"]),
        ("This file is licensed under the MIT license, see LICENSE.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("A mitigation was released under the bridge. The license: none.", [])]
    got = license_scan.scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")).orderBy("doc_id")
    assert [r.licenses for r in got.collect()] == [want for _, want in cases]


def test_scores_equal_brute_force(odd_docs, no_docs):
    rows = context_tree.score_documents(odd_docs, F.col("doc_id") == 1).collect()
    words = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split() + [None]
    counts = Counter(w for i, t, _, _ in ODD if i not in (None, 1) for w in words(t))
    unit = log10(sum(counts.values()) + len(counts) + 1)
    want = sorted(sum(log10(counts[w] + 1) - unit for w in words(t)) for _, t, _, _ in ODD)
    assert sorted(r.base_score for r in rows) == pytest.approx(want)
    assert all(r.score < 0 and r.train_tokens == sum(counts.values()) for r in rows)
    assert context_tree.score_documents(no_docs, F.lit(False)).count() == 0


@pytest.mark.parametrize("word_bytes", [context_tree.WORD_BYTES, 4])  # with 4, words are counted in nine ranges
def test_words_stay_behind_when_their_counts_return(spark, capsys, monkeypatch, word_bytes):
    monkeypatch.setattr(context_tree, "WORD_BYTES", word_bytes)
    texts = ["one two two three", "", " \n", "three Two four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    scored = context_tree.score_documents(docs, F.col("doc_id") == 3)
    scored.explain()
    plan = capsys.readouterr().out
    assert re.search(r"\bword_at#", plan) and not re.search(r"\bwords#", plan)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in scored.orderBy("doc_id").collect()] == [(5, 5, 7), (1, 1, 7), (1, 1, 7), (4, 3, 7)]
    blank = spark.createDataFrame([(1, ""), (2, None)], "doc_id bigint, text string")
    assert [(r.n_tokens, r.n_known) for r in context_tree.score_documents(blank, F.lit(False)).collect()] == [(1, 1)] * 2


def test_context_tree_is_a_distribution():
    keys, _ = context_tree.contexts([b"abab", b"abba"])
    every = np.unique((keys & ~context_tree.NEXT)[:, None] | np.arange(256, dtype=np.uint64))
    counts = np.bincount(np.searchsorted(every, keys), minlength=len(every))
    bits, rest, *_ = context_tree.mix_levels(every, counts, range(context_tree.DEPTH, -1, -1))
    chance = bits.astype(float).prod(axis=0)
    assert chance.reshape(-1, 256).sum(1) == pytest.approx(1, abs=1e-6) and not rest.any()


def test_context_tree_uses_long_contexts_of_any_script(spark):
    # Made up for the test: the letter after three Cyrillic ones depends on the first of them alone.
    rng = np.random.default_rng(2)
    texts = ["".join(("бжжу", "вжжы")[k] for k in rng.integers(0, 2, 400)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = context_tree.score_documents(docs, F.col("doc_id") >= 20).collect()
    keys = [context_tree.contexts([t.encode()])[0] for t in texts]
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at[:sum(map(len, keys[:20]))], minlength=len(every))
    bits = context_tree.mix_levels(every, counts, range(context_tree.DEPTH, -1, -1))[0]
    chance = dict(zip(every, bits.astype(float).prod(axis=0)))
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: sum(log10(chance[k]) for k in own) for i, own in enumerate(keys)}, rel=1e-5)
    assert all(r.bits_per_byte < 0.15 for r in rows)  # one free choice in eight bytes


def plain_context_tree(texts, query):
    """log10 probability of ``query`` after ``texts``, by one recursive tree of contexts for every run of leading bits."""
    from functools import cache
    from math import lgamma, log, pi

    depth, end = context_tree.DEPTH, bytes([context_tree.END])
    pad = lambda t: end * depth + t + end
    seen = Counter()  # (context, leading bits) -> next bits
    for text in map(pad, texts):
        for i in range(depth, len(text)):
            bits = f"{text[i]:08b}"
            for d in range(depth + 1):
                for k in range(8):
                    seen[text[i - d:i], bits[:k], bits[k]] += 1
    counts = lambda context, bits: (seen[context, bits, "0"], seen[context, bits, "1"])

    def own(context, bits):
        a, b = counts(context, bits)
        return lgamma(a + 0.5) + lgamma(b + 0.5) - log(pi) - lgamma(a + b + 1)

    longer = {}
    for context, _, _ in list(seen):
        longer.setdefault(context[1:], set()).add(context) if context else None

    @cache
    def weight(context, bits):
        if len(context) == depth:
            return own(context, bits)
        deeper = sum(weight(c, bits) for c in longer.get(context, ()))
        return np.logaddexp(own(context, bits), deeper) - log(2)

    total = 0.0
    for i in range(depth, len(pad(query))):
        text, bits = pad(query), f"{pad(query)[i]:08b}"
        for k in range(8):
            chance = None
            for d in range(depth, -1, -1):
                context = text[i - d:i]
                a, b = counts(context, bits[:k])
                estimate = ((a, b)[int(bits[k])] + 0.5) / (a + b + 1)
                stop = 1 if d == depth else np.exp(own(context, bits[:k]) - log(2) - weight(context, bits[:k]))
                chance = stop * estimate + (1 - stop) * (chance or 0)
            total += log10(chance)
    return total


def test_context_tree_equals_plain_version(spark):
    texts = ["the cat sat on the mat", "the hat", "Ünlü the cat", "", "that cat sat"]
    rows = context_tree.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), F.col("doc_id") == 4).collect()
    texts = [t.encode().lower() for t in texts]
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: plain_context_tree(texts[:4], t) for i, t in enumerate(texts)}, rel=1e-5)
