"""Whitening and clustering of embeddings against brute force, on odd and empty tables."""

import hashlib
from collections import defaultdict
from math import floor, inf, nan

import numpy as np
import pytest

from chatlens.llm.centroids import cluster
from chatlens.llm.whitening import principal_axes, whiten

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def made_up_vectors(length, number=300):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(
        (random.standard_normal((number, length)) * np.linspace(1, 3, length) + random.integers(-2, 3, (number, 1))).astype(np.float32))]
    odd = [None, [], [1.0] * (length + 1), [nan] + [1.0] * (length - 1), [inf] * length, [None] + [1.0] * (length - 1), [1e30] * length]
    return rows + rows[:40] + [(900 + i, v, None) for i, v in enumerate(odd)] + [(1000 + i, rows[7][1], "copy") for i in range(50)] + [(None, rows[3][1], "x")]


def whole(rows, length, scale):
    usable = [(i, v) for i, v, _ in rows if v and len(v) == length and all(x is not None and abs(x) < 1e18 for x in v)]
    return [(i, tuple(floor(scale * x) for x in v)) for i, v in usable]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(6), SCHEMA).repartition(5)


def test_axes_are_eigenvectors():
    random = np.random.default_rng(2)
    for length in (1, 2, 7, 40):
        sample = random.standard_normal((3 * length, length))
        matrix = sample.T @ sample
        values, axes = principal_axes(matrix)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=1e-10)
        assert np.allclose(matrix @ axes, axes * values, atol=1e-11 * values[0])
    values, axes = principal_axes(np.diag([2.0, 5.0, 2.0, 0.0, 0.0]))
    assert np.allclose(values, [5, 2, 2, 0, 0]) and np.allclose(axes.T @ axes, np.eye(5))


def test_whitening_equals_brute_force(vectors):
    rows = whole(made_up_vectors(6), 6, 256)
    distinct = np.array(sorted({x for _, x in rows}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = vectors.transform(whiten).collect()
    assert len(got) == 4 * len(rows)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    white = defaultdict(set)
    for r in got:
        white[r.vec_id, r.component].add((r.deviation, round(abs(r.whitened), 6), round(r.explained, 9)))
    for i, x in rows:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for k in range(1, 5):
            want = abs((np.array(x) - sums / n) @ axes[:, -k]) / values[-k] ** 0.5
            (found, value, share), = white[i, k]
            assert found == deviation and abs(value - want) < 1e-5 and abs(share - values[-k] / values.sum()) < 1e-8


def test_whitening_of_few_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in whiten(one).sort("vec_id", "component").collect()] == [
        (1, 1, 1, 0, None, 0.0), (1, 2, 1, 0, None, 0.0), (2, 1, 1, 0, None, 0.0), (2, 2, 1, 0, None, 0.0)]
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0


def lloyd(rows, number, rounds):
    """Plain Lloyd over (vec_id, whole numbers)."""
    order = sorted(rows, key=lambda r: hashlib.sha256(f"1:{'null' if r[0] is None else r[0]}".encode()).hexdigest())
    centres = [x for _, x in order[:number]]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for step in range(rounds + 1):
        near = [min((apart(x, c), k) for k, c in enumerate(centres)) for _, x in rows]
        if step < rounds:
            for k in range(len(centres)):
                own = [x for (_, x), (_, c) in zip(rows, near) if c == k]
                centres[k] = tuple(sum(col) // len(own) for col in zip(*own)) if own else centres[k]
    totals = defaultdict(int)
    for distance, k in near:
        totals[k] += distance
    return sorted(((i, k, d, totals[k], sum(totals.values()), centres[k]) for (i, _), (d, k) in zip(rows, near)), key=str)


@pytest.mark.parametrize("length", [6, 70])  # one block of columns, and three
def test_clusters_equal_plain_lloyd(spark, length):
    rows = made_up_vectors(length, 120)
    got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    assert sorted(((*r[:5], tuple(r.centroid)) for r in got), key=str) == lloyd(whole(rows, length, 64), 16, 3)


def test_clusters_of_few_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], ""), (3, [-1.0, 0.0], "")], SCHEMA)
    assert sorted(tuple(r)[:3] for r in cluster(few, 2).collect()) == [r[:3] for r in lloyd([(1, (32, 32)), (2, (32, 32)), (3, (-64, 0))], 16, 3)]
    assert cluster(few, 3).count() == cluster(spark.createDataFrame([], SCHEMA), 2).count() == 0
