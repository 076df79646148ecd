"""Clustering and hard negatives against brute force, on small random vectors with odd rows."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from eventtally.llm import clusters, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, x int"


@pytest.fixture(scope="module")
def rows():
    """Loose groups, repeated rows, ties, and rows that are null, too short, or not finite."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) / 3
    out = [(k, (centres[k % 6] + rng.normal(size=8) / 9).astype(np.float32).tolist(), k % 4, "c", k) for k in range(400)]
    out += [out[7], out[20], (500, out[3][1], 1, "c", 1), (501, out[3][1], 3, None, 1)]
    return out + [(600, None, 1, "c", 1), (601, [1.0] * 7 + [None], 1, "c", 1), (602, [float("nan")] * 8, 1, "c", 1),
                  (603, [float("inf")] * 8, 1, "c", 1), (604, [0.5] * 3, 1, "c", 1), (605, [0.1] * 8, None, "c", 1)]


def whole(rows, scale, size=8):
    good = [r for r in rows if r[1] and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]
    return good, np.floor(scale * np.array([r[1] for r in good])).astype(np.int64)


def test_clusters_equal_plain_rounds(spark, rows):
    good, x = whole(rows, 1024)
    order = sorted(range(len(good)), key=lambda k: (hashlib.sha256(f"3:{good[k][0]}".encode()).hexdigest(), x[k].tolist()))
    centroids = x[order[:5]]
    for turn in range(7):
        far = np.square(x[:, None] - centroids).sum(axis=2)
        chosen = far.argmin(axis=1)
        if turn < 6:
            centroids = np.array([x[chosen == k].sum(axis=0) // max(1, (chosen == k).sum()) if (chosen == k).any() else c
                                  for k, c in enumerate(centroids)])
    got = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=5, rounds=6, size=8).collect()
    assert Counter((r.vec_id, r.cluster, r.distance) for r in got) == Counter(
        (r[0], int(k), int(d)) for r, k, d in zip(good, chosen, far.min(axis=1)))
    assert {r.inertia for r in got} == {int(far.min(axis=1).sum())}
    assert all(r.centroid == centroids[r.cluster].tolist() for r in got)


def test_clusters_of_few_or_no_vectors(spark, rows):
    few = clusters.cluster(spark.createDataFrame(rows[:2], SCHEMA), size=8).collect()
    assert sorted(r.cluster for r in few) == [0, 1] and {r.distance for r in few} == {0}
    none = clusters.cluster(spark.createDataFrame([], SCHEMA), size=8)
    assert none.collect() == [] and "centroid" in none.columns


@pytest.mark.parametrize("block", [3, 16_384])
def test_negatives_equal_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", block)
    good, x = whole(rows, 256)
    good, x = [r for r in good if r[2] is not None], x[[r[2] is not None for r in good]]
    short = (604, 1, np.array([128] * 3 + [0] * 5))  # shorter vectors count as filled up with zeros
    ids, labels = np.array([r[0] for r in good] + [short[0]]), np.array([r[2] for r in good] + [short[1]])
    x, want = np.vstack([x, short[2]]), Counter()
    for a in np.flatnonzero(ids % 50 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        same = order[(labels[order] == labels[a]) & (ids[order] != ids[a])][:3]
        for p in same:
            other = order[labels[order] != labels[a]]
            other = other[(30 * score[p] <= 100 * score[other]) & (100 * score[other] <= 90 * score[p])][:4]
            want.update((int(ids[a]), int(ids[p]), k + 1, int(ids[n]), int(score[p]), int(score[n])) for k, n in enumerate(other))
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 50 = 0", positives=3, negatives=4)
    assert Counter(map(tuple, got.collect())) == want and want


def test_negatives_of_nothing(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 1").collect() == []
