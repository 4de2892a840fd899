from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from orderflow.llm import clusters as C


def _plain(ids: list, points: np.ndarray, clusters: int, rounds: int) -> Counter:
    """All distances in every round."""
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    order = sorted(range(len(ids)), key=lambda j: (digest(ids[j]), points[j].tolist()))
    centroids = points[order[:clusters]]
    for step in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        if step < rounds:
            centroids = np.array([
                points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(len(centroids))
            ])
    own = distance.min(1)
    return Counter(
        (ids[i], int(c), int(own[i]), int(own[nearest == c].sum()), int(own.sum()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for i, c in enumerate(nearest)
    )


def test_like_measuring_everything(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (6, 4))
    points = np.concatenate([centres[rng.integers(0, 6, 400)] + rng.normal(0, 0.1, (400, 4)), np.zeros((5, 4))])
    ids = [*range(400), 1, 2, 3, 4, 4]
    rows = [(i, p.tolist()) for i, p in zip(ids, points)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1e9] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = C.cluster_vectors(vectors, clusters=9, dimensions=4)
    assert Counter(map(tuple, found.collect())) == _plain(ids, np.floor(256 * points).astype(np.int64), 9, 5)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, -0.001]), (2, [0.5, 0.0])], "vec_id bigint, embedding array<float>")
    found = C.cluster_vectors(vectors, dimensions=2).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in found) == [(1, 0, 0), (2, 0, 0)]
    assert C.cluster_vectors(vectors.limit(0), dimensions=2).collect() == []


def test_bounds_never_settle_a_wrong_cluster():
    """Centroids that move back and forth: each vector's cluster is the nearest
    centroid, whichever round measured it last."""
    rng = np.random.default_rng(3)
    points = rng.integers(-300, 300, (500, 5))
    history = rng.integers(-300, 300, (1, 8, 5))
    bounds, skipped = C.Bounds(history), 0
    state = (*bounds.measure(points)[:1], np.zeros(500, int), *bounds.measure(points)[1:])
    for _ in range(12):
        history = np.concatenate([history, [history[rng.integers(0, len(history))] + rng.integers(-9, 9, (8, 5))]])
        state = C.Bounds(history).assign(points, *state)
        assert (state[0] == C.squared_distances(points, history[-1]).argmin(1)).all()
        skipped += (state[1] < len(history) - 1).sum()
    assert skipped > 0


def test_large_components_stay_exact():
    points = np.array([[C.LARGEST - 1, 3], [5, -C.LARGEST + 1]])
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, c)) for c in points] for x in points]
    assert C.squared_distances(points, points).tolist() == expected
