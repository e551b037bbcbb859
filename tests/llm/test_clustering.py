"""Clustering against plain k-means in Python integers, on small made-up rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from lookout.llm import clustering

EMBEDDINGS = "vec_id long, embedding array<float>, label int, vector string, cluster string"


def plain(rows: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple]:
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, found in members.items():
            centroids[n] = [sum(column) // len(found) for column in zip(*found)]
    final = {i: nearest(v) for i, v in vectors.items()}
    inertia = {n: sum(d for d, m in final.values() if m == n) for n in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in final.items()}


def test_clusters_equal_plain_kmeans(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 64))
    made = [(middles[i % 6] + rng.normal(size=64) * (0.1 + i % 3)).astype("f4").tolist() for i in range(400)]
    made += [made[0]] * 5 + [[0.0] * 64, [3000.0] * 64, [-0.001] * 64]
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1e30] * 64]
    table = [(i, v, None, "v", "c") for i, v in enumerate(made + odd)]
    frame = spark.createDataFrame(table, EMBEDDINGS).repartition(5)
    for k, rounds in ((7, 5), (40, 3), (1, 1)):
        found = {r[0]: tuple(r)[1:] for r in clustering.cluster_vectors(frame, k, rounds).collect()}
        assert found == plain(dict(enumerate(made)), k, rounds)


def test_large_components_few_and_repeated_rows(spark):
    rows = [(i, [x] * 64, 1, "v", "c") for i, x in enumerate([400000.0, -400000.0, 300000.5])]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, EMBEDDINGS), 5, 2).collect()
    assert sorted(r.distance for r in found) == [0, 0, 0] and len({r.cluster for r in found}) == 3
    repeated = spark.createDataFrame([rows[0]] * 3 + [(None, *rows[1][1:])], EMBEDDINGS)
    assert clustering.cluster_vectors(repeated, 2, 2).count() == 4
    assert clustering.cluster_vectors(spark.createDataFrame([], EMBEDDINGS)).count() == 0


def test_bounds_hold_for_every_point_of_a_sphere():
    rng = np.random.default_rng(5)
    for _ in range(50):
        old = rng.integers(-50, 50, (4, 3))
        new = old + rng.integers(-9, 9, (4, 3))
        radius = rng.uniform(0, 60, 4)
        loose = clustering.loosening(old, new, radius)
        points = rng.normal(size=(500, 3))
        points *= (rng.uniform(0, 1, 500) ** 0.3 / np.linalg.norm(points, axis=1))[:, None]
        for i in range(4):
            at = old[i] + points * radius[i]
            for j in set(range(4)) - {i}:
                nearer = np.linalg.norm(at - old[j], axis=1) - np.linalg.norm(at - new[j], axis=1)
                assert nearer.max() <= loose[i]
        assert (loose <= np.linalg.norm(new - old, axis=1).max() + 1e-6).all()
