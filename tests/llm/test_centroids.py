"""Sharded k-means against a brute-force statement of its rules."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest

from nightowl.llm.centroids import cluster_vectors, partial_distances


def brute_force(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in kept]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), names[n]) for (i, _), (d, n) in zip(kept, found))


@pytest.mark.parametrize("shards", [1, 3])
def test_clusters_equal_brute_force(spark, shards):
    pick = random.Random(9)
    rows = [(i, [pick.gauss(i % 5, 0.7) for _ in range(8)]) for i in range(300)]
    rows += rows[:20]  # repeated rows, and so ties
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] * 8), (904, [math.nan] * 8), (905, [math.inf] * 8), (906, [-2e5] * 8)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, block string").repartition(5)
    as_floats = [tuple(r) for r in table.select("vec_id", "embedding").collect()]
    got = cluster_vectors(table, clusters=7, rounds=3, dimensions=8, shards=shards)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(as_floats, 7, 3, 8)
    assert cluster_vectors(table.limit(0), clusters=7, dimensions=8).count() == 0
    assert cluster_vectors(table.limit(3), clusters=7, rounds=1, dimensions=8).count() == 3


def test_clusters_of_a_whole_table(spark, odd_dir):
    table = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).select("vec_id", "embedding")
    rows = [tuple(r) for r in table.collect() if r.vec_id is not None]
    got = [tuple(r) for r in cluster_vectors(table.where("vec_id is not null"), rounds=2).collect()]
    assert sorted(got) == brute_force(rows, 40, 2, 64)


def test_distances_are_exact_beyond_floats():
    import numpy as np

    a, b = np.array([[2**27 - 1, 3]]), np.array([[-(2**27), 0]])
    assert partial_distances(a, b).tolist() == [[(2**28 - 1) ** 2 + 9]]
