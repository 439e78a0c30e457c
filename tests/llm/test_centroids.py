"""K-means by bounds against a plain loop over all vectors and centroids, in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from pitwall.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, id int"


def plain_clusters(rows, k, rounds, length):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in first[:k]]
    far = lambda v, m: sum((a - b) ** 2 for a, b in zip(v, m, strict=True))
    assign = lambda: [min(range(len(means)), key=lambda c: (far(v, means[c]), c)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for c in range(len(means)):
            mine = [v for (_, v), a in zip(kept, own, strict=True) if a == c]
            means[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)] if mine else means[c]
    own = assign()
    distance = [far(v, means[a]) for (_, v), a in zip(kept, own, strict=True)]
    inertia = {c: sum(d for d, a in zip(distance, own, strict=True) if a == c) for c in own}
    return [(i, a, d, inertia[a], sum(distance), means[a]) for (i, _), a, d in zip(kept, own, distance, strict=True)]


@pytest.mark.parametrize(("k", "parts"), [(8, 4), (5, 1), (1, 1)])
def test_clusters_equal_a_plain_loop(spark, monkeypatch, k, parts):
    monkeypatch.setattr(centroids, "BLOCK", 37)
    rng = np.random.default_rng(k)
    rows = [(i, (rng.normal(size=6) + i % 5).tolist()) for i in range(300)]
    # Ties and repeats: vectors on a coarse grid, equal vectors, a repeated and a missing id.
    rows += [(i, [float(i % 3), float(i % 2), 0.0, 0.0, 0.0, 0.0]) for i in range(300, 360)] + [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1])]
    odd = [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (904, [float("nan")] * 6), (905, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(parts)
    got = centroids.cluster_vectors(table, k=k, rounds=4, length=6)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_clusters(rows + odd, k, 4, 6), key=str)


def test_fewer_vectors_than_centroids_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 2.0], "x", 1), (2, [1e300, -1e300], "x", 1)], SCHEMA)
    assert {(r.cluster, r.distance) for r in centroids.cluster_vectors(table, length=2).collect()} == {(0, 0), (1, 0)}
    assert centroids.cluster_vectors(table.where("vec_id > 5"), length=2).count() == 0


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(1)
    middle = rng.integers(-9000, 9000, (40, 16))
    vectors = np.repeat(middle, 100, axis=0) + rng.integers(-300, 300, (4000, 16))
    state = {"first": np.zeros(4000, np.int32), "second": np.ones(4000, np.int32), "upper": np.full(4000, np.inf), "lower": np.zeros(4000)}
    centroids.search(vectors, middle, state, np.zeros(40))
    assert (state["first"] == np.repeat(np.arange(40), 100)).all()
    step = rng.integers(-20, 20, middle.shape)
    assert centroids.search(vectors, middle + step, state, np.sqrt((step ** 2).sum(axis=1))) < 40 * 4000 / 20
    assert (state["first"] == np.repeat(np.arange(40), 100)).all()
