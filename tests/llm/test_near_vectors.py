"""Near-duplicate embeddings against all pairs, on small invented vectors."""

import numpy as np
import pyarrow as pa

from pitwall.llm import near_vectors
from pitwall.llm.small_world import SmallWorld

SCHEMA = "vec_id long, embedding array<float>, label int, root string"


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0.05, 0.1, 0.2, 0.3)] + [centres[:1].repeat(40, 0)])
    rows = [(i, v.astype(np.float32).tolist(), i % 30 % 2, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, "x"), (901, [0.0] * 16, 0, "x"), (902, [float("nan")] * 16, 0, "x"), (903, rows[0][1], None, "x"), (904, [], 0, "x")]
    for shard_rows in (1 << 16, 50):
        got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, SCHEMA), shard_rows=shard_rows).collect()}
        exact = np.array([r[1] for r in rows], float)
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        label = np.array([r[2] for r in rows])
        linked = (exact @ exact.T >= 0.93) & (label[:, None] == label)
        np.fill_diagonal(linked, False)
        reach = linked | np.eye(len(rows), dtype=bool)
        for _ in range(8):
            reach = reach @ reach
        assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
        assert [got[i].component_id for i in range(len(rows))] == reach.argmax(axis=1).tolist()
        assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_without_vectors(spark):
    rows = [(i // 2, [1.0, i % 3 / 100], 1, "x") for i in range(12)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA), shard_rows=2).collect()
    assert len(got) == 12 and {(r.n_links, r.component_id) for r in got} == {(22, 0)}


def test_vector_with_more_copies_than_a_search_reaches(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 64)).astype(np.float32)
    vectors[rng.permutation(1000)[:600]] = vectors[0]
    same = (vectors == vectors[0]).all(axis=1)
    rows = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(rows).collect()}
    first = int(np.flatnonzero(same)[0])
    assert got == {i: (int(same.sum()) - 1, first) if same[i] else (0, i) for i in range(1000)}


def test_all_vectors_are_compared_if_the_graph_misses_links(monkeypatch):
    class Unlinked(SmallWorld):
        def __init__(self, vectors):
            super().__init__(vectors)
            for _, links in self.layers:
                links[:] = -1

    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(size=(1, 16)) + rng.normal(scale=0.01, size=(50, 16)), rng.normal(size=(50, 16))])
    yes = np.ones(100, bool)
    table = pa.table({"vector": pa.array(vectors.tolist()), "id": np.arange(100), "member": yes, "asks": yes})
    monkeypatch.setattr(near_vectors, "SmallWorld", Unlinked)
    got = near_vectors._shard(0.93)(table)
    assert got["n_links"].to_pylist() == [49] * 50 + [0] * 50
    assert len(set(got["root"].to_pylist()[:50])) == 1
