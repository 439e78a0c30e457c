"""Exact k-means on integer vectors by Shallot search.

Vectors are stored in blocks, with what each remembers between rounds: its centroid,
the second-nearest one, an upper bound on the distance to the first and a lower bound
on that to all others. A round moves the bounds by how far the centroids went. Only
where they no longer tell the nearest centroid does a vector search again: it measures
the two that it remembers, starts from the closer one and visits that centroid's
neighbours by rising distance, within a ball that shrinks as closer ones are found.
Survivors are compared by squared distance in integers, so rounding decides nothing.

Each block also stores the sums of its vectors by centroid. The next centroids come
from these columns alone, and only one row for each centroid reaches the caller.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import batch_of, lists_of, map_batches
from pitwall.session import Rewritten

SCALE, LENGTH = 1024, 64
#: Larger components count as this, so that squared distances fit 64 bits.
MOST = 1 << 27
BLOCK = 4096
#: Relative room for rounding in the bounds, which are square roots in double precision.
ROUNDING = 1e-9
STATE = {"first": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid in the same row."""
    gap = vectors - centroids
    return np.einsum("vc,vc->v", gap, gap)


def neighbours(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, the others by rising distance, and these distances."""
    apart = np.sqrt([squared(centroids, c).astype(float) for c in centroids])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def search(vectors: np.ndarray, centroids: np.ndarray, state: dict[str, np.ndarray], moved: np.ndarray) -> int:
    """Bring ``state`` up to date after the centroids moved; return how many distances were measured.

    Of equally near centroids the one with the smaller number is first.
    """
    k, first, second = len(centroids), state["first"], state["second"]
    if k == 1:
        state["upper"][:] = np.sqrt(squared(vectors, centroids))
        return len(vectors)
    order, apart = neighbours(centroids)
    state["upper"] += moved[first]
    # No other centroid came closer than the one that moved most; a vector's own does not count.
    top = int(moved.argmax())
    state["lower"] -= np.where(first == top, np.delete(moved, top).max(), moved[top])
    unsure = lambda rows: state["upper"][rows] * (1 + ROUNDING) >= np.maximum(state["lower"][rows], apart[first[rows], 0] / 2) * (1 - ROUNDING)
    rows = np.flatnonzero(unsure(slice(None)))
    near = squared(vectors[rows], centroids[first[rows]])
    measured = len(rows)
    state["upper"][rows] = np.sqrt(near)
    still = unsure(rows)
    rows, near = rows[still], near[still]
    if not len(rows):
        return measured
    mine, a, b = vectors[rows], first[rows], second[rows]
    far = squared(mine, centroids[b])
    measured += len(rows)
    swap = (far < near) | ((far == near) & (b < a))
    a, b, near, far = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, far, near), np.where(swap, near, far)
    start, radius = a.copy(), np.sqrt(near)
    other = b.copy()
    open_ = np.arange(len(rows))
    for nth in range(k - 1):
        # What is further from the start than this is further from the vector than its second-nearest.
        open_ = open_[apart[start[open_], nth] * (1 - ROUNDING) <= (radius[open_] + np.sqrt(far[open_])) * (1 + ROUNDING)]
        if not len(open_):
            break
        c = order[start[open_], nth]
        at, c = open_[c != other[open_]], c[c != other[open_]]
        new = squared(mine[at], centroids[c])
        measured += len(at)
        nearest = (new < near[at]) | ((new == near[at]) & (c < a[at]))
        next_ = ~nearest & ((new < far[at]) | ((new == far[at]) & (c < b[at])))
        up = at[nearest]
        b[up], far[up] = a[up], near[up]
        a[up], near[up] = c[nearest], new[nearest]
        b[at[next_]], far[at[next_]] = c[next_], new[next_]
    first[rows], second[rows] = a, b
    state["upper"][rows], state["lower"][rows] = np.sqrt(near), np.sqrt(far)
    return measured


def _integers(scale: int) -> Callable[[pa.RecordBatch], object]:
    def step(batch: pa.RecordBatch):
        for first in range(0, batch.num_rows, BLOCK):
            some = batch.slice(first, BLOCK)
            values = some.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = np.clip(np.floor(values * scale), -MOST, MOST).astype("<i4")
            n = some.num_rows
            start = {"first": np.zeros(n), "second": np.ones(n), "upper": np.full(n, np.inf), "lower": np.zeros(n)}
            yield batch_of(ids=lists_of(some.column("id"), np.array([0, n])), vectors=pa.array([whole.tobytes()], pa.binary()),
                           **{c: pa.array([start[c].astype(t).tobytes()], pa.binary()) for c, t in STATE.items()})
    return step


def _round(centroids: np.ndarray, moved: np.ndarray) -> Callable[[pa.RecordBatch], object]:
    k, length = centroids.shape

    def step(batch: pa.RecordBatch):
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch.column("vectors")[i].as_py(), "<i4").reshape(-1, length).astype(np.int64)
            state = {c: np.frombuffer(batch.column(c)[i].as_py(), t).copy() for c, t in STATE.items()}
            search(vectors, centroids, state, moved)
            sums = np.zeros((k, length + 1), np.int64)
            for c in np.unique(state["first"]):
                mine = vectors[state["first"] == c]
                sums[c] = [len(mine), *mine.sum(axis=0)]
            yield batch_of(ids=batch.column("ids").slice(i, 1), vectors=batch.column("vectors").slice(i, 1),
                           **{c: pa.array([v.tobytes()], pa.binary()) for c, v in state.items()},
                           sums=lists_of(sums.reshape(-1), np.array([0, sums.size])))
    return step


def _assigned(centroids: np.ndarray) -> Callable[[pa.RecordBatch], object]:
    def step(batch: pa.RecordBatch):
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch.column("vectors")[i].as_py(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            cluster = np.frombuffer(batch.column("first")[i].as_py(), np.int32)
            yield batch_of(id=batch.column("ids")[i].values, cluster=cluster, distance=squared(vectors, centroids[cluster]))
    return step


def seeded_order(id_col: Column, seed: int = 3) -> Column:
    """A random order of ids that is the same in every run."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = SCALE, length: int = LENGTH, seed: int = 3) -> DataFrame:
    """Columns id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` for every usable vector.

    Usable are vectors of ``length`` components, none null or not finite; others
    are left out. Components count as floor(``scale`` * x), up to ``MOST`` in size.
    The first centroids are the ``k`` vectors that come first in ``seeded_order``,
    fewer if there are fewer. Each round assigns all vectors to the nearest
    centroid, the smaller number if two are as near, and then moves every
    centroid that has vectors to their mean, rounded down. After the last round
    they are assigned once more. Distances are squared. Rows that repeat or lack
    an id are vectors of their own; other columns are ignored. Sums of distances
    beyond 64 bits are null.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") == length) & F.forall("vector", finite))
    kind = rows.schema["id"].dataType.simpleString()
    # The first k rows of an order: a fixed number, whatever the input.
    start = rows.orderBy(seeded_order(F.col("id"), seed), "vector").limit(k).collect()
    centroids = np.clip(np.floor(np.array([r.vector for r in start], float).reshape(-1, length) * scale), -MOST, MOST).astype(np.int64)
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    columns = f"ids array<{kind}>, vectors binary, {', '.join(f'{c} binary' for c in STATE)}"
    table, moved = Rewritten(spark, "vector-blocks"), np.zeros(len(centroids))
    blocks = table.write(map_batches(rows, _integers(scale), columns))
    for nth in range(rounds + 1):
        blocks = table.write(map_batches(blocks.select("ids", "vectors", *STATE), _round(centroids, moved), f"{columns}, sums array<long>"))
        if nth == rounds:
            break
        # One number for each component of each centroid.
        sums = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
        sums = np.array([r.value for r in sums], np.int64).reshape(len(centroids), length + 1)
        after = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)
        centroids, moved = after, np.sqrt(squared(after, centroids))
    found = map_batches(blocks.select("ids", "vectors", "first"), _assigned(centroids), f"id {kind}, cluster int, distance long")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in sums) if all(r.cluster_inertia is not None for r in sums) else None
    total = total if total is not None and total < 1 << 63 else None
    facts = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, centroids[r.cluster].tolist()) for r in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
