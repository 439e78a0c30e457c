"""Near-duplicate embeddings: every vector queries the small-world graph of every shard of its label."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.components import connected_components
from pitwall.llm.small_world import SmallWorld
from pitwall.session import ship_package, stored

#: Vectors in one shard's graph; audited queries per shard and the share of their links that must be found.
SHARD_ROWS, AUDITED, RECALL = 1 << 16, 256, 1.0
#: Shards whose vectors query a graph in one task; more of them save building graphs again and take more memory.
ASKING_SHARDS = 2
FIRST_BEAM, QUERIES = 32, 256
#: Single-precision products this much below the limit are checked in double precision.
ROUNDING = 1e-4


def audited_beam(graph: SmallWorld, queries: np.ndarray, least: float) -> int | None:
    """The first doubled beam at which the graph finds the links that a full comparison finds.

    None if there is none before a search, whose work grows with the square of
    its beam, takes longer than comparing a query with every vector.
    """
    some = queries[np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int))]
    true = some @ graph.vectors.T >= least + ROUNDING
    beam = FIRST_BEAM
    while True:
        missed = true.copy()
        missed[graph.within(some, least - ROUNDING, beam)] = False
        if missed.sum() <= (1 - RECALL) * true.sum():
            return beam
        beam *= 2
        if beam * beam > len(graph.vectors):
            return None


def distinct_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct vector, and for every row the place of its vector among them."""
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * vectors.itemsize}").reshape(-1)
    return np.unique(whole, return_index=True, return_inverse=True)[1:]


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over the links a-b."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _shard(least: float):
    def group(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(table.num_rows, -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        vectors += 0.0  # -0.0 becomes 0.0, so that equal vectors have equal bytes.
        member, asks = table["member"].to_numpy(), table["asks"].to_numpy()
        if not member.any() or not asks.any():
            return pa.table({"id": table["id"], "n_links": np.zeros(table.num_rows, np.int64), "root": table["id"]})
        # Copies would fill each other's links in the graph, so each vector is in it once and counts as often as it occurs.
        first, place = distinct_rows(vectors)
        vectors = vectors[first]
        copies = np.bincount(place[member], minlength=len(first))
        single = vectors.astype(np.float32)
        members, asking = np.flatnonzero(copies), np.unique(place[asks])
        graph = SmallWorld(single[members])
        beam = audited_beam(graph, single[asking], least)
        links, itself, left, right = np.zeros(len(first), np.int64), np.zeros(len(first), bool), [], []
        for start in range(0, len(asking), QUERIES):
            some = asking[start:start + QUERIES]
            query, found = (graph.within(single[some], least - ROUNDING, beam) if beam else
                            np.nonzero(single[some] @ graph.vectors.T >= least - ROUNDING))
            query, found = some[query], members[found]
            other = query != found
            query, found = np.concatenate([query[other], some]), np.concatenate([found[other], some])
            exact = np.concatenate([np.einsum("cd,cd->c", vectors[query[i:i + 65536]], vectors[found[i:i + 65536]])
                                    for i in range(0, len(query), 65536)]) >= least
            query, found = query[exact], found[exact]
            np.add.at(links, query, copies[found])
            itself[query[query == found]] = True
            # A spanning forest of the links is enough to know the components.
            own = np.unique(np.concatenate([query, found]))
            top = own[roots(len(own), np.searchsorted(own, query), np.searchsorted(own, found))]
            left.append(own)
            right.append(top)
        left, right = np.concatenate(left), np.concatenate(right)
        linked = np.zeros(len(first), bool)
        linked[left] = True
        top = np.where(linked[place], first[roots(len(first), left, right)][place], np.arange(len(place)))
        # A row has no link to itself, only to its copies.
        links = np.where(asks, links[place] - (member & itself[place]), 0)
        return pa.table({"id": table["id"], "n_links": links, "root": table["id"].take(pa.array(top))})
    return group


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Columns id, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of the same label and length are linked if their cosine, in double
    precision, is at least ``least``; ``component_id`` is the smallest id that
    links lead to, the vector's own included. Null labels, null, empty and zero
    vectors and those with null or non-finite parts link with nothing. Rows that
    repeat an id count as further vectors and are answered as one row each with
    the same values. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("length", F.size("vector"))
    shards = usable.groupBy("label", "length").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    # A task holds one shard's graph and the vectors of a few shards that query it, never a whole label.
    own, block = F.col("own"), F.floor(F.col("own") / ASKING_SHARDS)
    last = F.col("shards") - 1
    role = lambda shard, asking, asks: F.struct(shard.cast("long").alias("shard"), asking.cast("long").alias("asking"), asks.alias("asks"))
    asks = F.transform(F.sequence(F.lit(0), last), lambda shard: role(shard, block, F.lit(True)))
    answers = F.transform(F.filter(F.sequence(F.lit(0), F.floor(last / ASKING_SHARDS).cast("int")), lambda other: other != block),
                          lambda other: role(own, other, F.lit(False)))
    asked = (usable.join(shards, ["label", "length"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
             .select("label", "length", "id", "vector", "own", F.explode(F.concat(asks, answers)).alias("role"))
             .select("label", "length", "role.*", "id", "vector", (own == F.col("role.shard")).alias("member")))
    kind = rows.schema["id"].dataType.simpleString()
    found = stored(asked.groupBy("label", "length", "shard", "asking").applyInArrow(_shard(least), f"id {kind}, n_links long, root {kind}"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    return (rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
