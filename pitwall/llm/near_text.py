"""Near-duplicate documents by SuperMinHash, banding, exact verification and grouping.

Two documents are linked when their sets of five-word shingles share at least
three quarters of their union. The steps are

1. one signature per document (``superminhash``) and one key per band of it;
2. documents with equal sets fall into one class, and one member stands for it;
3. every representative is compared with the smallest id that shares a band key
   with it, which joins most groups of copies with one comparison for each copy;
4. a band key whose documents are still in several groups has them compared with
   each other, in pairs of blocks of bounded size, but no two blocks of its
   largest group: their documents are joined already;
5. the links' connected components are the groups.

All comparisons take whole shingle sets. Documents meet only under a key that
both have, so a long chain of loosely similar documents costs as much as its links.

With 32 bands of 5 slots, two documents at the threshold itself share no key
with a probability of about 2 in 10,000; above it this falls quickly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.components import connected_components
from pitwall.llm.superminhash import band_keys, signatures
from pitwall.llm.tables import batch_of, complete_groups, lists_of, map_batches
from pitwall.llm.words import SPACES, Alphabet, Block, window_hashes, word_blocks
from pitwall.session import stored

WORDS = Alphabet.of(SPACES, fold_case=True)
BANDS, SLOTS_PER_BAND = 32, 5
#: Most documents compared in pairs and most compared with one other in a task's block, and most shingles of either, on average.
BLOCK_DOCUMENTS, STAR_DOCUMENTS, BLOCK_SHINGLES = 64, 512, 1 << 20


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """The distinct shingles of every row; a row with fewer words has its whole sequence as one."""
    windows = window_hashes(block.hashes, width)
    out = []
    for start, end in zip(block.rows[:-1], block.rows[1:], strict=True):
        if end - start >= width:
            out.append(np.unique(windows[start:end - width + 1]))
        else:
            out.append(window_hashes(block.hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64))
    return out


def _describe(width: int, bands: int, slots: int):
    def step(batch: pa.RecordBatch):
        for block in word_blocks(batch.column("text"), WORDS):
            sets = shingle_sets(block, width)
            rows = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
            keys = band_keys(signatures(np.concatenate(sets), rows, bands * slots), bands)
            filled = np.diff(rows) > 0
            yield batch_of(
                id=batch.column("id").slice(block.first, len(sets)), n_shingles=np.diff(rows),
                set_key=pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                bands=lists_of(keys[filled].reshape(-1), np.concatenate([[0], np.cumsum(filled * bands)])))
    return step


def _sets(width: int):
    def step(batch: pa.RecordBatch):
        for block in word_blocks(batch.column("text"), WORDS):
            sets = shingle_sets(block, width)
            kept = [batch.column(c).slice(block.first, len(sets)) for c in ("id", "stars")]
            yield batch_of(id=kept[0], stars=kept[1], shingles=pa.array([s.tobytes() for s in sets], pa.binary()))
    return step


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: which of the sets share at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        common += part @ part.T
    return (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (sizes > 0) & (sizes > 0)[:, None]


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """One link to the first member for every other member of each connected group."""
    open_, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not open_[root]:
            continue
        open_[root], front = False, np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & open_)
            open_[front] = False
            links += [(int(i), root) for i in front]
    return links


def linked_to(center: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets share at least ``percent`` of their union with the sorted set ``center``."""
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    found = center[np.minimum(np.searchsorted(center, values), len(center) - 1)] == values
    common = np.bincount(owner[found], minlength=len(sets))
    return np.flatnonzero(100 * common >= percent * (len(center) + sizes - common))


def _verify(percent: int):
    """Links within every group: of its centers with all others, or of all with each other if it has no center."""
    def run(batches):
        for table in complete_groups(batches, "group"):
            table = table.combine_chunks()
            group, center = table["group"].to_numpy(), table["center"].to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
            blobs, left, right = table["shingles"], [], []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start > 1:
                    sets = [np.frombuffer(b.as_py(), np.uint64) for b in blobs[start:end]]
                    centers = np.flatnonzero(center[start:end])
                    links = ([(a, b) for b in centers for a in linked_to(sets[b], sets, percent)] if len(centers)
                             else forest(linked_pairs(sets, percent)))
                    for a, b in links:
                        left.append(start + a)
                        right.append(start + b)
            ids = table["id"].combine_chunks()
            yield batch_of(a=ids.take(pa.array(left, pa.int64())), b=ids.take(pa.array(right, pa.int64())))
    return run


def _blocks(documents: Column, shingles: Column, most: int) -> Column:
    return F.ceil(F.greatest(documents / most, shingles / BLOCK_SHINGLES)).cast("long")


def _own(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def star_groups(candidates: DataFrame) -> DataFrame:
    """Columns ``id``, ``group`` and ``center``: every candidate beside its ``first``, which visits each block of its followers."""
    stars = stored(candidates.where("id != first").groupBy("first")
                   .agg(_blocks(F.count("*"), F.sum("n_shingles"), STAR_DOCUMENTS).alias("blocks")), "stars")
    followers = candidates.where("id != first").join(stars, "first").select("id", F.xxhash64("first", _own(F.col("blocks"))).alias("group"), F.lit(False).alias("center"))
    centers = (stars.select("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
               .select(F.col("first").alias("id"), F.xxhash64("first", "block").alias("group"), F.lit(True).alias("center")))
    return followers.union(centers)


def open_groups(candidates: DataFrame, linked: DataFrame) -> DataFrame:
    """Columns ``id``, ``group`` and ``center``: documents that share a band key but are not all joined by ``linked`` yet.

    Any two documents of such a key meet in a group unless both are in the
    key's largest component. Keys with the same documents count once.
    """
    placed = (candidates.join(linked.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "first", "n_shingles", F.coalesce("component", "id").alias("component"), F.explode("keys").alias("key")))
    parts = placed.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("id").alias("low"), F.max(F.struct("id", "first")).alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("two"))
    keys = parts.groupBy("key").agg(
        F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"), F.max(F.struct("n", "component", "shingles")).alias("top"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    # Two documents of which one is the other's first have been compared.
    unsettled = keys.where("parts > 1 and not (n = 2 and high.first = low)")
    rest = _blocks(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles"), BLOCK_DOCUMENTS)
    blocks = stored(unsettled.groupBy("n", "one", "two").agg(F.min(F.struct("key", "top", "shingles")).alias("one_key")).select("n", "one_key.*")
                    .select("key", F.col("top.component").alias("top"), _blocks(F.col("top.n"), F.col("top.shingles"), BLOCK_DOCUMENTS).alias("top_blocks"),
                            rest.alias("rest_blocks")), "open-keys")
    every = lambda name: F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
    own_top, own = _own(F.col("top_blocks")), _own(F.col("rest_blocks"))
    with_rest = F.transform(every("rest_blocks"), lambda other: F.xxhash64("key", own_top, other))
    with_top = F.transform(every("top_blocks"), lambda other: F.xxhash64("key", other, own))
    among_rest = F.transform(F.filter(every("rest_blocks"), lambda other: other != own),
                             lambda other: F.xxhash64("key", -1 - F.least(own, other), F.greatest(own, other)))
    return (placed.join(blocks, "key")
            .select("id", F.explode(F.when(F.col("component") == F.col("top"), with_rest).otherwise(F.concat(with_top, among_rest))).alias("group"),
                    F.lit(False).alias("center")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Columns id, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own id
    included; ``kept`` marks the row that carries it. Null, empty and blank
    texts have no shingles and link with nothing, not even each other. Equal
    texts are linked. Rows that repeat an id get the same answer; a null id
    gets a null ``component_id`` and is kept. Other columns are ignored.
    """
    ids = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = ids.schema["id"].dataType.simpleString()
    described = stored(map_batches(ids, _describe(width, BANDS, SLOTS_PER_BAND),
                                   f"id {id_type}, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = stored(described.where("id is not null and set_key is not null").groupBy("set_key")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    keys = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-keys")
    candidates = stored(keys.join(shared, "key").groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("first").alias("first"),
                                                                   F.collect_set("key").alias("keys")), "candidates")
    # Sets are far larger than groups, so each text learns its groups before its set is made and stored.
    stars = star_groups(candidates).groupBy("id").agg(F.collect_list(F.struct("group", "center")).alias("stars"))
    sets = stored(map_batches(ids.join(candidates.select("id").join(stars, "id", "left"), "id"), _sets(width),
                              f"id {id_type}, stars array<struct<group:long,center:boolean>>, shingles binary"), "sets")

    def links(grouped: DataFrame) -> DataFrame:
        return (grouped.select("group", "center", "id", "shingles").repartition("group").sortWithinPartitions("group")
                .mapInArrow(_verify(percent), f"a {id_type}, b {id_type}"))
    joined = connected_components(links(sets.select("id", "shingles", F.inline("stars"))), "a", "b")
    groups = connected_components(links(sets.join(open_groups(candidates, joined), "id")).union(joined), "a", "b")
    named = (classes.select("set_key", F.col("id").alias("node")).join(groups, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component")))
    return (described.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
