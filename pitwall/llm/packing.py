"""Packing documents into token sequences of one length, by linear grouping.

Only the number of pieces of each length decides how to pack, so the plan is made
from a histogram with at most ``capacity`` entries, however many documents there are:

1. large pieces, in descending order, fall into groups of equal cardinality, and
   every group counts with its largest length;
2. with these few sizes, linear programming finds how often each combination of
   sizes fills a sequence (columns are generated by a knapsack on the dual prices);
3. the actual pieces take the places of their group;
4. the pieces left over by rounding, and all small ones, go by descending length
   to the fullest sequence that still has room.

A plan speaks of runs: pieces of one length, numbered through the corpus, go to
sequences numbered alike. Each piece finds its run by its length and number.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch_of, lists_of, map_batches
from pitwall.session import ship_package, stored

MODEL_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
#: Pieces above this share of a sequence are grouped; smaller ones fill the gaps.
LARGE_SHARE, GROUPS = 1 / 8, 160
#: Combinations are added until the number of sequences is within this share of the optimum for the rounded sizes.
GAP = 1e-3
#: Combinations whose price is further than this below a sequence's are forgotten; they can be found again.
KEEP = 0.1

#: How this kind of tokenizer parts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a definition file, once per worker process; ids rank its merges."""
    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    # The files write each byte as a printable character: itself if it is one, else the next free one from 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def best_combinations(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, the sequence of the highest total price that holds it, as one column of counts by size."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = int(np.searchsorted(sizes, room, "right"))
        value = best[room - sizes[:fitting]] + prices[:fitting]
        top = int(value.argmax())
        best[room], last[room] = (value[top], top) if value[top] > best[room - 1] else (best[room - 1], -1)
    counts, room = np.eye(len(sizes)), capacity - sizes
    while room.any():
        top = last[room]
        taken = np.flatnonzero(top >= 0)
        np.add.at(counts, (top[taken], taken), 1)
        room = np.where(top >= 0, room - sizes[top], np.maximum(room - 1, 0))
    return counts


def combinations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of ascending sizes (one per column) and how often each is used, in fractions, so that all pieces have a place."""
    # Small products: starting threads for them would take longer than the work.
    times = lambda matrix, vector: np.einsum("rc,c->r", matrix, vector)
    columns = np.diag(capacity // sizes).astype(float)
    inverse, known = np.diag(1 / columns.diagonal()), columns.T
    # Slightly different counts keep the simplex steps from going round in circles.
    counts = counts + 1e-7 * np.arange(1, len(sizes) + 1)
    while True:
        found = best_combinations(sizes, np.maximum(inverse.sum(axis=0), 0), capacity).T
        if times(found, inverse.sum(axis=0)).max() <= 1 + GAP:
            return columns, np.maximum(times(inverse, counts), 0)
        known = np.concatenate([known[times(known, inverse.sum(axis=0)) > 1 - KEEP], found])
        while True:
            worth = times(known, inverse.sum(axis=0))
            if worth.max() <= 1 + GAP / 2:
                break
            column = known[int(worth.argmax())]
            change, amount = times(inverse, column), np.maximum(times(inverse, counts), 0)
            ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
            out = int(ratio.argmin())
            pivot = inverse[out] / change[out]
            inverse -= change[:, None] * pivot
            inverse[out] = pivot
            columns[:, out] = column


class Plan:
    """Which sequence and offset each piece gets, as runs (length, first piece, pieces per sequence, first sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences = capacity, 0
        self.left, self.placed = {k: int(n) for k, n in counts.items() if n}, defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open, self.runs = 0, []
        self._fill_combinations()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)
        self.runs.sort()

    def _put(self, length: int, each: int, first: int, many: int, used: int) -> None:
        self.runs.append((length, self.placed[length], each, first, used))
        self.placed[length] += each * many
        self.left[length] -= each * many

    def _keep(self, room: int, first: int, many: int) -> None:
        if room and many:
            self.room[room].append((first, many))
            self.open |= 1 << room

    def _fill_combinations(self) -> None:
        large = [(k, self.left[k]) for k in sorted(self.left, reverse=True) if self.capacity * LARGE_SHARE < k < self.capacity]
        total = sum(n for _, n in large)
        if not total:
            return
        share, groups, space = -(-total // GROUPS), [], 0
        for length, n in large:
            while n:
                if not space:
                    groups.append([])
                    space = share
                part = min(n, space)
                groups[-1].append([length, part])
                n, space = n - part, space - part
        # Groups that round to one length are one size.
        sizes = np.array(sorted({g[0][0] for g in groups}))
        waiting = [[run for g in groups if g[0][0] == s for run in g] for s in sizes]
        columns, amount = combinations(sizes, np.array([sum(n for _, n in w) for w in waiting]), self.capacity)
        for column, often in zip(columns.T.astype(int), np.floor(amount + 1e-6).astype(int), strict=True):
            parts = [(self.sequences, int(often), 0)] if often else []
            self.sequences += int(often)
            for size in np.repeat(np.arange(len(sizes)), column):
                parts = [p for part in parts for p in self._substitute(waiting[size], *part)]
            for first, many, used in parts:
                self._keep(self.capacity - used, first, many)

    def _substitute(self, waiting: list[list[int]], first: int, many: int, used: int):
        """One actual piece of a group for each of some equal sequences; these part where the pieces' length changes."""
        while many and waiting:
            length, n = waiting[0]
            part = min(n, many)
            self._put(length, 1, first, part, used)
            yield first, part, used + length
            first, many = first + part, many - part
            waiting[0][1] -= part
            if not waiting[0][1]:
                waiting.pop(0)
        if many:
            yield first, many, used

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            fitting = self.open >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, many = self.room[room].pop()
                if not self.room[room]:
                    self.open ^= 1 << room
            else:
                room, first, many = self.capacity, self.sequences, -(-self.left[length] // (self.capacity // length))
                self.sequences += many
            each = min(room // length, self.left[length])
            part = min(many, self.left[length] // each)
            self._put(length, each, first, part, self.capacity - room)
            self._keep(room - each * length, first, part)
            self._keep(room, first + part, many - part)

    def table(self) -> np.ndarray:
        return np.array(self.runs, np.int64).reshape(-1, 5)


def places(runs: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, from their length and their number among the pieces of that length."""
    bits = np.int64(48)
    run = runs[np.searchsorted((runs[:, 0] << bits) + runs[:, 1], (lengths << bits) + numbers, "right") - 1]
    nth = numbers - run[:, 1]
    return run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * lengths


def _cut(definition, end_id: int, capacity: int, with_ids: bool):
    def run(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encode = byte_encoder(definition.value).encode_to_numpy
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                rows, piece, start, length, number, crc, kept = [], [], [], [], [], [], []
                for row, text in enumerate(some.column("text").to_pylist()):
                    ids = np.append(encode(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append(row)
                        piece.append(i)
                        start.append(a)
                        length.append(b - a)
                        number.append(seen[b - a])
                        seen[b - a] += 1
                        crc.append(zlib.crc32(ids[a:b]))
                    if with_ids:
                        kept.append(ids)
                if rows:
                    yield batch_of(id=some.column("id").take(pa.array(rows)), piece=pa.array(piece, pa.int32()), start=start, length=length,
                                   ids_crc32=crc, part=pa.array(np.full(len(rows), part), pa.int32()), number=np.array(number, np.int64),
                                   ids=lists_of(np.concatenate(kept).astype(np.int32), np.concatenate([[0], np.cumsum(length)]))
                                   if with_ids else pa.nulls(len(rows), pa.list_(pa.int32())))
    return run


def pack_documents(documents: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Columns id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, ``ids``.

    Every whole text is encoded and followed by ``end_id``. Only documents of
    more than ``capacity`` ids are cut, so that all pieces but the first are
    full. Null and empty texts are one piece with the end id alone. Rows that
    repeat or lack an id are packed one by one; other columns are ignored.
    Sequences have no gaps between pieces.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = stored(texts.mapInArrow(_cut(spark.sparkContext.broadcast(definition), end_id, capacity, with_ids),
                                     f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, number long, ids array<int>"), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # One row for each length, so at most capacity rows reach the driver, and the plan made from them is bounded too.
    plan = Plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = spark.sparkContext.broadcast(plan.table())
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        sequence, offset = places(runs.value, batch.column("length").to_numpy(), batch.column("number").to_numpy())
        own = [c for c in batch.schema.names if c != "number"]
        return pa.RecordBatch.from_arrays([*map(batch.column, own), pa.array(sequence), pa.array(offset)], names=[*own, "sequence_id", "offset"])
    kept = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    numbered = pieces.join(before, ["length", "part"]).select(*kept, (F.col("number") + F.col("before")).alias("number"))
    types = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    placed = map_batches(numbered, place, f"{types}, sequence_id long, offset long")
    return placed.select(F.col("id").alias(id_col), *kept[1:5], "sequence_id", "offset", *kept[5:])


def sequences(packed: DataFrame) -> DataFrame:
    """Columns ``sequence_id`` and ``ids``: the full sequences, from pieces packed with their ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
