"""Context-triggered piecewise hashes of texts, and how alike two of them are.

A hash of the last seven bytes ends a piece wherever its low bits are all ones, so
an edit moves only the boundaries next to it. Each piece gives one sign. How many
bits must be ones (the block size) follows the text's length, and a fingerprint
holds the signs at that size and the next, so texts up to about four times as long
as each other can be compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch_of, map_batches
from pitwall.llm.words import BYTE_CODES, mix, window_hashes
from pitwall.session import ship_package, stored

SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CONTEXT, MOST, COMMON = 7, 64, 5


def fingerprint(text: bytes) -> str:
    """``bits:signs:signs at one more bit``; equal texts have equal fingerprints."""
    codes = BYTE_CODES[np.frombuffer(text, np.uint8)]
    context = window_hashes(codes, min(CONTEXT, max(1, len(codes))))
    bits = max(0, int(np.ceil(np.log2(max(1, len(text)) / MOST))))
    trigger = lambda b: np.flatnonzero((context & np.uint64((1 << b) - 1)) == np.uint64((1 << b) - 1)) + 1
    ends = trigger(bits)
    while bits and len(ends) < MOST // 2:
        bits -= 1
        ends = trigger(bits)
    return f"{bits}:{_signs(context, ends)}:{_signs(context, trigger(bits + 1))}"


def _signs(context: np.ndarray, ends: np.ndarray) -> str:
    """One sign for each piece; the last one stands for all that is left."""
    if not len(context):
        return ""
    starts = np.concatenate([[0], ends[:MOST - 1]])
    return SIGNS[mix(np.add.reduceat(context, starts[starts < len(context)])) >> np.uint64(58)].tobytes().decode()


def likeness(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Likeness from 0 to 1 of pairs of fingerprints: 1 - edits / signs at a block size both have.

    Only insertions and deletions are counted. Signatures without a common run of
    five signs count as unrelated, and so do those without a common block size.
    """
    left, right, owner = [], [], []
    best = np.zeros(len(pairs))
    for i, (a, b) in enumerate(pairs):
        if a == b:
            best[i] = 1
            continue
        (p, *one), (q, *two) = a.split(":"), b.split(":")
        for x, y in ((x, y) for s, x in enumerate(one) for t, y in enumerate(two) if int(p) + s == int(q) + t):
            runs = {x[j:j + COMMON] for j in range(len(x) - COMMON + 1)}
            if any(y[j:j + COMMON] in runs for j in range(len(y) - COMMON + 1)):
                left.append(x)
                right.append(y)
                owner.append(i)
    if owner:
        np.maximum.at(best, owner, 2 * _common_signs(left, right) / np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]))
    return best


def _common_signs(left: list[str], right: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of each pair, 64 cells of its table at a time."""
    place = np.zeros((len(left), 256), np.uint64)
    for i, x in enumerate(left):
        for j, sign in enumerate(x.encode()):
            place[i, sign] |= np.uint64(1 << j)
    signs = np.array([list(y.encode().ljust(MOST, b"\0")) for y in right])
    state, rows = np.full(len(left), ~np.uint64(0)), np.arange(len(left))
    for j in range(MOST):
        hit = state & place[rows, signs[:, j]]
        state = (state + hit) | (state - hit)
    return np.bitwise_count(~state).astype(np.int64)


def edited(text: bytes, other: bytes) -> tuple[int, bytes]:
    """Number of code points, and the text whose last third is replaced by the start of ``other``."""
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    third = len(starts) // 3
    if not third:
        return len(starts), text
    head = np.flatnonzero((np.frombuffer(other[:4 * third + 4], np.uint8) & 0xC0) != 0x80)
    return len(starts), text[:starts[-third]] + (other[:head[third]] if len(head) > third else other)


#: Columns besides the id. The last three carry the texts at the edges of sorted parts.
FIELDS = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
          "near_edited": pa.float64(), "near_next": pa.float64(), "part": pa.int32(), "first": pa.bool_(), "text": pa.string()}
RESULT = list(FIELDS)[:-3]


def _rows(ids: pa.Array, **known) -> pa.RecordBatch:
    return batch_of(id=ids, **{name: pa.array(known[name], kind) if name in known else pa.nulls(len(ids), kind) for name, kind in FIELDS.items()})


def _compare(ids: pa.Array, texts: list[bytes], following: list[bytes], marks: list[str], next_marks: list[str]) -> pa.RecordBatch:
    changed = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    new_marks = [fingerprint(t) for _, t in changed]
    return _rows(ids, n_chars=[n for n, _ in changed], edited_sha256=[hashlib.sha256(t).hexdigest() for _, t in changed],
                 fingerprint=marks, edited_fingerprint=new_marks, near_edited=likeness(list(zip(marks, new_marks, strict=True))),
                 near_next=likeness(list(zip(marks, next_marks, strict=True))))


def _sorted_part(batches):
    """Answers for all rows of a sorted part but the last, and the first and last text for the parts beside it."""
    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, own = batch.column("id").slice(at, 256), [t.encode() for t in batch.column("text").slice(at, 256).to_pylist()]
            marks = [fingerprint(t) for t in own]
            if held is None:
                yield _rows(ids.slice(0, 1), part=[part], first=[True], text=[own[0].decode()])
            else:
                ids, own, marks = pa.concat_arrays([held[0], ids]), [held[1], *own], [held[2], *marks]
            if len(own) > 1:
                yield _compare(ids.slice(0, len(own) - 1), own[:-1], own[1:], marks[:-1], marks[1:])
            held = ids.slice(len(own) - 1, 1), own[-1], marks[-1]
    if held:
        yield _rows(held[0], part=[part], first=[False], text=[held[1].decode()])


def _across(batch: pa.RecordBatch) -> pa.RecordBatch:
    own, following = ([t.encode() for t in batch.column(c).to_pylist()] for c in ("text", "next_text"))
    return _compare(batch.column("id"), own, following, [fingerprint(t) for t in own], [fingerprint(t) for t in following])


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, with the likeness to it and to the next text.

    The next text is that of the next smaller id (of the largest after the
    smallest); the edited copy has its last third replaced by the next text's
    start. Columns: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count
    as empty; a single row is its own next; rows with equal ids follow each
    other in any order. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double, part int, first boolean, text string")
    found = stored(texts.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id")).mapInArrow(_sorted_part, schema), "fingerprints")
    heads, tails = found.where("first").select("part", "text"), found.where("not first").select("part", "id", "text")
    start = heads.agg(F.min("part")).first()[0]
    later = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    order = heads.select("part", F.coalesce(F.min("part").over(later), F.lit(start)).alias("next"))
    pairs = (tails.join(order, "part").join(heads.select(F.col("part").alias("next"), F.col("text").alias("next_text")), "next")
             .select("id", "text", "next_text"))
    return (found.where("first is null").select("id", *RESULT).union(map_batches(pairs, _across, schema).select("id", *RESULT))
            .withColumnRenamed("id", id_col))
