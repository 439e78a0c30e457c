"""Repeated passages: every phrase of a document is looked up among all phrases of the corpus.

Phrases (runs of ``width`` words) are indexed in blocks by hash range. Each one
that also starts somewhere else is marked, and neighbouring marks are merged into
stretches. Documents are not parsed into longest matches: a phrase that crosses
from one match into the next would be lost there, while here it is looked up like
any other.

A document cannot visit every reference block in person. Documents are dealt into
groups; a group sends each block the distinct phrase hashes in its range and gets
one bit back for each. A phrase found in a third of all documents therefore
reaches its block once per group, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import SPACES, Alphabet, Block, fitting_starts, mix, window_hashes, word_blocks
from pitwall.session import ship_package

WORDS = Alphabet.of(SPACES, fold_case=False)
#: Bytes of a phrase's two hashes that are compared, after the leading bits that its block already tells. Together they are
#: 72 bits or more: among 5 billion phrases, well under one pair of different ones is expected to look equal.
SENT_BYTES, SENT_CHECK_BYTES = 7, 2
#: Most text of a group of documents, and of the phrases' own text behind a reference block, on average: what a task holds at once.
GROUP_BYTES = 16 << 20


def _in_order(table: pa.Table) -> pa.Table:
    """The same order of rows whenever a group is read, also after a lost executor."""
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")])).combine_chunks()


def _phrases(table: pa.Table, width: int) -> tuple[list[Block], list[np.ndarray], np.ndarray, np.ndarray]:
    """Word blocks of a group, which of their words start a phrase, and both hashes of all phrases in text order."""
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    blocks = list(word_blocks(text, WORDS))
    starts = [fitting_starts(b.rows, width) for b in blocks]
    fits = [s[:max(0, len(s) - width + 1)] for s in starts]
    hashes = [window_hashes(b.hashes, width)[f] for b, f in zip(blocks, fits, strict=True)]
    checks = [(window_hashes(mix(b.hashes), width)[f] >> np.uint64(64 - 8 * SENT_CHECK_BYTES)).astype(np.uint16) for b, f in zip(blocks, fits, strict=True)]
    return blocks, starts, np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.uint16), *checks])


def _sorted(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of phrases by both hashes, and where in that order a new phrase begins."""
    order = np.lexsort((checks, hashes))
    hashes, checks = hashes[order], checks[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    return order, new


def pack_phrases(rest: np.ndarray) -> bytes:
    """Sorted rows of hash bytes, of which the first ones travel as how many rows begin with each value: a one per row, a zero after each value."""
    lead = lead_bytes(len(rest))
    first = np.zeros(len(rest), np.int64)
    for column in rest[:, :lead].T:
        first = first << 8 | column
    marks = np.zeros(len(rest) + 256 ** lead, bool)
    marks[first + np.arange(len(rest))] = True
    return np.packbits(marks).tobytes() + rest[:, lead:].tobytes()


def unpack_phrases(sent: bytes, count: int) -> np.ndarray:
    """The rows that ``pack_phrases`` was given."""
    lead = lead_bytes(count)
    marks = np.unpackbits(np.frombuffer(sent, np.uint8, -(-(count + 256 ** lead) // 8)), count=count + 256 ** lead)
    first = np.flatnonzero(marks) - np.arange(count)
    rest = np.frombuffer(sent, np.uint8, offset=-(-len(marks) // 8)).reshape(count, -1)
    return np.concatenate([first.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - lead:], rest], axis=1)


def lead_bytes(count: int) -> int:
    """How many leading bytes of ``count`` sorted rows take less room as marks."""
    return next(lead for lead in range(SENT_BYTES) if 256 ** (lead + 1) >= 8 * count)


def _send(width: int, bits: int):
    def group(table: pa.Table) -> pa.Table:
        phrases, checks = _phrases(_in_order(table), width)[2:]
        order, new = _sorted(phrases, checks)
        phrases, checks = phrases[order[new]], checks[order[new]]
        bounds = np.searchsorted(phrases >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits else np.array([0, len(phrases)])
        rest = (phrases << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
        rest = np.concatenate([rest, checks.astype(">u2").view(np.uint8).reshape(-1, SENT_CHECK_BYTES)], axis=1)
        filled = np.flatnonzero(np.diff(bounds))
        return pa.table({"part": pa.array(np.full(len(filled), table["part"][0].as_py()), pa.int64()),
                         "block": pa.array(filled, pa.int64()), "n": pa.array(np.diff(bounds)[filled], pa.int64()),
                         "phrases": pa.array([pack_phrases(rest[bounds[i]:bounds[i + 1]]) for i in filled], pa.binary())})
    return group


def _look_up(table: pa.Table) -> pa.Table:
    """One reference block: which phrases of each group does another group have too?"""
    counts = table["n"].to_pylist()
    sent = [unpack_phrases(x.as_py(), n) for x, n in zip(table["phrases"], counts, strict=True)]
    wide = np.zeros((sum(counts), 8), np.uint8)
    sent = np.concatenate(sent)
    wide[:, :SENT_BYTES] = sent[:, :SENT_BYTES]
    checks = np.ascontiguousarray(sent[:, SENT_BYTES:]).view(">u2").reshape(-1).astype(np.uint16)
    order, new = _sorted(wide.view(">u8").reshape(-1).astype(np.uint64), checks)
    equal = ~new[1:]
    found = np.zeros(len(order), bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    parts = np.split(found, np.cumsum(counts)[:-1])
    return pa.table({"part": table["part"], "block": table["block"], "n": pa.array(counts, pa.int64()),
                     "found": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})


def stretches(repeated: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every repeated stretch, from a mark at each word that starts a repeated phrase."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    return change[::2], change[1::2] + width - 1


def _cut(width: int):
    def group(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        blocks, starts, phrases, checks = _phrases(texts, width)
        order, new = _sorted(phrases, checks)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        count = np.bincount(place)
        elsewhere = [np.zeros(0, bool)]
        for i in np.argsort(answers["block"].to_numpy()):
            bits = np.frombuffer(answers["found"][int(i)].as_py(), np.uint8)
            elsewhere.append(np.unpackbits(bits, count=answers["n"][int(i)].as_py()).astype(bool))
        repeated = ((count > 1) | np.concatenate(elsewhere))[place]
        done, words, removed, kept = 0, [], [], []
        for block, start in zip(blocks, starts, strict=True):
            marks = np.zeros(len(block.starts), bool)
            size = int(start.sum())
            marks[start] = repeated[done:done + size]
            done += size
            first, end = stretches(marks, width)
            depth = np.zeros(len(marks) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, end, -1)
            gone = np.cumsum(depth[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            words.append(np.diff(block.rows))
            removed.append(np.diff(total[block.rows]))
            kept.append(join_words(block, ~gone))
        none = [np.zeros(0, np.int64)]
        return pa.table({"id": texts["id"], "n_words": np.concatenate(none + words), "n_removed": np.concatenate(none + removed),
                         "kept_text": pa.chunked_array(kept, pa.string())})
    return group


def join_words(block: Block, keep: np.ndarray) -> pa.Array:
    """The kept words of every row, joined by one space."""
    rows = np.concatenate([[0], np.cumsum(keep)])[block.rows]
    starts, ends = block.starts[keep], block.ends[keep]
    spaced = np.ones(len(starts), np.int64)
    spaced[rows[1:][np.diff(rows) > 0] - 1] = 0
    data = np.append(block.data, np.uint8(0x20))
    data[ends[spaced > 0]] = 0x20
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends + spaced] -= 1
    size = np.concatenate([[0], np.cumsum(ends - starts + spaced)])
    out = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(size[rows].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def task_sizes(text_bytes: int, partitions: int) -> tuple[int, int]:
    """Groups of documents, and bits that tell a phrase's block: enough for all tasks, and more as the text grows."""
    needed = -(-text_bytes // GROUP_BYTES)
    return max(2 * partitions, needed), max(partitions.bit_length() - 1, (needed - 1).bit_length() if needed else 0, 0)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Columns id, ``n_words``, ``n_removed`` and ``kept_text``: whole texts without repeated passages.

    A word goes if a run of ``width`` words that covers it also starts anywhere
    else, in the same text or another; all runs are judged on the given texts,
    so every copy of a passage goes. Null, empty and blank texts have no words
    and stay empty. Rows that repeat an id are judged one by one, like any
    other rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups, bits = task_sizes(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id", F.length("text")), F.lit(groups)))
    id_type = texts.schema["id"].dataType.simpleString()
    sent = texts.groupBy("part").applyInArrow(_send(width, bits), "part long, block long, n long, phrases binary")
    answers = sent.groupBy("block").applyInArrow(_look_up, "part long, block long, n long, found binary")
    cut = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _cut(width), f"id {id_type}, n_words long, n_removed long, kept_text string")
    return cut.withColumnRenamed("id", id_col)
