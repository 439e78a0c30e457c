"""Token ids as compact binary segments in document order, and reading them back.

A segment holds the ids of consecutive whole documents in blocks of 128 values.
Each block is a patched frame of reference: its minimum is subtracted, the rests
are packed at the width that fits nine tenths of them, and the others go to an
exception list. A segment starts with the table of its blocks, whose running sum
of widths tells where each one starts, so a block is read without those before it.

Segment layout, little-endian: number of ids and of blocks (u4, u4); per block the
minimum (u4), the width (u1) and the number of exceptions (u1); then the packed
blocks, 16 bytes per bit of width; then places (u1) and values (u4) of all exceptions.
"""

from __future__ import annotations

import functools
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pitwall.llm.tables import batch_of, lists_of, map_batches
from pitwall.session import ship_package, stored

MODEL_FILE = "word_bpe_49k.json"
BLOCK = 128
PERCENTILE = 90
SEGMENT_IDS = 1 << 20
CACHED_WORDS = 1_000_000


def pack(ids: np.ndarray) -> bytes:
    """One segment of unsigned 32-bit values."""
    blocks = -(-len(ids) // BLOCK)
    values = np.resize(ids, 0).astype(np.uint64)
    if blocks:
        values = np.concatenate([ids, np.full(blocks * BLOCK - len(ids), ids[-1])]).astype(np.uint64).reshape(blocks, BLOCK)
    least = values.min(axis=1) if blocks else np.zeros(0, np.uint64)
    rest = values - least[:, None] if blocks else values.reshape(0, BLOCK)
    usual = np.sort(rest, axis=1)[:, BLOCK * PERCENTILE // 100 - 1]
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    outside = rest >> width[:, None].astype(np.uint64) > 0
    places = np.nonzero(outside)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * 2)])
    packed = np.zeros(starts[-1], np.uint64)
    small = np.where(outside, np.uint64(0), rest)
    for bits in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == bits)
        words = np.zeros((len(mine), 2 * int(bits)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(bits), 64)
            words[:, word] |= small[mine, i] << np.uint64(shift)
            if shift + bits > 64:
                words[:, word + 1] |= small[mine, i] >> np.uint64(64 - shift)
        packed[starts[mine][:, None] + np.arange(2 * int(bits))] = words
    return b"".join([np.array([len(ids), blocks], "<u4").tobytes(), least.astype("<u4").tobytes(), width.tobytes(),
                     outside.sum(axis=1).astype(np.uint8).tobytes(), packed.astype("<u8").tobytes(),
                     places[1].astype(np.uint8).tobytes(), rest[places].astype("<u4").tobytes()])


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first:last`` of a segment; only the blocks that hold them are read."""
    size, blocks = (int(x) for x in np.frombuffer(segment, "<u4", 2))
    last = size if last is None else min(last, size)
    first = min(first, last)
    least = np.frombuffer(segment, "<u4", blocks, 8)
    width = np.frombuffer(segment, np.uint8, blocks, 8 + 4 * blocks)
    exceptions = np.frombuffer(segment, np.uint8, blocks, 8 + 5 * blocks).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * 2)])
    patches = np.concatenate([[0], np.cumsum(exceptions)])
    data = 8 + 6 * blocks
    tail = data + 8 * int(starts[-1])
    lo, hi = first // BLOCK, max(first // BLOCK, -(-last // BLOCK))
    packed = np.frombuffer(segment, "<u8", int(starts[hi] - starts[lo]), data + 8 * int(starts[lo])).astype(np.uint64)
    out = np.zeros((hi - lo, BLOCK), np.uint64)
    for bits in np.unique(width[lo:hi]):
        if not bits:
            continue
        mine = np.flatnonzero(width[lo:hi] == bits)
        words = packed[(starts[lo + mine] - starts[lo])[:, None] + np.arange(2 * int(bits))]
        mask = np.uint64((1 << int(bits)) - 1)
        for i in range(BLOCK):
            word, shift = divmod(i * int(bits), 64)
            value = words[:, word] >> np.uint64(shift)
            if shift + bits > 64:
                value = value | words[:, word + 1] << np.uint64(64 - shift)
            out[mine, i] = value & mask
    a, b = int(patches[lo]), int(patches[hi])
    place = np.frombuffer(segment, np.uint8, b - a, tail + a)
    out[np.repeat(np.arange(hi - lo), exceptions[lo:hi]), place] = np.frombuffer(segment, "<u4", b - a, tail + int(patches[-1]) + 4 * a)
    return (out + least[lo:hi, None]).astype(np.uint32).reshape(-1)[first - lo * BLOCK:last - lo * BLOCK]


#: Chunks between Unicode white space, at which this kind of tokenizer always parts a text.
CHUNKS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+").findall
#: Signs that Python's own split takes for white space as well.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters that no normalisation joins with others, then ordinary signs.
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)").fullmatch


class WordEncoder(dict):
    """Ids of every white-space separated chunk, each looked up once.

    For a tokenizer that drops white space and merges within words, as lower-case
    word-end models do. Plain words go to its merge model directly, all else
    through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, chunk: str) -> bytes:
        plain = SIMPLE(chunk)
        if plain and all(plain.groups()):
            ids = self[plain[1].lower()] + self[plain[2]]
        elif plain and chunk != (low := chunk.lower()):
            ids = self[low]
        elif plain and "<|" not in chunk:
            ids = np.array([t.id for t in self.library.model.tokenize(self.as_bytes(chunk)[0][0])], np.uint32).tobytes()
        else:
            ids = np.array(self.library.encode(chunk, add_special_tokens=False).ids, np.uint32).tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        if "<|" in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self.__getitem__, CHUNKS(text) if any(c in text for c in SEPARATORS) else text.split())), np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and worker process, so that its look-ups outlive a task."""
    return WordEncoder(definition)

SEGMENTS = "part int, segment long, n_ids long, {docs}, sizes array<long>, content binary"


def write_tokens(documents: DataFrame, definition: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every whole text's ids, each followed by ``end_id``, in ascending id order; return the stored segments.

    The segments are rows of a table under the session's checkpoint folder:
    range part and number within it, ids, the documents' keys and lengths, and
    the binary content. Null and empty texts have the end id alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = np.array([end_id], np.uint32)

    def run(batches):
        words, part, segment = encoder(shared.value), TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def full():
            return batch_of(part=pa.array([part], pa.int32()), segment=[segment], n_ids=[size],
                            docs=lists_of(pa.concat_arrays(keys), np.array([0, len(held)])),
                            sizes=[[len(h) for h in held]], content=pa.array([pack(np.concatenate(held))], pa.binary()))
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(words.ids(text or ""), end)
                keys.append(batch.column("id").slice(i, 1))
                held.append(ids)
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield full()
                    keys, held, size, segment = [], [], 0, segment + 1
        if held:
            yield full()

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SEGMENTS.format(docs=f"docs array<{kind}>")), "tokens")


def read_tokens(segments: DataFrame, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Per document, from the stored segments: id, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it. Only the lengths per
    range part pass through one task.
    """
    before = lambda *by: Window.partitionBy(*by).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).withColumn("segment", F.col("part").cast("long"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before()), F.lit(0)).alias("base"))
    places = (segments.select("part", "segment", "n_ids").join(parts, "part")
              .select("part", "segment", (F.col("base") + F.coalesce(F.sum("n_ids").over(before("part")), F.lit(0))).alias("base")))
    kind = segments.schema["docs"].dataType.elementType.simpleString()

    def step(batch: pa.RecordBatch):
        for i in range(batch.num_rows):
            ids = unpack(batch.column("content")[i].as_py())
            sizes = batch.column("sizes")[i].values.to_numpy()
            at = np.concatenate([[0], np.cumsum(sizes)])
            yield batch_of(part=pa.array(np.full(len(sizes), batch.column("part")[i].as_py()), pa.int32()),
                           segment=np.full(len(sizes), batch.column("segment")[i].as_py()), id=batch.column("docs")[i].values,
                           within=at[:-1], n_tokens=sizes,
                           ids_crc32=np.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)], np.int64),
                           ids=lists_of(ids.astype(np.int64), at) if with_ids else pa.nulls(len(sizes), pa.list_(pa.int64())))

    rows = map_batches(segments.select("part", "segment", "docs", "sizes", "content"), step,
                       f"part int, segment long, id {kind}, within long, n_tokens long, ids_crc32 long, ids array<long>")
    rows = rows.join(places, ["part", "segment"]).select(F.col("id").alias(id_col), (F.col("base") + F.col("within")).alias("start"),
                                                         "n_tokens", "ids_crc32", "ids")
    return rows if with_ids else rows.drop("ids")
