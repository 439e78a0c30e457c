"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

The text is normalised by the model's own compiled character map: at each place
the longest prefix that the map knows is replaced, and the source bytes of every
normalised byte are recorded. Pieces are spans of the normalised text, so the
record projects each of them back to the original.

Merges of a byte-pair model never cross the start of a run of spaces unless the
vocabulary holds a piece that does. Such models are encoded run by run with the
library, and repeated runs are looked up; other models are encoded text by text.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from pitwall.llm.tables import batch_of, lists_of, map_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_RUNS, CACHED_RUN_LENGTH = 400_000, 64


class CharacterMap:
    """A compiled map of byte strings to replacements: a double-array trie and its strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.strings = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``text[at:]`` and its replacement; 0 if none is known."""
        found, units = (0, b""), self.units
        if not units:
            return found
        jump = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = jump(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= jump(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = (end + 1 - at, self.strings[start:self.strings.index(b"\0", start)])
        return found

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes where its source starts and ends."""
        if not self.units:
            at = np.arange(len(text) + 1)
            return text, at[:-1], at[1:]
        out, starts, ends, at = [], [], [], 0
        while at < len(text):
            size, to = self.longest(text, at)
            if not size:
                size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                out.append(text[at:at + size])
                starts += range(at, at + size)
                ends += range(at + 1, at + size + 1)
            else:
                out.append(to)
                starts += [at] * len(to)
                ends += [at + size] * len(to)
            at += size
        return b"".join(out), np.array(starts, np.int64), np.array(ends, np.int64)


class PieceEncoder:
    """Encodes texts to ids and byte spans; the ids equal the library's own for the whole text."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        if not proto.trainer_spec.byte_fallback or not self.rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("spans need a model with byte fallback and escaped spaces before words")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.plain = not self.map.units and not self.rules.remove_extra_whitespaces
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        self.by_run = (self.plain and self.rules.add_dummy_prefix and proto.trainer_spec.model_type == 2
                       and not any(p.type == kinds.USER_DEFINED or re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces))
        self.runs = {}
        self.uneven = re.compile("^ |  | $").search

    def split(self, text: str) -> list[str]:
        """The runs of spaces with the word behind them, each without its first space, which the library adds."""
        if not self.uneven(text):
            return text.split(" ") if text else []
        return [run[1:] for run in re.findall(" +[^ ]*", " " + text)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_run:
            return [np.array(i, np.int32) for i in self.library.encode(texts, num_threads=1)]
        runs = [self.split(t.replace(SPACE, " ")) for t in texts]
        if len(self.runs) > CACHED_RUNS:
            self.runs = {}
        known, long = self.runs, {}
        new = [r for r in set(itertools.chain.from_iterable(runs)) if r not in known]
        for run, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            if not run:  # a lone space at the end of a text
                ids = [self.library.piece_to_id(SPACE)]
            (known if len(run) <= CACHED_RUN_LENGTH else long)[run] = np.array(ids, np.int32).tobytes()
        look = known.__getitem__ if not long else lambda r: known.get(r) or long[r]
        return [np.frombuffer(b"".join(map(look, r)), np.int32) for r in runs]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end, in the original UTF-8 text, of what each piece stands for.

        Pieces tile the normalised text in which every space is one sign, so
        their lengths give their places in it. The space that the library puts
        before a text stands for nothing.
        """
        ends = np.cumsum(self.sizes[ids])
        starts = ends - self.sizes[ids]
        if self.plain and SPACE not in text:
            before, after = starts - self.rules.add_dummy_prefix, ends - self.rules.add_dummy_prefix
            return np.maximum(before, 0).astype(np.int32), after.astype(np.int32)
        raw = text.encode()
        normal, first, last = self.map.normalise(raw)
        signs = [(m.start(), m.end()) for m in re.finditer(SPACE.encode() + b"|.", normal, re.DOTALL)]
        space = [normal[a:b] in (b" ", SPACE.encode()) for a, b in signs]
        if self.rules.remove_extra_whitespaces:
            kept = [i for i, s in enumerate(space) if not s or (i and not space[i - 1] and not all(space[i:]))]
            signs = [signs[i] for i in kept]
        first = np.array([0] * self.rules.add_dummy_prefix + [first[a] for a, _ in signs] + [len(raw)])
        last = np.array([0] * self.rules.add_dummy_prefix + [last[b - 1] for _, b in signs])
        return first[starts].astype(np.int32), last[ends - 1].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and worker process, so that its look-ups outlive a task."""
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                  decode: bool = True) -> DataFrame:
    """Columns id, ``ids``, ``starts``, ``ends`` and, if asked for, ``decoded`` for every whole text.

    No begin or end ids and no sampling. ``text[starts[i]:ends[i]]``, in UTF-8
    bytes, is what id i stands for. Null and empty texts have no ids and decode
    to the empty text. Rows may repeat; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch):
        pieces, texts = encoder(shared.value), batch.column("text")
        for first in range(0, batch.num_rows, 256):
            part = [t or "" for t in texts.slice(first, 256).to_pylist()]
            ids = pieces.ids(part)
            spans = [pieces.spans(t, i) for t, i in zip(part, ids, strict=True)]
            at = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
            yield batch_of(id=batch.column("id").slice(first, 256), ids=lists_of(np.concatenate(ids), at),
                           starts=lists_of(np.concatenate([s for s, _ in spans]), at),
                           ends=lists_of(np.concatenate([e for _, e in spans]), at),
                           decoded=pa.array([pieces.decode(i) if decode else None for i in ids], pa.string()))

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = map_batches(texts, step, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, "
                                   "starts array<int>, ends array<int>, decoded string")
    return (out if decode else out.drop("decoded")).withColumnRenamed("id", id_col)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
