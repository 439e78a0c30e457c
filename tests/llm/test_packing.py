"""Packed token sequences against the tokenizer library, and the plan against a piece-by-piece packer."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing, pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def best_fit(counts, capacity):
    """Number of sequences that best-fit decreasing needs, one piece after the other."""
    room, used = Counter(), 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = next((r for r in range(length, capacity) if room[r]), None)
            used += fit is None
            if fit is not None:
                room[fit] -= 1
            room[(fit or capacity) - length] += 1
    return used


def check_places(counts, plan):
    """Every piece has one place; pieces of a sequence follow each other from 0 without gaps."""
    lengths = np.repeat(np.array(list(counts), np.int64), list(counts.values()))
    numbers = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = packing.places(plan.table(), lengths, numbers)
    order = np.lexsort((offset, sequence))
    sequence, offset, end = sequence[order], offset[order], (offset + lengths)[order]
    new = np.append(True, np.diff(sequence) > 0)
    assert (offset == np.where(new, 0, np.roll(end, 1))).all() and end.max() <= plan.capacity
    assert new.sum() == plan.sequences


@pytest.mark.parametrize("kind", ["even", "large", "small", "few", "full", "one"])
def test_plan_is_whole_and_tight(kind):
    rng = np.random.default_rng(3)
    lengths = {"even": rng.integers(1, 1025, 5000), "large": rng.integers(150, 600, 5000), "small": rng.integers(1, 60, 5000),
               "few": rng.integers(100, 900, 30), "full": np.full(50, 1024), "one": np.array([5])}[kind]
    counts = dict(Counter(lengths.tolist()))
    plan = packing.Plan(counts)
    check_places(counts, plan)
    assert plan.sequences <= 1.01 * best_fit(counts, 1024) + 1


def test_plan_does_not_grow_with_the_pieces():
    counts = {length: 40 + length % 7 for length in range(1, 1025)}
    many = packing.Plan({k: 100_000 * n for k, n in counts.items()})
    assert len(many.runs) < 5000
    assert many.sequences * 1024 < 1.01 * sum(100_000 * k * n for k, n in counts.items())


@pytest.mark.parametrize("capacity", [16, 1024])
def test_sequences_hold_the_library_ids(odd_documents, capacity):
    library = Tokenizer.from_file(os.path.join(FOLDER, packing.MODEL_FILE))
    definition = pieces.read_model(name=packing.MODEL_FILE).decode()
    packed = packing.pack_documents(odd_documents, definition, capacity, with_ids=True)
    rows = packed.collect()
    want = Counter()
    for r in odd_documents.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % capacity + 1
        edges = [0, *range(first, len(ids) + 1, capacity)]
        want.update((r.doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, whole.values())) == sum(r.length for r in rows) and max(map(len, whole.values())) <= capacity


def test_unusual_texts_are_encoded_like_the_library():
    library = Tokenizer.from_file(os.path.join(FOLDER, packing.MODEL_FILE))
    encoder = packing.byte_encoder(pieces.read_model(name=packing.MODEL_FILE).decode())
    for text in ["<|endoftext|> a<|endoftext|>", "it's  \n\n  x\t", "\x1c\x85\xa0é日本語😀", " " * 5000, "ab" * 5000, "1,234.5"]:
        assert encoder.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


def test_no_documents(no_documents):
    assert packing.pack_documents(no_documents, pieces.read_model(name=packing.MODEL_FILE).decode()).count() == 0
