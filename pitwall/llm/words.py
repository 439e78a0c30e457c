"""Word splitting and hashing over whole Arrow text columns, without a Python loop per word.

Texts are read as UTF-8 bytes. A word is a longest run of word bytes; every
break class used here consists of ASCII bytes, so characters are never cut.
Equal words get equal 64-bit hashes in every process, whatever the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = bytes([*range(0x09, 0x0E), 0x20])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    is_word: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, breaks: bytes, fold_case: bool) -> Alphabet:
        is_word = np.ones(256, dtype=bool)
        codes = BYTE_CODES.copy()
        if fold_case:
            codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        is_word[np.frombuffer(breaks, np.uint8)] = False
        return cls(is_word, codes)


@dataclass
class Block:
    """The words of some consecutive rows: row i has words ``rows[i]:rows[i + 1]``."""

    first: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; nulls read as empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_blocks(column: pa.Array, alphabet: Alphabet, block_bytes: int = 1 << 20) -> Iterator[Block]:
    """Words of a text column, in runs of whole rows of about ``block_bytes`` (one row at least)."""
    offsets, data = text_buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield _split(row, offsets[row:last + 1] - offsets[row], data[offsets[row]:offsets[last]], alphabet)
        row = last


def _split(first: int, offsets: np.ndarray, data: np.ndarray, alphabet: Alphabet) -> Block:
    inside = alphabet.is_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    lengths = ends - starts
    if len(starts):
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        terms = alphabet.codes[data[inside]] * powers(0x100000001B3, int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(terms, at))
    else:
        hashes = np.zeros(0, np.uint64)
    return Block(first, np.searchsorted(starts, offsets), starts, ends, hashes, data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by doubling; one value per possible start."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    power, span, factor = hashes, 1, int(_STEP)
    rest = width
    while rest:
        if rest & 1:
            part = power[covered:]
            if total is None:
                total = part
            else:
                size = min(len(total), len(part))
                total = total[:size] + part[:size] * np.uint64(pow(int(_STEP), covered, 1 << 64))
            covered += span
        rest >>= 1
        if rest:
            power = power[:-span] + power[span:] * np.uint64(factor)
            span, factor = span * 2, factor * factor % (1 << 64)
    return mix(total[:len(hashes) - width + 1])


def fitting_starts(rows: np.ndarray, width: int) -> np.ndarray:
    """For each word start of a block: does a window of ``width`` words stay within its row?"""
    return np.repeat(rows[1:], np.diff(rows)) - np.arange(rows[0], rows[-1]) >= width
