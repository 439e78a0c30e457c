"""SuperMinHash signatures: one correlated random ranking of all slots per element.

Every element visits the slots in a random order of its own and offers slot j-th
in that order the value ``j + u`` with ``u`` uniform in [0, 1). A slot keeps the
smallest offer. As one element never gives two slots the same rank, estimates
vary less than with independent minima, and a set is finished as soon as every
slot holds less than the next rank.
"""

from __future__ import annotations

import numpy as np

from pitwall.llm.words import mix

_ROUND = np.uint64(0xA0761D6478BD642F)


def signatures(elements: np.ndarray, rows: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of many sets at once.

    ``elements`` holds the distinct 64-bit hashes of all sets one after another,
    ``rows`` where each set starts (and the last ends). Returns float64 of shape
    (sets, slots); an empty set keeps infinity in every slot.
    """
    sets = len(rows) - 1
    best = np.full((sets, slots), np.inf)
    flat = best.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(rows))
    state = elements
    order = None
    for rank in range(slots):
        if not len(owner):
            break
        state = mix(state + _ROUND)
        offer = rank + (state >> np.uint64(12)).astype(np.float64) / 2.0 ** 52
        pick = rank + (mix(state ^ _ROUND) % np.uint64(slots - rank)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            every = np.arange(len(order))
            slot = order[every, pick].astype(np.int64)
            order[every, pick] = order[:, rank]
        np.minimum.at(flat, owner * slots + slot, offer)
        open_sets = best.max(axis=1) > rank + 1
        left = open_sets[owner]
        if order is None:
            owner, state, slot = owner[left], state[left], slot[left]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(owner), 1))
            order[np.arange(len(owner)), slot] = 0
        elif not left.all():
            owner, state, order = owner[left], state[left], order[left]
    return best


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for every band of equally many slots; equal slots give equal keys."""
    values = signature.view(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2]).copy()
    for i in range(values.shape[2]):
        keys = mix(keys * _ROUND + values[:, :, i])
    return keys.view(np.int64)
