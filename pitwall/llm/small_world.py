"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy.

Every vector is in the bottom layer, one in ``DEGREE`` also in the next, and so on.
A search walks greedily through the thin upper layers and ends with a beam in the
bottom one. All queries of a batch take their steps together.
"""

from __future__ import annotations

import numpy as np

DEGREE, BUILD_BEAM, BATCH = 12, 32, 256


def _similar(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Products of each query with its own candidates; absent ones (-1) are below all others."""
    return np.where(ids >= 0, np.einsum("qcd,qd->qc", vectors[ids], queries), np.float32(-2))


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 42):
        self.vectors = vectors
        level = np.floor(np.random.default_rng(seed).exponential(size=len(vectors)) / np.log(DEGREE)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for height in range(int(level.max(initial=0)), -1, -1):
            nodes = np.flatnonzero(level >= height)
            links = np.full((len(vectors), DEGREE * (1 if height else 2)), -1, np.int32)
            self.layers.append((nodes, links))
            for start in range(0, len(nodes), BATCH):
                self._insert(nodes[:start], nodes[start:start + BATCH], links)
            self.layers[-1] = nodes, self._reachable(nodes, links)

    def _reachable(self, nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
        """One more link per vector, so that each is reached from its nearest neighbour, if need be over others next to it."""
        known = (links[links[nodes, 0]] == nodes[:, None]).any(axis=1)
        lost = nodes[~known & (links[nodes, 0] >= 0)]
        lost = lost[np.argsort(links[lost, 0], kind="stable")]
        host = links[lost, 0]
        chained = np.flatnonzero(host[1:] == host[:-1]) + 1
        host[chained] = lost[chained - 1]
        extra = np.full((len(links), 1), -1, np.int32)
        extra[host, 0] = np.where((links[host] == lost[:, None]).any(axis=1), -1, lost)
        return np.concatenate([links, extra], axis=1)

    def _insert(self, present: np.ndarray, new: np.ndarray, links: np.ndarray) -> None:
        own = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(own, -2)
        near = np.argsort(-own, axis=1)[:, :BUILD_BEAM]
        ids, likeness = new[near], np.take_along_axis(own, near, axis=1)
        if len(new) == 1:
            ids, likeness = np.full((1, 1), -1), np.full((1, 1), -2, np.float32)
        if len(present):
            found, values = self.search(self.vectors[new], BUILD_BEAM, present[0])
            ids, likeness = np.concatenate([ids, found], axis=1), np.concatenate([likeness, values], axis=1)
        links[new, :DEGREE] = self._spread(ids, likeness, DEGREE)
        source, place = np.nonzero(links[new, :DEGREE] >= 0)
        target = links[new[source], place]
        order = np.argsort(target, kind="stable")
        target, source = target[order], new[source[order]]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(touched), int(count.max(initial=0))), -1)
        offered[np.repeat(np.arange(len(touched)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for at in range(0, len(touched), BATCH):
            some = touched[at:at + BATCH]
            both = np.concatenate([links[some], offered[at:at + BATCH]], axis=1)
            links[some] = self._spread(both, _similar(self.vectors, self.vectors[some], both), links.shape[1])

    def _spread(self, ids: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
        """Neighbours to keep: near ones first, those that lie behind a kept one only if there is room."""
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :max(BUILD_BEAM, most)]
        ids, likeness = np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
        again = (ids[:, :, None] == ids[:, None, :]) & np.tri(ids.shape[1], k=-1, dtype=bool)
        likeness = np.where(again.any(axis=2), np.float32(-2), likeness)
        among = np.einsum("qid,qjd->qij", self.vectors[ids], self.vectors[ids])
        kept = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            hidden = (np.where(kept, among[:, i], -2) > likeness[:, i, None]).any(axis=1)
            kept[:, i] = ~hidden & (likeness[:, i] > -2)
        rank = np.argsort(np.where(likeness > -2, ~kept, 2), axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(likeness, rank, 1) > -2, np.take_along_axis(ids, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, entry: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of about the ``beam`` nearest vectors of each query, nearest first."""
        start = np.full((len(queries), 1), self.layers[0][0][0])
        for _, links in self.layers[:-1]:
            start = self._beam(queries, start, links, 1)[0]
        if entry is not None:
            start = np.concatenate([start, np.full((len(queries), 1), entry)], axis=1)
        return self._beam(queries, start, self.layers[-1][1], beam)

    def _beam(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows[:, None], start] = True
        ids = np.full((len(queries), beam + start.shape[1]), -1)
        ids[:, :start.shape[1]] = start
        likeness = _similar(self.vectors, queries, ids)
        likeness[:, 1:start.shape[1]][start[:, 1:] == start[:, :1]] = -2
        done = ids < 0
        active = rows
        while len(active):
            open_ = np.where(done[active], np.float32(-3), likeness[active])
            best = open_.argmax(axis=1)
            going = open_[np.arange(len(active)), best] > -2
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            near = links[ids[active, best]]
            fresh = (near >= 0) & ~seen[active[:, None], near]
            near = np.where(fresh, near, -1)
            line, column = np.nonzero(fresh)
            seen[active[line], near[line, column]] = True
            values = np.full(near.shape, -2, np.float32)
            values[line, column] = np.einsum("cd,cd->c", self.vectors[near[line, column]], queries[active[line]])
            every = np.concatenate([likeness[active], values], axis=1)
            top = np.argpartition(-every, beam - 1, axis=1)[:, :beam] if beam < every.shape[1] else np.arange(every.shape[1])[None, :].repeat(len(active), 0)
            width = top.shape[1]
            ids[active, :width] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), top, 1)
            done[active, :width] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), top, 1)
            likeness[active, :width] = np.take_along_axis(every, top, 1)
            ids[active, width:], likeness[active, width:], done[active, width:] = -1, -2, True
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)

    def within(self, queries: np.ndarray, least: float, beam: int, slack: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) with a product of ``least`` or more: the beam's, and all that lead on from them."""
        ids, likeness = self.search(queries, beam)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        line, column = np.nonzero(likeness > -2)
        seen[line, ids[line, column]] = True
        value = likeness[line, column]
        node = ids[line, column]
        links, found = self.layers[-1][1], []
        while len(line):
            found.append((line[value >= least], node[value >= least]))
            close = value >= least - slack
            line, node = np.repeat(line[close], links.shape[1]), links[node[close]].reshape(-1)
            fresh = np.flatnonzero(node >= 0)
            fresh = fresh[~seen[line[fresh], node[fresh]]]
            pair = np.unique(line[fresh] * len(self.vectors) + node[fresh])
            line, node = np.divmod(pair, len(self.vectors))
            seen[line, node] = True
            value = np.concatenate([np.zeros(0, np.float32)] + [np.einsum("cd,cd->c", self.vectors[node[i:i + 65536]], queries[line[i:i + 65536]])
                                                               for i in range(0, len(node), 65536)])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))
