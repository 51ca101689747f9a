"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy for many vectors at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NONE = -np.inf
# Queries searched together; bounds the working arrays.
_TOGETHER = 256


class SmallWorld:
    """Layers of proximity graphs; each layer holds the first vectors of the one below it, so ids are the same in all."""

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48, seed: int = 0):
        rng = np.random.default_rng(seed)
        level = np.minimum(rng.geometric(1 - 1 / links, len(vectors)) - 1, 8)
        self.order = np.argsort(-level, kind="stable")
        # A last row of zeros stands for missing neighbours.
        self.x = np.vstack([vectors[self.order], np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        self.beam, self.links, self.layers = beam, links, []
        for height in range(int(level.max(initial=0)), -1, -1):
            self._grow(int((level >= height).sum()))

    def _grow(self, n: int) -> None:
        """Add a layer of the first `n` vectors below the present ones, linking them in ever larger batches."""
        none = len(self.x) - 1
        layer = np.full((none + 1, 2 * self.links), none, dtype=np.int32)
        done = 0
        while done < n:
            batch = np.arange(done, min(n, done + max(32, min(_TOGETHER, done // 2))))
            inside = self.x[batch] @ self.x[batch].T
            np.fill_diagonal(inside, _NONE)
            near = np.argsort(-inside, axis=1)[:, : self.links]
            ids, sims = batch[near], np.take_along_axis(inside, near, axis=1)
            if done:
                start = self._descend(self.x[batch])
                found, score = self._walk(self.x[batch], layer, np.where(start < done, start, 0), self.beam)
                ids, sims = np.hstack([found, ids]), np.hstack([score, sims])
            chosen = self._choose(ids, sims, self.links)
            layer[batch, : self.links] = chosen
            self._link_back(layer, np.repeat(batch, chosen.shape[1]), chosen.ravel())
            done = int(batch[-1]) + 1
        self.layers.append(layer)

    def _choose(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Per row the best neighbours that are closer to it than to one another; free places go to the closest others."""
        none = len(self.x) - 1
        order = np.argsort(-sims, axis=1)[:, : 4 * most]
        ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
        ids = np.where(np.isfinite(sims), ids, none)
        among = self.x[ids] @ self.x[ids].transpose(0, 2, 1)
        kept = np.zeros(ids.shape, dtype=bool)
        for j in range(ids.shape[1]):
            kept[:, j] = (ids[:, j] != none) & ~(kept[:, :j] & (among[:, j, :j] > sims[:, j : j + 1])).any(axis=1)
        rank = np.argsort(~kept, axis=1, kind="stable")[:, :most]
        out = np.full((len(ids), most), none, dtype=np.int32)
        out[:, : rank.shape[1]] = np.take_along_axis(ids, rank, axis=1)
        return out

    def _link_back(self, layer: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        """Let the targets link to their sources too, choosing anew among old and new neighbours."""
        none, width = len(self.x) - 1, layer.shape[1]
        real = target != none
        source, target = source[real], target[real]
        sims = np.einsum("nd,nd->n", self.x[source], self.x[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        new = np.full((len(nodes), width), none, dtype=np.int32)
        fits = place < width
        new[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        ids = np.sort(np.hstack([layer[nodes], new]), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = none
        sims = np.einsum("nkd,nd->nk", self.x[ids], self.x[nodes])
        layer[nodes] = self._choose(ids, np.where(ids == none, _NONE, sims), width)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The closest vector to each query in the lowest finished layer, found from the top down."""
        at = np.zeros(len(queries), dtype=np.int64)
        for layer in self.layers:
            at = self._walk(queries, layer, at, 4)[0][:, 0].astype(np.int64)
        return at

    def _walk(self, queries: np.ndarray, layer: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from `start`, always keeping the `beam` best vectors, until all those have been left."""
        none, n = len(self.x) - 1, len(queries)
        ids = np.full((n, beam), none, dtype=np.int32)
        sims = np.full((n, beam), _NONE, dtype=np.float32)
        left = np.ones((n, beam), dtype=bool)
        ids[:, 0], sims[:, 0], left[:, 0] = start, np.einsum("nd,nd->n", queries, self.x[start]), False
        seen = np.zeros((n, none + 1), dtype=bool)
        seen[np.arange(n), start] = seen[:, none] = True
        going, step = np.arange(n), max(2, beam // 16)
        while len(going):
            rows = going[:, None]
            pick = np.argsort(left[going], axis=1, kind="stable")[:, :step]
            fresh = ~left[rows, pick]
            left[rows, pick] = True
            near = layer[np.where(fresh, ids[rows, pick], none)].reshape(len(going), -1)
            near = np.sort(np.where(seen[rows, near], none, near), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = none
            near = near[:, (near != none).any(axis=0)]
            seen[rows, near] = True
            score = np.where(near == none, _NONE, np.matmul(self.x[near], queries[going][:, :, None])[:, :, 0])
            ids_, sims_ = np.hstack([ids[going], near]), np.hstack([sims[going], score])
            left_ = np.hstack([left[going], near == none])
            best = np.argsort(-sims_, axis=1, kind="stable")[:, :beam]
            ids[going], sims[going] = np.take_along_axis(ids_, best, axis=1), np.take_along_axis(sims_, best, axis=1)
            left[going] = np.take_along_axis(left_, best, axis=1)
            going = going[~left[going].all(axis=1)]
        return ids, sims

    def within(self, queries: np.ndarray, least: float, beam: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a cosine of at least `least`, in blocks of queries.

        A beam that is full of such vectors may have missed more of them, so it is widened until its last one is too far away.
        """
        n = len(self.x) - 1
        for at in range(0, len(queries), _TOGETHER):
            todo, width = np.arange(at, min(at + _TOGETHER, len(queries))), min(beam or self.beam, n)
            while len(todo):
                block = queries[todo].astype(np.float32)
                ids, sims = self._walk(block, self.layers[-1], self._descend(block), width)
                full = (sims[:, -1] >= least - 1e-5) & (width < n)
                row, col = np.nonzero((sims >= least - 1e-5) & ~full[:, None])
                if len(row):
                    yield todo[row], self.order[ids[row, col]]
                todo, width = todo[full], min(4 * width, n)
