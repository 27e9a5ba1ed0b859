"""Hierarchical navigable small-world graph over unit vectors, in flat neighbour arrays.

Nodes are numbered by falling level, so the graph of each level covers a prefix of the
nodes and is an array of neighbour numbers, -1 where a node has fewer. Whole batches of
vectors are searched at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BUILD_WIDTH = 64
BATCH = 256


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``width`` nodes per query, best first, and their cosines; -1 where fewer were reached."""
    n_queries, all_rows = len(queries), np.arange(len(queries))
    nodes = np.full((n_queries, width), -1)
    cosines = np.full((n_queries, width), -np.inf, np.float32)
    seen = np.zeros((n_queries, len(links)), bool)
    opened = np.ones((n_queries, width), bool)
    nodes[:, 0], opened[:, 0] = entries, False
    cosines[:, 0] = (vectors[entries] * queries).sum(axis=1)
    seen[all_rows, entries] = True
    while True:
        best = np.where(opened, -np.inf, cosines).argmax(axis=1)
        rows = np.flatnonzero(~opened[all_rows, best])
        if not len(rows):
            break
        best = best[rows]
        opened[rows, best] = True
        near = links[nodes[rows, best]]
        r, c = np.nonzero((near >= 0) & ~seen[rows[:, None], near])
        seen[rows[r], near[r, c]] = True
        found = np.full(near.shape, -np.inf, np.float32)
        found[r, c] = np.einsum("ij,ij->i", vectors[near[r, c]], queries[rows[r]])
        merged = np.concatenate([cosines[rows], found], axis=1)
        top = np.argpartition(-merged, width - 1, axis=1)[:, :width]
        cosines[rows] = np.take_along_axis(merged, top, 1)
        nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], near], axis=1), top, 1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], found == -np.inf], axis=1), top, 1)
    order = np.argsort(-cosines, axis=1, kind="stable")
    cosines = np.take_along_axis(cosines, order, 1)
    return np.where(cosines > -np.inf, np.take_along_axis(nodes, order, 1), -1), cosines


def spread_out(vectors: np.ndarray, around: np.ndarray, options: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` options near each vector that are not nearer to a better option.

    Free places then go to the nearest of the others.
    """
    rows = np.arange(len(around))
    near = vectors[options]
    cosines = np.where(options >= 0, np.einsum("bcd,bd->bc", near, around), -np.inf)
    between = near @ near.transpose(0, 2, 1)
    chosen = np.full((len(around), keep), -1)
    left, shadowed = options >= 0, np.zeros(options.shape, bool)
    for place in range(keep):
        # Shadowed options rank behind all others.
        rank = np.where(left, np.where(shadowed, cosines - 4, cosines), -np.inf)
        pick = rank.argmax(axis=1)
        chosen[:, place] = np.where(left[rows, pick], options[rows, pick], -1)
        left[rows, pick] = False
        shadowed |= between[rows, pick] > cosines
    return chosen


@dataclass
class Graph:
    """Unit vectors by node, the caller's number of each node, and the links of each level from the top."""

    vectors: np.ndarray
    order: np.ndarray
    levels: list[np.ndarray]

    def entries(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """The node that a greedy descent through the first ``depth`` levels reaches."""
        at = np.zeros(len(queries), np.int64)
        for links in self.levels[:depth]:
            at = beam_search(self.vectors, links, queries, at, 4)[0][:, 0]
        return at

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Caller's numbers of the nearest vectors found for each unit query; -1 where fewer."""
        found = [np.zeros((0, width), np.int64)]
        for i in range(0, len(queries), BATCH):
            part = queries[i:i + BATCH]
            nodes, _ = beam_search(self.vectors, self.levels[-1], part, self.entries(part, len(self.levels) - 1), width)
            found.append(np.where(nodes >= 0, self.order[nodes], -1))
        return np.concatenate(found)


def build_graph(vectors: np.ndarray, seed: int = 7) -> Graph:
    """Insert all unit vectors, those of the highest levels first."""
    level = np.random.default_rng(seed).geometric(1 - 1 / LINKS, len(vectors)) - 1
    order = np.argsort(-level, kind="stable")
    graph = Graph(np.ascontiguousarray(vectors[order], np.float32), order, [])
    for height in range(int(level.max()), -1, -1):
        size = int((level >= height).sum())
        _add_level(graph, size, LINKS * 2 if height == 0 else LINKS)
    return graph


def _add_level(graph: Graph, size: int, room: int) -> None:
    vectors = graph.vectors
    links = np.full((size, room), -1)
    done = 0
    while done < size:
        new = np.arange(done, min(size, done + min(BATCH, max(done, 32))))
        batch = vectors[new]
        # Neighbours come from the graph so far and from the batch itself.
        own = batch @ batch.T
        np.fill_diagonal(own, -np.inf)
        peers = np.argsort(-own, axis=1)[:, :min(LINKS, len(new) - 1)] + done
        options = [peers, np.full((len(new), 1), -1)]
        if done:
            entries = graph.entries(batch, len(graph.levels))
            entries[entries >= done] = 0
            options.append(beam_search(vectors, links[:done], batch, entries, BUILD_WIDTH)[0])
        links[new, :LINKS] = spread_out(vectors, batch, np.concatenate(options, axis=1), LINKS)
        _link_back(vectors, links, new)
        done = new[-1] + 1
    graph.levels.append(links)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer each new node to its neighbours, which keep a well-spread choice."""
    sources = np.repeat(new, LINKS)
    targets = links[new, :LINKS].reshape(-1)
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    known = (links[targets] == sources[:, None]).any(axis=1)
    sources, targets = sources[~known], targets[~known]
    by_target = np.argsort(targets, kind="stable")
    sources, targets = sources[by_target], targets[by_target]
    nodes, firsts, counts = np.unique(targets, return_index=True, return_counts=True)
    for i in range(0, len(nodes), BATCH):
        part = slice(i, i + BATCH)
        offered = np.full((len(nodes[part]), counts[part].max()), -1)
        for row, (first, count) in enumerate(zip(firsts[part], counts[part], strict=True)):
            offered[row, :count] = sources[first:first + count]
        options = np.concatenate([links[nodes[part]], offered], axis=1)
        links[nodes[part]] = spread_out(vectors, vectors[nodes[part]], options, links.shape[1])
