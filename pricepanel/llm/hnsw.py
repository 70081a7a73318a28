"""Hierarchical navigable small world (HNSW) graph for one shard, using inner product similarity.

Follows Malkov and Yashunin (2018). Inserts and queries are processed in batches that traverse the
graph in lockstep, so that all the work is vectorised.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Number of nodes expanded per search step; also the beam width in the upper layers.
_EXPANSION_BATCH_SIZE = 4
_LINK_BATCH_SIZE = 4
_SEARCH_BATCH_SIZE = 256
# Gather vectors in small chunks so they are still in the CPU cache when multiplied.
_GATHER_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Graph:
    """HNSW graph in which layer ``l`` contains the first ``len(layers[l])`` nodes.

    Each layer is a matrix with one row of neighbours per node. Node 0 is in every layer and is the
    entry point for all searches.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build a graph from shuffled vectors; each layer is ``1 / degree`` of the one below.

        The base layer has twice the degree, plus an edge from each node to the next. This ring
        keeps every node reachable, even if no other node selects it as a neighbour.
        """
        n_nodes = len(vectors)
        sizes = [n_nodes]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls.over(
            vectors, [np.full(shape, NO_NODE) for shape in zip(sizes, degrees)]
        )
        n_inserted = 1
        while n_inserted < n_nodes:
            # Nodes in a batch can't link to each other, so keep it small relative to the graph.
            batch_size = min(max(n_inserted // 8, 1), _SEARCH_BATCH_SIZE)
            stop = min(
                n_inserted + batch_size, *(size for size in sizes if size > n_inserted)
            )
            graph._insert(np.arange(n_inserted, stop), degree, beam_width)
            n_inserted = stop
        ring = np.roll(np.arange(n_nodes, dtype=np.int32), -1)
        return cls(
            graph.vectors, [np.column_stack([graph.layers[0], ring]), *graph.layers[1:]]
        )

    @classmethod
    def over(cls, vectors: np.ndarray, layers: list[np.ndarray]) -> "Graph":
        """Create a graph from layers, scaling the vectors uniformly to avoid float32 overflow."""
        scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
        return cls(scaled, [layer.astype(np.int32) for layer in layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, unsorted and ``NO_NODE``-padded."""
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for start in range(0, len(scaled), _SEARCH_BATCH_SIZE):
            batch = scaled[start : start + _SEARCH_BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers[1:]):
                nodes = self._walk(layer, batch, nodes, _EXPANSION_BATCH_SIZE)
            results.append(self._walk(self.layers[0], batch, nodes, beam_width))
        return np.concatenate(results)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            layer_beam_width = beam_width if in_layer else _EXPANSION_BATCH_SIZE
            nodes = self._walk(layer, self.vectors[new_nodes], nodes, layer_beam_width)
            if in_layer:
                neighbours = self._select(new_nodes, nodes, degree)
                layer[new_nodes, :degree] = neighbours
                self._link_back(layer, np.repeat(new_nodes, degree), neighbours.ravel())

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search until each query's top ``beam_width`` nodes are all expanded."""
        beam_width = max(beam_width, _EXPANSION_BATCH_SIZE)
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        # Column 0 is reserved for NO_NODE.
        visited[:, 0] = True
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        frontier = scores.copy()
        result = nodes.copy()
        while len(rows):
            candidates = np.sort(candidates, axis=1)
            flat_idx = candidates + (rows * visited.shape[1] - NO_NODE)
            unvisited = ~visited.take(flat_idx)
            unvisited[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            visited.ravel()[flat_idx] = True
            candidates = (candidates - NO_NODE) * unvisited + NO_NODE
            new_scores = self._scores(queries[rows[:, 0]], candidates)

            all_scores = np.hstack([scores, new_scores])
            top_idx = np.argpartition(all_scores, -beam_width, axis=1)[:, -beam_width:]
            top_idx += np.arange(len(rows))[:, None] * all_scores.shape[1]
            nodes = np.hstack([nodes, candidates]).take(top_idx)
            scores = all_scores.take(top_idx)
            frontier = np.hstack([frontier, new_scores]).take(top_idx)
            result[rows[:, 0]] = nodes

            active = frontier.max(axis=1) > -np.inf
            rows = rows[active]
            nodes = nodes[active]
            scores = scores[active]
            frontier = frontier[active]
            next_idx = np.argpartition(frontier, -_EXPANSION_BATCH_SIZE, axis=1)[
                :, -_EXPANSION_BATCH_SIZE:
            ]
            np.put_along_axis(frontier, next_idx, -np.inf, axis=1)
            expanded = np.take_along_axis(nodes, next_idx, axis=1)
            candidates = layer.take(expanded, axis=0)
            candidates[expanded == NO_NODE] = NO_NODE
            candidates = candidates.reshape(
                len(rows), _EXPANSION_BATCH_SIZE * layer.shape[1]
            )
        return result

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :], 1
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1]):
            pruned |= dominates[:, i] & ~pruned[:, i, None]
        selected_idx = np.argsort(pruned, axis=1, kind="stable")[:, :degree]
        return np.take_along_axis(candidates, selected_idx, axis=1)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to new nodes, pruning neighbour lists that overflow."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        new_nodes = new_nodes[order]
        targets = targets[order]
        rank_in_target = np.arange(len(targets)) - np.searchsorted(targets, targets)
        batch_ids, slots = np.divmod(rank_in_target, _LINK_BATCH_SIZE)
        for batch_id in range(batch_ids.max() + 1):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            candidates = np.full((len(nodes), _LINK_BATCH_SIZE), NO_NODE)
            candidates[rows, slots[in_batch]] = new_nodes[in_batch]
            merged = -np.sort(-np.hstack([layer[nodes], candidates]), axis=1)
            overflow = merged[:, layer.shape[1]] != NO_NODE
            layer[nodes] = merged[:, : layer.shape[1]]
            if overflow.any():
                layer[nodes[overflow]] = self._select(
                    nodes[overflow], merged[overflow], layer.shape[1]
                )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.empty((*nodes.shape, 1), np.float32)
        chunk_size = max(
            1, _GATHER_CHUNK_BYTES // (nodes.shape[1] * self.vectors[0].nbytes)
        )
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            gathered = self.vectors.take(nodes[chunk], axis=0)
            np.matmul(gathered, queries[chunk, :, None], out=products[chunk])
        return np.where(nodes == NO_NODE, np.float32(-np.inf), products[:, :, 0])
