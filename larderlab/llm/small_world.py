"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Searches traverse the graph in batches so that NumPy can vectorise each step across queries.
"""

from dataclasses import dataclass

import numpy as np

from larderlab.llm.batches import counts_to_offsets, expand_runs, find_run_starts

NO_NODE = -1

# Target number of vector components per search batch (batch size times dimensions).
_SEARCH_BATCH_COMPONENTS = 8192


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


@dataclass
class Graph:
    """HNSW graph sorted by descending level: node 0 is the entry point and each layer is a prefix.

    Node ``i``'s adjacency list is ``neighbours[offsets[i] : offsets[i + 1]]``: ``2 * degree`` slots
    for the bottom layer, then ``degree`` for each higher layer it belongs to. Unused slots hold
    ``NO_NODE``.
    """

    vectors: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, rng: np.random.Generator
    ) -> "Graph":
        """Build a graph from distinct, randomly ordered vectors, batching inserts by level."""
        levels = np.sort(rng.geometric(1 - 1 / degree, len(vectors)) - 1)[::-1]
        offsets = counts_to_offsets((levels + 2) * degree)
        graph = cls(vectors, offsets, np.full(offsets[-1], NO_NODE, np.int32), degree)
        for level_nodes in np.split(
            np.arange(len(vectors)), find_run_starts(levels)[1:]
        ):
            for batch in graph._batches(level_nodes[level_nodes > 0]):
                graph._insert(batch, beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam`` nearby nodes per query, unordered, and their squared distances."""
        results = [
            self._walk(b, self._descend(b, 0), 0, beam) for b in self._batches(queries)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _batches(self, items: np.ndarray) -> list[np.ndarray]:
        size = int(np.clip(_SEARCH_BATCH_COMPONENTS // self.vectors.shape[1], 8, 128))
        return [items[start : start + size] for start in range(0, len(items), size)]

    def _level(self, node: int) -> int:
        return (self.offsets[node + 1] - self.offsets[node]) // self.degree - 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into ``layer`` by greedy search of the layers above."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_layer in range(self._level(0), layer, -1):
            entry_points, _ = self._walk(queries, entry_points, upper_layer, 1)
        return entry_points

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search in one layer, expanding the nearest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances, unexpanded = np.full((2, len(queries), beam), np.inf)
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], frontier])
            query, node = active[row], frontier[row, column]
            visited[query, node] = True
            new_dists = np.full(frontier.shape, np.inf)
            new_dists[row, column] = _squared_norms(self.vectors[node] - queries[query])
            best = np.hstack([distances[active], new_dists]).argpartition(beam - 1)[
                :, :beam
            ]
            best += np.arange(len(active))[:, None] * (beam + frontier.shape[1])
            for state, new in (
                (nodes, frontier),
                (distances, new_dists),
                (unexpanded, new_dists),
            ):
                state[active] = np.hstack([state[active], new]).take(best)
            nearest = unexpanded[active].argmin(axis=1)
            has_unexpanded = np.isfinite(unexpanded[active, nearest])
            active = active[has_unexpanded]
            nearest = nearest[has_unexpanded]
            unexpanded[active, nearest] = np.inf
            frontier = self.neighbours[self._slots(nodes[active, nearest], layer)]
        return np.where(np.isfinite(distances), nodes, NO_NODE), distances

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        """Insert nodes, selecting neighbours from search results and earlier nodes in the batch."""
        vectors = self.vectors[batch]
        level = self._level(batch[0])
        prior = np.where(batch < batch[:, None], batch, NO_NODE)
        prior_dists = np.where(
            prior == NO_NODE, np.inf, _squared_norms(vectors - vectors[:, None])
        )
        entry_points = self._descend(vectors, level)
        for layer in range(level, -1, -1):
            entry_points, distances = self._walk(vectors, entry_points, layer, beam)
            nearest = np.hstack([distances, prior_dists]).argpartition(beam - 1)[
                :, :beam
            ]
            candidates = np.take_along_axis(
                np.hstack([entry_points, prior]), nearest, axis=1
            )
            selected = self._select(batch, candidates, self.degree)
            self.neighbours[self._slots(batch, layer)[:, : self.degree]] = selected
            self._link_back(batch, selected, layer)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select diverse neighbours, preferring those closer to the node than to a selected one."""
        deltas = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(deltas))
        occludes = distances[:, :, None] < 2 * (deltas @ deltas.transpose(0, 2, 1))
        rows = np.arange(len(nodes))
        occluded = candidates == NO_NODE
        pruned = np.ones_like(occluded)
        for nearest in distances.argsort().T:
            pruned[rows, nearest] = nearest_occluded = occluded[rows, nearest]
            occluded |= occludes[rows, nearest] & ~nearest_occluded[:, None]
        return np.take_along_axis(
            candidates, np.lexsort((distances, pruned))[:, :count], axis=1
        )

    def _link_back(self, batch: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse edges and reselect neighbours for nodes whose adjacency lists overflow."""
        column, row = np.nonzero(selected.T != NO_NODE)
        order = np.argsort(selected[row, column], kind="stable")
        targets, counts = np.unique(selected[row, column], return_counts=True)
        target_idx, edge_idx = expand_runs(counts)
        incoming = np.full(
            (len(targets), min(self.degree, counts.max())), NO_NODE, np.int32
        )
        within_limit = edge_idx < self.degree
        incoming[target_idx[within_limit], edge_idx[within_limit]] = batch[
            row[order][within_limit]
        ]
        slots = self._slots(targets, layer)
        candidates = -np.sort(-np.hstack([self.neighbours[slots], incoming]))
        edges = candidates[:, : slots.shape[1]]
        overflow = candidates[:, slots.shape[1]] != NO_NODE
        edges[overflow] = self._select(
            targets[overflow], candidates[overflow], slots.shape[1]
        )
        self.neighbours[slots] = edges
