"""A per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, TPAMI 2020).

Nodes are numbered from the highest level down, so each layer holds a prefix of the node ids, node 0 is the
entry point, and all links fit in one flat array. Searches and insertions are vectorized over batches of points.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
WAVE = 256

# Number of nodes expanded per search step, to amortize the cost of updating the beam.
EXPANDED_PER_STEP = 4


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of unit vectors, with `2 * degree` link slots per node in the bottom layer and `degree` above."""

    points: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from `points`, whose order must be independent of their positions in the vector space."""
        levels = (
            np.random.default_rng(len(points)).geometric(1 - 1 / degree, len(points))
            - 1
        )
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        n_slots = degree * (layer_sizes[0] + layer_sizes.sum())
        graph = cls(points, degree, layer_sizes, np.full(n_slots, NO_NODE, np.int32))
        for start in range(1, len(points), WAVE):
            graph._insert(np.arange(start, min(start + WAVE, len(points))), beam)
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists, with one row per node."""
        start = (
            self.degree * (self.layer_sizes[0] + self.layer_sizes[:level].sum())
            if level
            else 0
        )
        width = self.degree if level else 2 * self.degree
        return self.neighbours[start : start + width * self.layer_sizes[level]].reshape(
            -1, width
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit query vector, unordered and padded with NO_NODE."""
        entries = np.zeros(len(queries), np.int32)
        for level in range(len(self.layer_sizes) - 1, 0, -1):
            entries = self._search_layer(level, queries, entries, 1)[0][:, 0]
        return self._search_layer(0, queries, entries, beam)[0]

    def scan(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the exact `beam` nearest neighbours by brute force, or all nodes if there are fewer."""
        count = min(beam, len(self.points))
        return np.argpartition(queries @ self.points.T, -count, axis=1)[:, -count:]

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        entries = np.zeros(len(batch), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            new_nodes = batch[batch < self.layer_sizes[level]]
            nearest, similarity = self._search_layer(
                level, self.points[batch], entries, beam if len(new_nodes) else 1
            )
            entries = nearest[np.arange(len(batch)), similarity.argmax(axis=1)]
            if len(new_nodes):
                candidates = np.hstack(
                    [nearest[: len(new_nodes)], self._nearest_peers(new_nodes)]
                )
                selected = self._select(new_nodes, candidates, self.degree)
                self.layer(level)[new_nodes, : selected.shape[1]] = selected
                self._link_back(self.layer(level), new_nodes, selected)

    def _nearest_peers(self, batch: np.ndarray) -> np.ndarray:
        """Find neighbours within a batch by brute force, since its points are not yet reachable through the graph."""
        similarity = self.points[batch] @ self.points[batch].T
        np.fill_diagonal(similarity, -np.inf)
        return batch[
            np.argsort(-similarity, axis=1)[:, : min(self.degree, len(batch) - 1)]
        ]

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours to each new node, pruning adjacency lists that overflow."""
        mutual = (links[selected] == sources[:, None, None]).any(axis=2)
        row, column = np.nonzero((selected != NO_NODE) & ~mutual)
        order = np.argsort(selected[row, column], kind="stable")
        src = sources[row][order]
        dst = selected[row, column][order]
        pass_id, slot = np.divmod(
            np.arange(len(dst)) - np.searchsorted(dst, dst), self.degree
        )
        for in_pass in (pass_id == i for i in range(pass_id.max(initial=-1) + 1)):
            targets, target_row = np.unique(dst[in_pass], return_inverse=True)
            new_links = np.full(
                (len(targets), slot[in_pass].max() + 1), NO_NODE, np.int32
            )
            new_links[target_row, slot[in_pass]] = src[in_pass]
            candidates = -np.sort(-np.hstack([links[targets], new_links]), axis=1)
            overflows = candidates[:, links.shape[1]] != NO_NODE
            links[targets] = candidates[:, : links.shape[1]]
            links[targets[overflows]] = self._select(
                targets[overflows], candidates[overflows], links.shape[1]
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with the nearest pruned.

        This diversity heuristic preserves links that lead out of a tight cluster.
        """
        similarity = self._nearness(self.points[nodes], candidates)
        order = np.argsort(-similarity, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        similarity = np.take_along_axis(similarity, order, 1)
        vectors = self.points[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= similarity[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _search_layer(
        self, level: int, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded nodes in each query's beam until none remain."""
        links = self.layer(level)
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active, entries + 1] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entries
        similarity = self._nearness(queries, nodes)
        unexpanded = similarity.copy()
        while len(active):
            discovered = []
            for _ in range(min(beam, EXPANDED_PER_STEP)):
                best = unexpanded[active].argmax(axis=1)
                adjacent = np.where(
                    unexpanded[active, best, None] > -np.inf,
                    links[nodes[active, best]],
                    NO_NODE,
                )
                unexpanded[active, best] = -np.inf
                visited_indices = adjacent + (1 + visited.shape[1] * active[:, None])
                discovered.append(
                    np.where(visited.take(visited_indices), NO_NODE, adjacent)
                )
                visited.put(visited_indices, True)
            discovered = _compact_padding(np.hstack(discovered))
            new_similarity = self._nearness(queries[active], discovered)
            top_indices = np.argpartition(
                np.hstack([similarity[active], new_similarity]), -beam, axis=1
            )[:, -beam:]
            top_indices = (
                top_indices
                + (beam + new_similarity.shape[1]) * np.arange(len(active))[:, None]
            )
            for state, added in (
                (nodes, discovered),
                (similarity, new_similarity),
                (unexpanded, new_similarity),
            ):
                state[active] = np.hstack([state[active], added]).take(top_indices)
            active = active[unexpanded[active].max(axis=1) > -np.inf]
        return nodes, similarity


def _compact_padding(nodes: np.ndarray) -> np.ndarray:
    """Sort the nodes in each row and drop the columns that contain only padding."""
    sorted_nodes = np.sort(nodes, axis=1)
    return sorted_nodes[:, (sorted_nodes == NO_NODE).all(axis=0).sum() :]
