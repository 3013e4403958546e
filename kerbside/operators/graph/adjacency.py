"""In-memory adjacency index for the subgraph processed by one task."""

import numpy as np


class Adjacency:
    """Index of outgoing edges by source node. Nodes and edges are numbered from 0."""

    def __init__(self, sources: np.ndarray, node_count: int) -> None:
        self._edges = np.argsort(sources, kind="stable")
        self._degree = np.bincount(sources, minlength=node_count)
        self._start = np.cumsum(self._degree) - self._degree

    def portions(self, nodes: np.ndarray, edges_per_chunk: int) -> list[np.ndarray]:
        """Split the indexes into ``nodes`` into chunks of about ``edges_per_chunk`` out-edges."""
        chunk_ids = np.cumsum(self._degree[nodes]) // edges_per_chunk
        return np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(chunk_ids)) + 1)

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing edges of ``nodes`` and each edge's source index in ``nodes``."""
        degree = self._degree[nodes]
        source_idx = np.repeat(np.arange(len(nodes)), degree)
        offsets = self._start[nodes] - (np.cumsum(degree) - degree)
        return self._edges[np.arange(len(source_idx)) + offsets[source_idx]], source_idx
