"""Bipartite matching on a bounded subgraph that fits in one task.

The graph is a boolean biadjacency matrix, with a row per left node and a column per right node. A
matching maps each column to its row, or to ``UNMATCHED``.
"""

from collections.abc import Iterator

import numpy as np

UNMATCHED = -1


def maximum_matching(adjacency: np.ndarray, col_to_row: np.ndarray) -> np.ndarray:
    """Return a maximum matching in which every node matched in ``col_to_row`` stays matched.

    A greedy pass first assigns each unmatched column, in order, to its last unmatched adjacent row.
    """
    col_to_row = col_to_row.copy()
    row_to_col = np.full(len(adjacency), UNMATCHED)
    row_to_col[col_to_row[col_to_row != UNMATCHED]] = np.flatnonzero(
        col_to_row != UNMATCHED
    )
    for column in np.flatnonzero((col_to_row == UNMATCHED) & adjacency.any(axis=0)):
        if len(
            rows := np.flatnonzero(adjacency[:, column] & (row_to_col == UNMATCHED))
        ):
            col_to_row[column], row_to_col[rows[-1]] = rows[-1], column

    while True:
        parents = np.full(len(col_to_row), UNMATCHED)
        roots = np.arange(len(adjacency))
        for rows, columns in iter_alternating_levels(
            adjacency, col_to_row, np.flatnonzero(row_to_col == UNMATCHED)
        ):
            parents[columns] = rows
            is_matched = col_to_row[columns] != UNMATCHED
            roots[col_to_row[columns[is_matched]]] = roots[rows[is_matched]]
        path_ends = np.flatnonzero((parents != UNMATCHED) & (col_to_row == UNMATCHED))
        if not len(path_ends):
            return col_to_row
        # Augmenting paths from different roots are node-disjoint, so all can be applied at once.
        columns = path_ends[np.unique(roots[parents[path_ends]], return_index=True)[1]]
        while len(columns):
            rows = parents[columns]
            previous_columns = row_to_col[rows]
            col_to_row[columns], row_to_col[rows] = rows, columns
            columns = previous_columns[previous_columns != UNMATCHED]


def iter_alternating_levels(
    adjacency: np.ndarray, col_to_row: np.ndarray, frontier: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a breadth-first search along alternating paths, starting from the ``frontier`` rows.

    Paths follow any edge to a column, then continue to its matched row. Each level yields the
    parent rows and the newly visited columns.
    """
    unvisited = np.arange(len(col_to_row))
    while len(frontier) and len(unvisited):
        rows, columns = pick_links(adjacency[frontier][:, unvisited])
        yield frontier[rows], unvisited[columns]
        next_rows = col_to_row[unvisited[columns]]
        frontier = next_rows[next_rows != UNMATCHED]
        unvisited = np.delete(unvisited, columns)


def pick_links(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select one adjacent row for each column that has an edge, and return the rows and columns.

    The choice is random with a fixed seed. If every column took its first row, a single search
    tree would cover the whole graph, and each tree yields only one augmenting path.
    """
    columns = np.flatnonzero(adjacency.any(axis=0))
    priorities = np.random.default_rng(0).integers(
        1, 1 << 16, (len(columns), len(adjacency)), np.uint16
    )
    return (priorities * adjacency[:, columns].T).argmax(axis=1), columns
