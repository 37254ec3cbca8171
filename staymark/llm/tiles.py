"""Bounded-size tiles of a similarity join, each comparing two chunks of points or one with itself.

Each pair of points belongs to at most one tile. The number of links can be quadratic, so a tile
does not emit them. Instead, it emits each point's count of linked rows and one edge to the root of
its connected component within the tile. These edges yield the same components as the full links.
"""

import numpy as np
import pyarrow as pa

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def get_tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's ``low`` chunk and of its ``high`` chunk."""
    chunks = tile["chunk"].to_numpy()
    low, high = (
        np.flatnonzero(chunks == tile[side][0].as_py()) for side in ("low", "high")
    )
    return low, high


def summarise_tile_links(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return each linked node's component root and link count from a low-by-high adjacency matrix."""
    low, high = get_tile_side_indices(tile)
    is_diagonal = np.array_equal(low, high)
    row_indices, col_indices = np.nonzero(
        np.triu(adjacency, 1) if is_diagonal else adjacency
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    order = np.argsort(nodes)
    nodes = nodes[order]
    copies = copies[order]
    inverse_order = np.argsort(order)
    left = inverse_order[low[row_indices]]
    right = inverse_order[high[col_indices]]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return pa.table({"node": nodes, "root": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )
