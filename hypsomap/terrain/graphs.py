"""Vectorised graph algorithms used inside tasks. Nodes are numbered from 0 and iteration counts are logarithmic."""

import functools
from collections.abc import Sequence

import numpy as np

NeighbourOffsets = Sequence[tuple[int, int]]

_COLUMN_BITS = 22
PIXEL_ID_BITS = 2 * _COLUMN_BITS


def encode_pixel_id(gy: np.ndarray, gx: np.ndarray) -> np.ndarray:
    """Encode world pixel coordinates as unique integer IDs that increase in row-major order."""
    return (gy.astype(np.int64) << _COLUMN_BITS) + gx


def decode_pixel_id(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode pixel IDs into ``gy`` and ``gx``. Any higher bits are ignored."""
    mask = (1 << _COLUMN_BITS) - 1
    return ids >> _COLUMN_BITS & mask, ids & mask


def decode_pixel_id_sql(id_expr: str) -> tuple[str, str]:
    mask = (1 << _COLUMN_BITS) - 1
    return (
        f"int(shiftright({id_expr}, {_COLUMN_BITS}) & {mask})",
        f"int({id_expr} & {mask})",
    )


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    sort_idx = np.argsort(keys, kind="stable")
    candidate_idx = sort_idx[
        np.minimum(np.searchsorted(keys[sort_idx], values), len(keys) - 1)
    ]
    return np.where(keys[candidate_idx] == values, candidate_idx, -1)


def factorize_node_ids(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct IDs across ``columns``, followed by each column encoded as indices into them."""
    ids, codes = np.unique(np.concatenate(columns), return_inverse=True)
    return ids, *np.split(codes, np.cumsum([len(column) for column in columns[:-1]]))


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest whose roots are their own parents."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def find_roots_and_distances(
    parent: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root and the sum of ``length`` along the path to it, excluding the root."""
    distance = np.where(parent == np.arange(len(parent)), 0, length).astype(np.int64)
    while not np.array_equal(grandparent := parent[parent], parent):
        distance += distance[parent]
        parent = grandparent
    return parent, distance


def subtree_sums(parent: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the total weight of each node and all its descendants."""
    total = weight.astype(np.int64)
    ancestor = np.where(parent == np.arange(len(parent)), -1, parent)
    senders = np.flatnonzero(ancestor >= 0)
    while len(senders):
        receivers = ancestor[senders]
        np.add.at(total, receivers, total[senders])
        ancestor[senders] = ancestor[receivers]
        senders = senders[ancestor[senders] >= 0]
    return total


def connected_components(n_nodes: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges from ``u`` to ``v``."""
    label = np.arange(n_nodes)
    while len(u):
        np.minimum.at(label, np.maximum(u, v), np.minimum(u, v))
        label = find_roots(label)
        u, v = label[u], label[v]
        u, v = u[u != v], v[u != v]
    return label


def min_weight_edges(
    u: np.ndarray, v: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimum-weight edge per pair of distinct nodes, sorted by weight. Weights must fit in 15 bits.

    When they fit, edges are packed into one integer each, since NumPy sorts integers much faster than rows.
    """
    u, v, weight = (column[u != v].astype(np.int64) for column in (u, v, weight))
    if max(u.max(initial=0), v.max(initial=0)) >> 24:
        edges = np.unique(
            np.column_stack([np.minimum(u, v), np.maximum(u, v), weight]), axis=0
        )
        edges = edges[np.diff(edges[:, :2], axis=0, prepend=-1).any(axis=1)]
        return tuple(edges[np.argsort(edges[:, 2], kind="stable")].T)
    by_pair = np.sort(np.minimum(u, v) << 39 | np.maximum(u, v) << 15 | weight)
    min_edges = by_pair[np.diff(by_pair >> 15, prepend=-1) > 0]
    by_weight = np.sort((min_edges & 0x7FFF) << 48 | min_edges >> 15)
    return by_weight >> 24 & 0xFFFFFF, by_weight & 0xFFFFFF, by_weight >> 48


def find_lowest_neighbours(
    height: np.ndarray, neighbour_offsets: NeighbourOffsets
) -> np.ndarray:
    """Return the flat index of the lowest among each pixel and its neighbours, breaking ties in row-major order."""
    neighbour_offsets, (n_rows, n_columns) = (
        sorted([*neighbour_offsets, (0, 0)]),
        height.shape,
    )
    packed_height = np.pad(height.astype(np.int32), 1, constant_values=1 << 24) << 4
    candidates = (
        packed_height[1 + dy :, 1 + dx :][:n_rows, :n_columns] + direction
        for direction, (dy, dx) in enumerate(neighbour_offsets)
    )
    flat_offsets = np.array([dy * n_columns + dx for dy, dx in neighbour_offsets])
    return flat_offsets.take(functools.reduce(np.minimum, candidates) & 15) + np.arange(
        height.size
    ).reshape(height.shape)


def find_border_edges(
    label: np.ndarray, height: np.ndarray, neighbour_offsets: NeighbourOffsets
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both labels and the greater height for adjacent pixels whose labels differ, ignoring negative labels."""
    flat_offsets = [
        dy * (label.shape[1] + 1) + dx
        for dy, dx in neighbour_offsets
        if (dy, dx) > (0, 0)
    ]
    label, height = (
        np.pad(image, ((0, 0), (0, 1)), constant_values=-1).ravel()
        for image in (label, height)
    )
    is_valid, edges = label >= 0, []
    for offset in flat_offsets:
        idx = np.flatnonzero(
            (label[:-offset] != label[offset:]) & is_valid[:-offset] & is_valid[offset:]
        )
        edges.append(
            (
                label[idx],
                label[idx + offset],
                np.maximum(height[idx], height[idx + offset]),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*edges))
