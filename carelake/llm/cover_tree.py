"""Cover trees over a block of vectors, and dual-tree maximum inner product search.

See Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

# The factor by which the covering scale shrinks from one level to the next.
_BASE = 1.3

# Relative tolerance added to bounds, so that rounding error never prunes a tie.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A slice (`rows`) of the tree's points, all within `radius` of the member point `centre`."""

    rows: slice
    centre: np.ndarray
    centre_norm: float
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree over `points`, permuted by `order` so that each node's points are contiguous.

    A node's children are centred on its own centre and on other points separated by more than the
    next scale. Splitting stops before nodes get much smaller than `leaf_size`, since one matrix
    product scores a pair of leaves. Radii are computed from the data, so bounds hold for any split.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points.copy()
        self.order = np.arange(len(points))
        self.root = self._node(slice(0, len(points)), points[0])
        stack = [self.root]
        while stack:
            node = stack.pop()
            if (size := node.rows.stop - node.rows.start) > leaf_size:
                self._split(node, most_children=math.ceil(size / leaf_size))
                stack += node.children

    def _node(self, rows: slice, centre: np.ndarray) -> Node:
        radius = _distances(self.points[rows], centre).max()
        return Node(rows, centre, float(np.linalg.norm(centre)), float(radius))

    def _split(self, node: Node, most_children: int) -> None:
        points = self.points[node.rows].copy()
        centres = [node.centre]
        assignments = np.zeros(len(points), int)
        min_distances = _distances(points, node.centre)
        while (
            min_distances.max() > node.radius / _BASE and len(centres) < most_children
        ):
            centres.append(points[min_distances.argmax()].copy())
            distances = _distances(points, centres[-1])
            assignments[distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, distances)
        if len(centres) == 1:
            centres = centres * most_children
            assignments = np.arange(len(points)) % most_children

        sort_idx = np.argsort(assignments, kind="stable")
        self.points[node.rows] = points[sort_idx]
        self.order[node.rows] = self.order[node.rows][sort_idx]
        offsets = node.rows.start + np.searchsorted(
            assignments[sort_idx], np.arange(len(centres) + 1)
        )
        node.children = list(map(self._node, map(slice, offsets, offsets[1:]), centres))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _inner_product_upper_bound(query_node: Node, data_node: Node) -> float:
    """Return an upper bound on the inner product of any pair of points from the two nodes."""
    norm_product = query_node.centre_norm * data_node.centre_norm
    max_norm_product = (query_node.centre_norm + query_node.radius) * (
        data_node.centre_norm + data_node.radius
    )
    return (
        query_node.centre @ data_node.centre
        + max_norm_product * (1 + _TOLERANCE)
        - norm_product
    )


@dataclass(frozen=True)
class Matches:
    """Parallel arrays of query rows, data rows and scores, plus the number of pairs scored."""

    query_rows: np.ndarray
    data_rows: np.ndarray
    scores: np.ndarray
    pairs_scored: int


def dual_tree_search(
    queries: CoverTree,
    data: CoverTree,
    k: int,
    query_ids: np.ndarray,
    data_ids: np.ndarray,
) -> Matches:
    """Find each query's top `k` data rows by inner product, excluding rows with the same id.

    Ties go to the earlier row. A node pair is pruned if its upper bound is below the lowest k-th
    best score among the query node's points.
    """
    query_ids = query_ids[queries.order]
    data_ids = data_ids[data.order]
    # Complex numbers sort lexicographically: by negated score (real), then data row (imaginary).
    top_k = np.full((len(query_ids), k), np.inf, complex)
    pairs_scored = 0
    stack = [(queries.root, data.root)]
    while stack:
        query_node, data_node = stack.pop()
        node_top_k = top_k[query_node.rows]
        if (
            -_inner_product_upper_bound(query_node, data_node)
            > node_top_k[:, -1].real.max()
        ):
            continue
        if data_node.children and (
            data_node.radius >= query_node.radius or not query_node.children
        ):
            children_by_score = sorted(
                data_node.children, key=lambda child: child.centre @ query_node.centre
            )
            stack += [(query_node, child) for child in children_by_score]
        elif query_node.children:
            stack += [(child, data_node) for child in query_node.children]
        else:
            costs = -(queries.points[query_node.rows] @ data.points[data_node.rows].T)
            costs[query_ids[query_node.rows, None] == data_ids[data_node.rows]] = np.inf
            pairs_scored += costs.size
            can_improve = costs.min(axis=1) <= node_top_k[:, -1].real
            merged = np.hstack(
                [
                    node_top_k[can_improve],
                    costs[can_improve] + 1j * data.order[data_node.rows],
                ]
            )
            node_top_k[can_improve] = np.partition(merged, k - 1, axis=1)[:, :k]

    rows, columns = np.nonzero(np.isfinite(top_k))
    matches = top_k[rows, columns]
    return Matches(
        queries.order[rows],
        matches.imag.astype(np.int64),
        0.0 - matches.real,
        pairs_scored,
    )
