"""Vantage-point trees over 64-bit fingerprints.

Each node splits its fingerprints at the median Hamming distance from a vantage point. By the triangle inequality, a
query whose distance is ``gap`` outside a branch's range differs from every fingerprint in it by at least ``gap`` bits.

Over all 64 bits this bound prunes poorly: two thirds of distances are within 4 of the median, so a search usually
visits both branches. Each level therefore measures distance on its own bit slice. Lower bounds from different slices
are additive, so a query can cross only a few split boundaries between root and leaf, and no pair is missed.

A query's lower bounds are packed into one bitmask, where each slice's popcount is the minimum distance in that slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SLICE_BITS = 5
_COMPARISON_BATCH_SIZE = 1 << 13


class Leaf(NamedTuple):
    """A leaf's fingerprints and the bit offset of the slice to use if the leaf is split further."""

    points: np.ndarray
    shift: int


class Node(NamedTuple):
    """A split node. ``inner`` holds points within ``radius`` of ``vantage`` on ``width`` bits at offset ``shift``."""

    vantage: np.uint64
    shift: int
    width: int
    radius: int
    inner: Node | Leaf
    outer: Node | Leaf


def build_tree(
    points: np.ndarray, leaf_size: int, shift: int = 0, slice_bits: int = SLICE_BITS
) -> Node | Leaf:
    """Build a tree over distinct fingerprints. ``slice_bits=64`` gives a standard vantage-point tree."""
    while len(points) > leaf_size:
        width = min(slice_bits, 64 - shift)
        vantage, next_shift = points[len(points) // 2], (shift + width) % 64
        distances = _hamming_distances(points, vantage, shift, width)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        if len(cumulative_counts):
            radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
            subsets = points[distances <= radius], points[distances > radius]
            inner, outer = (
                build_tree(subset, leaf_size, next_shift, slice_bits)
                for subset in subsets
            )
            return Node(vantage, shift, width, radius, inner, outer)
        shift = next_shift
    return Leaf(points, shift)


def find_candidate_leaves(
    tree: Node | Leaf, queries: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each leaf with the queries that may have a neighbour in it and their bounds (0 in a query's own leaf).

    Pairs only need to be found in one direction, so a query leaves the path to its own leaf only via outer branches.
    """
    stack = [(tree, queries, bounds)]
    while stack:
        node, queries, bounds = stack.pop()
        if isinstance(node, Leaf):
            yield node, queries, bounds
            continue
        distances = _hamming_distances(
            queries, node.vantage, node.shift, node.width
        ).astype(np.intp)
        possible_distances = np.arange(node.width + 1)
        inner_bounds = (
            bounds
            | _gaps_to_bounds(possible_distances - node.radius, node.shift)[distances]
        )
        outer_bounds = (
            bounds
            | _gaps_to_bounds(node.radius + 1 - possible_distances, node.shift)[
                distances
            ]
        )
        can_visit_inner = (bounds != 0) | (inner_bounds == 0)
        for branch, branch_bounds, can_visit in (
            (node.inner, inner_bounds, can_visit_inner),
            (node.outer, outer_bounds, True),
        ):
            (candidate_indices,) = (
                can_visit & (np.bitwise_count(branch_bounds) <= max_distance)
            ).nonzero()
            if len(candidate_indices):
                stack.append(
                    (
                        branch,
                        queries[candidate_indices],
                        branch_bounds[candidate_indices],
                    )
                )


def find_neighbour_pairs(
    tree: Node | Leaf, queries: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of queries and their neighbours within ``max_distance``, excluding exact matches."""
    for leaf, leaf_queries, _ in find_candidate_leaves(
        tree, queries, bounds, max_distance
    ):
        for start in range(0, len(leaf_queries), _COMPARISON_BATCH_SIZE):
            batch = leaf_queries[start : start + _COMPARISON_BATCH_SIZE]
            distances = np.bitwise_count(leaf.points[:, None] ^ batch).ravel()
            point_indices, query_indices = np.divmod(
                ((distances <= max_distance) & (distances > 0)).nonzero()[0], len(batch)
            )
            if len(point_indices):
                yield batch[query_indices], leaf.points[point_indices]


def _hamming_distances(
    points: np.ndarray, vantage: np.uint64, shift: int, width: int
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & np.uint64(((1 << width) - 1) << shift))


def _gaps_to_bounds(gaps: np.ndarray, shift: int) -> np.ndarray:
    return np.array(
        [((1 << max(gap, 0)) - 1) << shift for gap in gaps.tolist()], np.uint64
    )
