"""Cover trees over the vectors of one task (Beygelzimer, Kakade and Langford, 2006).

The metric is chord distance between unit vectors, `sqrt(2 - 2 cosine)`, which satisfies the
triangle inequality. Level 0 is a single node of radius 2, and each level halves the radius. A node
shares its center with its first child, and the leaf level has one node per vector.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from license_atlas.llm.batches import sizes_to_group_ids, concat_ranges, run_bounds
from license_atlas.operators.components import union_components

# Added to every covering radius so that rounding errors never wrongly prune or accept a pair.
DISTANCE_TOLERANCE = 1e-6

_NODES_PER_STEP = 128


def cosine_to_chord(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def depth_for_threshold(threshold: float) -> int:
    """Return a tree depth at which any two vectors in a node are well within the threshold."""
    return 3 + math.ceil(math.log2(2 / max(cosine_to_chord(threshold), 1e-3)))


def build_tree_layout(vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of the vectors and the level at which each first becomes a center.

    In this order, every node is a contiguous range of vectors starting with its center.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.arange(len(unit_vectors))
    levels = np.full(len(unit_vectors), depth, np.int32)
    levels[0] = 0
    for level in range(1, depth):
        for start, stop in pairwise(
            [*np.flatnonzero(levels < level).tolist(), len(unit_vectors)]
        ):
            if stop - start > 1:
                assignments = _greedy_cover(
                    unit_vectors[order[start:stop]], radius=2 / 2**level
                )
                child_order = np.argsort(assignments, kind="stable")
                order[start:stop] = order[start:stop][child_order]
                levels[start + run_bounds(assignments[child_order])[1:-1]] = level
    return order, levels


def _greedy_cover(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to the first center within `radius`, or make it a new center."""
    assignments = np.full(len(unit_vectors), -1)
    for start in range(0, len(unit_vectors), _NODES_PER_STEP):
        candidates = start + np.flatnonzero(
            assignments[start : start + _NODES_PER_STEP] < 0
        )
        within_radius = unit_vectors[candidates] @ unit_vectors.T >= 1 - radius**2 / 2
        for candidate, is_covered in zip(candidates, within_radius, strict=True):
            if assignments[candidate] < 0:
                assignments[is_covered & (assignments < 0)] = candidate
    return assignments


class CoverTree:
    """A cover tree stored as per-level node arrays. Inputs must be in `build_tree_layout` order."""

    def __init__(
        self, vectors: np.ndarray, copies: np.ndarray, levels: np.ndarray, depth: int
    ):
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.centroid = (1 / self.norms) @ vectors / len(vectors)
        self.centers = [np.flatnonzero(levels <= level) for level in range(depth + 1)]
        self.sizes = [np.diff(centers, append=len(vectors)) for centers in self.centers]
        self.copies = [np.add.reduceat(copies, centers) for centers in self.centers]
        self.radii = list(map(self._covering_radii, self.centers, self.sizes))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and, for each child, its parent's index in `nodes`."""
        start = self.centers[level][nodes]
        bounds = [start, start + self.sizes[level][nodes]]
        child_start, child_stop = np.searchsorted(self.centers[level + 1], bounds)
        return concat_ranges(child_start, child_stop - child_start), sizes_to_group_ids(
            child_stop - child_start
        )

    def _covering_radii(self, centers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        assignments = np.repeat(centers, sizes)
        dot_products = np.einsum("ij,ij->i", self.vectors, self.vectors[assignments])
        max_distances = np.maximum.reduceat(
            cosine_to_chord(dot_products / (self.norms * self.norms[assignments])),
            centers,
        )
        return np.where(sizes > 1, max_distances + DISTANCE_TOLERANCE, 0)


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run a dual-tree traversal, yielding a level and its node pairs whose vectors all match.

    Every vector pair with cosine similarity of at least `threshold` is in exactly one yielded node
    pair, and no other vector pair is included. A node pair is pruned if its minimum possible
    distance is too large, and yielded without descending if its maximum is within range.
    """
    max_distance = cosine_to_chord(threshold)

    def visit(
        level: int, a: np.ndarray, b: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator:
        center_a = left.centers[level][a]
        center_b = right.centers[level][b]
        dot_products = left.vectors[center_a] @ right.vectors[center_b].T
        cosine = dot_products / np.outer(left.norms[center_a], right.norms[center_b])
        distance = cosine_to_chord(cosine)
        radius_sum = np.add.outer(left.radii[level][a], right.radii[level][b])

        is_match = is_candidate & np.where(
            radius_sum == 0, cosine >= threshold, distance + radius_sum <= max_distance
        )
        rows, columns = np.nonzero(is_match)
        if len(rows):
            yield level, a[rows], b[columns]

        is_unresolved = (
            is_candidate
            & ~is_match
            & (radius_sum > 0)
            & (distance - radius_sum <= max_distance)
        )
        rows = np.flatnonzero(is_unresolved.any(axis=1))
        if not len(rows):
            return
        children_a, parent_a = left.children(level, a[rows])
        for start in range(0, len(children_a), _NODES_PER_STEP):
            chunk = slice(start, start + _NODES_PER_STEP)
            parent_mask = is_unresolved[rows[parent_a[chunk]]]
            columns = np.flatnonzero(parent_mask.any(axis=0))
            children_b, parent_b = right.children(level, b[columns])
            yield from visit(
                level + 1,
                children_a[chunk],
                children_b,
                parent_mask[:, columns[parent_b]],
            )

    root = np.zeros(1, np.int64)
    return visit(
        0,
        root,
        root,
        np.full(
            (1, 1),
            distance_lower_bound(left, right) <= max_distance + DISTANCE_TOLERANCE,
        ),
    )


def distance_lower_bound(left: CoverTree, right: CoverTree) -> float:
    """Return a lower bound on the distance between any vector in `left` and any in `right`.

    The bound is the gap between their projections onto the axis through both centroids. In high
    dimensions, clusters often remain linearly separable even when their bounding balls overlap.
    """
    axis = right.centroid - left.centroid
    if (axis_norm := np.linalg.norm(axis)) < DISTANCE_TOLERANCE:
        return 0
    left_projections, right_projections = (
        tree.vectors @ axis / tree.norms for tree in (left, right)
    )
    return (right_projections.min() - left_projections.max()) / axis_norm


def join_trees(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's neighbor count in the other tree and its connected component root.

    Counts include duplicates, and the root is the lowest index in the component. Indices cover
    `left` followed by `right`. In a self-join the tree appears once, and each vector also counts
    its own copies if their cosine similarity meets the threshold.
    """
    trees = [left] if left is right else [left, right]
    offsets = [0, 0 if left is right else len(left.vectors)]
    roots = np.arange(sum(len(tree.vectors) for tree in trees))
    counts_by_tree = [
        [np.zeros_like(copies) for copies in tree.copies] for tree in (left, right)
    ]
    for level, a, b in find_close_node_pairs(left, right, threshold):
        np.add.at(counts_by_tree[0][level], a, right.copies[level][b])
        np.add.at(counts_by_tree[1][level], b, left.copies[level][a])
        roots = union_components(
            roots, left.centers[level][a], offsets[1] + right.centers[level][b]
        )

    neighbor_counts = np.zeros_like(roots)
    for tree, offset, counts_by_level in zip(
        trees, offsets, counts_by_tree, strict=False
    ):
        for centers, sizes, counts_by_node in zip(
            tree.centers, tree.sizes, counts_by_level, strict=True
        ):
            has_neighbors = counts_by_node > 0
            members = offset + concat_ranges(
                centers[has_neighbors], sizes[has_neighbors]
            )
            neighbor_counts[members] += np.repeat(
                counts_by_node[has_neighbors], sizes[has_neighbors]
            )
            roots = union_components(
                roots,
                members,
                offset + np.repeat(centers[has_neighbors], sizes[has_neighbors]),
            )
    return neighbor_counts, roots
