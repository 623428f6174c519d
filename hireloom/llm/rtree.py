"""Set similarity join of two small collections using R-trees over count vectors.

Each set's elements are hashed into groups, and the per-group counts form a point. The sum of the
element-wise minima of two points is an upper bound on the sets' overlap. The upper corners of two
bounding boxes give the same bound for all sets they contain (Zhang, Li, Wang et al., 2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hireloom.llm.batches import distinct

GROUPS = 64

_FANOUT = 8
_COUNTS_PER_BATCH = 1 << 20
_COLUMNS_PER_BATCH = 2048


def choose_group_count(set_size: int) -> int:
    """Scale the group count with set size, since too few groups make unrelated sets look alike."""
    return max(GROUPS, 1 << (set_size // 16).bit_length())


def count_vector(hashes: np.ndarray, num_groups: int = GROUPS) -> np.ndarray:
    return np.bincount(hashes % num_groups, minlength=num_groups).astype(np.int32)


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Check overlap / union >= threshold using exact integer arithmetic on arrays or columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= (left_size + right_size) * numerator


class _Level(NamedTuple):
    """The upper bounding box corner and minimum set size of each node in a tree level."""

    corners: np.ndarray
    least_sizes: np.ndarray


def _bulk_load_order(
    points: np.ndarray, indices: np.ndarray, node_size: int
) -> np.ndarray:
    """Order points for top-down bulk loading, splitting each node on its highest-variance axis."""
    if node_size <= _FANOUT:
        return indices
    indices = indices[np.argsort(points[indices, points[indices].var(axis=0).argmax()])]
    child_size = node_size // _FANOUT
    partitions = (
        indices[start : start + child_size]
        for start in range(0, len(indices), child_size)
    )
    return np.concatenate(
        [_bulk_load_order(points, partition, child_size) for partition in partitions]
    )


class RTree:
    """A packed R-tree. Level 0 holds the points, and node ``n``'s children start at ``8 * n``."""

    def __init__(self, points: np.ndarray, height: int):
        self.order = _bulk_load_order(points, np.arange(len(points)), _FANOUT**height)
        self.levels = [_Level(points[self.order], points.sum(axis=1)[self.order])]
        for _ in range(height):
            corners, sizes = self.levels[-1]
            offsets = np.arange(0, len(sizes), _FANOUT)
            boxes = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                sizes, offsets
            )
            self.levels.append(_Level(*boxes))


def candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the point pairs not pruned by the overlap bound."""
    height = 1
    while _FANOUT**height < max(len(left), len(right)):
        height += 1
    left_tree = RTree(left, height)
    right_tree = left_tree if right is left else RTree(right, height)
    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    batch_size = max(_COUNTS_PER_BATCH // (left.shape[1] * _FANOUT**2), 1)

    def descend(
        level: int, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[tuple]:
        left_level = left_tree.levels[level]
        right_level = right_tree.levels[level]
        is_valid = (left_idx < len(left_level.corners)) & (
            right_idx < len(right_level.corners)
        )
        if left_tree is right_tree:
            is_valid &= left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        max_overlap = np.minimum(
            left_level.corners[left_idx], right_level.corners[right_idx]
        ).sum(axis=1)
        is_candidate = meets_jaccard_threshold(
            max_overlap,
            left_level.least_sizes[left_idx],
            right_level.least_sizes[right_idx],
            threshold,
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_tree.order[left_idx], right_tree.order[right_idx]
            return
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            children = (
                left_idx[batch, None] * _FANOUT + left_offsets,
                right_idx[batch, None] * _FANOUT + right_offsets,
            )
            yield from descend(level - 1, children[0].ravel(), children[1].ravel())

    mask = np.zeros((len(left), len(right)), bool)
    root = np.zeros(1, np.intp)
    for pairs in descend(height, root, root):
        mask[pairs] = True
    return np.triu(mask | mask.T, 1) if left_tree is right_tree else mask


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute exact intersection sizes by multiplying incidence matrices of the common elements."""
    elements = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*map(distinct, elements), assume_unique=True)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return overlaps
    entries = []
    for side, values in zip((left, right), elements):
        rows = np.repeat(np.arange(len(side)), [len(hashes) for hashes in side])
        columns = np.searchsorted(common, values) % len(common)
        entries.append(
            (rows[common[columns] == values], columns[common[columns] == values])
        )
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(common) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, (rows, columns) in zip(matrices, entries):
            in_batch = (columns >= start) & (columns < start + width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def find_similar_sets(
    left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and Jaccard similarity of each pair meeting the threshold.

    For a self-join (``left is right``), each pair is returned once and self-pairs are excluded.
    """
    num_groups = choose_group_count(sum(map(len, left + right)) // len(left + right))
    left_points = np.array([count_vector(hashes, num_groups) for hashes in left])
    right_points = (
        left_points
        if right is left
        else np.array([count_vector(hashes, num_groups) for hashes in right])
    )
    mask = candidate_pair_mask(left_points, right_points, threshold)
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    if not len(rows):
        return rows, columns, np.zeros(0)
    pair_idx = np.nonzero(mask[np.ix_(rows, columns)])
    overlap = _intersection_sizes(
        [left[row] for row in rows], [right[column] for column in columns]
    )[pair_idx]
    left_idx = rows[pair_idx[0]]
    right_idx = columns[pair_idx[1]]
    left_size = left_points.sum(axis=1)[left_idx]
    right_size = right_points.sum(axis=1)[right_idx]
    is_similar = meets_jaccard_threshold(overlap, left_size, right_size, threshold)
    return (
        left_idx[is_similar],
        right_idx[is_similar],
        (overlap / (left_size + right_size - overlap))[is_similar],
    )
