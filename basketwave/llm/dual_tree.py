"""Exact nearest-entry search for a block of integer points, using dual-tree traversal (Curtin, 2017).

The point tree and the entry tree are traversed level by level, with all active node pairs held in arrays.
A pair is pruned once the bounding boxes show that another entry node is closer to every point. A point
node with one candidate left is assigned in bulk, using its cached sum. Per-point distances are computed
only for leaves that remain unresolved. All arithmetic is in 64-bit integers, and ties go to the lower index.
"""

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class KdTree:
    """A balanced k-d tree over the columns of ``points``; node n of a level has children 2n and 2n + 1.

    ``lows``, ``highs``, ``sums`` and ``counts`` hold the bounding boxes and cached totals of each level's nodes.
    Leaves are padded to equal size by repeating points; ``real`` is false for the padding slots.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.size = points.shape[1]
        self.depth = ((self.size - 1) // leaf_size).bit_length()
        slots = np.arange(self.size + -self.size % (1 << self.depth))
        padded = points.take(slots, axis=1, mode="wrap")
        for level in range(self.depth):
            slots = slots.reshape(1 << level, -1)
            node_points = padded.take(slots, axis=1)
            split_coords = node_points[
                np.ptp(node_points, axis=2).argmax(axis=0), np.arange(len(slots))
            ]
            slots = np.take_along_axis(
                slots, np.argpartition(split_coords, slots.shape[1] // 2), axis=1
            )
        self.slots = slots.reshape(1 << self.depth, -1)
        self.real = self.slots < self.size
        self.points = padded.take(self.slots, axis=1)
        self.lows = self._levels(np.minimum, self.points)
        self.highs = self._levels(np.maximum, self.points)
        self.sums = self._levels(np.add, self.points * self.real)
        self.counts = self._levels(np.add, self.real.astype(np.int64))

    def boxes(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of the given nodes' bounding boxes."""
        return self.lows[level].take(nodes, axis=1), self.highs[level].take(
            nodes, axis=1
        )

    def _levels(self, reducer: np.ufunc, slot_values: np.ndarray) -> list[np.ndarray]:
        levels = [reducer.reduce(slot_values, axis=-1)]
        for _ in range(self.depth):
            levels.insert(0, reducer(levels[0][..., 0::2], levels[0][..., 1::2]))
        return levels


class Assignment(NamedTuple):
    """Each point's ``nearest`` entry, each entry's ``sums`` and ``counts``, and the number of distances computed."""

    nearest: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    measured: int


def assign(points: KdTree, entries: KdTree) -> Assignment:
    """Assign every point to its nearest entry. The ``entries`` tree must have one entry per leaf."""
    nearest = np.empty(points.slots.size, np.int64)
    sums = np.zeros((entries.size, len(points.points)), np.int64)
    counts = np.zeros(entries.size, np.int64)
    nodes = candidates = np.zeros(1, np.int64)
    for step in range(max(points.depth, entries.depth) + 1):
        level = min(step, points.depth)
        entry_level = min(step, entries.depth)
        if 0 < step <= points.depth:
            nodes, candidates = _expand_child_pairs(
                nodes, candidates, points.counts[level]
            )
        if 0 < step <= entries.depth:
            candidates, nodes = _expand_child_pairs(
                candidates, nodes, entries.counts[entry_level]
            )
        lower, upper = _compute_distance_bounds(
            *points.boxes(level, nodes), *entries.boxes(entry_level, candidates)
        )
        within_bound = lower <= _min_per_node(nodes, upper)
        nodes = nodes[within_bound]
        candidates = candidates[within_bound]
        upper = upper[within_bound]
        if entry_level < entries.depth:
            continue
        best_candidates = _min_per_node(
            nodes,
            np.where(upper == _min_per_node(nodes, upper), candidates, _MAX_DISTANCE),
        )
        not_dominated = ~_is_dominated(
            *points.boxes(level, nodes), entries, candidates, best_candidates
        )
        nodes = nodes[not_dominated]
        candidates = candidates[not_dominated]

        is_resolved = np.bincount(nodes)[nodes] == 1
        resolved_nodes = nodes[is_resolved]
        entry_ids = entries.slots[candidates[is_resolved], 0]
        nearest[points.slots.reshape(1 << level, -1)[resolved_nodes]] = entry_ids[
            :, None
        ]
        np.add.at(sums, entry_ids, points.sums[level][:, resolved_nodes].T)
        np.add.at(counts, entry_ids, points.counts[level][resolved_nodes])
        nodes = nodes[~is_resolved]
        candidates = candidates[~is_resolved]

    if len(nodes):
        leaves, nearest_ids = _find_nearest_in_leaves(
            points, entries, nodes, candidates
        )
        nearest[points.slots[leaves]] = nearest_ids
        is_real = points.real[leaves]
        for dim_sums, dim_coords in zip(sums.T, points.points):
            np.add.at(dim_sums, nearest_ids[is_real], dim_coords[leaves][is_real])
        np.add.at(counts, nearest_ids[is_real], 1)
    return Assignment(
        nearest[: points.size], sums, counts, len(nodes) * points.slots.shape[1]
    )


def _expand_child_pairs(
    nodes: np.ndarray, paired_nodes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each node in a pair with its two children, skipping children that hold only padding."""
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    paired_nodes = np.tile(paired_nodes, 2)
    non_empty = counts[children] > 0
    return children[non_empty], paired_nodes[non_empty]


def _compute_distance_bounds(
    low, high, other_low, other_high
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distance between two bounding boxes."""
    gap = np.maximum(np.maximum(low - other_high, other_low - high), 0)
    span = np.maximum(high - other_low, other_high - low)
    return (gap * gap).sum(axis=0), (span * span).sum(axis=0)


def _min_per_node(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each pair, the minimum value over all pairs with the same node."""
    minimums = np.full(nodes.max(initial=0) + 1, _MAX_DISTANCE)
    np.minimum.at(minimums, nodes, values)
    return minimums[nodes]


def _is_dominated(
    low, high, entries: KdTree, candidates: np.ndarray, best_candidates: np.ndarray
) -> np.ndarray:
    """Check whether each candidate loses to the best one even at its most favourable box corner (Kanungo et al., 2002)."""
    candidate, best = (
        entries.lows[-1].take(leaves, axis=1)
        for leaves in (candidates, best_candidates)
    )
    corner = np.where(candidate > best, high, low)
    distance_diff = ((candidate - corner) ** 2 - (best - corner) ** 2).sum(axis=0)
    return (distance_diff > 0) | (
        (distance_diff == 0)
        & (entries.slots[candidates, 0] > entries.slots[best_candidates, 0])
    )


def _find_nearest_in_leaves(
    points: KdTree, entries: KdTree, nodes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unresolved leaves and, for each of their slots, the nearest remaining candidate entry."""
    order = np.argsort(nodes)
    nodes, candidates = nodes[order], candidates[order]
    leaves, starts, leaf_of_pair = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    distances = sum(
        (point_coords[nodes] - entry_coords[candidates]) ** 2
        for point_coords, entry_coords in zip(points.points, entries.points)
    )
    is_nearest = distances == np.minimum.reduceat(distances, starts)[leaf_of_pair]
    return leaves, np.minimum.reduceat(
        np.where(is_nearest, entries.slots[candidates], _MAX_DISTANCE), starts
    )
