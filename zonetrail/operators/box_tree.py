"""Vectorised k-nearest-neighbour search that each task of the nearest-neighbour join runs on its partition.

Points are (x, y, z) rows. All distances are squared Euclidean distances.
"""

import numpy as np

LEAF_SIZE = 16

_CHUNK_SIZE = 1024


class BoxTree:
    """A complete binary tree of bounding boxes. The number of leaves must be a power of two."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: np.ndarray):
        self._levels = []
        while len(count) > 1:
            self._levels.insert(0, (low, high, count))
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            count = count[::2] + count[1::2]

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf each point reaches by greedily descending into the closer child box."""
        node = np.zeros(len(points), dtype=np.int64)
        for low, high, _ in self._levels:
            children = 2 * node, 2 * node + 1
            left_dist, right_dist = (
                _squared_distance_to_box(
                    points, low.take(child, 0), high.take(child, 0)
                )
                for child in children
            )
            node = 2 * node + (right_dist < left_dist)
        return node

    def candidate_leaves(
        self, points: np.ndarray, k: int, bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) indices, sorted by point, for leaves that may hold one of its ``k`` nearest sites.

        ``bound`` is an upper bound on each point's k-th nearest distance and is tightened in place during traversal.
        """
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        for low, high, count in self._levels:
            point_idx = point_idx.repeat(2)
            node = (2 * node).repeat(2)
            node[1::2] += 1
            coords = points.take(point_idx, 0)
            num_sites = count.take(node)
            below = low.take(node, 0) - coords
            above = coords - high.take(node, 0)
            np.minimum.at(
                bound,
                point_idx,
                np.where(
                    num_sites >= k, _squared_length(np.minimum(below, above)), np.inf
                ),
            )
            min_dist = _squared_length(np.maximum(np.maximum(below, above), 0))
            candidates = np.flatnonzero(
                (min_dist <= bound.take(point_idx)) & (num_sites > 0)
            )
            point_idx = point_idx.take(candidates)
            node = node.take(candidates)
        return point_idx, node


class SiteIndex:
    """A k-d tree over sites and their ids, split at medians into equal-sized leaves. Requires at least one site."""

    def __init__(self, ids: np.ndarray, sites: np.ndarray, leaves: int | None = None):
        leaves = leaves or next_power_of_two(len(ids) / LEAF_SIZE)
        # Pad the leaves by repeating earlier sites. Padding slots are never returned.
        slots = np.arange(-(-len(ids) // leaves) * leaves)[None, :]
        while len(slots) < leaves:
            node_sites = sites[slots % len(ids)]
            widest_axis_coords = node_sites[
                np.arange(len(slots)), :, np.ptp(node_sites, axis=1).argmax(axis=1)
            ]
            slots = np.take_along_axis(
                slots, widest_axis_coords.argsort(axis=1), axis=1
            ).reshape(2 * len(slots), -1)
        self._ids = ids[slots % len(ids)]
        self._sites = sites[slots % len(ids)]
        self._real = slots < len(ids)
        self.size = len(ids)
        self.tree = BoxTree(
            self._sites.min(axis=1), self._sites.max(axis=1), self._real.sum(axis=1)
        )

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each point's ``min(k, size)`` nearest sites, sorted by distance, then id."""
        k = min(k, self.size)
        ids = np.empty((len(points), k), dtype=np.int64)
        distances = np.empty((len(points), k))
        for start in range(0, len(points), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            ids[chunk], distances[chunk] = self._search(points[chunk], k)
        return ids, distances

    def _search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        initial_distances = np.sort(
            self._distances(points, self.tree.home_leaves(points)), axis=1
        )
        bound = (
            initial_distances[:, k - 1].copy()
            if k <= initial_distances.shape[1]
            else np.full(len(points), np.inf)
        )
        point_idx, leaf_idx = self.tree.candidate_leaves(points, k, bound)
        distances = self._distances(points[point_idx], leaf_idx)
        pair_idx, slot = np.nonzero(distances <= bound[point_idx, None])
        point_idx = point_idx[pair_idx]
        ids = self._ids[leaf_idx[pair_idx], slot]
        distances = distances[pair_idx, slot]
        sort_order = np.lexsort((ids, distances, point_idx))
        top_k = sort_order[
            np.searchsorted(point_idx, np.arange(len(points)))[:, None] + np.arange(k)
        ]
        return ids[top_k], distances[top_k]

    def _distances(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        offsets = self._sites.take(leaves, 0) - points[:, None].repeat(
            self._ids.shape[1], axis=1
        )
        return np.where(self._real.take(leaves, 0), _squared_length(offsets), np.inf)


def next_power_of_two(value: float) -> int:
    """Return the smallest power of two greater than or equal to ``value``."""
    return 1 << max(int(np.ceil(value)) - 1, 0).bit_length()


def _squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return _squared_length(np.maximum(np.maximum(low - points, points - high), 0))


def _squared_length(vectors: np.ndarray) -> np.ndarray:
    squares = vectors * vectors
    return squares[..., 0] + squares[..., 1] + squares[..., 2]
