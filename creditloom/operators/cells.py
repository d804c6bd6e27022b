"""Spatial partitioning for the nearest-neighbour shuffle, and k-NN search within a single cell."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Conservative relative tolerance for rounding error, so that pruning never drops a true neighbour.
_ROUNDING_TOLERANCE = 1e-12

# Number of pairwise distances estimated per block, sized to fit in a CPU core's cache.
_BLOCK_PAIRS = 2**18


class CellTree:
    """A k-d tree of median splits fitted on a sample. Each leaf is a cell; equal vectors map to the same cell.

    Nodes are numbered breadth first. Node ``n`` routes values above ``cut[n]`` on ``axis[n]`` to
    ``left[n] + 1`` and all others to ``left[n]``; a leaf has ``left[n] == 0``.
    """

    def __init__(self, sample: np.ndarray, least: int, most: int) -> None:
        """Split cells with more than ``most`` sample points, unless a child would have fewer than ``least``."""
        nodes, queue = [], deque([sample])
        while queue:
            points = queue.popleft()
            axis, threshold = (
                _find_median_split(points, least)
                if len(points) > most
                else (None, None)
            )
            if axis is None:
                nodes.append((0, 0.0, 0))
                continue
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            right_mask = points[:, axis] > threshold
            queue.extend((points[~right_mask], points[right_mask]))
        self.axis, self.cut, self.left = map(np.array, zip(*nodes))
        self.lo = self.hi = None

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        rows = np.arange(len(vectors))
        node = np.zeros(len(vectors), int)
        while (is_internal := self.left[node] > 0).any():
            node = np.where(
                is_internal,
                self.left[node] + (vectors[rows, self.axis[node]] > self.cut[node]),
                node,
            )
        return node

    def enclose(
        self, boxes: Iterable[tuple[int, Sequence[float], Sequence[float]]]
    ) -> None:
        """Store each cell's bounding box over the full data and propagate the bounds to its ancestors."""
        cells, lower_bounds, upper_bounds = map(np.array, zip(*boxes))
        self.lo, self.hi = np.empty((2, len(self.left), lower_bounds.shape[1]))
        self.lo[cells], self.hi[cells] = lower_bounds, upper_bounds
        for node in np.flatnonzero(self.left)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.lo[node], self.hi[node] = self.lo[children].min(axis=0), self.hi[
                children
            ].max(axis=0)

    def within(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(cell, row indices, distances)`` for the vectors within ``radius`` of a cell's bounding box."""
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            points = vectors[rows]
            box_distances = np.linalg.norm(
                points - points.clip(self.lo[node], self.hi[node]), axis=1
            )
            in_radius = box_distances <= radius[rows] * (1 + _ROUNDING_TOLERANCE)
            if not in_radius.any():
                continue
            if self.left[node]:
                stack += [
                    (self.left[node], rows[in_radius]),
                    (self.left[node] + 1, rows[in_radius]),
                ]
            else:
                yield node, rows[in_radius], box_distances[in_radius]


def _find_median_split(
    points: np.ndarray, least: int
) -> tuple[int, float] | tuple[None, None]:
    """Find the median split on the highest-variance axis that leaves ``least`` or more points on each side."""
    medians = np.median(points, axis=0)
    num_below = (points < medians).sum(axis=0)
    num_above = (points > medians).sum(axis=0)
    # Points equal to the median go to the smaller side, so that binary features can be split.
    thresholds = np.where(
        num_below > num_above, np.nextafter(medians, -np.inf), medians
    )
    variances = np.where(
        np.maximum(num_below, num_above) >= least, points.var(axis=0), 0.0
    )
    axis = int(variances.argmax())
    return (axis, float(thresholds[axis])) if variances[axis] > 0 else (None, None)


def find_nearest_in_cell(
    visitors: np.ndarray,
    visitor_ids: np.ndarray,
    radius: np.ndarray,
    hosts: np.ndarray,
    host_ids: np.ndarray,
    k: int,
    leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Find the k nearest reference points (``hosts``) within ``radius`` of each query point (``visitors``).

    Returns query row indices, distances and reference ids, excluding self-matches. The cell is subdivided
    into leaves of at most ``leaf_rows``. Each query's own leaf is searched first to tighten its radius, and
    leaves outside that radius are pruned.
    """
    tree = CellTree(hosts, least=k + 1, most=leaf_rows)
    leaves, query_leaves, radius, matches = (
        _group_indices_by_value(tree.locate(hosts)),
        tree.locate(visitors),
        radius.copy(),
        [],
    )
    tree.enclose(
        (leaf, hosts[rows].min(axis=0), hosts[rows].max(axis=0))
        for leaf, rows in leaves.items()
    )

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        for query_pos, ref_pos in _iter_candidate_pairs(
            visitors[rows], radius[rows], hosts[leaves[leaf]], k + 1
        ):
            not_self = visitor_ids[rows[query_pos]] != host_ids[leaves[leaf][ref_pos]]
            query_idx, ref_idx = (
                rows[query_pos[not_self]],
                leaves[leaf][ref_pos[not_self]],
            )
            sq_distances = sum(
                (visitors[query_idx, axis] - hosts[ref_idx, axis]) ** 2
                for axis in range(hosts.shape[1])
            )
            query_idx, distances, ref_ids, ranks = _select_top_k(
                query_idx, np.sqrt(sq_distances), host_ids[ref_idx], k
            )
            np.minimum.at(radius, query_idx[ranks == k - 1], distances[ranks == k - 1])
            matches.append((query_idx, distances, ref_ids))

    for leaf, rows in _group_indices_by_value(query_leaves).items():
        search_leaf(leaf, rows)
    for leaf, rows, _ in tree.within(visitors, radius):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return _select_top_k(*map(np.concatenate, zip(*matches)), k)[:3]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values, np.split(order, group_starts[1:])))


def _select_top_k(
    query_idx: np.ndarray, distances: np.ndarray, ref_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's k nearest matches with zero-based ranks, breaking ties by the smaller reference id."""
    order = np.lexsort((ref_ids, distances, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[ranks < k]
    return query_idx[top_k], distances[top_k], ref_ids[top_k], ranks[ranks < k]


def _iter_candidate_pairs(
    visitors: np.ndarray, radius: np.ndarray, hosts: np.ndarray, num_neighbours: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and reference row indices of candidate pairs, in query order.

    The candidates include each query's ``num_neighbours`` nearest points within its radius. Squared distances
    are estimated as ``|q|^2 + |r|^2 - 2 q.r``. This takes a single matrix product but loses precision, so it
    is only used to select candidates.
    """
    centre = np.median(hosts, axis=0)
    visitors = visitors - centre
    hosts = hosts - centre
    ref_sq_norms = (1 - _ROUNDING_TOLERANCE) * (hosts**2).sum(axis=1)
    kth = min(num_neighbours, len(hosts)) - 1
    block_rows = max(_BLOCK_PAIRS // len(hosts), 16)
    for start in range(0, len(visitors), block_rows):
        block = slice(start, start + block_rows)
        query_sq_norms = (visitors[block] ** 2).sum(axis=1)
        partial_sq_distances = -2 * visitors[block] @ hosts.T
        partial_sq_distances += ref_sq_norms
        limit = np.minimum(
            query_sq_norms + np.partition(partial_sq_distances, kth, axis=1)[:, kth],
            radius[block] ** 2,
        )
        tolerance = 16 * _ROUNDING_TOLERANCE * (abs(limit) + query_sq_norms)
        query_idx, ref_idx = np.nonzero(
            partial_sq_distances <= (limit + tolerance - query_sq_norms)[:, None]
        )
        yield query_idx + start, ref_idx
