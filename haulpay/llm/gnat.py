"""Geometric near-neighbour access tree (GNAT) over codebook entries (Brin, VLDB 1995).

Each node has a few split points, and every other entry is assigned to the branch of the nearest
one. The node stores the range of distances from each split point to each branch. By the triangle
inequality, a query's distance to one split point then bounds its distance to every entry of every
branch.

The nearest entry is selected using exact integer squared distances. Their square roots are used
only for pruning and are rounded outwards, and a branch is pruned only if its lower bound strictly
exceeds the best distance. Tied entries are therefore always visited, and the lowest index is chosen.
"""

from typing import NamedTuple

import numpy as np

# Well above the relative error of converting an integer to a double and taking its square root.
_ROUNDING_MARGIN = 2.0**-40


class _Node(NamedTuple):
    """A tree node. Bounds at [i, j] are from split point i to branch j, including split point j."""

    splits: list[int]
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: "list[_Node | None]"


class NearestMatches(NamedTuple):
    """The nearest entry index, squared distance and number of distance evaluations per query."""

    indexes: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class Gnat:
    """Index for batched nearest-neighbour search over a non-empty array of integer ``entries``."""

    def __init__(self, entries: np.ndarray, degree: int = 4) -> None:
        self._entries, self._degree = entries, degree
        # Deduplicate entries, keeping the first occurrence because ties go to the lowest index.
        first_indexes = {
            tuple(entry): index for index, entry in reversed(list(enumerate(entries)))
        }
        self._root = self._grow(np.sort(list(first_indexes.values())))

    def nearest(self, queries: np.ndarray) -> NearestMatches:
        """Find the nearest entry to each query row, breaking ties by lowest index."""
        queries = self._widened(queries)
        best = NearestMatches(
            *(np.zeros(len(queries), dtype) for dtype in (int, queries.dtype, int))
        )
        radii = np.full(len(queries), np.inf)
        self._search(self._root, queries, np.arange(len(queries)), best, radii)
        return best

    def _grow(self, entry_ids: np.ndarray) -> _Node | None:
        if not len(entry_ids):
            return None
        points = self._widened(self._entries[entry_ids])
        split_indexes = [0]
        sq_dists = [_squared_distances(points, points[0])]
        while len(split_indexes) < min(self._degree, len(entry_ids)):
            split_indexes.append(int(np.min(sq_dists, axis=0).argmax()))
            sq_dists.append(_squared_distances(points, points[split_indexes[-1]]))
        branch_masks = (
            np.argmin(sq_dists, axis=0) == np.arange(len(split_indexes))[:, None]
        )
        lower, upper = _sqrt_bounds(np.stack(sq_dists))
        splits = entry_ids[split_indexes]
        return _Node(
            splits.tolist(),
            np.stack([lower[:, mask].min(axis=1) for mask in branch_masks], axis=1),
            np.stack([upper[:, mask].max(axis=1) for mask in branch_masks], axis=1),
            [
                self._grow(np.setdiff1d(entry_ids[mask], splits))
                for mask in branch_masks
            ],
        )

    def _search(
        self,
        node: _Node,
        queries: np.ndarray,
        query_ids: np.ndarray,
        best: NearestMatches,
        radii: np.ndarray,
    ) -> None:
        """Update ``best`` and ``radii`` (best distances, rounded up) in place for ``query_ids``."""
        lower_bounds = np.zeros((len(node.splits), len(query_ids)))
        for branch, entry_id in enumerate(node.splits):
            (positions,) = (lower_bounds[branch] <= radii[query_ids]).nonzero()
            active_ids = query_ids[positions]
            sq_dists = _squared_distances(queries[active_ids], self._entries[entry_id])
            lower, upper = _sqrt_bounds(sq_dists)

            best_sq_dists = best.distances[active_ids]
            wins_tie = (sq_dists == best_sq_dists) & (
                entry_id < best.indexes[active_ids]
            )
            is_better = (
                (best.measured[active_ids] == 0) | (sq_dists < best_sq_dists) | wins_tie
            )
            improved_ids = active_ids[is_better]
            best.indexes[improved_ids], best.distances[improved_ids] = (
                entry_id,
                sq_dists[is_better],
            )
            best.measured[active_ids] += 1
            radii[improved_ids] = upper[is_better]

            outer_gap = lower - node.farthest[branch, :, None]
            inner_gap = node.nearest[branch, :, None] - upper
            lower_bounds[:, positions] = np.maximum(
                lower_bounds[:, positions], np.maximum(outer_gap, inner_gap)
            )
        for subtree, bounds in zip(node.subtrees, lower_bounds, strict=True):
            if subtree and len(active_ids := query_ids[bounds <= radii[query_ids]]):
                self._search(subtree, queries, active_ids, best, radii)

    def _widened(self, points: np.ndarray) -> np.ndarray:
        """Cast points to int64, or to Python integers if a squared distance could overflow."""
        max_diff = sum(
            float(abs(values).max(initial=0)) for values in (points, self._entries)
        )
        return points.astype(
            np.int64 if points.shape[1] * max_diff**2 < 2**62 else object
        )


def _squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    differences = points - entry.astype(points.dtype)
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_bounds(sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    roots = np.sqrt(sq_dists.astype(np.float64))
    return roots * (1 - _ROUNDING_MARGIN), roots * (1 + _ROUNDING_MARGIN)
