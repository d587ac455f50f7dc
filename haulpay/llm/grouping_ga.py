"""One island of a grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 1996).

A packing is an array mapping each item to its bin. Genes are whole bins, not individual items.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MIN_REMOVED_BINS = 3
_REMOVED_BINS_PER_INJECTED = 8
_SEED_JITTER, _REPAIR_JITTER = 0.02, 2.0
# Stop early after this many consecutive offspring fail to reduce the bin count. The limit is higher
# for inputs with few items.
_PATIENCE, _PATIENCE_ITEMS = 20, 300_000


class Island:
    """Evolves packings of items, sorted by decreasing length, into bins of equal capacity."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasing order jitter."""
        items = np.arange(len(self._lengths))
        orders = (
            self._disturbed(items, _SEED_JITTER * i) for i in range(population_size)
        )
        return [
            self._best_fit(np.full(len(items), _UNASSIGNED), order) for order in orders
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Run up to ``max_offspring`` crossovers and return the top ``population_size`` packings.

        The result is sorted best first and does not depend on the order of the input packings.
        """
        initial = sorted(packings, key=np.ndarray.tobytes)
        ranked = sorted(
            {packing_cost(bins, self._lengths): bins for bins in initial}.items()
        )[:population_size]
        lower_bound = -(-self._lengths.sum() // self._capacity)
        patience = max(_PATIENCE, _PATIENCE_ITEMS // len(self._lengths))
        first_seen_step = {}
        for step in range(max_offspring):
            (min_bins, _), _ = ranked[0]
            if (
                min_bins == lower_bound
                or step - first_seen_step.setdefault(min_bins, step) > patience
            ):
                break
            recipient_idx = self._random.integers(len(ranked), size=2).min()
            donor_idx = self._random.integers(len(ranked))
            child = self.crossover(ranked[recipient_idx][1], ranked[donor_idx][1])
            ranked = sorted(
                (dict(ranked) | {packing_cost(child, self._lengths): child}).items()
            )[:population_size]
        return [bins for _, bins in ranked]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins into the recipient and repair the resulting packing.

        Recipient bins that contain an injected item are removed. As a mutation, anywhere from a few
        to nearly all other bins are also removed, sampled by free capacity and by item count (to
        release short items). Displaced items are packed into exactly full bins where possible, and
        the rest are placed by best-fit.
        """
        recipient_loads = _bin_loads(recipient, self._lengths)
        donor_loads = _bin_loads(donor, self._lengths)
        sample_size = int(
            _MIN_REMOVED_BINS * len(recipient_loads) ** self._random.random()
        )

        donor_load_by_item = donor_loads[donor]
        is_candidate = (donor_load_by_item > recipient_loads[recipient]) & (
            donor_load_by_item >= donor_loads.mean()
        )
        num_injected = (
            1 + sample_size // _REMOVED_BINS_PER_INJECTED if is_candidate.any() else 0
        )
        is_injected = np.isin(
            donor, self._random.choice(donor[is_candidate], num_injected)
        )

        weights = self._capacity - recipient_loads, np.bincount(recipient) - 1
        sampled_bins = [
            self._drawn(np.cumsum(weight), sample_size) for weight in weights
        ]
        is_removed = np.isin(
            recipient, np.concatenate([recipient[is_injected], *sampled_bins])
        )
        child = np.where(is_removed, _UNASSIGNED, recipient)
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        self._fill_exactly(child, np.flatnonzero(child == _UNASSIGNED))
        # Scale down the jitter: a few items can be tried in any order, but many need to stay close
        # to decreasing order.
        unassigned = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, self._disturbed(unassigned, _REPAIR_JITTER / (1 + len(unassigned)))
        )

    def _disturbed(self, items: np.ndarray, jitter: float) -> np.ndarray:
        """Sort items by decreasing length, with relative noise of standard deviation ``jitter``."""
        noise = self._random.normal(1, jitter, len(items))
        return items[np.argsort(-self._lengths[items] * noise, kind="stable")]

    def _drawn(self, cumulative_weights: np.ndarray, sample_size: int) -> np.ndarray:
        return cumulative_weights.searchsorted(
            self._random.random(sample_size) * cumulative_weights[-1]
        )

    def _fill_exactly(self, bins: np.ndarray, items: np.ndarray) -> None:
        """Put each long item in a new bin with one or two others that fill it exactly, if possible.

        Using two medium-length items conserves the short items, which best-fit tends to run out of.
        """
        remaining = np.bincount(self._lengths[items], minlength=self._capacity + 1)
        end_offsets = np.cumsum(remaining[::-1])[::-1]
        next_bin = bins.max() + 1

        for length in np.flatnonzero(remaining)[::-1].tolist():
            residual = self._capacity - length
            while remaining[length]:
                complements = [residual]
                if remaining[residual] <= (residual == length):
                    sizes = np.arange(residual + 1)
                    available = remaining[: residual + 1] - (sizes == length)
                    pair_counts = np.minimum(available, available[::-1]) - (
                        2 * sizes == residual
                    )
                    if pair_counts[best_size := pair_counts.argmax()] <= 0:
                        break
                    complements = [best_size, residual - best_size]
                for item_length in (length, *complements):
                    bins[items[end_offsets[item_length] - remaining[item_length]]] = (
                        next_bin
                    )
                    remaining[item_length] -= 1
                next_bin += 1

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, then renumber the bins consecutively."""
        is_assigned = bins != _UNASSIGNED
        residuals = self._capacity - _bin_loads(
            bins[is_assigned], self._lengths[is_assigned]
        )
        min_length = int(self._lengths[items].min(initial=self._capacity))
        usable_bins = np.flatnonzero(
            (residuals >= min_length) & (residuals < self._capacity)
        )
        # Encode each open bin as residual * stride + bin so the list sorts by residual capacity.
        next_bin = len(residuals)
        stride = len(residuals) + len(items)
        open_bins = np.sort(residuals[usable_bins] * stride + usable_bins).tolist()
        assignments = []
        for scaled_length in (self._lengths[items] * stride).tolist():
            if (idx := bisect_left(open_bins, scaled_length)) < len(open_bins):
                entry = open_bins.pop(idx) - scaled_length
            else:
                entry = self._capacity * stride + next_bin - scaled_length
                next_bin = next_bin + 1
            assignments.append(entry % stride)
            if entry >= min_length * stride:
                insort(open_bins, entry)
        bins[items] = assignments
        return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]


def packing_cost(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, int]:
    """Return the cost to minimize: the bin count, then the negated sum of squared bin loads.

    The second term favours uneven loads, which are closer to freeing a bin.
    """
    loads = _bin_loads(bins, lengths)
    return len(loads), -int(loads @ loads)


def _bin_loads(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(bins, lengths).astype(np.int64)
