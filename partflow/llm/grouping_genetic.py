"""Genetic operators for bin packing one pool of items on a single island (subpopulation).

Genes are whole bins, following Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing"
(1996). A packing is an array mapping each item to its bin id; ids are contiguous and start at 0.
"""

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 4
_ELIMINATED_BINS = 3
_ORDER_NOISE = 0.02


class Island:
    """Evolves packings of items of the given ``sizes`` into bins of ``capacity``."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-self._sizes.sum() // capacity), (2 * sizes > capacity).sum()
        )

    def evolve(
        self, population: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Grow the population to ``size``, generate offspring, and return it sorted by cost.

        The best packing is always kept. Stops early once the bin count reaches its lower bound.
        """
        population = sorted(population or [self._founder(noise=0)], key=self.cost)[
            :size
        ]
        while num_children and population[0].max() + 1 > self._fewest_bins:
            if len(population) < size:
                candidate = self._founder(_ORDER_NOISE)
            else:
                # Tournament selection: each parent is the fitter of two random packings.
                receiver_idx, donor_idx = self._random.integers(size, size=(2, 2)).min(
                    axis=1
                )
                candidate = self.crossover(
                    population[receiver_idx], population[donor_idx]
                )
                num_children -= 1
            population = sorted([candidate, *population], key=self.cost)[:size]
        return population

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a bonus for uneven fills, which are closer to saving a bin."""
        fill_ratios = self._loads(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins and drop the ``receiver`` bins that share their items.

        As a mutation, a few bins with free space are also dropped. Displaced items may replace
        smaller ones, and any items still unassigned are reinserted using best fit.
        """
        donor_loads = self._loads(donor)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled_bins, _INJECTED_BINS)
        )
        slack = self._capacity - self._loads(receiver) + 1e-9
        eliminated_bins = self._random.choice(
            len(slack), _ELIMINATED_BINS, p=slack / slack.sum()
        )

        child = np.where(
            np.isin(receiver, [*receiver[is_injected], *eliminated_bins]), -1, receiver
        )
        child[is_injected] = len(slack) + donor[is_injected]
        is_assigned = child >= 0
        child[is_assigned] = (np.cumsum(np.bincount(child[is_assigned]) > 0) - 1)[
            child[is_assigned]
        ]
        self._swap_in(child)
        displaced = np.flatnonzero(child < 0)
        return self._best_fit(
            child, displaced[np.argsort(-self._sizes[displaced], kind="stable")]
        )

    def _founder(self, noise: float) -> np.ndarray:
        """Build an initial packing using best-fit decreasing, with ``noise`` in the sort order."""
        noisy_sizes = self._sizes * (
            1 + noise * self._random.standard_normal(len(self._sizes))
        )
        return self._best_fit(
            np.full(len(noisy_sizes), -1, np.int32),
            np.argsort(-noisy_sizes, kind="stable"),
        )

    def _swap_in(self, packing: np.ndarray) -> None:
        """Swap each unassigned item for a smaller one where possible, choosing the tightest fit."""
        slack = np.append(self._capacity - self._loads(packing), 0)
        for item in np.flatnonzero(packing < 0):
            gains = self._sizes[item] - self._sizes
            new_slack = slack[packing] - gains
            candidates = np.flatnonzero((gains > 0) & (new_slack >= 0))
            if len(candidates):
                evicted = candidates[new_slack[candidates].argmin()]
                slack[packing[evicted]] = new_slack[evicted]
                packing[item], packing[evicted] = packing[evicted], -1

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        slack_by_bin = (self._capacity - self._loads(packing)).tolist()
        open_bins = sorted(
            (slack, bin_id) for bin_id, slack in enumerate(slack_by_bin) if slack
        )
        num_bins, assignments = len(slack_by_bin), []
        for size in self._sizes[items].tolist():
            position = bisect_left(open_bins, (size, 0))
            if position < len(open_bins):
                slack, bin_id = open_bins.pop(position)
            else:
                slack, bin_id, num_bins = self._capacity, num_bins, num_bins + 1
            insort(open_bins, (slack - size, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)
