"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin ID. Bin IDs are contiguous and start at 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1


@dataclass
class Island:
    """Evolves a population of packings for items with the given `lengths`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing, self.lengths)

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score a packing: prefer fewer bins, then uneven loads (closer to freeing a bin)."""
        loads = self.fills(packing)
        return -len(loads), float(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins required."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(volume_bound, int(np.sum(2 * self.lengths > self.capacity)))

    def best_fit(self, packing: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Place unassigned items by best-fit decreasing, perturbing the sort order by `jitter`."""
        packing, is_assigned = packing.copy(), packing != _UNASSIGNED
        packing[is_assigned] = np.unique(packing[is_assigned], return_inverse=True)[1]
        residuals = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(int)
        n_bins = len(residuals)
        open_bins = sorted(
            (residual, bin_id)
            for bin_id, residual in enumerate(residuals.tolist())
            if residual
        )
        unassigned = np.flatnonzero(~is_assigned)
        noisy_lengths = self.lengths[unassigned] * (
            1 + jitter * self.random.random(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_lengths, kind="stable")]
        for item, length in zip(unassigned.tolist(), self.lengths[unassigned].tolist()):
            if (best_idx := bisect_left(open_bins, (length, 0))) < len(open_bins):
                residual, target_bin = open_bins.pop(best_idx)
            else:
                residual, target_bin, n_bins = self.capacity, n_bins, n_bins + 1
            packing[item] = target_bin
            if residual > length:
                insort(open_bins, (residual - length, target_bin))
        return packing

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and jittered variants of it."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED, np.int32)
        return [
            self.best_fit(empty_packing, jitter)
            for jitter in np.linspace(0, 0.3, population_size)
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's fullest bins intact into the receiver.

        Receiver bins that would duplicate an item are removed. As a mutation, a few more are
        removed at random, weighted by unused capacity. Displaced items are reinserted by best fit.
        """
        donor_loads = self.fills(donor)
        injection_rate = self.random.random() ** 3
        is_selected = (donor_loads >= np.median(donor_loads)) & (
            self.random.random(len(donor_loads)) < injection_rate
        )
        is_injected = is_selected[donor]
        waste = self.capacity + 1 - self.fills(receiver)
        mutated_bins = self.random.choice(
            len(waste), self.random.integers(2, 24), p=waste / waste.sum()
        )
        is_displaced = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        child = np.where(
            is_injected,
            donor + len(waste),
            np.where(is_displaced, _UNASSIGNED, receiver),
        )
        return self.best_fit(child, jitter=0.3 * self.random.random())

    def evolve(
        self, population: list[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Run up to `max_offspring` crossovers and return the top `population_size`, best first."""
        by_fitness = {self.fitness(packing): packing for packing in population}
        lower_bound = self.fewest_bins()
        for _ in range(max_offspring):
            top_scores = sorted(by_fitness, reverse=True)[:population_size]
            if -top_scores[0][0] <= lower_bound:
                break
            by_fitness = {fitness: by_fitness[fitness] for fitness in top_scores}
            parent_ranks = self.random.integers(len(top_scores), size=(2, 2)).min(
                axis=1
            )
            child = self.crossover(
                *(by_fitness[top_scores[rank]] for rank in parent_ranks)
            )
            by_fitness[self.fitness(child)] = child
        return [
            by_fitness[fitness]
            for fitness in sorted(by_fitness, reverse=True)[:population_size]
        ]
