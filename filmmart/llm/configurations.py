"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins,
allowing fractional configurations, while covering every length's count (Gilmore and Gomory, 1961).
Its size depends only on the capacity, so planning costs the same for a thousand items or billions.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Pairs of (length exponent for an item's initial price, approximate number of configurations to add).
# Pricing long items higher is slower, but helps when there are few short items to fill the gaps.
SOLVER_SETTINGS = ((1.0, 16_384), (1.02, 2048), (1.08, 2048))
# Skip the remaining solver settings once the bins reach this fill ratio.
_TARGET_FILL_RATIO = 0.9999
_MAX_SLICES = 1024
# Accept a configuration whose value reaches this fraction of the optimum under the last pricing.
_NEAR_OPTIMAL_RATIO = 0.999
_TRACES_PER_TABLE = 32
_MAX_ROUNDING_PASSES = 3
_FILLER_FRACTIONS = (0, 1 / 4, 1 / 2)


def plan_bins(counts: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``counts[length]`` items of each length.

    The capacity is the last index of ``counts``.
    """
    lower_bound = sum(
        length * count for length, count in enumerate(counts.tolist())
    ) / (len(counts) - 1)
    plans = []
    for exponent, steps in SOLVER_SETTINGS:
        plans += _solve_and_round(counts, exponent, steps)
        if min(map(Counter.total, plans)) <= math.ceil(
            lower_bound / _TARGET_FILL_RATIO
        ):
            break
    return min(plans, key=Counter.total)


def _solve_and_round(
    counts: np.ndarray, exponent: float, steps: int
) -> list[Counter[Configuration]]:
    """Build candidate plans: round down the LP solution, repeat on the remaining items, and pack
    the last few by best fit.
    """
    remaining, bins = counts.astype(np.int64), Counter()
    for _ in range(_MAX_ROUNDING_PASSES):
        rounded_bins = _round_down(
            solve_lp_relaxation(remaining, exponent, steps), remaining
        )
        if not rounded_bins:
            break
        bins += rounded_bins
    return [
        _pack_remaining_items(bins, remaining, fraction * (len(counts) - 1))
        for fraction in _FILLER_FRACTIONS
    ]


def _pack_remaining_items(
    bins: Counter[Configuration], remaining: np.ndarray, max_filler_length: float
) -> Counter[Configuration]:
    """Pack the ``remaining`` items. The approximate solution may waste whole bins on short items,
    so bins with no item longer than ``max_filler_length`` are repacked into the others' free space.
    """
    retained_bins = Counter()
    remaining = remaining.copy()
    for configuration, num_bins in bins.items():
        if configuration[0] > max_filler_length:
            retained_bins[configuration] = num_bins
        else:
            np.add.at(remaining, list(configuration), num_bins)
    return best_fit_decreasing(retained_bins, remaining)


def solve_lp_relaxation(
    counts: np.ndarray, exponent: float, steps: int
) -> Counter[Configuration]:
    """Find fractional configuration counts that cover ``counts``, using multiplicative weights.

    This follows the fractional covering method of Plotkin, Shmoys and Tardos (1995). A length's
    price starts near the length itself. Each step adds the most valuable configuration until another
    slice of one length's count is covered, then decays that length's price by a constant factor.
    Under-covered lengths thus become relatively more valuable, and later configurations favour them.
    """
    lengths = np.flatnonzero(counts)[::-1]
    num_slices = max(
        1, min(min(steps, int(counts.sum())) // max(len(lengths), 1), _MAX_SLICES)
    )
    decay = math.exp(-1 / math.sqrt(num_slices))
    prices = lengths**exponent
    slice_sizes = (counts[lengths] / num_slices).tolist()
    knapsack = _Knapsack(lengths, len(counts) - 1, prices)
    slice_demand = slice_sizes.copy()
    remaining_slices = [num_slices] * len(lengths)

    solution: Counter[Configuration] = Counter()
    while items := knapsack.best(prices):
        item_counts = Counter(items)
        amount = min(slice_demand[item] / count for item, count in item_counts.items())
        solution[tuple(sorted(lengths[items].tolist(), reverse=True))] += amount
        for item, count in item_counts.items():
            slice_demand[item] -= amount * count
            if slice_demand[item] <= 1e-9 * slice_sizes[item]:
                slice_demand[item], remaining_slices[item] = (
                    slice_sizes[item],
                    remaining_slices[item] - 1,
                )
                prices[item] = (
                    prices[item] * decay if remaining_slices[item] else -math.inf
                )
    return solution


class _Knapsack:
    """Pricing solver: finds the most valuable configuration by dynamic programming over capacity.

    The table stores the best value of each capacity using items of up to half a bin; at most one
    longer item can be added. Prices only decrease, so a stale table is still an upper bound. Each
    traceback tightens the entries it visits, and the full table is recomputed only when several
    consecutive tracebacks fall short of the bound.
    """

    def __init__(
        self, descending_lengths: np.ndarray, capacity: int, prices: np.ndarray
    ) -> None:
        self._lengths = descending_lengths
        self._capacity = capacity
        self._first_fitting = np.searchsorted(
            -descending_lengths, -np.arange(capacity + 1)
        ).tolist()
        self._fill(prices)

    def best(self, prices: np.ndarray) -> list[int]:
        """Return a near-optimal configuration as length indices; empty if no price is positive."""
        for _ in range(_TRACES_PER_TABLE):
            items, bound = self._trace(prices)
            if prices[items].sum() >= _NEAR_OPTIMAL_RATIO * bound:
                return items
        self._fill(prices)
        return self._trace(prices)[0]

    def _fill(self, prices: np.ndarray) -> None:
        values = np.zeros(self._capacity + 1)
        short_items = np.flatnonzero(
            (2 * self._lengths <= self._capacity) & (prices > 0)
        )[::-1]
        for length, price in zip(
            self._lengths[short_items].tolist(), prices[short_items].tolist()
        ):
            # Try 1, 2, 4, ... copies of the item, unless shorter items already reach the same value.
            while length <= self._capacity and price > values[length] * (1 + 1e-12):
                np.maximum(
                    values[length:], values[:-length] + price, out=values[length:]
                )
                length, price = 2 * length, 2 * price
        self._worth = values

    def _trace(self, prices: np.ndarray) -> tuple[list[int], float]:
        """Trace back a configuration. Ties go to the longest item, saving short ones for small gaps."""
        items, free_space, bound = [], self._capacity, 0.0
        while (first := self._first_fitting[free_space]) < len(prices):
            gains = prices[first:] + self._worth[free_space - self._lengths[first:]]
            max_gain = gains.max()
            self._worth[free_space], bound = min(
                self._worth[free_space], max(max_gain, 0)
            ), max(bound, max_gain)
            if max_gain <= 0:
                break
            items.append(first + int((gains >= max_gain * (1 - 1e-9)).argmax()))
            free_space -= int(self._lengths[items[-1]])
        return items, bound


def _round_down(
    solution: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round a solution down to whole bins and subtract their items from ``remaining`` in place."""
    bins: Counter[Configuration] = Counter()
    for configuration, amount in solution.most_common():
        item_counts = Counter(configuration)
        num_bins = min(
            int(amount + 1e-6),
            *(int(remaining[length]) // n for length, n in item_counts.items()),
        )
        if num_bins:
            bins[configuration] = num_bins
            for length, count in item_counts.items():
                remaining[length] -= num_bins * count
    return bins


def best_fit_decreasing(
    bins: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Add each item, longest first, to the fullest bin it fits in, opening a new bin if needed.

    Identical bins are processed as a group, so the running time doesn't depend on the counts.
    """
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(items), items, num_bins) for items, num_bins in bins.items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, items, num_bins = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            insort(
                groups,
                (
                    free_space - items_per_bin * length,
                    items + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if items and bins_used < num_bins:
                insort(groups, (free_space, items, num_bins - bins_used))
            remaining -= items_per_bin * bins_used
    packed_bins: Counter[Configuration] = Counter()
    for _, items, num_bins in groups:
        packed_bins[tuple(sorted(items, reverse=True))] += num_bins
    return packed_bins
