"""Bin packing for a histogram of item lengths, using the configuration linear program (LP).

A pattern is a multiset of lengths that fits in one bin. The LP chooses how often to use each pattern
so that the demand for every length is met with the fewest bins (Gilmore and Gomory, 1961). It is solved
by multiplicative weights: a length's dual price rises while its demand is unmet, and a pattern's usage
rises while its total price exceeds the cost of one bin. New patterns come from a knapsack pricing
problem (column generation). Runtime depends only on the capacity, not on the number of items.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

PRICING_ROUNDS = 40
STEPS_PER_PRICING = 60

# Each step multiplies a price by (demand / coverage) to this power. Usage updates scale with the inverse of this rate.
PRICE_LEARNING_RATE = 0.002
MAX_EXPONENT = 3.0

# Patterns are pruned when their share of every length's coverage is below this threshold. New ones start above it.
NEGLIGIBLE_SHARE = 1e-4
STARTING_SHARE = 0.1

# Usage is rounded up when its fractional part reaches the threshold. The result with the fewest bins is kept.
ROUNDING_THRESHOLDS = (1.0, 0.75, 0.5, 0.25)


def pack_histogram(demand: np.ndarray) -> Counter[Pattern]:
    """Return the number of bins per pattern to pack exactly ``demand[n]`` items of each length ``n >= 1``.

    The bin capacity is the last index of ``demand``.
    """
    patterns, usage = solve_relaxation(demand)
    usage_order = np.argsort(-usage, kind="stable")
    solutions = [
        _round_solution(
            [
                (patterns[index], int(usage[index] + 1 - threshold))
                for index in usage_order
            ],
            demand,
        )
        for threshold in ROUNDING_THRESHOLDS
    ]
    return min(solutions, key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return the patterns and fractional usage of a near-feasible, near-optimal solution to the LP relaxation."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    if not lengths:
        return [], np.empty(0)
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    pool = {
        (length,) * (capacity // length): demand[length] / (capacity // length)
        for length in lengths
    }
    for _ in range(PRICING_ROUNDS):
        for pattern in _solve_pricing_problem(prices, lengths):
            pool.setdefault(
                pattern,
                STARTING_SHARE
                * min(demand[length] for length in set(pattern))
                / len(pattern),
            )
        patterns, usage = list(pool), np.fromiter(pool.values(), float)
        entries = [
            (row, *entry)
            for row, pattern in enumerate(patterns)
            for entry in Counter(pattern).items()
        ]
        rows, columns, counts = np.array(entries).T.copy()

        # Each pattern costs one bin, so the first usage update depends on its total price minus that cost.
        values = np.ones(len(patterns))
        for _ in range(STEPS_PER_PRICING):
            prev_values = values
            values = np.bincount(rows, counts * prices[columns])
            usage *= np.exp(
                np.clip(
                    (values - prev_values) / PRICE_LEARNING_RATE,
                    -MAX_EXPONENT,
                    MAX_EXPONENT,
                )
            )
            coverage = np.bincount(columns, counts * usage[rows], len(demand))
            prices[lengths] *= (
                demand[lengths] / coverage[lengths]
            ) ** PRICE_LEARNING_RATE

        shares = np.zeros(len(patterns))
        np.maximum.at(shares, rows, counts * usage[rows] / coverage[columns])
        pool = {
            patterns[row]: usage[row]
            for row in np.flatnonzero(shares >= NEGLIGIBLE_SHARE)
        }
    return list(pool), np.fromiter(pool.values(), float)


def _solve_pricing_problem(prices: np.ndarray, lengths: list[int]) -> list[Pattern]:
    """Solve an unbounded knapsack to find, for each length, the highest-priced pattern that contains it."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity)
    best_patterns = [()]
    for space in range(1, capacity):
        # Candidates are ordered longest item first, so ties go to the longest item.
        values = best_values[:space] + prices[space:0:-1]
        rest = int(np.argmax(values >= values.max() - 1e-12))
        best_values[space] = values[rest]
        best_patterns.append(
            (space - rest, *best_patterns[rest])
            if prices[space - rest]
            else best_patterns[rest]
        )
    return [
        tuple(sorted((length, *best_patterns[capacity - length]), reverse=True))
        for length in lengths
    ]


def _round_solution(
    rounded_usage: list[tuple[Pattern, int]], demand: np.ndarray
) -> Counter[Pattern]:
    """Apply the rounded pattern usage without exceeding demand, then pack the rest with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_free_space = defaultdict(list)

    def add_bins(pattern: Pattern, n_bins: int) -> None:
        if n_bins:
            bins_by_free_space[capacity - sum(pattern)].append((pattern, n_bins))

    for pattern, usage in rounded_usage:
        if usage:
            n_bins = min(
                usage,
                *(
                    remaining[length] // count
                    for length, count in Counter(pattern).items()
                )
            )
            add_bins(pattern, n_bins)
            for length in pattern:
                remaining[length] -= n_bins

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (
                    space
                    for space in range(length, capacity)
                    if bins_by_free_space[space]
                ),
                capacity,
            )
            per_bin = min(space // length, remaining[length])
            pattern, n_bins = (
                bins_by_free_space[space].pop()
                if space < capacity
                else ((), remaining[length] // per_bin)
            )
            n_filled = min(n_bins, remaining[length] // per_bin)
            add_bins(pattern, n_bins - n_filled)
            add_bins(pattern + (length,) * per_bin, n_filled)
            remaining[length] -= n_filled * per_bin

    bin_counts = Counter()
    for pattern, n_bins in (
        group for groups in bins_by_free_space.values() for group in groups
    ):
        bin_counts[tuple(sorted(pattern, reverse=True))] += n_bins
    return bin_counts
