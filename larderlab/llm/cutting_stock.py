"""Cutting-stock solver for a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size packed into one sequence. The solver uses column
generation: a linear programme (LP) chooses how often to use each pattern, and a knapsack over its
dual prices generates new patterns. Problem size depends on sequence capacity, not on item count.
"""

import logging
from collections.abc import Iterator

import numpy as np

# Relative optimality gap for the LP. An absolute gap of half a sequence is also accepted.
TOLERANCE = 5e-4

# Limit on knapsack solves per item size. Hitting it can add padding but never drops an item.
KNAPSACKS_PER_SIZE = 40

_EPSILON = 1e-9

_log = logging.getLogger(__name__)


def size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_classes`` sizes and demands, rounding lengths up where it pads least."""
    sizes, demands = lengths, counts.copy()
    while len(sizes) > max_classes:
        merge_idx = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_idx + 1] += demands[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demands = np.delete(demands, merge_idx)
    return sizes, demands


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        if price <= value[size] + _EPSILON:
            continue
        # Binary decomposition: bundles of 1, 2, 4, ... copies can form any item count.
        while size <= capacity:
            candidate_value = value[:-size] + price
            np.putmask(last_item[size:], candidate_value > value[size:], item)
            np.maximum(value[size:], candidate_value, out=value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes))
    rows = np.arange(len(sizes))
    remaining = capacity - sizes
    while (fits := last_item[remaining] >= 0).any():
        rows, remaining = rows[fits], remaining[fits]
        patterns[rows, last_item[remaining]] += 1
        remaining = remaining - sizes[last_item[remaining]]
    return patterns


class _SimplexSolver:
    """Revised simplex solver that minimises the sequence count while meeting demands exactly."""

    def __init__(self, sizes: np.ndarray, demands: np.ndarray, capacity: int):
        copies = capacity // sizes
        self.patterns = np.diag(copies)
        self.inverse = np.diag(1 / copies)
        # Perturb the demands to prevent cycling among degenerate bases.
        self.uses = (
            demands + 1e-6 * (1 + np.random.default_rng(0).random(len(sizes)))
        ) / copies

    def prices(self) -> np.ndarray:
        """Return the dual price of each size, in sequences per item."""
        return self.inverse.sum(axis=0)

    def admit(self, columns: np.ndarray) -> bool:
        """Pivot until no column has negative reduced cost; return whether any entered the basis."""
        pivoted = False
        while (column_values := columns @ self.prices()).max() > 1 + 1e3 * _EPSILON:
            self._pivot(columns[column_values.argmax()])
            pivoted = True
        return pivoted

    def _pivot(self, pattern: np.ndarray) -> None:
        nonzero = np.flatnonzero(pattern)
        direction = self.inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > 1e2 * _EPSILON)
        leaving = candidates[np.argmin(self.uses[candidates] / direction[candidates])]
        step, row = (
            array[leaving] / direction[leaving] for array in (self.uses, self.inverse)
        )
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.inverse -= np.outer(direction, row)
        self.patterns[leaving], self.uses[leaving], self.inverse[leaving] = (
            pattern,
            step,
            row,
        )


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns as rows and their fractional sequence counts.

    Dual prices oscillate between iterations, so the knapsack uses prices smoothed towards those
    with the best lower bound so far (Wentges, 1997), as long as that yields improving columns.
    """
    solver = _SimplexSolver(sizes, demands, capacity)
    best_prices, smoothing = sizes / capacity, 0.9
    for _ in range(KNAPSACKS_PER_SIZE * len(sizes)):
        objective = solver.uses.sum()
        if (
            objective - demands @ best_prices <= max(TOLERANCE * objective, 0.5)
            or smoothing < 0
        ):
            break
        prices = smoothing * best_prices + (1 - smoothing) * solver.prices()
        columns = find_best_patterns(sizes, prices, capacity)
        feasible_prices = prices / (columns @ prices).max()
        if demands @ feasible_prices > demands @ best_prices:
            best_prices = feasible_prices
        smoothing = 0.9 if solver.admit(columns) else round(smoothing - 0.3, 1)
    else:
        _log.warning(
            "Packing stopped at %d sequences; %d might do",
            objective,
            demands @ best_prices,
        )
    return solver.patterns, solver.uses


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (pattern, sequence count) pairs that meet the demands exactly.

    The LP solution is rounded down. The remainder, less than one sequence per size, is packed
    greedily, longest item first.
    """
    unmet = demands.copy()

    def apply_pattern(pattern: np.ndarray, max_count: float) -> tuple[np.ndarray, int]:
        count = int(min(max_count, (unmet[pattern > 0] // pattern[pattern > 0]).min()))
        unmet[:] -= count * pattern
        return pattern, count

    if unmet.any():
        rounded = map(apply_pattern, *solve_relaxation(sizes, demands, capacity))
        yield from ((pattern, count) for pattern, count in rounded if count)
    while unmet.any():
        pattern, remaining_capacity = np.zeros_like(unmet), capacity
        for item in np.flatnonzero(unmet)[::-1]:
            pattern[item] = min(unmet[item], remaining_capacity // sizes[item])
            remaining_capacity -= pattern[item] * sizes[item]
        yield apply_pattern(pattern, np.inf)
