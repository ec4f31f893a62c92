"""Choose sequence packing strategies from a length histogram (Krell et al., 2021).

A strategy is a combination of chunk sizes that fits a context window. Cost depends on the window, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

PackingStrategy = tuple[int, ...]


def enumerate_exact_strategies(
    sizes: Sequence[int], room: int, depth: int
) -> Iterator[PackingStrategy]:
    """Yield every combination of at most ``depth`` sizes, with replacement, that sums to ``room``.

    ``sizes`` must be in descending order.
    """
    for i, size in enumerate(sizes):
        if size * depth < room:
            return
        if size == room:
            yield (size,)
        elif size < room:
            yield from (
                (size, *rest)
                for rest in enumerate_exact_strategies(
                    sizes[i:], room - size, depth - 1
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``|matrix @ x - target|``, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    passive_set, coeffs = np.empty(0, int), np.empty(0)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, passive_set] @ coeffs) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set, coeffs = np.append(passive_set, neg_gradient.argmax()), np.append(
            coeffs, 0
        )
        while True:
            columns = matrix[:, passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(optimum < 0)
            if not len(negative):
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop that column.
            step_sizes = coeffs[negative] / (coeffs[negative] - optimum[negative])
            coeffs += step_sizes.min() * (optimum - coeffs)
            passive_set, coeffs = (
                np.delete(values, negative[step_sizes.argmin()])
                for values in (passive_set, coeffs)
            )
        coeffs = optimum
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = coeffs
    return solution


def _fit_repeat_counts(
    histogram: Mapping[int, int], room: int, depth: int
) -> list[tuple[PackingStrategy, int]]:
    """Return exact strategies with the rounded repeat counts that best fit the histogram, highest count first."""
    sizes = sorted(histogram, reverse=True)
    strategies = list(enumerate_exact_strategies(sizes, room, depth))
    if not strategies:
        return []
    matrix = (
        np.stack(
            [
                np.bincount(strategy, minlength=room + 1)[sizes]
                for strategy in strategies
            ]
        )
        .astype(float)
        .T
    )
    repeats = np.rint(
        non_negative_least_squares(
            matrix, np.array([histogram[size] for size in sizes], float)
        )
    )
    return [
        (strategies[i], int(repeats[i]))
        for i in np.argsort(-repeats, kind="stable")
        if repeats[i]
    ]


def _build_greedy_strategy(remaining: Mapping[int, int], room: int) -> PackingStrategy:
    """Build a strategy by repeatedly adding the largest remaining chunk that fits."""
    strategy = []
    for size in sorted(remaining, reverse=True):
        count = min(remaining[size], room // size)
        strategy += [size] * count
        room -= size * count
    return tuple(strategy)


def choose_packing_strategies(
    histogram: Mapping[int, int], room: int, depth: int
) -> list[tuple[PackingStrategy, int]]:
    """Return (strategy, repeat count) pairs that together provide exactly one slot for every chunk."""
    remaining, selected = Counter(histogram), []

    def allocate(strategy: PackingStrategy, max_repeats: int) -> None:
        size_counts = Counter(strategy)
        if repeats := min(
            max_repeats,
            *(remaining[size] // count for size, count in size_counts.items()),
        ):
            remaining.subtract(
                {size: count * repeats for size, count in size_counts.items()}
            )
            selected.append((strategy, repeats))

    for strategy, repeats in _fit_repeat_counts(histogram, room, depth):
        allocate(strategy, repeats)
    while remaining.total():
        allocate(_build_greedy_strategy(remaining, room), remaining.total())
    return selected
