"""Compute a bin-packing plan from a length histogram: which lengths share a sequence, and how often.

The cost depends only on the number of length classes, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Solver tolerance: stop when no combination's gain, measured in pieces, reaches this value.
_MIN_GAIN = 1e-3


class PackingPattern(NamedTuple):
    """The piece `lengths` packed into one sequence, and the number of such sequences (`repeats`)."""

    lengths: tuple[int, ...]
    repeats: int


def enumerate_exact_fits(capacity: int) -> np.ndarray:
    """Return every combination of up to three lengths that sums to `capacity`, one per row, padded with zeros."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    longest = capacity - shortest - middle
    return np.stack([longest, middle, shortest], axis=1)[longest >= middle]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. The inverse Gram matrix is updated incrementally as
    combinations enter and leave the active set, which ends up with at most one combination per length.
    """

    def compute_usage(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        usage = np.bincount(
            combinations[rows].ravel(), np.repeat(counts, 3), len(histogram)
        )
        return np.append(0.0, usage[1:])

    active = np.empty(0, int)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    for _ in range(30 * len(histogram)):
        gains = (histogram - compute_usage(active, repeats))[lengths_by_position].sum(
            axis=0
        )
        entering = gains.argmax(keepdims=True)
        column = compute_usage(entering, np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        direction = np.append(-(gram_inv @ gram_column), 1.0)
        schur_complement = column @ column + gram_column @ direction[:-1]
        if gains[entering[0]] < _MIN_GAIN or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0.0)
        while True:
            step = gram_inv @ (histogram - compute_usage(active, repeats))[
                combinations[active]
            ].sum(axis=1)
            infeasible = np.flatnonzero(repeats + step < 0)
            if not len(infeasible):
                repeats += step
                break
            leaving = infeasible[np.argmin(repeats[infeasible] / -step[infeasible])]
            keep_mask = np.arange(len(active)) != leaving
            repeats = np.maximum(repeats - step * repeats[leaving] / step[leaving], 0)[
                keep_mask
            ]
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            active = active[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
    return np.bincount(active, repeats, len(combinations))


def pack_greedily(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, updating sequences with identical contents in bulk."""
    capacity = len(histogram) - 1
    patterns_by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if patterns_by_free_space[free_space]
                ),
                capacity,
            )
            lengths, n_available = (
                patterns_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_available, remaining // per_sequence)
            if lengths and n_used < n_available:
                patterns_by_free_space[free_space].append(
                    PackingPattern(lengths, n_available - n_used)
                )
            patterns_by_free_space[free_space - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, n_used)
            )
            remaining -= per_sequence * n_used
    return [
        pattern
        for free_space in sorted(patterns_by_free_space)
        for pattern in patterns_by_free_space[free_space]
    ]


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that hold exactly `histogram[n]` pieces of each length n.

    The histogram's last index is the sequence capacity. The NNLS repeat counts are rounded and capped
    by the number of pieces available. Any remaining pieces are packed greedily.
    """
    combinations = enumerate_exact_fits(len(histogram) - 1)
    solution = solve_repeats(combinations, histogram)
    remaining, patterns = histogram.copy(), []
    for row in sorted(np.flatnonzero(solution >= 0.5), key=lambda row: -solution[row]):
        lengths = tuple(int(length) for length in combinations[row] if length)
        repeats = min(
            round(solution[row]),
            *(
                int(remaining[length]) // count
                for length, count in Counter(lengths).items()
            ),
        )
        if repeats:
            np.subtract.at(remaining, list(lengths), repeats)
            patterns.append(PackingPattern(lengths, repeats))
    return patterns + pack_greedily(remaining)
