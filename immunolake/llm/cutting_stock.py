"""Patterns that fill sequences, by column generation over a length histogram."""

from __future__ import annotations

import numpy as np


def _best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack dynamic programming: the pattern within ``capacity`` of most value."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(1, capacity + 1):
        best[size] = best[size - 1]
        if n := fits[size]:
            worth = best[size - lengths[:n]] + values[:n]
            if worth[k := int(worth.argmax())] > best[size] + 1e-12:
                best[size], last[size] = worth[k], k
    pattern, size = np.zeros(len(lengths), int), capacity
    while size > 0:
        if last[size] < 0:
            size -= 1
        else:
            pattern[last[size]] += 1
            size -= int(lengths[last[size]])
    return pattern


def fill_patterns(histogram: dict[int, int], capacity: int, most_columns: int = 3000
                  ) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: pieces}) and how many bins of ``capacity`` each fills.

    The linear program asks for the fewest bins that hold the histogram's pieces.
    A revised simplex starts from patterns of one length and takes in the column
    that the knapsack prices best, until none saves anything or the bins are as
    few as the total length allows. Counts are rounded down, so patterns never
    ask for more pieces than there are; the caller places the rest."""
    lengths = np.array(sorted(n for n in histogram if histogram[n] > 0), int)
    if not len(lengths):
        return []
    demand = np.array([histogram[n] for n in lengths], float)
    patterns = np.diag(capacity // lengths)
    inverse = np.diag(1.0 / (capacity // lengths))
    amounts, fewest = inverse @ demand, float(demand @ lengths) / capacity
    for _ in range(most_columns):
        if amounts.sum() <= fewest * 1.0005:
            break
        duals = inverse.sum(axis=0)
        # Prices pulled towards the lengths, which suit a perfect filling, settle sooner.
        for pull in (0.8, 0.4, 0.0):
            column = _best_pattern(lengths, pull * lengths / capacity + (1 - pull) * duals, capacity)
            if duals @ column > 1 + 1e-7:
                break
        else:
            break
        step = inverse @ column
        ratios = np.divide(amounts, step, out=np.full(len(step), np.inf), where=step > 1e-9)
        out = int(ratios.argmin())
        patterns[out] = column
        inverse[out] /= step[out]
        others = np.arange(len(step)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        amounts = np.maximum(inverse @ demand, 0)
    left, filled = demand.astype(int), []
    for k in np.argsort(-amounts):
        uses = patterns[k] > 0
        times = int(min(np.floor(amounts[k] + 1e-6), (left[uses] // patterns[k][uses]).min()))
        if times > 0:
            left[uses] -= times * patterns[k][uses]
            filled.append(({int(n): int(c) for n, c in zip(lengths[uses], patterns[k][uses])}, times))
    return filled
