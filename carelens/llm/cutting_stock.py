"""How many sequences of which lengths' mix hold all pieces: cutting stock by column generation.

A pattern says how many pieces of each size share one sequence. The linear
program over all patterns starts from one-size patterns; a knapsack dynamic
program prices the missing ones and adds the best, until none can save a
sequence. The solution is rounded down, and the few pieces left over are filled
in largest first. The work depends on the number of sizes, not of pieces.
"""

from __future__ import annotations

import numpy as np


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Pattern of the highest total price that fits the capacity."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth = value[room - sizes[:fits]] + prices[:fits]
        k = int(worth.argmax())
        value[room], choice[room] = (worth[k], k) if worth[k] > value[room - 1] + 1e-12 else (value[room - 1], -2)
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room >= sizes[0]:
        if choice[room] == -2:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return pattern


def _relaxed(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, fractions allowed."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(patterns)), counts / np.diag(patterns)
    for _ in range(rounds):
        prices = inverse.sum(0)
        new = _best_pattern(sizes, prices, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        change = inverse @ new
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        uses = np.maximum(inverse @ counts, 0)
    return patterns, uses


def packing_patterns(sizes: list[int], counts: list[int], capacity: int, rounds: int = 5000) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) with their numbers of sequences; together they hold exactly the given counts.

    Stopping after ``rounds`` patterns still gives a full packing, only a less tight one.
    """
    if not sizes:
        return []
    order = np.argsort(sizes)
    size, left = np.array(sizes, np.int64)[order], np.array(counts, np.int64)[order]
    found = []
    patterns, uses = _relaxed(size, left.astype(float), capacity, rounds)
    for pattern, use in zip(patterns.T.round().astype(np.int64), uses):
        held = np.flatnonzero(pattern)
        times = min(int(use + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= times * pattern
            found.append((pattern, times))
    while left.any():
        pattern, room = np.zeros(len(size), np.int64), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // size[k])
            room -= int(pattern[k] * size[k])
        held = np.flatnonzero(pattern)
        times = int((left[held] // pattern[held]).min())
        left -= times * pattern
        found.append((pattern, times))
    return [({int(size[k]): int(p[k]) for k in np.flatnonzero(p)}, n) for p, n in found]
