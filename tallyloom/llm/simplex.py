"""Cutting-stock column generation on a histogram of piece lengths."""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of lengths 1..len(values) that fits the capacity.

    Unbounded knapsack by dynamic programming over the filled length.
    """
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for filled in range(1, capacity + 1):
        longest = min(filled, len(values))
        totals = best[filled - longest : filled][::-1] + values[:longest]
        piece = int(np.argmax(totals))
        if totals[piece] > best[filled - 1]:
            best[filled], last[filled] = totals[piece], piece + 1
        else:
            best[filled] = best[filled - 1]
    counts, filled = np.zeros(len(values), np.int64), capacity
    while filled > 0:
        if last[filled]:
            counts[last[filled] - 1] += 1
            filled -= last[filled]
        else:
            filled -= 1
    return float(best[capacity]), counts


def fractional_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each to cover the demand.

    Solves the linear program "fewest bins" over all patterns: the simplex
    method keeps one pattern per demanded length, the knapsack above finds the
    next one worth adding. Stops at the optimum or when a lower bound proves
    the solution within ``gap`` of it.
    """
    wanted = np.flatnonzero(demand)
    lengths = wanted + 1
    patterns = np.diag(capacity // lengths).astype(np.float64)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand[wanted]
    while len(wanted):
        prices = inverse.sum(axis=0)
        values = np.zeros(len(demand))
        values[wanted] = prices
        worth, counts = best_pattern(values, capacity)
        if worth <= 1 + gap:  # the prices divided by the worth are a dual solution
            break
        column = counts[wanted].astype(np.float64)
        change = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(change > 1e-9, used / change, np.inf)
        leaving = int(np.argmin(room))
        used = np.maximum(used - room[leaving] * change, 0)
        used[leaving] = room[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(len(wanted)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        patterns[:, leaving] = column
    full = np.zeros((len(demand), len(wanted)), np.int64)
    full[wanted] = np.rint(patterns)
    return full, used


def whole_patterns(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and whole numbers of uses that pack the demand exactly.

    Fractions are rounded down; the few pieces left over are packed one bin at
    a time, longest first into what still fits.
    """
    patterns, used = fractional_patterns(demand, capacity)
    times = np.floor(used + 1e-6).astype(np.int64)
    order = np.argsort(-used)
    left = demand.astype(np.int64).copy()
    for i in order:  # never more than is demanded
        pattern = patterns[:, i]
        some = pattern > 0
        times[i] = min(times[i], int((left[some] // pattern[some]).min(initial=0)))
        left -= times[i] * pattern
    columns, counts = [patterns[:, times > 0]], [times[times > 0]]
    while left.any():
        pattern, room = np.zeros(len(demand), np.int64), capacity
        for length in np.flatnonzero(left)[::-1] + 1:
            take = min(int(left[length - 1]), room // int(length))
            pattern[length - 1], room = take, room - take * int(length)
        repeat = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= repeat * pattern
        columns.append(pattern[:, None])
        counts.append(np.array([repeat]))
    return np.concatenate(columns, axis=1), np.concatenate(counts)
