"""Exact binomial and beta probabilities."""

from __future__ import annotations

import math

_TINY = 1e-300


def beta_cdf(x: float, a: float, b: float) -> float:
    """P(rate <= x) for a rate with a Beta(a, b) distribution, a and b > 0.

    Continued fraction of the regularized incomplete beta function, taken on
    the side of the mean where it converges fast.
    """
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    upper, lower = 1.0, 1 / (1 - (a + b) * x / (a + 1) or _TINY)
    total = lower
    for m in range(1, 100_000):
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
        ):
            lower = 1 / (1 + term * lower or _TINY)
            upper = 1 + term / upper or _TINY
            total *= upper * lower
        if abs(upper * lower - 1) < 1e-13:
            break
    return min(1.0, front * total)


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """P(at most ``successes`` of ``trials``), each succeeding with ``rate``."""
    return 1.0 if successes >= trials else 1 - beta_cdf(rate, successes + 1, trials - successes)
