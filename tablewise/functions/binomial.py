"""Tail probabilities of the binomial distribution, for numbers of any size."""

from __future__ import annotations

import math

import numpy as np

#: Beyond this many standard deviations plus terms from the mean, tails are below 1e-300.
_DEVIATIONS, _TERMS = 40, 1500


def _stirling_error(n: np.ndarray) -> np.ndarray:
    """``log(n!)`` less Stirling's formula ``n log n - n + log(2 pi n) / 2``; from 0 up."""
    table = np.array([0.0] + [math.lgamma(i + 1) - (i * math.log(i) - i + 0.5 * math.log(2 * math.pi * i))
                              for i in range(1, 20)])
    large = np.maximum(n, 20).astype(float)
    series = (1 / 12 - (1 / 360 - 1 / (1260 * large ** 2)) / large ** 2) / large
    return np.where(n < 20, table[np.minimum(n, 19).astype(np.int64)], series)


def _deviance(k: np.ndarray, mean: float) -> np.ndarray:
    """``k log(k / mean) + mean - k``, precise also where ``k`` is close to ``mean``."""
    apart = (k - mean) / mean
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(k == 0, mean, mean * ((1 + apart) * np.log1p(apart) - apart))


def at_least(n: int, rate: float, counts: np.ndarray) -> np.ndarray:
    """The probability that at least ``counts`` of ``n`` independent events happen, each with ``rate``.

    Each term is computed from logarithms relative to its own size, so nothing overflows. Terms are
    summed from the smallest up, over the range where they matter; a higher count never has a higher
    probability. Probabilities below 1e-300 may be 0.
    """
    counts = np.asarray(counts, np.int64)
    if rate <= 0 or rate >= 1:
        return np.where(counts <= (n if rate >= 1 else 0), 1.0, 0.0)
    mean = n * rate
    reach = _DEVIATIONS * math.sqrt(mean * (1 - rate)) + _TERMS
    low, high = max(0, math.floor(mean - reach)), min(n, math.ceil(mean + reach))
    k = np.arange(low, high + 1)
    with np.errstate(divide="ignore"):
        shape = np.where((k == 0) | (k == n), 0.0,
                         0.5 * (np.log(n) - np.log(2 * np.pi) - np.log(np.maximum(k, 1)) - np.log(np.maximum(n - k, 1))))
    terms = np.exp(shape + _stirling_error(np.array([n])) - _stirling_error(k) - _stirling_error(n - k)
                   - _deviance(k, mean) - _deviance(n - k, n * (1 - rate)))
    tails = np.minimum(np.cumsum(terms[::-1])[::-1], 1.0)
    found = np.where(counts > high, 0.0, tails[np.clip(counts - low, 0, len(tails) - 1)])
    return np.where(counts <= max(low, 0), 1.0, found)
