"""A weighted mean whose last digit does not depend on the order in which rows are added."""

from __future__ import annotations

import numpy as np

COARSE, FINE = 10, 30  # bits of a value after the binary point, in two steps
EXACT_BELOW = float(1 << 21)


def _sums(group: np.ndarray, count: int, values: np.ndarray) -> np.ndarray:
    out = np.zeros(count, values.dtype)
    np.add.at(out, group, values)
    return out


class WeightedMean:
    """The mean of a value by whole, positive weights below 2**32, and the total weight.

    Values become whole multiples of 2**-40, and all sums are of whole numbers, so any
    split of the rows gives the same result. Values of two million or more are too large
    for that and are summed as doubles.
    """

    state = {"weight": "long", "coarse_high": "long", "coarse_low": "long", "fine_high": "long", "fine_low": "long", "large": "double"}
    output = {"weight": "long", "mean": "double"}

    def add(self, group, count, value, weight):
        small = np.abs(value) < EXACT_BELOW
        scaled = np.where(small, value, 0.0) * (1 << COARSE)
        coarse = np.floor(scaled)
        parts = [coarse.astype(np.int64) * weight, np.rint((scaled - coarse) * (1 << FINE)).astype(np.int64) * weight]
        halves = [half for p in parts for half in (p >> 32, p & 0xFFFFFFFF)]
        return [_sums(group, count, x) for x in (weight, *halves, np.where(small, 0.0, value) * weight)]

    def merge(self, group, count, *states):
        return [_sums(group, count, x) for x in states]

    def result(self, weight, coarse_high, coarse_low, fine_high, fine_low, large):
        whole = lambda high, low: high * float(1 << 32) + low
        total = (whole(coarse_high, coarse_low) + whole(fine_high, fine_low) / (1 << FINE)) / (1 << COARSE) + large
        return [weight, total / weight]
