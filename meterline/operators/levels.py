"""Finding where the level of a series changes."""

from __future__ import annotations

import math

import numpy as np

#: What a further change must explain, in units of noise variance and the
#: logarithm of the length. Larger values find fewer changes.
STRICTNESS = 4.0


def level_changes(values: np.ndarray, least_length: int = 3, least_noise: float = 0.01) -> list[int]:
    """Where new levels start in a series that is constant but for noise between
    its changes.

    Of all ways to cut the series into pieces of at least ``least_length``
    values, the best one has the least squared distance from the pieces'
    means plus a fixed price per change. The noise, which sets the price, is
    estimated from neighbouring values, so the changes themselves hardly
    count; it is taken to be at least ``least_noise``.
    """
    size = len(values)
    if size < 2 * least_length:
        return []
    noise = max(least_noise, float(np.median(np.abs(np.diff(values)))) / (0.6745 * math.sqrt(2)))
    price = STRICTNESS * noise**2 * math.log(size)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best = np.full(size + 1, np.inf)  # of the first so many values
    best[0], start = -price, np.zeros(size + 1, int)
    for end in range(least_length, size + 1):
        starts = np.arange(end - least_length + 1)
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + apart + price
        start[end] = total.argmin()
        best[end] = total[start[end]]
    found, end = [], size
    while start[end]:
        end = int(start[end])
        found.append(end)
    return found[::-1]
