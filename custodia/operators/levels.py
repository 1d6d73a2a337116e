"""Lasting changes of level in daily series."""

from __future__ import annotations

import numpy as np


def level_periods(values: np.ndarray, least_days: int, penalty: float) -> list[tuple[int, int]]:
    """Divide a series into periods of about constant level: their first places and the places after their last.

    The division has the least sum of squared differences from the periods' means,
    where each period after the first costs `penalty` times that sum for the whole
    series. Periods have `least_days` values or more. Found exactly: the best
    division up to a day follows from the best ones up to all earlier days.
    """
    n = len(values)
    if n < 2 * least_days or values.min() == values.max():
        return [(0, n)]
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    price = penalty * squares[-1]
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    cost[0] = -price
    for end in range(least_days, n + 1):
        begins = np.arange(end - least_days + 1)
        deviation = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        total = cost[begins] + deviation + price
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    periods, end = [], n
    while end:
        periods.append((int(start[end]), end))
        end = int(start[end])
    return periods[::-1]
