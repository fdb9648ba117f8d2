"""Forecasts of weekly series by robust exponential smoothing with a yearly pattern."""

from __future__ import annotations

import numpy as np

YEAR = 52
WEIGHTS = (0.0, 0.05, 0.1, 0.2, 0.4)  # of the newest week in the level; 0 is the mean of all weeks
PATTERNS = (0.0, 0.5, 1.0)  # how much of last year's departure from the level is expected again
RANGE = (0.1, 0.9)  # an 80 % range
OUTLIER = 3.0  # robust deviations beyond which a week moves the level no further
LEAST_ERRORS = 8  # past errors that tell what an outlier is


def levels(series: np.ndarray, weight: float) -> np.ndarray:
    """The level after each week. Early weeks count alike; an outlier moves it only so far."""
    level, found, errors = 0.0, np.empty(len(series)), np.empty(len(series))
    for week, value in enumerate(series):
        error = value - level
        if week >= LEAST_ERRORS:
            most = OUTLIER * 1.4826 * np.median(np.abs(errors[max(1, week - YEAR) : week]))
            error = np.clip(error, -most, most) if most > 0 else error
        errors[week] = value - level
        level += max(weight, 1 / (week + 1)) * error
        found[week] = level
    return found


def forecast(series: np.ndarray, ahead: int) -> np.ndarray:
    """(forecast, low, high) for each of the next ``ahead`` weeks, none below 0; ``ahead`` is at most a year.

    Every past week is forecast from 1 to ``ahead`` weeks before it. The level and pattern with the
    least squared error are used, and the range comes from their errors. Without a past all is 0.
    """
    n = len(series)
    if not n:
        return np.zeros((ahead, 3))
    best, least = None, np.inf
    week, before = (a.ravel() for a in np.meshgrid(np.arange(1, n), np.arange(1, ahead + 1)))
    week, before = week[before <= week], before[before <= week]
    for weight in WEIGHTS:
        level = levels(series, weight)
        apart = np.concatenate([np.zeros(YEAR), series - level])  # of the week a year earlier
        # A year's pattern is noisy week by week, so each week shares it with its neighbours.
        apart[1:-1] = (apart[:-2] + apart[1:-1] + apart[2:]) / 3
        for share in PATTERNS if n > YEAR + ahead else PATTERNS[:1]:
            errors = series[week] - np.maximum(0, level[week - before] + share * apart[week])
            cost = np.mean(errors**2) if len(errors) else 0.0
            if cost < least:
                least, best = cost, (level[-1] + share * apart[n : n + ahead] if share else np.full(ahead, level[-1]), errors)
    middle, errors = np.maximum(0, best[0]), best[1]
    low, high = np.quantile(errors, RANGE) if len(errors) else (0.0, 0.0)
    return np.column_stack([middle, np.maximum(0, middle + min(low, 0)), middle + max(high, 0)])
