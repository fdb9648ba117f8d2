"""Change points: where a series of numbers moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 4  # steps in a period at least; a series shorter than two periods stays whole
COST_OF_A_CUT = 3.0  # times the logarithm of the series' length and its noise
EQUAL = 1e-6  # costs that differ by a smaller part of their size are equal


def level_starts(series: np.ndarray, least: int = LEAST_LENGTH) -> list[int]:
    """Where the periods of the cheapest cutting of ``series`` start, 0 included.

    A cutting costs the squared differences of each value from its period's mean, and an amount
    per cut that grows with the noise between neighbouring values. Of equally cheap cuttings
    the one with the fewest cuts is taken, then the one with the earliest cuts.
    """
    n = len(series)
    if n < 2 * least:
        return [0]
    x = series - series[0]
    cut = COST_OF_A_CUT * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    start, end = np.arange(n)[:, None], np.arange(n + 1)[None, :]
    length = end - start
    spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(length, 1)
    within = np.where(length >= least, np.maximum(spread, 0), np.inf)  # cost of the period [start, end)

    # rest[k][i]: the lowest cost of the series from i on with exactly k cuts.
    rest = [np.append(within[:, n], np.inf)]
    lowest = rest[0][0]
    while len(rest) * cut <= lowest * (1 + EQUAL) and (len(rest) + 1) * least <= n:
        rest.append(np.append((within + cut + rest[-1]).min(axis=1), np.inf))
        lowest = min(lowest, rest[-1][0])
    limit = lowest * (1 + EQUAL) + 1e-12 * squares[-1]

    cuts = next(k for k, cost in enumerate(rest) if cost[0] <= limit)
    starts, paid = [0], 0.0
    for left in range(cuts - 1, -1, -1):
        to = int(np.argmax(paid + within[starts[-1]] + cut + rest[left] <= limit))
        paid += within[starts[-1], to] + cut
        starts.append(to)
    return starts


def weekly_levels(weekly: DataFrame) -> DataFrame:
    """Periods of level hours per ``org_id``, from (week_start, org_id, hours).

    Each series runs from its own first week to the latest week of all; weeks without a row
    are 0. A series has one number per week, so even a very busy organization is a small group.
    """
    weekly = weekly.where("org_id is not null")
    last = weekly.agg(F.max("week_start")).first()[0]
    steps = weekly.select("org_id", F.floor(F.datediff(F.lit(last).cast("date"), "week_start") / 7).cast("int").alias("before_last"), "hours")

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["before_last"].max()) + 1
        series = np.zeros(n)
        series[n - 1 - rows["before_last"].to_numpy()] = rows["hours"].to_numpy()
        starts = level_starts(series)
        ends = [*starts[1:], n]
        return pd.DataFrame({
            "org_id": rows["org_id"].iloc[0], "first": [n - 1 - s for s in starts], "last": [n - e for e in ends],
            "weeks": [e - s for s, e in zip(starts, ends)], "mean_hours": [series[s:e].mean() for s, e in zip(starts, ends)]})

    found = steps.groupBy("org_id").applyInPandas(periods, "org_id long, first int, last int, weeks int, mean_hours double")
    monday = lambda before: F.date_sub(F.lit(last).cast("date"), F.col(before) * 7)
    return found.select("org_id", monday("first").alias("period_start"), monday("last").alias("period_end"), "weeks", "mean_hours")
