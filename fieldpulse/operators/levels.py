"""Days on which a series moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import SERIES

DECIMALS = 6

# Costs that differ by less than this share of the unsplit series' cost are equal.
EQUAL_COSTS = 1e-9


def change_points(values: np.ndarray) -> list[int]:
    """Positions at which a new level starts, in the cheapest split of ``values``.

    A split costs the squared deviations from each level's mean, plus
    2 ln(n) times the noise for each change; the noise is half the mean squared
    difference of neighbours. Of equally cheap splits the one with the fewest
    changes counts, then the one with the earlier first differing change.

    Works from the last value back, keeping the cheapest split of each tail. A
    position that can't start the second level of any longer tail is dropped.
    """
    n = len(values)
    noise = float(np.square(np.diff(values)).sum()) / (2 * (n - 1)) if n > 1 else 0.0
    if not 0 < noise < np.inf:
        return []
    penalty = 2 * np.log(n) * noise
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(centred))])
    equal = EQUAL_COSTS * squares[n]
    cheapest = np.zeros(n + 1)
    cheapest[n] = -penalty  # the last level has no change after it
    changes = np.full(n + 1, -1)
    following = np.full(n + 1, n)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        level = squares[ends] - squares[start] - np.square(sums[ends] - sums[start]) / (ends - start)
        costs = level + penalty + cheapest[ends]
        cheapest[start] = costs.min()
        tied = ends[costs <= cheapest[start] + equal]
        following[start] = min(tied, key=lambda end: (changes[end], end))
        changes[start] = changes[following[start]] + 1
        ends = np.append(ends[costs - penalty <= cheapest[start] + equal], start)
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def _shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for sensor, kind, dates, averages in batch.itertuples(index=False):
            values = np.asarray(averages, dtype=float)
            starts = change_points(values)
            edges = [0, *starts, len(values)]
            means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
            rows += [(sensor, kind, dates[at], means[i], means[i + 1], edges[i + 2] - at) for i, at in enumerate(starts)]
        yield pd.DataFrame(rows, columns=["sensor_id", "reading_type", "date", "level_before", "level_after", "days"])


def level_shifts(daily: DataFrame) -> DataFrame:
    """Changes of level in each series' daily averages (see :func:`change_points`).

    ``daily`` has one daily_avg per series and date. A series is gathered as one
    row, which holds no more values than its span has days. Constant series,
    those of one day and those with infinite averages give no rows.
    """
    day = F.struct("date", F.round("daily_avg", DECIMALS).alias("average"))
    series = daily.groupBy(*SERIES).agg(F.sort_array(F.collect_list(day)).alias("days")).where(F.size("days") > 1)
    return series.select(*SERIES, F.col("days.date").alias("dates"), F.col("days.average").alias("averages")).mapInPandas(
        _shifts, "sensor_id string, reading_type string, date date, level_before double, level_after double, days bigint")
