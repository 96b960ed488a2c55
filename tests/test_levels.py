"""Level shifts against every possible split of short series."""

from itertools import combinations

import numpy as np
import pandas as pd
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fieldpulse.operators.levels import change_points
from fieldpulse.plans import over_tables


def _cheapest_of_all(values):
    """Costs of all splits; ties go to fewer changes, then to earlier ones."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n < 2 or len(set(values)) == 1:
        return []
    noise = np.square(np.diff(x)).sum() / (2 * (n - 1))
    splits = [c for k in range(n) for c in combinations(range(1, n), k)]
    cost = {c: sum(np.square(part - part.mean()).sum() for part in np.split(x, c)) + 2 * np.log(n) * noise * len(c) for c in splits}
    limit = min(cost.values()) + 1e-9 * cost[()]
    return list(min((c for c in splits if cost[c] <= limit), key=lambda c: (len(c), c)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=9))
@example([0, 0, 0, 9, 9, 9, 0, 0, 0])
@example([5, 5, 5, 5])
def test_split_is_the_cheapest(values):
    assert change_points(np.array(values, dtype=float)) == _cheapest_of_all(values)


def test_long_series_with_several_levels():
    rng = np.random.default_rng(4)
    levels = np.repeat([20.0, 26.0, 19.0, 31.0], [40, 55, 30, 75])
    assert change_points(levels + rng.normal(0, 0.4, 200)) == [40, 95, 125]


def test_infinite_averages_give_nothing():
    assert change_points(np.array([1.0, np.inf, 3.0])) == []


def test_job_describes_both_levels(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = over_tables.level_shifts(spark, folder).toPandas()
    daily = over_tables.daily_series_avg(spark, folder).toPandas().sort_values("date")
    want = []
    for key, series in daily.groupby(["sensor_id", "reading_type"]):
        x = series.daily_avg.round(6).to_numpy()
        edges = [0, *change_points(x), len(x)]
        want += [(*key, series.date.iloc[b], x[a:b].mean(), x[b:c].mean(), c - b) for a, b, c in zip(edges, edges[1:], edges[2:])]
    assert len(want) > 0
    want = pd.DataFrame(want, columns=got.columns)
    keys = ["sensor_id", "reading_type", "date"]
    pd.testing.assert_frame_equal(got.sort_values(keys, ignore_index=True), want.sort_values(keys, ignore_index=True), check_dtype=False)
