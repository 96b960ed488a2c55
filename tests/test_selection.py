"""Exact grouped medians, against numpy."""

import numpy as np
import pandas as pd

from fieldpulse.operators.selection import grouped_median


def test_medians_match_numpy(spark):
    rng = np.random.default_rng(5)
    parts = []
    # Made-up groups: a large one with heavy ties and outliers, small and
    # even-sized ones, a constant one and a single value.
    big = np.concatenate([rng.normal(20, 3, 30000).round(2), [65535.0] * 50, [-127.0] * 30, [21.5] * 5000])
    parts.append(pd.DataFrame({"g": "big", "v": big}))
    wide = np.concatenate([rng.normal(size=20001), [np.inf, 1.7e308, -1.7e308, 1.7e308]])
    parts.append(pd.DataFrame({"g": "wide", "v": wide}))
    parts.append(pd.DataFrame({"g": "huge", "v": [1.7e308, 1.6e308, -1.0, 1.7e308]}))
    parts.append(pd.DataFrame({"g": "even", "v": [1.0, 4.0, 2.0, 8.0]}))
    parts.append(pd.DataFrame({"g": "odd", "v": [3.0, 1.0, 2.0]}))
    parts.append(pd.DataFrame({"g": "flat", "v": [7.0] * 100}))
    parts.append(pd.DataFrame({"g": "one", "v": [42.0]}))
    pdf = pd.concat(parts, ignore_index=True)
    got = grouped_median(spark.createDataFrame(pdf), ["g"], "v").toPandas()
    want = pdf.groupby("g").v.median()
    want["huge"] = 1.6e308 / 2 + 1.7e308 / 2  # the two values overflow when added first
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.median == want[r.g], r.g
