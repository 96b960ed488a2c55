"""Weekly percentiles from stored daily summaries."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldpulse.plans import over_tables
from fieldpulse.sinks.summaries import add_summaries, read_summaries, rolling_percentiles

SHARES = {"p01": 1, "p25": 25, "p50": 50, "p75": 75, "p99": 99}


def _check(got, rows):
    """Every percentile is a value of its window, with a rank near the exact one."""
    days = rows.groupby(["reading_type", "date"]).value_calibrated.apply(np.array)
    assert len(got) == len(days)
    worst = 0.0
    for r in got.itertuples():
        window = days[r.reading_type].loc[:r.date].iloc[-7:]
        values = np.sort(np.concatenate(list(window)))
        assert r.readings == len(values)
        for name, share in SHARES.items():
            v, exact = getattr(r, name), math.ceil(share / 100 * len(values))
            low, high = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert low <= high
            off = max(low - exact, exact - high, 0)
            assert off <= 0.01 * len(values) + 1
            worst = max(worst, off / len(values) if len(values) > 1000 else 0.0)
    return worst


def test_rank_error_on_the_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = over_tables.flagged_clean(spark, folder).where("date is not null").select("reading_type", "date", "value_calibrated").toPandas()
    assert _check(over_tables.daily_quantile_sketches(spark, folder).toPandas(), rows) < 0.006


def test_batches_add_up_and_repeats_change_nothing(spark, scratch):
    """Made-up values: a second batch brings late rows of one date and a new date."""
    rows = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, "humidity").otherwise("temperature").alias("reading_type"),
        F.expr("date_add(date'2025-03-01', cast(id % 10 as int))").alias("date"), (F.col("id") * 7919 % 1013).cast("double").alias("value_calibrated"))
    late = F.col("date") >= F.lit("2025-03-09")
    path = f"{scratch}/summaries"
    assert add_summaries(rows.where(~late), path, 1)
    before = {f: os.stat(f"{path}/batch_id=1/{f}").st_mtime_ns for f in os.listdir(f"{path}/batch_id=1")}
    extra = rows.where(late).unionByName(rows.where("date = '2025-03-04'").limit(50))
    extra = extra.unionByName(rows.limit(1).withColumn("date", F.lit(None).cast("date"))).checkpoint()
    assert add_summaries(extra, path, 2)
    assert not add_summaries(extra, path, 2)
    assert before == {f: os.stat(f"{path}/batch_id=1/{f}").st_mtime_ns for f in os.listdir(f"{path}/batch_id=1")}
    everything = pd.concat([rows.where(~late).toPandas(), extra.dropna().toPandas()])
    _check(rolling_percentiles(read_summaries(spark, path)).toPandas(), everything)


def test_empty_batch(spark, scratch):
    rows = spark.createDataFrame([], "reading_type string, date date, value_calibrated double")
    assert add_summaries(rows, f"{scratch}/s", 1)
    assert rolling_percentiles(read_summaries(spark, f"{scratch}/s")).count() == 0
