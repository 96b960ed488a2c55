"""Jobs without exact SQL, checked against exact or brute-force results."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldpulse.plans import over_tables
from fieldpulse.plans.reference_sql import CALIBRATE_READINGS_SQL, DROP_INCOMPLETE_SQL, LOCAL_TIME_FIELDS_SQL
from oracle import duck


def _calibrated_with_dates(folder):
    rows = duck(folder, CALIBRATE_READINGS_SQL)
    t = duck(folder, LOCAL_TIME_FIELDS_SQL)[["source_file", "file_row", "date"]]
    clean = duck(folder, f"SELECT source_file, file_row, sensor_id FROM ({DROP_INCOMPLETE_SQL})")
    return rows.merge(t, on=["source_file", "file_row"]).merge(clean, on=["source_file", "file_row"])


def _rank_ok(values, v, target_rank, slack):
    """v is one of the values and its 1-based rank range in sorted order
    comes within ``slack`` of ``target_rank``."""
    s = np.sort(values)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    return lo <= hi and lo - slack <= target_rank <= hi + slack


def test_type_percentiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = over_tables.type_percentiles_approx(spark, folder).toPandas()
    rows = duck(folder, CALIBRATE_READINGS_SQL)
    for r in got.itertuples():
        vals = rows[rows.reading_type == r.reading_type].value_calibrated.to_numpy()
        n = len(vals)
        assert r.rows == n
        for q, v in ((1, r.p01), (25, r.p25), (50, r.p50), (75, r.p75), (99, r.p99)):
            assert _rank_ok(vals, v, math.ceil(q / 100 * n), 0.01 * n), (r.reading_type, q)


def test_daily_median_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = over_tables.daily_median_approx(spark, folder).toPandas()
    rows = _calibrated_with_dates(folder)
    groups = {k: g.value_calibrated.to_numpy() for k, g in rows.dropna(subset=["date"]).groupby(["sensor_id", "reading_type", "date"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.sensor_id, r.reading_type, pd.Timestamp(r.date))]
        assert r.readings == len(vals)
        assert _rank_ok(vals, r.median_approx, math.ceil(len(vals) / 2), 0.01 * len(vals) + 1)


def test_distinct_sensors_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = over_tables.distinct_sensors_approx(spark, folder).toPandas()
    rows = _calibrated_with_dates(folder).dropna(subset=["date"])
    exact = rows.groupby(["date", "reading_type"]).sensor_id.nunique()
    assert len(exact) == len(got)
    errs = []
    for r in got.itertuples():
        e = exact[(pd.Timestamp(r.date), r.reading_type)]
        errs.append(abs(r.sensors_approx - e) / e)
    assert max(errs) <= 0.15 and np.mean(np.array(errs) <= 0.05) >= 0.95


def test_iterative_clip_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = over_tables.iterative_sigma_clip(spark, folder).toPandas()
    rows = duck(folder, CALIBRATE_READINGS_SQL)
    for rtype, g in rows.groupby("reading_type"):
        x = g.value_calibrated.to_numpy().copy()
        for _ in range(100):
            mu, sd = x.mean(), x.std()
            y = np.clip(x, mu - 3 * sd, mu + 3 * sd)
            moved = np.abs(y - x).max()
            x = y
            if moved <= 1e-9 * sd:
                break
        want = dict(zip(zip(g.source_file, g.file_row), x))
        mine = got[got.reading_type == rtype]
        for sf, fr, v in zip(mine.source_file, mine.file_row, mine.value_clipped):
            assert math.isclose(v, want[(sf, fr)], rel_tol=1e-7, abs_tol=1e-7)


def test_committed_ledger_adds_accepted_names(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = over_tables.commit_file_ledger(spark, folder)
    old = spark.read.parquet(f"{folder}/file_ledger.parquet")
    new = over_tables.ingest_new_files(spark, folder).select(F.col("source_file").alias("file_name")).distinct()
    want = {r.file_name for r in old.select("file_name").union(new).distinct().collect()}
    assert {r.file_name for r in out.collect()} == want and out.count() == len(want)
    firsts = {r.file_name: r.m for r in old.groupBy("file_name").agg(F.min("committed_at").alias("m")).collect()}
    for r in out.collect():
        if r.file_name in firsts:
            assert r.committed_at == firsts[r.file_name]
