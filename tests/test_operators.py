"""Hand-derived cases for the cleaning, enrichment and time-series operators."""

import datetime as dt
import math

import pytest

from fieldpulse.operators.cleaning import (
    dedup_by_instant,
    dedup_keep_first,
    drop_incomplete,
    fill_battery_by_sensor,
    fill_battery_level,
    fill_with_mean,
)
from fieldpulse.operators.enrich import calibrate, flag_range_anomaly, local_time_fields, score_and_clip
from fieldpulse.operators.timeseries import calendar_rolling, hourly_gaps, with_rolling
from fieldpulse.plans.transform import transform_readings
from rows import by_row, raw

T = "temperature"


def test_transform_fixture(spark):
    df = raw(
        spark,
        [
            ("probe_7", "2025-09-10T22:15:00Z", T, 18.0, 61.0),
            ("probe_7", "2025-09-10T22:15:00Z", T, 19.0, 61.0),
            ("probe_7", "2025-09-11T22:15:00Z", T, 20.0, None),
            ("probe_9", "2025-09-11 03:00:00", "humidity", -5.0, 55.0),
            ("probe_7", "2025-09-13T18:00:00Z", T, 22.0, 50.0),
        ],
    )
    out = by_row(
        transform_readings(df),
        "file_row", "battery_level", "value_calibrated", "zscore", "anomalous_reading", "timestamp_iso", "rolling_7d",
    )
    want = [
        # Calibrated 17.98, 20.00 and 22.02: the outer two lie sqrt(1.5) deviations out.
        (0, 61.0, 17.98, -math.sqrt(1.5), False, "2025-09-11T03:45:00+0530", 17.98),
        (2, 61.0, 20.0, 0.0, False, "2025-09-12T03:45:00+0530", 18.99),
        (3, 55.0, -5.0, 0.0, True, "2025-09-11T08:30:00+0530", -5.0),
        (4, 50.0, 22.02, math.sqrt(1.5), False, "2025-09-13T23:30:00+0530", 20.0),
    ]
    assert len(out) == len(want)
    for got, exp in zip(out, want):
        assert got[0] == exp[0] and got[4] == exp[4] and got[5] == exp[5]
        for g, e in zip(got[1:4] + (got[6],), exp[1:4] + (exp[6],)):
            assert math.isclose(g, e, abs_tol=1e-6)


def test_transform_keeps_schema_on_empty_input(spark):
    out = transform_readings(raw(spark, []))
    assert out.count() == 0
    assert len(out.columns) == 17


def test_time_with_trailing_line_break_does_not_parse(spark):
    df = raw(spark, [("s", "2025-06-01T01:00:00\n", T, 1.0, 1.0), ("s", "2025-06-01T01:00:00Z\n", T, 1.0, 1.0)])
    assert local_time_fields(df).where("ts_utc is not null").count() == 0


def test_mean_fills_only_nulls(spark):
    df = raw(spark, [("s", "t", T, 1.0, b) for b in (40.0, None, 70.0)])
    assert sorted(r.battery_level for r in fill_with_mean(df).collect()) == [40.0, 55.0, 70.0]


def test_null_first_copy_removes_key(spark):
    df = raw(spark, [("s", "2025-06-01T01:00:00", T, None, 1.0), ("s", "2025-06-01T01:00:00", T, 5.0, 1.0)])
    assert drop_incomplete(dedup_keep_first(df)).count() == 0


def test_two_spellings_are_two_keys_but_one_instant(spark):
    df = raw(spark, [("s", "2025-06-01T01:00:00", T, 1.0, 1.0), ("s", "2025-06-01 01:00:00", T, 2.0, 1.0)])
    assert dedup_keep_first(df).count() == 2
    kept = dedup_by_instant(df).collect()
    assert [r.value for r in kept] == [1.0]


def test_dedup_is_idempotent(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    once = dedup_keep_first(df)
    assert once.exceptAll(dedup_keep_first(once)).count() == 0


def test_forward_then_backward_fill(spark):
    df = raw(spark, [("a", "t", T, 1.0, b) for b in (None, 10.0, None, 30.0, float("nan"))])
    assert [r[0] for r in by_row(fill_battery_level(df), "battery_level")] == [10.0, 10.0, 10.0, 30.0, 30.0]


def test_fill_crosses_files_and_buckets(spark):
    a = raw(spark, [("a", "t", T, 1.0, None), ("b", "t", T, 1.0, 7.0)], "f1.parquet")
    b = raw(spark, [("a", "t", T, 1.0, None), ("a", "t", T, 1.0, None)], "f2.parquet")
    out = fill_battery_level(a.unionByName(b), bucket_rows=1)
    assert [r[0] for r in by_row(out, "battery_level")] == [7.0, 7.0, 7.0, 7.0]


def test_fill_by_sensor(spark):
    df = raw(spark, [("a", "t", T, 1.0, None), ("b", "t", T, 1.0, 5.0), ("a", "t", T, 1.0, 3.0), ("b", "t", T, 1.0, None)])
    assert [r[0] for r in by_row(fill_battery_by_sensor(df), "battery_level")] == [3.0, 5.0, 3.0, 5.0]


def test_all_null_battery_stays_null(spark):
    df = raw(spark, [("a", "t", T, 1.0, None), ("b", "t", T, 2.0, None)])
    assert [r[0] for r in by_row(fill_with_mean(fill_battery_level(df)), "battery_level")] == [None, None]


def test_range_flags(spark):
    df = raw(spark, [("s", "t", "humidity", v, 1.0) for v in (0.0, 100.0, 100.01)] + [("s", "t", "odd_type", 1e9, 1.0)])
    out = by_row(flag_range_anomaly(calibrate(df)), "anomalous_reading")
    assert [r[0] for r in out] == [False, False, True, False]


def test_small_and_constant_groups_score_zero(spark):
    df = raw(spark, [("s", "t", "humidity", 1.0, 1.0), ("s", "t", "humidity", 5.0, 1.0)]
             + [("s", "t", T, 20.0, 1.0)] * 4)
    out = score_and_clip(calibrate(df))
    assert {r.zscore for r in out.collect()} == {0.0}


def test_one_pass_clip(spark):
    df = raw(spark, [("s", "t", "humidity", 0.0, 1.0)] * 16 + [("s", "t", "humidity", 17.0, 1.0)])
    out = by_row(score_and_clip(calibrate(df)), "zscore", "value_corrected")
    assert math.isclose(out[-1][0], 4.0) and math.isclose(out[-1][1], 13.0)
    assert out[0][1] == 0.0


def test_rolling_uses_observed_days(spark):
    daily = spark.createDataFrame(
        [("s", T, dt.date(2025, 6, 1), 10.0), ("s", T, dt.date(2025, 6, 20), 20.0)],
        "sensor_id string, reading_type string, date date, daily_avg double",
    )
    assert [r.rolling_7d for r in with_rolling(daily).orderBy("date").collect()] == [10.0, 15.0]
    assert [r.rolling_7d_calendar for r in calendar_rolling(daily).orderBy("date").collect()] == [10.0, 20.0]


def test_local_date_rolls_over_at_1830_utc(spark):
    df = raw(spark, [("s", "2025-06-01T18:29:59", T, 1.0, 1.0), ("s", "2025-06-01T18:30:00", T, 1.0, 1.0)])
    out = by_row(local_time_fields(df), "date")
    assert [r[0] for r in out] == [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]


def test_gap_grid_is_utc_while_hour_is_local(spark):
    df = raw(spark, [("s", "2025-06-01T01:10:00", T, 1.0, 1.0), ("s", "2025-06-01T01:50:00", T, 1.0, 1.0)])
    gaps = hourly_gaps(df).collect()
    assert (gaps[0].expected_hours, gaps[0].actual_hours) == (1, 1)
    hours = [r[0] for r in by_row(local_time_fields(df), "hour")]
    assert hours == [dt.datetime(2025, 6, 1, 6, 0), dt.datetime(2025, 6, 1, 7, 0)]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2025-09-03T04:05:06", True), ("2025-09-03 04:05:06", True), ("2025-09-03T04:05:06Z", True),
        ("2025-09-03T09:35:06+05:30", True), ("1970-01-01T00:00:00", True), ("2025-09-03T04:05:06.135Z", True),
        ("", False), ("NaT", False), ("oops", False), ("31/09/2025 10:00", False), ("2025-09-31T10:00:00", False),
        (None, False), ("2025-09-03", False), ("2025-09-03T04:05", False),
    ],
)
def test_timestamp_spellings(spark, text, ok):
    out = local_time_fields(raw(spark, [("s", text, T, 1.0, 1.0)])).collect()[0]
    assert (out.ts_utc is not None) == ok
    if text and text.startswith("2025-09-03") and ok:
        assert out.timestamp_iso == "2025-09-03T09:35:06+0530"


def test_unparseable_row_is_kept_with_null_fields(spark):
    out = transform_readings(raw(spark, [("s", "oops", T, 1.0, 1.0)])).collect()
    assert len(out) == 1 and out[0].date is None and out[0].daily_avg is None


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    a = transform_readings(df.repartition(1))
    b = transform_readings(df.repartition(7, "sensor_id"))
    cols = ["source_file", "file_row", "battery_level", "value_corrected", "rolling_7d"]
    ra = [tuple(r) for r in a.select(*cols).orderBy("source_file", "file_row").collect()]
    rb = [tuple(r) for r in b.select(*cols).orderBy("source_file", "file_row").collect()]
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12)
