"""Fleet coverage on a few made-up readings."""

import datetime as dt

from pyspark.sql import functions as F

from fieldpulse.operators.fleet import sensor_fleet_coverage


def test_silent_hours_count_as_expected(spark):
    at = lambda h: dt.datetime(2025, 9, 4, h, 20)
    rows = [("a", "t", at(1), "f"), ("a", "t", at(4), "f"), ("b", "t", at(2), "g"), ("b", "t", at(2), "g"), (None, "t", at(9), "g")]
    timed = spark.createDataFrame(rows, "sensor_id string, reading_type string, ts_utc timestamp, source_file string")
    files = spark.createDataFrame([("f", "gw1"), ("g", "gw2")], "file_name string, gateway_id string")
    out = sensor_fleet_coverage(timed, files, F.lit("2025-09-04").cast("date")).select(
        F.hour("hour_utc"), "expected_sensors", "reporting_sensors", "expected_gateways", "reporting_gateways")
    assert sorted(map(tuple, out.collect())) == [(1, 1, 1, 1, 1), (2, 2, 1, 2, 1), (3, 1, 0, 1, 0), (4, 1, 1, 1, 1)]
