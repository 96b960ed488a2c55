"""Consistency between the gap, outage, coverage and spine views."""

from pyspark.sql import functions as F

from fieldpulse.operators import timeseries as ts


def _readings(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")


def test_gap_counts_add_up(spark, data_dir):
    df = _readings(spark, data_dir)
    gaps = ts.hourly_gaps(df)
    assert gaps.where(F.col("expected_hours") != F.col("actual_hours") + F.col("missing_hours")).count() == 0
    listed = ts.missing_hours_list(df).groupBy("sensor_id", "reading_type").count()
    outages = ts.outage_intervals(df).groupBy("sensor_id", "reading_type").agg(F.sum("hours").alias("h"))
    expected = gaps.where(F.col("missing_hours") > 0)
    keys = ["sensor_id", "reading_type"]
    j = expected.join(listed, keys, "full").join(outages, keys, "full")
    assert j.where(~(F.col("missing_hours").eqNullSafe(F.col("count")) & F.col("count").eqNullSafe(F.col("h")))).count() == 0


def test_spine_join_agrees_with_gap_list(spark, data_dir):
    df = _readings(spark, data_dir).where(F.col("timestamp").startswith("2025"))
    unmatched = ts.hourly_coverage(df).where(~F.col("matched")).drop("matched")
    assert unmatched.exceptAll(ts.missing_hours_list(df)).count() == 0
    assert ts.missing_hours_list(df).exceptAll(unmatched).count() == 0


def test_interpolation_is_linear_between_neighbours(spark):
    hourly = spark.createDataFrame(
        [("s", "t", "2025-01-01 00:00:00", 0.0), ("s", "t", "2025-01-01 04:00:00", 8.0)],
        "sensor_id string, reading_type string, hour_utc string, mean_value double",
    ).withColumn("hour_utc", F.to_timestamp("hour_utc"))
    out = ts.hourly_interpolated(hourly).orderBy("hour_utc").collect()
    assert [r.value for r in out] == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert [r.is_filled for r in out] == [False, True, True, True, False]


def test_calendar_of_a_wrong_clock_is_joined_by_days(spark):
    # Made-up readings; the first one's clock stood at the start of 1970.
    df = spark.createDataFrame(
        [("s", None, "1970-01-01T23:10:00Z"), ("s", None, "2025-09-01T00:20:00Z"), ("s", None, "2025-09-01T00:50:00Z")],
        "sensor_id string, reading_type string, timestamp string")
    out = ts.hourly_coverage(df)
    assert [str(r.hour_utc) for r in out.where("matched").orderBy("hour_utc").collect()] == ["1970-01-01 23:00:00", "2025-09-01 00:00:00"]
    assert out.count() == ts.hourly_gaps(df).first().expected_hours
    # Hours come after the join, so none of them is shuffled.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("greatest(") < plan.index("Join")
