"""Scans in time order when one series holds all rows."""

from pyspark.sql import functions as F

from fieldpulse.operators import patterns


def test_one_series_of_one_day_spreads_over_ranges(spark):
    # A level that changes every 30 rows, and one jump.
    rows = spark.range(3000).select(
        F.lit("busy").alias("sensor_id"), F.lit("temperature").alias("reading_type"),
        F.timestamp_seconds(F.lit(1_750_000_000) + F.col("id")).alias("ts_utc"), F.lit("f").alias("source_file"),
        F.col("id").alias("file_row"), F.floor(F.col("id") / 30).cast("double").alias("value"),
        F.when(F.col("id") == 1700, 9000.0).otherwise(F.col("id").cast("double")).alias("value_calibrated"))
    sizes = [r["count"] for r in patterns._in_time_order(rows).groupBy(patterns.RANGE).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 3000
    runs = patterns.stuck_value_runs(rows).collect()
    assert len(runs) == 100 and {r.run_rows for r in runs} == {30}
    spikes = patterns.spike_detection(rows).collect()
    assert sorted((r.file_row, r.step, r.scale) for r in spikes) == [(1700, 7301.0, 1.0), (1701, 7299.0, 1.0)]
