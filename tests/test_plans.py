"""Physical plans stay JVM-side and avoid single-task work over readings."""

import re

from fieldpulse.operators.cleaning import dedup_keep_first
from fieldpulse.plans import over_tables
from fieldpulse.plans.transform import transform_readings
from rows import raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_meet_their_daily_means_with_raw_columns_only(spark, data_dir):
    plan = transform_readings(over_tables.readings(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join LeftOuter", 1)
    assert "AS timestamp_iso" in above and "AS timestamp_iso" not in below


def test_dedup_collapses_keys_before_the_shuffle(spark, data_dir):
    raw = over_tables.readings(spark, f"{data_dir}/sf0.001")
    plan = _plan(dedup_keep_first(raw))
    # A partial aggregate runs below the exchange on the reading key.
    assert re.search(r"Exchange hashpartitioning\(sensor_id", plan)
    assert plan.count("Aggregate") >= 2


def test_scans_read_only_needed_columns(spark, data_dir):
    df = over_tables.hourly_gaps(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "value" not in schema and "battery_level" not in schema


def test_tasks_read_small_parts_of_files(spark, data_dir):
    setting = "spark.sql.files.maxPartitionBytes"
    try:
        for before, after in (("128m", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(setting, before)
            over_tables.readings(spark, f"{data_dir}/sf0.001")
            assert spark.conf.get(setting).rstrip("b") == after
    finally:
        spark.conf.unset(setting)


def test_averages_keep_only_what_they_use(spark, scratch):
    # Made-up readings; the later copy of the first one and the one without a value don't count.
    rows = [("s", "2025-06-01T00:10:00Z", "humidity", 40.0, 90.0), ("s", "2025-06-01T00:10:00Z", "humidity", 70.0, 80.0),
            ("s", "2025-06-01T00:20:00Z", "humidity", 50.0, None), ("s", "2025-06-01T00:30:00Z", "humidity", None, 90.0)]
    raw(spark, rows).write.parquet(f"{scratch}/readings.parquet")
    enriched = over_tables.enriched_rows(spark, scratch)
    assert not {"battery_level", "source_file", "file_row", "timestamp"} & set(enriched.columns)
    assert sorted(r.value for r in enriched.collect()) == [40.0, 50.0]
    assert [(str(r.hour_utc), r.readings) for r in over_tables.hourly_series_means(spark, scratch).collect()] == [("2025-06-01 00:00:00", 2)]
