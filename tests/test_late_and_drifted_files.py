"""Drifted files, late files, dirty names and corrections, on made-up readings."""

from datetime import datetime

import pytest

from fieldpulse.config import EXPECTED_COLUMNS, LANDING_SCHEMA, LEDGER_SCHEMA
from fieldpulse.operators.harmonise import harmonise_readings
from fieldpulse.plans.impact import late_file_impact
from fieldpulse.sinks.latest import latest_readings, upsert_new_files
from fieldpulse.sources.landing import LandingArea
from fieldpulse.sources.recovery import recover_quarantined_files, recovered_readings
from rows import by_row, raw


def landed(spark, files):
    """A landing area of (name, landing time, columns, rows)."""
    listing = [(name, "gw", at, 1, len(rows), [(c, "string") for c in columns]) for name, at, columns, rows in files]
    every = raw(spark, [])
    for name, _, _, rows in files:
        every = every.union(raw(spark, rows, name))
    return LandingArea(spark.createDataFrame(listing, LANDING_SCHEMA), every)


def test_drifted_files_are_recovered_once(spark, scratch):
    day, row = datetime(2025, 6, 2), ("sensor_4", "2025-06-01T08:00:00", "humidity", 51.5, 77.0)
    area = landed(spark, [
        ("a.parquet", day, ["VALUE", "timestamp", "Sensor_ID", "reading_type"], [row, row]),
        ("b.parquet", day, [*EXPECTED_COLUMNS, "rssi"], [row]),
        ("c.parquet", day, EXPECTED_COLUMNS, [row]),
        ("d.parquet", day, ["sensor_id", "timestamp", "value"], [row]),
    ])
    ledger, store = f"{scratch}/ledger", f"{scratch}/store"
    found = recover_quarantined_files(area, ledger, store)
    want = [("a.parquet", None), ("a.parquet", None), ("b.parquet", 77.0)]
    assert by_row(found, "source_file", "battery_level") == want
    assert recover_quarantined_files(area, ledger, store).isEmpty()
    # Rows of a run that stopped before its ledger entry don't count.
    raw(spark, [row], "d.parquet").write.parquet(f"{store}/run_id=7")
    assert by_row(recovered_readings(spark, ledger, store), "source_file", "battery_level") == want


def test_late_file_reopens_a_stored_date(spark):
    def at(hour):
        return (f"sensor_{hour}", f"2025-06-01T0{hour}:00:00", "humidity", 40.0, None)

    area = landed(spark, [
        ("2025-06-01_a.parquet", datetime(2025, 6, 2), EXPECTED_COLUMNS, [at(1)]),
        ("2025-06-01_b.parquet", datetime(2025, 6, 5), EXPECTED_COLUMNS, [at(2), at(2), at(3)]),
        ("2025-06-01_c.parquet", datetime(2025, 6, 6), EXPECTED_COLUMNS, [at(4)]),
    ])
    ledger = spark.createDataFrame([("2025-06-01_a.parquet", datetime(2025, 6, 2), 1), ("2025-06-01_b.parquet", datetime(2025, 6, 5), 2)], LEDGER_SCHEMA)
    found = {(r.run_id, str(r.date), r.late_files, r.late_rows) for r in late_file_impact(area, ledger).collect()}
    assert found == {(2, "2025-06-01", 1, 2), (None, "2025-06-01", 1, 1)}


def test_names_and_units_are_harmonised(spark):
    t = "2025-06-01T08:00:00"
    found = harmonise_readings(raw(spark, [
        (" SENSOR_8\t", t, "Soil_Moisture ", 30.0, None),
        ("sensor_8|sensor_8|sensor_8", "2025-06-01 08:00:00Z", "soil_moisture", 31.0, None),
        ("sensor_8|sensor_9", t, "soil_moisture", 0.5, None),
        ("sensor_8", t, "leaf_wetness", 9.0, None),
        (None, None, None, None, None),
    ]))
    assert by_row(found, "sensor_id", "reading_type", "value") == [
        ("sensor_8", "soil_moisture", 0.3), ("sensor_8|sensor_9", "soil_moisture", 0.5),
        ("sensor_8", "leaf_wetness", 9.0), (None, None, None)]


@pytest.mark.parametrize("steps", [[None], [datetime(2025, 6, 2), datetime(2025, 6, 3), None]])
def test_corrections_replace_readings(spark, scratch, steps):
    def reading(hour, value):
        return ("sensor_4", f"2025-06-0{hour}T08:00:00", "humidity", value, None)

    # The file with the first name lands last.
    area = landed(spark, [
        ("b.parquet", datetime(2025, 6, 2), EXPECTED_COLUMNS, [reading(1, 10.0), reading(2, 20.0), ("sensor_4", "oops", "humidity", 1.0, None)]),
        ("c.parquet", datetime(2025, 6, 3), EXPECTED_COLUMNS, [reading(1, 11.0), reading(1, None), reading(3, 30.0)]),
        ("a.parquet", datetime(2025, 6, 4), EXPECTED_COLUMNS, [reading(1, 12.0), reading(2, float("nan")), ("sensor_4", "oops", "humidity", 2.0, None)]),
    ])
    store, ledger = f"{scratch}/store", f"{scratch}/ledger"
    assert latest_readings(spark, store, ledger).isEmpty()
    assert sum(upsert_new_files(area, store, ledger, until) for until in steps) == 3
    assert upsert_new_files(area, store, ledger) == 0
    found = latest_readings(spark, store, ledger)
    assert sorted((r.timestamp[:10], str(r.date), r.value) for r in found.collect()) == [
        ("2025-06-01", "2025-06-01", 12.0), ("2025-06-02", "2025-06-02", 20.0),
        ("2025-06-03", "2025-06-03", 30.0), ("oops", "None", 2.0)]
