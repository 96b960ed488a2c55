"""Cataloguing a real landing directory and running the batch on it."""

import pyarrow as pa
import pyarrow.parquet as pq
import pandas as pd

from fieldpulse.plans.cli import main
from fieldpulse.sources.directory import catalog_directory
from fieldpulse.sources.landing import file_audit, ingest_new_files


def _write(path, frame):
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path)


def _landing(folder):
    """Made-up landed files: good, drifted, nanosecond, corrupt and mis-named."""
    good = pd.DataFrame({
        "sensor_id": ["mast_4", "mast_4", "pond_11"], "timestamp": ["not a time", "2025-06-01 17:20:05", "2025-06-01T23:59:59Z"],
        "reading_type": ["light_intensity", "soil_moisture", "light_intensity"], "value": [812.5, 0.31, 3.75],
        "battery_level": [None, 47.5, 12.0]})
    _write(f"{folder}/2025-06-01_gw0000001.parquet", good)
    upper = good.rename(columns={"sensor_id": "SENSOR_ID", "value": "VALUE"})
    upper["VALUE"] = upper["VALUE"].astype("float32")
    _write(f"{folder}/2025-06-02_gw0000001.parquet", upper)
    nanos = good.copy()
    nanos["timestamp"] = pd.to_datetime(["2025-06-03 01:00:00", "2025-06-03 02:00:00", "2025-06-03 03:30:00"])
    _write(f"{folder}/2025-06-03_gw0000002.parquet", nanos)
    _write(f"{folder}/2025-06-04_gw0000002.parquet", good.drop(columns=["battery_level"]))
    _write(f"{folder}/2025-06-05_gw0000002.parquet", good.assign(rssi_dbm=-70.0))
    with open(f"{folder}/2025-06-06_gw0000003.parquet", "wb") as f:
        f.write(b"made-up bytes that are not parquet")
    _write(f"{folder}/2025-06-07_gw0000003.PARQUET", good)


def test_catalog_and_ingest(spark, scratch):
    _landing(scratch)
    area = catalog_directory(spark, scratch)
    audit = {r.file_name: r.reason for r in file_audit(area).collect()}
    assert audit == {
        "2025-06-01_gw0000001.parquet": None,
        "2025-06-02_gw0000001.parquet": None,
        "2025-06-03_gw0000002.parquet": None,
        "2025-06-04_gw0000002.parquet": "schema_mismatch",
        "2025-06-05_gw0000002.parquet": "schema_mismatch",
        "2025-06-06_gw0000003.parquet": "unreadable",
    }
    rows = ingest_new_files(area).orderBy("source_file", "file_row").collect()
    assert len(rows) == 9
    assert rows[6].timestamp == "2025-06-03 01:00:00" and rows[3].value == 812.5
    assert {r.gateway_id for r in area.files.collect()} == {"gw0000001", "gw0000002", "gw0000003"}


def test_command_line_run(spark, scratch, capsys):
    raw = f"{scratch}/raw"
    import os

    os.makedirs(raw)
    _landing(raw)
    assert main(["--raw_dir", raw, "--processed_dir", f"{scratch}/store", "--report_path", f"{scratch}/report"]) == 0
    # The second file repeats the first file's reading keys, so its rows
    # are dropped as later copies.
    said = capsys.readouterr().out
    assert "Processed rows: 6" in said
    assert "Failed: 2025-06-06_gw0000003.parquet (unreadable)" in said and said.count("Failed: ") == 3
    main(["--raw_dir", raw, "--processed_dir", f"{scratch}/store", "--report_path", f"{scratch}/report"])
    assert "Processed rows: 0" in capsys.readouterr().out


def test_files_in_the_ledger_are_not_opened(spark, scratch):
    _landing(scratch)
    done = ["2025-06-01_gw0000001.parquet", "2025-06-03_gw0000002.parquet"]
    area = catalog_directory(spark, scratch, spark.createDataFrame([(x,) for x in done], "file_name string"))
    assert area.files.count() == 5 and area.files.where(area.files.file_name.isin(done)).isEmpty()
    assert not any(x in path for path in area.rows.inputFiles() for x in done)
