"""Recovery of files that were set aside only because their columns drifted.

The schema gate rejects a file that lacks ``battery_level`` or has a column too
many, though its readings are sound. A recovery run stores the rows of such
files in a folder of its own and then appends their names to the ledger, which
decides that the run counts. A run that stops in between leaves the files in
quarantine, and the next one takes them again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import EXPECTED_COLUMNS, RAW_SCHEMA
from fieldpulse.session import checkpoint_dir
from fieldpulse.sources.landing import LandingArea, file_audit, rows_of_files
from fieldpulse.sources.ledger import commit_files, read_ledger

# Columns that a file can do without: a reading stands without its battery level.
OPTIONAL = "battery_level"


def recoverable_files(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """New files rejected by the schema gate alone that have all needed columns,
    in any order and letter case, and as many rows as their footers say; with
    has_battery, whether battery levels are among their columns."""
    drifted = file_audit(area, ledger).where("reason = 'schema_mismatch' and row_count = rows_found")
    names = F.transform("columns", lambda c: F.lower(c["name"]))
    needed = F.array(*(F.lit(c) for c in EXPECTED_COLUMNS if c != OPTIONAL))
    return (
        drifted.select("file_name").join(area.files.select("file_name", names.alias("names")), "file_name")
        .where(F.size(F.array_except(needed, "names")) == 0)
        .select("file_name", F.array_contains("names", OPTIONAL).alias("has_battery"))
    )


def rows_of_drifted_files(area: LandingArea, files: DataFrame) -> DataFrame:
    """The rows of ``files`` in the usual columns; battery_level is null where a file has none."""
    columns = RAW_SCHEMA.fieldNames()
    whole = rows_of_files(area.rows, files.where("has_battery")).select(*columns)
    without = rows_of_files(area.rows, files.where("not has_battery"))
    return whole.unionByName(without.withColumn(OPTIONAL, F.lit(None).cast("double")).select(*columns))


def recover_quarantined_files(area: LandingArea, ledger_path: str, store_path: str) -> DataFrame:
    """Store the rows of all recoverable files below ``store_path``, then enter
    their names in the ledger. Returns the rows of this run; none when repeated."""
    spark = area.files.sparkSession
    checkpoint_dir(spark)
    run_id = time.time_ns()
    files = recoverable_files(area, read_ledger(spark, ledger_path)).checkpoint()
    path = f"{store_path}/run_id={run_id}"
    rows_of_drifted_files(area, files).write.parquet(path)
    commit_files(ledger_path, files, run_id)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def recovered_readings(spark: SparkSession, ledger_path: str, store_path: str) -> DataFrame:
    """The rows of all recovery runs that reached the ledger."""
    runs = read_ledger(spark, ledger_path).select("run_id", F.col("file_name").alias("source_file")).distinct()
    stored = spark.read.option("basePath", store_path).schema(f"{RAW_SCHEMA.toDDL()}, run_id long").parquet(store_path)
    return stored.join(runs, ["run_id", "source_file"], "left_semi").select(*RAW_SCHEMA.fieldNames())
