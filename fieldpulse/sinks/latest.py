"""A store that keeps every reading once, at its latest known value.

A reading's local date follows from its key, so all copies of a reading fall
on one date, and a run only has to rewrite the dates that its files touch. It
writes their new state into a folder of its own and then enters its files in
the ledger. From then on readers take these dates from this run and all others
from where they were. Nothing is overwritten: a run that stops early changes
nothing for readers, and the next one takes its files again. Older states of a
date stay on disk below ``rows/run_id=...``.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.config import RAW_SCHEMA, READING_KEY
from fieldpulse.operators.cleaning import drop_incomplete
from fieldpulse.operators.enrich import calibrate, flag_range_anomaly, local_time_fields
from fieldpulse.session import checkpoint_dir
from fieldpulse.sources.landing import MAX_BROADCAST_FILES, LandingArea, file_audit
from fieldpulse.sources.ledger import commit_files, read_ledger

# What decides which copy of a reading arrived last.
ARRIVAL = ("landed_at", "source_file", "file_row")
COLUMNS = (*RAW_SCHEMA.fieldNames(), "value_calibrated", "anomalous_reading", "date")
STORED = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value_calibrated", T.DoubleType()),
        T.StructField("anomalous_reading", T.BooleanType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def last_per_key(df: DataFrame) -> DataFrame:
    """The last row of each reading key to arrive; repeats collapse before the shuffle."""
    rest = [c for c in df.columns if c not in (*READING_KEY, *ARRIVAL)]
    return df.groupBy(*READING_KEY).agg(F.max(F.struct(*ARRIVAL, *rest)).alias("_last")).select(*READING_KEY, "_last.*")


def _current(spark: SparkSession, store_path: str, ledger: DataFrame) -> DataFrame | None:
    """The stored rows that count, or None before the first run has ended."""
    runs = ledger.select("run_id").distinct()
    if runs.isEmpty():
        return None
    touched = spark.read.schema("date date, run_id long").parquet(f"{store_path}/dates")
    # One row for each date that was ever stored.
    newest = touched.join(runs, "run_id", "left_semi").groupBy("date").agg(F.max("run_id").alias("run_id"))
    newest = newest.select(F.col("date").alias("_date"), F.col("run_id").alias("_run"))
    rows = spark.read.schema(STORED).parquet(f"{store_path}/rows")
    return rows.join(newest, (F.col("run_id") == F.col("_run")) & F.col("date").eqNullSafe(F.col("_date")), "left_semi")


def upsert_new_files(area: LandingArea, store_path: str, ledger_path: str, until: datetime | None = None) -> int:
    """Merge the files that are not yet in the ledger into the store; with
    ``until``, only those that landed by then. Returns the number of files taken.

    Rows with a null key part or without a value never replace a reading. The
    result is the same however files are spread over runs.
    """
    spark = area.files.sparkSession
    checkpoint_dir(spark)
    ledger = read_ledger(spark, ledger_path)
    files = file_audit(area, ledger).where("accepted").select(F.col("file_name").alias("source_file"), "landed_at")
    files = (files if until is None else files.where(F.col("landed_at") <= F.lit(until))).checkpoint()
    taken = files.count()
    if not taken:
        return 0
    names = F.broadcast(files) if taken <= MAX_BROADCAST_FILES else files
    rows = last_per_key(drop_incomplete(area.rows.select(*RAW_SCHEMA.fieldNames()).join(names, "source_file")))
    new = local_time_fields(flag_range_anomaly(calibrate(rows))).select(*COLUMNS, "landed_at").checkpoint()
    dates = new.select("date").distinct().checkpoint()
    old = _current(spark, store_path, ledger)
    if old is not None:
        same_date = old["date"].eqNullSafe(dates["date"])
        new = last_per_key(new.unionByName(old.join(dates, same_date, "left_semi").select(*new.columns)))
    run_id = time.time_ns()
    # One file for each date, unless a date is so large that it is split.
    new.hint("rebalance", "date").write.partitionBy("date").parquet(f"{store_path}/rows/run_id={run_id}")
    dates.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("append").parquet(f"{store_path}/dates")
    commit_files(ledger_path, files.select(F.col("source_file").alias("file_name")), run_id)
    return taken


def latest_readings(spark: SparkSession, store_path: str, ledger_path: str) -> DataFrame:
    """Every stored reading at its latest known value."""
    rows = _current(spark, store_path, read_ledger(spark, ledger_path))
    return (spark.createDataFrame([], STORED) if rows is None else rows).select(*COLUMNS)
