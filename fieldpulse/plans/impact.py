"""Stored dates that late files reopen, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import READING_KEY
from fieldpulse.operators.cleaning import drop_incomplete, first_per_key
from fieldpulse.operators.enrich import local_time_fields
from fieldpulse.session import checkpoint_dir
from fieldpulse.sources.landing import MAX_BROADCAST_FILES, LandingArea, file_audit, late_file_report, ledger_state

# The start of the run that is still to come, after all others.
PENDING = 2**63 - 1


def files_by_run(area: LandingArea, ledger: DataFrame) -> DataFrame:
    """Each file with the run that stored it first, that run's start, and whether
    the file landed late. New accepted files belong to a pending run without an id."""
    starts = ledger.groupBy("run_id").agg(F.min(F.unix_micros("committed_at")).alias("start"))
    past = ledger_state(ledger, area.files).select("file_name", F.col("first_run_id").alias("run_id")).join(starts, "run_id")
    pending = file_audit(area, ledger).where("accepted").select(
        "file_name", F.lit(None).cast("long").alias("run_id"), F.lit(PENDING).alias("start"))
    late = late_file_report(area.files).select("file_name", F.lit(True).alias("late")).distinct()
    return past.unionByName(pending).join(late, "file_name", "left").fillna(False, ["late"])


def late_file_impact(area: LandingArea, ledger: DataFrame) -> DataFrame:
    """Per run, the local dates that it adds to from late files although an
    earlier run has already stored rows of them: the daily figures to rebuild.

    late_files and late_rows count the late files and their stored rows. Every
    run cleans its files as one batch, so a repeated key counts where it came first.
    """
    checkpoint_dir(area.files.sparkSession)
    files = files_by_run(area, ledger).withColumnRenamed("file_name", "source_file").checkpoint()
    names = files.select("source_file", "run_id")
    if names.count() <= MAX_BROADCAST_FILES:
        names = F.broadcast(names)
    rows = area.rows.select(*READING_KEY, "value", "source_file", "file_row").join(names, "source_file")
    kept = local_time_fields(drop_incomplete(first_per_key(rows, ("run_id", *READING_KEY)))).where("date is not null")
    # One row for each file and date is left before runs and dates are compared.
    stored = kept.groupBy("source_file", "date").agg(F.count("*").alias("n")).join(files, "source_file").groupBy(
        "run_id", "start", "date").agg(
        F.count_if("late").alias("late_files"), F.sum(F.when(F.col("late"), F.col("n"))).alias("late_rows")).checkpoint()
    opened = stored.groupBy("date").agg(F.min("start").alias("opened"))
    return stored.join(opened, "date").where("late_files > 0 and opened < start").select(
        "run_id", "date", "late_files", "late_rows")
