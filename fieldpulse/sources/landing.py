"""The landing area and the ingest audit.

A landing area is two DataFrames:

* ``files``: one row per landed file with its gateway, landing time, size and
  the row count and column list read from its Parquet footer (null when the
  footer is unreadable);
* ``rows``: every row of every readable landed file, tagged with the base
  name of its file (``source_file``) and its 0-based position (``file_row``).

:func:`landing_from_tables` loads both from Parquet tables;
:mod:`fieldpulse.sources.directory` builds them from a directory of landed
files. Everything downstream (gate, quarantine, ledger skip, ingest) is a
join or aggregate over these two frames, so the audit never brings file
lists to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import EXPECTED_COLUMNS, LANDING_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA
from fieldpulse.functions.nulls import is_missing
from fieldpulse.operators.ordered import global_rank
from fieldpulse.session import checkpoint_dir

# Only names with this exact, case-sensitive suffix are considered.
PARQUET_SUFFIX = ".parquet"

# A retry upload is the original name with this marker before the suffix.
RETRY_MARKER = "_r1"


@dataclass(frozen=True)
class LandingArea:
    """The landed files (listing and footers) and their rows."""

    files: DataFrame
    rows: DataFrame


def landing_from_tables(spark: SparkSession, folder: str) -> LandingArea:
    """Load ``landing_files`` and ``readings`` Parquet tables from ``folder``."""
    files = spark.read.schema(LANDING_SCHEMA).parquet(f"{folder}/landing_files.parquet")
    rows = spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/readings.parquet")
    return LandingArea(files, rows)


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """A ledger table (file_name, committed_at, run_id) stored as Parquet."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def listed_files(files: DataFrame) -> DataFrame:
    """Landing rows whose name ends in '.parquet', case-sensitively."""
    return files.where(F.col("file_name").endswith(PARQUET_SUFFIX))


def list_landed_parquet(files: DataFrame) -> DataFrame:
    """Listed names with their 1-based processing order (binary name order)."""
    return global_rank(listed_files(files).select("file_name"), "file_name", "file_order")


def file_schemas(files: DataFrame) -> DataFrame:
    """One row per listed file and footer column: 1-based position, name and type."""
    return listed_files(files).select(
        "file_name", F.posexplode("columns").alias("_pos", "_c")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.name").alias("column_name"),
        F.col("_c.type").alias("column_type"),
    )


def _gate_columns(columns):
    names = F.array_distinct(F.transform(columns, lambda c: F.lower(c["name"])))
    expected = F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])
    missing = F.array_sort(F.array_except(expected, names))
    extra = F.array_sort(F.array_except(names, expected))
    return missing, extra


def schema_gate(files: DataFrame) -> DataFrame:
    """Accept a listed, readable file when its lower-cased column-name set is
    exactly the five expected names; extra and missing columns both reject."""
    missing, extra = _gate_columns(F.col("columns"))
    return (
        listed_files(files)
        .where(F.col("columns").isNotNull())
        .select(
            "file_name",
            missing.alias("missing_columns"),
            extra.alias("extra_columns"),
        )
        .withColumn(
            "accepted",
            (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0),
        )
        .select("file_name", "accepted", "missing_columns", "extra_columns")
    )


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose exact name is not in the ledger, with landed_at."""
    done = ledger.select("file_name")
    return listed_files(files).join(done, on="file_name", how="left_anti").select(
        "file_name", "landed_at"
    )


def rows_per_file(rows: DataFrame) -> DataFrame:
    """Row count per source file."""
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_found"))


def file_audit(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """One row per listed file not in the ledger, with its outcome.

    reason is the first that applies: 'unreadable' (no footer),
    'schema_mismatch' (the gate rejects it) or 'short_read' (the rows hold
    fewer or more rows than the footer's row_count); accepted when none does.
    Without a ledger every listed file is new.
    """
    listed = listed_files(area.files)
    new = listed if ledger is None else listed.join(
        ledger.select("file_name"), on="file_name", how="left_anti"
    )
    # Counting per file first collapses the rows map-side to about one row
    # per file and task, so only counts are shuffled and joined.
    found = rows_per_file(area.rows if ledger is None else rows_of_files(area.rows, new))
    missing, extra = _gate_columns(F.col("columns"))
    gate_ok = (F.size(missing) == 0) & (F.size(extra) == 0)
    rows_found = F.coalesce(F.col("rows_found"), F.lit(0).cast("long"))
    reason = (
        F.when(F.col("columns").isNull(), F.lit("unreadable"))
        .when(~gate_ok, F.lit("schema_mismatch"))
        .when(~F.col("row_count").eqNullSafe(rows_found), F.lit("short_read"))
    )
    return (
        new.join(found.withColumnRenamed("source_file", "file_name"), on="file_name", how="left")
        .select(
            "file_name",
            "gateway_id",
            "landed_at",
            "row_count",
            rows_found.alias("rows_found"),
            reason.alias("reason"),
        )
        .withColumn("accepted", F.col("reason").isNull())
    )


def _audit_once(area: LandingArea, ledger: DataFrame | None) -> DataFrame:
    """The audit, computed once for plans that read it several times."""
    checkpoint_dir(area.files.sparkSession)
    return file_audit(area, ledger).checkpoint()


# File-name lists up to this many names are broadcast after a count.
MAX_BROADCAST_FILES = 1_000_000


def rows_of_files(rows: DataFrame, names: DataFrame, max_names: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Rows whose source_file is in ``names`` (a ``file_name`` column).

    A run's file list is usually small: after a count it is broadcast and the
    rows are filtered where they are read. Beyond ``max_names`` the filter is
    an ordinary semi-join, which adaptive execution splits if one file is hot.
    """
    keys = names.select(F.col("file_name").alias("source_file")).distinct()
    if keys.limit(max_names + 1).count() <= max_names:
        keys = F.broadcast(keys)
    return rows.join(keys, on="source_file", how="left_semi")


def accepted_rows(area: LandingArea, audit: DataFrame) -> DataFrame:
    """The rows of accepted files, all seven columns unchanged."""
    ok = audit.where(F.col("accepted")).select("file_name")
    return rows_of_files(area.rows, ok).select(*RAW_SCHEMA.fieldNames())


def ingest_new_files(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """Rows of every new, schema-valid, fully read landed file."""
    return accepted_rows(area, _audit_once(area, ledger))


def quarantine_files(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """New listed files that are not accepted, with the reason and landed_at.

    They never enter the ledger, so every run retries them.
    """
    return file_audit(area, ledger).where(~F.col("accepted")).select(
        "file_name", "reason", "landed_at"
    )


def file_null_stats(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """Per accepted new file (even without rows): rows, null values and null battery levels."""
    audit = _audit_once(area, ledger).where(F.col("accepted"))
    stats = accepted_rows(area, audit).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_missing("value")).alias("null_values"),
        F.count_if(is_missing("battery_level")).alias("null_battery"),
    )
    zero = F.lit(0).cast("long")
    return audit.select(F.col("file_name").alias("source_file")).join(
        stats, on="source_file", how="left"
    ).select(
        "source_file",
        F.coalesce("total", zero).alias("total"),
        F.coalesce("null_values", zero).alias("null_values"),
        F.coalesce("null_battery", zero).alias("null_battery"),
    )


def ingest_run_counters(area: LandingArea, ledger: DataFrame | None = None) -> DataFrame:
    """Exactly one row: files read, rows read, files failed, invalid rows.

    Files skipped through the ledger count nowhere; failed files are new
    listed files that are not accepted.
    """
    audit = _audit_once(area, ledger)
    files = audit.agg(
        F.count_if(F.col("accepted")).alias("files_read"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("rows_found"))), F.lit(0)).cast("long").alias(
            "records_total"
        ),
        F.count_if(~F.col("accepted")).alias("files_failed"),
    )
    rows = accepted_rows(area, audit).agg(
        F.count_if(is_missing("value") | is_missing("battery_level")).alias("invalid_rows")
    )
    return files.crossJoin(rows).select("files_read", "records_total", "files_failed", "invalid_rows")


def ledger_state(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per ledger name: first commit and its run, commits, and whether the
    name is still in the landing area."""
    per_name = ledger.groupBy("file_name").agg(
        F.min(F.struct("committed_at", "run_id")).alias("_first"),
        F.count(F.lit(1)).alias("commits"),
    )
    landed = files.select("file_name").distinct().withColumn("still_landed", F.lit(True))
    return per_name.join(landed, on="file_name", how="left").select(
        "file_name",
        F.col("_first.committed_at").alias("first_committed_at"),
        F.col("_first.run_id").alias("first_run_id"),
        "commits",
        F.coalesce("still_landed", F.lit(False)).alias("still_landed"),
    )


def ledger_after_run(
    ledger: DataFrame,
    accepted_names: DataFrame,
    committed_at=None,
) -> DataFrame:
    """The ledger a run leaves: old names with their earliest commit time,
    plus this run's accepted names at ``committed_at`` (default: now)."""
    when = F.current_timestamp() if committed_at is None else F.lit(committed_at).cast("timestamp")
    old = ledger.groupBy("file_name").agg(F.min("committed_at").alias("committed_at"))
    new = accepted_names.select("file_name").distinct().join(old, on="file_name", how="left_anti")
    return old.unionByName(new.select("file_name", when.alias("committed_at")))


def late_file_report(files: DataFrame) -> DataFrame:
    """Files that landed more than a day after the end of the UTC day their
    name starts with, and by how many hours."""
    head = F.substring("file_name", 1, 10)
    fdate = F.when(F.col("file_name").rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(head, "yyyy-MM-dd"))
    d = files.select("file_name", "landed_at", fdate.alias("file_date")).where(
        F.col("file_date").isNotNull()
    )
    due = F.unix_micros(F.date_add("file_date", 2).cast("timestamp"))
    late = (F.unix_micros("landed_at") - due) / F.lit(3_600_000_000.0)
    return d.withColumn("hours_late", late).where(F.col("hours_late") > 0).select(
        "file_name", "file_date", "landed_at", "hours_late"
    )


def gateway_file_health(area: LandingArea) -> DataFrame:
    """Per gateway: landed, listed, unreadable, schema-rejected, short-read
    and late files (the ledger is ignored)."""
    files = area.files
    listed = F.col("file_name").endswith(PARQUET_SUFFIX)
    missing, extra = _gate_columns(F.col("columns"))
    readable = F.col("columns").isNotNull()
    gate_ok = readable & (F.size(missing) == 0) & (F.size(extra) == 0)
    found = rows_per_file(area.rows).withColumnRenamed("source_file", "file_name")
    late = late_file_report(files).select("file_name").withColumn("_late", F.lit(True))
    d = files.join(found, on="file_name", how="left").join(late, on="file_name", how="left")
    rows_found = F.coalesce(F.col("rows_found"), F.lit(0).cast("long"))
    short = listed & gate_ok & ~F.col("row_count").eqNullSafe(rows_found)
    return d.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(listed).alias("listed"),
        F.count_if(listed & ~readable).alias("unreadable"),
        F.count_if(listed & readable & ~gate_ok).alias("schema_rejected"),
        F.count_if(short).alias("short_read"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late"),
    )


def retry_file_changes(area: LandingArea) -> DataFrame:
    """Compare each '_r1' retry upload with its original, matched on file_row.

    changed_values counts matched rows with equal keys whose values differ
    (null differs from non-null, NaN equals NaN); key_mismatches counts
    matched rows whose keys differ; unmatched_rows counts retry rows without
    an original row at that position.
    """
    pattern = r"^(.*)" + RETRY_MARKER + r"\.parquet$"
    retries = area.files.where(F.col("file_name").rlike(pattern)).select(
        F.col("file_name").alias("retry_file"),
        F.concat(F.regexp_extract("file_name", pattern, 1), F.lit(PARQUET_SUFFIX)).alias("original_file"),
    )
    rows = area.rows.select("source_file", "file_row", "sensor_id", "timestamp", "reading_type", "value")
    r = rows.join(retries.withColumnRenamed("retry_file", "source_file"), on="source_file", how="inner")
    r = r.select(
        F.col("source_file").alias("retry_file"),
        "original_file",
        "file_row",
        *[F.col(c).alias(f"r_{c}") for c in ("sensor_id", "timestamp", "reading_type", "value")],
    )
    o = rows.join(
        retries.select(F.col("original_file").alias("source_file")).distinct(), on="source_file", how="left_semi"
    ).select(
        F.col("source_file").alias("original_file"),
        "file_row",
        *[F.col(c).alias(f"o_{c}") for c in ("sensor_id", "timestamp", "reading_type", "value")],
        F.lit(True).alias("_o_present"),
    )
    pairs = r.join(o, on=["original_file", "file_row"], how="left")
    matched = F.coalesce(F.col("_o_present"), F.lit(False))
    keys_equal = (
        F.col("r_sensor_id").eqNullSafe(F.col("o_sensor_id"))
        & F.col("r_timestamp").eqNullSafe(F.col("o_timestamp"))
        & F.col("r_reading_type").eqNullSafe(F.col("o_reading_type"))
    )
    per_retry = pairs.groupBy("retry_file", "original_file").agg(
        F.count(F.lit(1)).alias("retry_rows"),
        F.count_if(matched & keys_equal & ~F.col("r_value").eqNullSafe(F.col("o_value"))).alias(
            "changed_values"
        ),
        F.count_if(matched & ~keys_equal).alias("key_mismatches"),
        F.count_if(~matched).alias("unmatched_rows"),
    )
    originals = rows_per_file(
        area.rows.join(retries.select(F.col("original_file").alias("source_file")), "source_file", "left_semi")
    ).select(F.col("source_file").alias("original_file"), F.col("rows_found").alias("original_rows"))
    zero = F.lit(0).cast("long")
    return (
        retries.join(per_retry, on=["retry_file", "original_file"], how="left")
        .join(originals, on="original_file", how="left")
        .select(
            "retry_file",
            "original_file",
            F.coalesce("retry_rows", zero).alias("retry_rows"),
            F.coalesce("original_rows", zero).alias("original_rows"),
            F.coalesce("changed_values", zero).alias("changed_values"),
            F.coalesce("key_mismatches", zero).alias("key_mismatches"),
            F.coalesce("unmatched_rows", zero).alias("unmatched_rows"),
        )
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)
