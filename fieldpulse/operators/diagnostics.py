"""Diagnostics of the landed rows: repeats, conflicts, malformed ids and
types, unparseable times and late rows. All run on raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import ARRIVAL_ORDER, KNOWN_TYPES, READING_KEY
from fieldpulse.functions.nulls import nan_to_null
from fieldpulse.functions.timeparse import utc_date
from fieldpulse.operators.enrich import with_instant

# A plain sensor id: "sensor_" and ASCII digits, nothing else (\z: true end).
PLAIN_SENSOR_ID = r"^sensor_[0-9]+\z"

# A landed file name starts with the UTC day it covers.
FILE_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def file_date(name: str = "source_file"):
    """The YYYY-MM-DD date that starts a file name, or null."""
    head = F.substring(F.col(name), 1, 10)
    return F.when(F.col(name).rlike(FILE_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


def timestamp_parse_failures(df: DataFrame) -> DataFrame:
    """Per source file: rows and rows whose timestamp is null or does not parse."""
    d = with_instant(df)
    return d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts_utc").isNull()).alias("unparsable_rows"),
    )


def sensor_id_anomalies(df: DataFrame) -> DataFrame:
    """Sensor ids (null included) not of the plain form sensor_<digits>."""
    bad = F.col("sensor_id").isNull() | ~F.col("sensor_id").rlike(PLAIN_SENSOR_ID)
    return (
        df.where(bad)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("id_length", F.length("sensor_id").cast("int"))
    )


def unknown_type_report(df: DataFrame) -> DataFrame:
    """Reading types (null included) outside the known names, exact match."""
    unknown = F.col("reading_type").isNull() | ~F.col("reading_type").isin(list(KNOWN_TYPES))
    return (
        df.where(unknown)
        .groupBy("reading_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sensor_id").alias("sensors"))
    )


def duplicate_key_report(df: DataFrame) -> DataFrame:
    """Per source file: rows, rows repeating a key seen at an earlier position
    anywhere (repeats_any), and earlier in the same file (repeats_in_file).

    Rows are first reduced to one row per (key, file); a key then has one row
    per file it occurs in, which is what the window over keys sees.
    """
    per_file = df.groupBy(*READING_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("_n"),
    )
    first_file = F.min("source_file").over(Window.partitionBy(*READING_KEY))
    per_file = per_file.withColumn("_first_file", first_file)
    in_file = F.col("_n") - 1
    anywhere = F.when(F.col("source_file") == F.col("_first_file"), in_file).otherwise(F.col("_n"))
    return per_file.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(anywhere).alias("repeats_any"),
        F.sum(in_file).alias("repeats_in_file"),
    )


def conflicting_readings(df: DataFrame) -> DataFrame:
    """Reading keys (no null part) whose copies disagree on value.

    A key qualifies with two or more copies and either two distinct non-null
    values or a null next to a non-null value (NaN counts as null). first and
    last values follow arrival order and may be null.
    """
    v = nan_to_null("value")
    complete = F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("reading_type").isNotNull()
    order = [F.col(c) for c in ARRIVAL_ORDER]
    per_key = (
        df.where(complete)
        .withColumn("_v", v)
        .groupBy(*READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_v").alias("distinct_values"),
            F.max(F.col("_v").isNull()).alias("has_null"),
            F.min(F.struct(*order, F.col("_v"))).alias("_first"),
            F.max(F.struct(*order, F.col("_v"))).alias("_last"),
        )
    )
    disagree = (F.col("distinct_values") >= 2) | (F.col("has_null") & (F.col("distinct_values") >= 1))
    return per_key.where((F.col("copies") >= 2) & disagree).select(
        *READING_KEY,
        "copies",
        "distinct_values",
        "has_null",
        F.col("_first._v").alias("first_value"),
        F.col("_last._v").alias("last_value"),
    )


def late_readings_by_file(df: DataFrame) -> DataFrame:
    """Per dated source file: rows, rows whose UTC date precedes the file's
    date (buffered late rows), and the largest lag in days."""
    d = with_instant(df).withColumn("file_date", file_date("source_file")).where(
        F.col("file_date").isNotNull()
    )
    lag = F.datediff(F.col("file_date"), utc_date("ts_utc"))
    late = F.coalesce(lag > 0, F.lit(False))
    return d.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )
