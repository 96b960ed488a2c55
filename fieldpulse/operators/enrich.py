"""Calibration, z-scores, clipping, anomaly flags and local time fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import CALIBRATION, KNOWN_TYPES, LOCAL_TZ, RANGES, SIGMA
from fieldpulse.functions.rules import calibrated, out_of_range
from fieldpulse.functions.timeparse import local_fields, parse_instant
from fieldpulse.session import checkpoint_dir


def calibrate(
    df: DataFrame, rules: Mapping[str, tuple[float, float]] = CALIBRATION
) -> DataFrame:
    """Add value_calibrated = value * multiplier + offset by exact type."""
    return df.withColumn("value_calibrated", calibrated("value", "reading_type", rules))


def flag_range_anomaly(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = RANGES
) -> DataFrame:
    """Add anomalous_reading: calibrated, unclipped value strictly outside its range."""
    return df.withColumn(
        "anomalous_reading", out_of_range("value_calibrated", "reading_type", ranges)
    )


def join_on_type(
    df: DataFrame,
    per_type: DataFrame,
    key: str = "reading_type",
    known: Sequence[str] = KNOWN_TYPES,
) -> DataFrame:
    """Left-join a per-type table onto rows without shuffling the rows by type.

    Joining on a handful of type values with a shuffle would put each type in
    one task. Rows of the known types instead meet a broadcast of at most
    ``len(known)`` per-type rows, a bound fixed by the rule table. The open
    set of other types (usually a trickle of junk) takes an ordinary join,
    which adaptive execution may broadcast or split when skewed.
    """
    is_known = F.coalesce(F.col(key).isin(list(known)), F.lit(False))
    known_rows = per_type.where(is_known)
    other_rows = per_type.where(~is_known)
    a = df.where(is_known).join(F.broadcast(known_rows), on=key, how="left")
    b = df.where(~is_known).join(other_rows, on=key, how="left")
    return a.unionByName(b)


# Per-type tables with at most this many rows are broadcast after a size check.
MAX_BROADCAST_TYPES = 10_000


def attach_per_type(
    df: DataFrame,
    per_type: DataFrame,
    key: str = "reading_type",
    max_rows: int = MAX_BROADCAST_TYPES,
) -> DataFrame:
    """Left-join a small per-type table onto rows.

    The per-type table is computed once and counted; within
    ``max_rows`` it is broadcast, so the rows never move. Beyond that bound
    the join falls back to :func:`join_on_type`.
    """
    checkpoint_dir(df.sparkSession)
    per_type = per_type.checkpoint()
    if per_type.count() <= max_rows:
        return df.join(F.broadcast(per_type), on=key, how="left")
    return join_on_type(df, per_type, key)


def type_moments(df: DataFrame, value: str = "value_calibrated") -> DataFrame:
    """Row count, mean and population standard deviation of ``value`` per type."""
    return df.groupBy("reading_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(value).alias("_mean"),
        F.stddev_pop(value).alias("_sd"),
    )


def score_and_clip(
    df: DataFrame,
    value: str = "value_calibrated",
    sigma: float = SIGMA,
    min_rows: int = 3,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Add zscore and value_corrected from one set of per-type moments: those of
    ``df``, unless ``moments`` gives them (see :func:`type_moments`).

    zscore = (v - mean) / sd with population sd over all rows of the type,
    outliers included; 0 when sd is 0 or the type has fewer than ``min_rows``
    rows. value_corrected clips v to mean +- sigma * sd in one pass and keeps
    v when sd is 0. No row is dropped.
    """
    d = attach_per_type(df, type_moments(df, value) if moments is None else moments)
    v, mean, sd, n = F.col(value), F.col("_mean"), F.col("_sd"), F.col("_n")
    flat = sd.isNull() | F.isnan(sd) | (sd == 0)
    zscore = F.when(v.isNull(), F.lit(None)).when(flat | (n < min_rows), F.lit(0.0)).otherwise(
        (v - mean) / sd
    )
    lo, hi = mean - F.lit(sigma) * sd, mean + F.lit(sigma) * sd
    clipped = F.when(v.isNull() | flat, v).otherwise(F.least(F.greatest(v, lo), hi))
    out = d.withColumn("zscore", zscore.cast("double")).withColumn("value_corrected", clipped)
    return out.drop("_n", "_mean", "_sd")


def zscore_by_type(df: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add zscore (see :func:`score_and_clip`)."""
    return score_and_clip(df, sigma=sigma).drop("value_corrected")


def clip_outliers(df: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add value_corrected (see :func:`score_and_clip`)."""
    return score_and_clip(df, sigma=sigma).drop("zscore")


def flag_zscore_outlier(df: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add is_outlier: |zscore| strictly above ``sigma``; never null."""
    return df.withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("zscore")) > F.lit(sigma), F.lit(False))
    )


def with_instant(df: DataFrame, column: str = "timestamp", out: str = "ts_utc") -> DataFrame:
    """Add the parsed UTC instant of the raw timestamp column."""
    return df.withColumn(out, parse_instant(column, df.schema[column].dataType))


def local_time_fields(df: DataFrame, tz: str = LOCAL_TZ, keep_instant: bool = True) -> DataFrame:
    """Add ts_utc, timestamp_ist, timestamp_iso, date and hour.

    Rows whose timestamp does not parse are kept with all of these null. A
    ts_utc that is there already is used as it is.
    """
    out = local_fields(df if "ts_utc" in df.columns else with_instant(df), "ts_utc", tz)
    return out if keep_instant else out.drop("ts_utc")
