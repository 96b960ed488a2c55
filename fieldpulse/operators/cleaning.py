"""Deduplication, completeness filtering and battery level filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import ARRIVAL_ORDER, READING_KEY
from fieldpulse.functions.nulls import nan_to_null
from fieldpulse.functions.timeparse import parse_instant
from fieldpulse.operators.ordered import forward_fill

# Rows per fill bucket inside one landed file; bounds the size of one window task.
FILL_BUCKET_ROWS = 1 << 20


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Keep the first row of each key in ``order``, all columns unchanged.

    Implemented as an aggregate of ``min(struct(order..., rest...))`` so that
    the map side already collapses repeated keys before the shuffle: a key
    repeated a billion times costs one row per map task, not one task.
    Nulls in key columns compare equal, as in grouping.
    """
    # Order columns that are part of the key are constant within a group.
    ranking = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in key and c not in ranking]
    packed = F.min(F.struct(*[F.col(c) for c in ranking], *[F.col(c) for c in rest]))
    return df.groupBy(*key).agg(packed.alias("_first")).select(*key, "_first.*").select(*df.columns)


def dedup_keep_first(df: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """The first arriving row per reading key, comparing raw timestamp text.

    Two spellings of one instant are different keys; idempotent.
    """
    return first_per_key(df, key)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing a key part or a value (NaN counts as missing).

    Runs after deduplication, so a key whose first copy has no value loses all
    of its copies. Empty strings and unparseable timestamps are kept.
    """
    v = F.col("value")
    return df.where(
        F.col("sensor_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("reading_type").isNotNull()
        & v.isNotNull()
        & ~F.isnan(v)
    )


def clean_readings(df: DataFrame) -> DataFrame:
    """dedup_keep_first followed by drop_incomplete."""
    return drop_incomplete(dedup_keep_first(df))


def fill_battery_level(
    df: DataFrame,
    by: Sequence[str] = (),
    column: str = "battery_level",
    bucket_rows: int = FILL_BUCKET_ROWS,
) -> DataFrame:
    """Fill missing (null or NaN) battery levels in arrival order.

    Each missing level takes the nearest earlier known level in
    (source_file, file_row) order, or else the first known level; with no
    known level it stays null. ``by`` fills each group (e.g. each sensor) on
    its own; by default the fill runs across the whole batch, whatever the
    sensor.
    """
    order = list(ARRIVAL_ORDER)
    buckets = [F.col("source_file"), F.floor(F.col("file_row") / F.lit(bucket_rows))]
    d = df.withColumn(column, nan_to_null(column))
    filled = forward_fill(d, column, order=order, buckets=buckets, part=by, backward=True)
    return filled.select(*df.columns)


def fill_battery_by_sensor(df: DataFrame, column: str = "battery_level") -> DataFrame:
    """fill_battery_level within each sensor's own rows."""
    return fill_battery_level(df, by=("sensor_id",), column=column)


def fill_with_mean(df: DataFrame, column: str = "battery_level") -> DataFrame:
    """Fill remaining nulls of ``column`` with its mean over the frame.

    The mean is a one-row aggregate, so broadcasting it is bounded. After a
    forward and backward fill this changes nothing: only an all-null column
    still has nulls, and it has no mean.
    """
    mean = df.agg(F.avg(nan_to_null(column)).alias("_mean"))
    return (
        df.crossJoin(F.broadcast(mean))
        .withColumn(column, F.coalesce(nan_to_null(column), F.col("_mean")))
        .drop("_mean")
    )


def dedup_by_instant(df: DataFrame) -> DataFrame:
    """The first row per (sensor_id, reading_type, parsed instant), plus ts_utc.

    Different spellings of one instant count as one reading. Where the
    timestamp does not parse, its raw text stands in for the instant.
    """
    dtype = df.schema["timestamp"].dataType
    d = df.withColumn("ts_utc", parse_instant("timestamp", dtype)).withColumn(
        "_raw_ts", F.when(F.col("ts_utc").isNull(), F.col("timestamp").cast("string"))
    )
    kept = first_per_key(d, ("sensor_id", "reading_type", "ts_utc", "_raw_ts"))
    return kept.drop("_raw_ts")
