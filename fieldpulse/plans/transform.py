"""The enriched reading table: clean, fill, calibrate, score, clip, flag,
localise and average one batch of raw readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import (
    CALIBRATION,
    ENRICHED_COLUMNS,
    LOCAL_TZ,
    RANGES,
    RAW_SCHEMA,
    ROLLING_DAYS,
    SERIES,
    SIGMA,
)
from fieldpulse.operators.cleaning import clean_readings, fill_battery_level
from fieldpulse.operators.enrich import (
    calibrate,
    flag_range_anomaly,
    local_time_fields,
    score_and_clip,
    type_moments,
    with_instant,
)
from fieldpulse.operators.timeseries import rolling_7d_avg
from fieldpulse.session import checkpoint_dir


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the seven raw columns with their canonical types.

    Column names resolve case-insensitively (the session default); numbers
    stored as integers or floats become doubles. A missing battery_level
    column becomes null. The timestamp keeps its stored type.
    """
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in RAW_SCHEMA.fields:
        src = lower.get(f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name == "timestamp":
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def enrich_rows(
    cleaned: DataFrame,
    calibration: Mapping[str, tuple[float, float]] = CALIBRATION,
    ranges: Mapping[str, tuple[float, float]] = RANGES,
    sigma: float = SIGMA,
    tz: str = LOCAL_TZ,
    moments: DataFrame | None = None,
    keep_instant: bool = False,
) -> DataFrame:
    """Per-row enrichment of cleaned, filled rows (no daily columns yet)."""
    scored = score_and_clip(calibrate(cleaned, calibration), sigma=sigma, moments=moments)
    return local_time_fields(flag_range_anomaly(scored, ranges), tz, keep_instant)


def transform_readings(
    raw: DataFrame,
    calibration: Mapping[str, tuple[float, float]] = CALIBRATION,
    ranges: Mapping[str, tuple[float, float]] = RANGES,
    sigma: float = SIGMA,
    tz: str = LOCAL_TZ,
    rolling_days: int = ROLLING_DAYS,
    fill_by: Sequence[str] = (),
) -> DataFrame:
    """The sixteen derived-and-raw columns of the enriched reading table.

    Steps, in order: keep the first copy of each reading key, drop incomplete
    rows, fill battery levels in arrival order (across sensors unless
    ``fill_by`` names a grouping), calibrate, score and clip per type, flag
    range anomalies, derive local time fields, then attach each series' daily
    mean and its rolling mean over observed days. The result does not depend
    on partitioning; an empty batch gives an empty frame with this schema.
    """
    return enriched_batch(filled_batch(raw, fill_by), calibration, ranges, sigma, tz, rolling_days)


def filled_batch(raw: DataFrame, fill_by: Sequence[str] = ()) -> DataFrame:
    """The batch's surviving rows with battery levels filled and ts_utc, computed once.

    They feed the moments, the rows and the daily table; one reliable checkpoint
    computes the deduplicating shuffle once and cuts the lineage, so a lost
    executor does not replay it.
    """
    checkpoint_dir(raw.sparkSession)
    return with_instant(fill_battery_level(clean_readings(conform_raw(raw)), by=fill_by)).checkpoint(eager=True)


def enriched_batch(
    filled: DataFrame,
    calibration: Mapping[str, tuple[float, float]] = CALIBRATION,
    ranges: Mapping[str, tuple[float, float]] = RANGES,
    sigma: float = SIGMA,
    tz: str = LOCAL_TZ,
    rolling_days: int = ROLLING_DAYS,
) -> DataFrame:
    """The enriched table of a filled batch."""
    moments = type_moments(calibrate(filled, calibration)).checkpoint()
    daily = rolling_7d_avg(enrich_rows(filled, calibration, ranges, sigma, tz, moments), rolling_days)
    # Rows meet their daily means with few columns; what follows from these comes after the shuffle.
    dated = local_time_fields(filled, tz).select(*filled.columns, "date")
    rows = dated.join(daily, on=[*SERIES, "date"], how="left").drop("date")
    return enrich_rows(rows, calibration, ranges, sigma, tz, moments).select(*ENRICHED_COLUMNS)
