"""Sequence patterns within a series: spikes and stuck values.

Both need the previous reading of the same series in time order. The order
is (instant, source_file, file_row) and the scan is bucketed by ranges of it
(see :mod:`fieldpulse.operators.ordered`), so a hot sensor is spread over many
tasks, even within one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import SERIES
from fieldpulse.operators.ordered import forward_fill, in_ranges, previous_values
from fieldpulse.operators.selection import grouped_median

TIME_ORDER = ("ts_utc", "source_file", "file_row")


RANGE = "_range"


def _in_time_order(df: DataFrame) -> DataFrame:
    """Readings with a known time, in ranges of series and time."""
    return in_ranges(df.where(F.col("ts_utc").isNotNull()), [*SERIES, *TIME_ORDER], RANGE)


def spike_detection(df: DataFrame, factor: float = 5.0, value: str = "value_calibrated") -> DataFrame:
    """Readings whose step from the previous reading of the series exceeds
    ``factor`` times the series' median absolute step (series with a
    positive median only)."""
    d = _in_time_order(df.select(*SERIES, *TIME_ORDER, value))
    d = previous_values(d, [value], order=TIME_ORDER, buckets=[F.col(RANGE)], part=SERIES)
    d = d.withColumn("step", F.abs(F.col(value) - F.col(f"prev_{value}")))
    d = d.select("source_file", "file_row", *SERIES, "ts_utc", "step").checkpoint(eager=True)
    scale = grouped_median(d, list(SERIES), "step", out="scale").where(F.col("scale") > 0)
    return (
        d.join(scale, on=list(SERIES), how="inner")
        .where(F.col("step") > F.lit(factor) * F.col("scale"))
        .select("source_file", "file_row", *SERIES, "ts_utc", "step", "scale")
    )


def stuck_value_runs(df: DataFrame, min_rows: int = 24, value: str = "value") -> DataFrame:
    """Maximal runs of consecutive readings of a series with exactly the same
    value, at least ``min_rows`` long."""
    d = _in_time_order(df.select(*SERIES, *TIME_ORDER, value))
    d = previous_values(d, [value], order=TIME_ORDER, buckets=[F.col(RANGE)], part=SERIES)
    starts = F.col(f"prev_{value}").isNull() | (F.col(value) != F.col(f"prev_{value}"))
    d = d.withColumn("_run", F.when(starts, F.struct(*[F.col(c) for c in TIME_ORDER])))
    d = forward_fill(d, "_run", order=TIME_ORDER, buckets=[F.col(RANGE)], part=SERIES, backward=False)
    runs = d.groupBy(*SERIES, "_run").agg(
        F.min("ts_utc").alias("run_start"),
        F.max("ts_utc").alias("run_end"),
        F.count(F.lit(1)).alias("run_rows"),
        F.first(value).alias("value"),
    )
    return runs.where(F.col("run_rows") >= min_rows).drop("_run")
