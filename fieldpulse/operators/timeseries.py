"""Daily and rolling averages, hourly resampling, coverage and gaps.

A series is one (sensor_id, reading_type). Per-series windows here always run
on pre-aggregated tables (one row per series and day or hour), never on the
raw readings, so a hot sensor costs at most one row per hour of its span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.config import ROLLING_DAYS, SERIES
from fieldpulse.functions.timeparse import utc_hour
from fieldpulse.operators.enrich import with_instant

def one_hour():
    """A one-hour interval literal."""
    return F.expr("INTERVAL 1 HOUR")


def daily_series_avg(enriched: DataFrame, value: str = "value_corrected") -> DataFrame:
    """Mean ``value`` per series and local date; rows without a date are left out."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(F.avg(value).alias("daily_avg"))
    )


def with_rolling(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Add rolling_7d: mean daily_avg over the current and up to ``days - 1``
    earlier *observed* days of the series (days without rows are skipped)."""
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d", F.avg("daily_avg").over(w))


def rolling_7d_avg(enriched: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily averages with their rolling mean over observed days."""
    return with_rolling(daily_series_avg(enriched), days)


def calendar_rolling(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """rolling_7d_calendar: mean daily_avg over the ``days`` calendar days
    ending on each observed day; missing days add nothing."""
    w = (
        Window.partitionBy(*SERIES)
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(*SERIES, "date", F.avg("daily_avg").over(w).alias("rolling_7d_calendar"))


def daily_series_stats(df: DataFrame) -> DataFrame:
    """Per series and local date: readings, min/max/mean calibrated value, anomalies."""
    v = F.col("value_calibrated")
    return (
        df.where(F.col("date").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.avg(v).alias("mean_value"),
            F.count_if(F.col("anomalous_reading")).alias("anomalies"),
        )
    )


def fleet_daily_summary(enriched: DataFrame) -> DataFrame:
    """Per local date and type: reporting sensors, readings, mean clipped value, anomalies."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy("date", "reading_type")
        .agg(
            F.count_distinct("sensor_id").alias("sensors"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("value_corrected").alias("mean_value"),
            F.count_if(F.col("anomalous_reading")).alias("anomalies"),
        )
    )


def hourly_series_means(enriched: DataFrame, value: str = "value_corrected") -> DataFrame:
    """Resample to UTC hours: mean ``value`` and reading count per series and hour."""
    d = enriched if "ts_utc" in enriched.columns else with_instant(enriched)
    return (
        d.where(F.col("ts_utc").isNotNull())
        .withColumn("hour_utc", utc_hour("ts_utc"))
        .groupBy(*SERIES, "hour_utc")
        .agg(F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("readings"))
    )


def hourly_interpolated(hourly: DataFrame) -> DataFrame:
    """Every UTC hour of each series' span, missing hours linearly interpolated.

    Observed hours keep their mean (is_filled false); an hour between two
    observed neighbours gets the value on the straight line between them in
    time (is_filled true).
    """
    w = Window.partitionBy(*SERIES).orderBy("hour_utc")
    d = hourly.select(*SERIES, "hour_utc", "mean_value").withColumns(
        {
            "_ph": F.lag("hour_utc").over(w),
            "_pv": F.lag("mean_value").over(w),
        }
    )
    start = F.coalesce(F.col("_ph") + one_hour(), F.col("hour_utc"))
    d = d.withColumn("_t", F.explode(F.sequence(start, F.col("hour_utc"), one_hour())))
    t, h, ph = (F.unix_seconds(F.col(c)) for c in ("_t", "hour_utc", "_ph"))
    observed = F.col("_t") == F.col("hour_utc")
    line = F.col("_pv") + (F.col("mean_value") - F.col("_pv")) * (t - ph) / (h - ph)
    return d.select(
        *SERIES,
        F.col("_t").alias("hour_utc"),
        F.when(observed, F.col("mean_value")).otherwise(line).alias("value"),
        (~observed).alias("is_filled"),
    )


def observed_hours(df: DataFrame) -> DataFrame:
    """Distinct UTC hours holding at least one parseable timestamp, per series.

    A null value still counts; a null series part is an ordinary key.
    """
    d = df if "ts_utc" in df.columns else with_instant(df)
    return (
        d.where(F.col("ts_utc").isNotNull())
        .select(*SERIES, utc_hour("ts_utc").alias("hour_utc"))
        .distinct()
    )


def hourly_gaps(df: DataFrame) -> DataFrame:
    """Expected, observed and missing UTC hours within each series' own span.

    One aggregate over the distinct hours: the span is first to last hour
    inclusive, so outages before the first or after the last reading are not
    seen. Series without a parseable timestamp are omitted.
    """
    hours = observed_hours(df)
    expected = F.timestamp_diff("HOUR", F.min("hour_utc"), F.max("hour_utc")) + 1
    return (
        hours.groupBy(*SERIES)
        .agg(expected.alias("expected_hours"), F.count(F.lit(1)).alias("actual_hours"))
        .withColumn("missing_hours", F.col("expected_hours") - F.col("actual_hours"))
        .select(
            *SERIES,
            F.col("expected_hours").cast("long"),
            F.col("actual_hours").cast("long"),
            F.col("missing_hours").cast("long"),
        )
    )


def _gaps_between_observed(df: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("hour_utc")
    return (
        observed_hours(df)
        .withColumn("_prev", F.lag("hour_utc").over(w))
        .where(F.col("_prev").isNotNull())
        .withColumn("_gap", F.timestamp_diff("HOUR", F.col("_prev"), F.col("hour_utc")) - 1)
        .where(F.col("_gap") > 0)
    )


def outage_intervals(df: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing UTC hours inside each series' span."""
    return _gaps_between_observed(df).select(
        *SERIES,
        (F.col("_prev") + one_hour()).alias("outage_start"),
        (F.col("hour_utc") - one_hour()).alias("outage_end"),
        F.col("_gap").cast("long").alias("hours"),
    )


def missing_hours_list(df: DataFrame) -> DataFrame:
    """Every missing UTC hour inside each series' span.

    Equivalent to anti-joining an hourly calendar of the span with the
    observed hours (:func:`hourly_coverage`), but generated only inside the
    gaps, so no calendar of observed hours is built and shuffled.
    """
    gaps = _gaps_between_observed(df)
    return _each_hour(gaps, F.col("_prev") + one_hour(), F.col("hour_utc") - one_hour())


def _each_day(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Every day that holds hours from ``first`` to ``last``, per series."""
    return df.select(*SERIES, first.alias("_first"), last.alias("_last")).withColumn(
        "_day", F.explode(F.sequence(F.date_trunc("DAY", "_first"), F.date_trunc("DAY", "_last"), F.expr("INTERVAL 1 DAY"))))


def _hours_of_day() -> Column:
    """The hours from ``_first`` to ``_last`` that lie in ``_day``, one row each."""
    end = F.col("_day") + F.expr("INTERVAL 1 DAY") - one_hour()
    return F.explode(F.sequence(F.greatest("_first", "_day"), F.least(F.col("_last"), end), one_hour())).alias("hour_utc")


def _each_hour(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Every hour from ``first`` to ``last`` per series; days come first, so that
    no array is longer than a span has days."""
    return _each_day(df, first, last).select(*SERIES, _hours_of_day())


def series_hour_bounds(df: DataFrame) -> DataFrame:
    """First and last observed UTC hour per series."""
    return observed_hours(df).groupBy(*SERIES).agg(
        F.min("hour_utc").alias("min_h"), F.max("hour_utc").alias("max_h")
    )


def hourly_coverage(df: DataFrame) -> DataFrame:
    """The hourly calendar of each span joined with observed hours: (series, hour, matched).

    A wrong clock can stretch a span over decades, so the calendar is joined by
    days, each with its observed hours as bits, and spread into hours last.
    """
    calendar = _each_day(series_hour_bounds(df), F.col("min_h"), F.col("max_h"))
    bit = F.call_function("shiftleft", F.lit(1), F.hour("hour_utc"))
    seen = (
        observed_hours(df)
        .groupBy(*[F.col(c).alias(f"_o_{c}") for c in SERIES], F.date_trunc("DAY", "hour_utc").alias("_o_day"))
        .agg(F.bit_or(bit).alias("_seen"))
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in SERIES] + [F.col("_day") == F.col("_o_day")]
    hours = calendar.join(seen, on=cond, how="left").select(*SERIES, "_seen", _hours_of_day())
    matched = F.coalesce(F.getbit("_seen", F.hour("hour_utc")) == 1, F.lit(False))
    return hours.select(*SERIES, "hour_utc", matched.alias("matched"))


def daily_hour_coverage(df: DataFrame) -> DataFrame:
    """Distinct local hours with a parseable reading per series and local date."""
    return (
        df.where(F.col("hour").isNotNull())
        .groupBy(*SERIES, "date")
        .agg(F.count_distinct("hour").alias("observed_hours"))
        .withColumn("coverage", F.col("observed_hours") / F.lit(24.0))
    )
