"""Timestamp parsing and local time fields.

Devices write ISO-like text: ``YYYY-MM-DD``, then ``T`` or one space, then
``HH:MM:SS`` with an optional fraction, then optionally ``Z`` or a ``+HH:MM``
or ``-HH:MM`` offset. Naive times are UTC. Anything else (junk, an impossible
date such as 31 September, a null) parses to null and the row is kept.

The library expects ``spark.sql.session.timeZone=UTC`` (see
:func:`fieldpulse.session.use_utc`); the instant itself is parsed with an
explicit offset and does not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.config import LOCAL_TZ

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Parse a raw timestamp to a UTC instant (TIMESTAMP), null when invalid.

    ``dtype`` is the stored type of the column: text is parsed as above, a
    native timestamp is taken as is, a TIMESTAMP_NTZ is read as UTC wall time
    and a long as nanoseconds since the epoch.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_utc_timestamp(c.cast("timestamp"), "UTC")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.timestamp_micros(F.floor(c / F.lit(1000)))
    s = c.cast("string")
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def utc_hour(instant: Column | str) -> Column:
    """The instant truncated to the UTC hour."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.date_trunc("HOUR", instant)


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of the instant."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return F.to_date(instant)


def _offset_text(minutes: Column) -> Column:
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.concat(
        sign,
        F.lpad(F.floor(m / 60).cast("string"), 2, "0"),
        F.lpad((m % 60).cast("string"), 2, "0"),
    )


def local_fields(
    df: DataFrame,
    instant: str = "ts_utc",
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Add the local wall time, its ISO text, local date and local hour.

    ``timestamp_ist`` is the wall time in ``tz`` (TIMESTAMP_NTZ);
    ``timestamp_iso`` is it truncated to seconds with a colon-free offset, as
    ``2025-06-01T06:30:00+0530``; ``date`` rolls over at local midnight and
    ``hour`` floors the wall time. All are null when the instant is null.
    """
    utc_wall = F.col(instant).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    offset_min = F.timestamp_diff("MINUTE", utc_wall, local)
    return (
        df.withColumn("timestamp_ist", local)
        .withColumn(
            "timestamp_iso",
            F.concat(
                F.date_format(F.col("timestamp_ist"), "yyyy-MM-dd'T'HH:mm:ss"),
                _offset_text(offset_min),
            ),
        )
        .withColumn("date", F.to_date(F.col("timestamp_ist")))
        .withColumn("hour", F.date_trunc("HOUR", F.col("timestamp_ist")).cast("timestamp_ntz"))
    )
