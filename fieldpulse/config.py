"""Column names, schemas and the per-type rule tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns every landed readings file must carry (compared lower-cased).
EXPECTED_COLUMNS = ("sensor_id", "timestamp", "reading_type", "value", "battery_level")

# A reading is identified by these three raw columns.
READING_KEY = ("sensor_id", "timestamp", "reading_type")

# Arrival order: landed file name (binary order), then position in the file.
ARRIVAL_ORDER = ("source_file", "file_row")

# A time series is one sensor's readings of one type.
SERIES = ("sensor_id", "reading_type")

# Linear calibration per reading type: value * multiplier + offset.
# Types not listed here are left unchanged (multiplier 1, offset 0).
CALIBRATION = {
    "temperature": (1.01, -0.2),
    "humidity": (1.00, 0.0),
    "soil_moisture": (0.98, 0.5),
    "light_intensity": (1.00, 0.0),
}

# Expected (min, max) of the calibrated value per reading type. Values strictly
# outside are range anomalies; types not listed are never anomalous.
RANGES = {
    "temperature": (-10.0, 60.0),
    "humidity": (0.0, 100.0),
    "soil_moisture": (0.0, 1.0),
    "light_intensity": (0.0, 2000.0),
    "battery_level": (0.0, 100.0),
}

# The reading types the fleet is supposed to send.
KNOWN_TYPES = ("temperature", "humidity", "soil_moisture", "light_intensity", "battery_level")

# Local time zone of the farms: Asia/Kolkata, UTC+05:30 all year.
LOCAL_TZ = "Asia/Kolkata"

# Clip and outlier threshold in population standard deviations.
SIGMA = 3.0

# Observed days in the rolling daily window (the current day included).
ROLLING_DAYS = 7

RAW_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("reading_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_row", T.LongType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("value_calibrated", T.DoubleType()),
        T.StructField("zscore", T.DoubleType()),
        T.StructField("value_corrected", T.DoubleType()),
        T.StructField("anomalous_reading", T.BooleanType()),
        T.StructField("timestamp_ist", T.TimestampNTZType()),
        T.StructField("timestamp_iso", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("daily_avg", T.DoubleType()),
        T.StructField("rolling_7d", T.DoubleType()),
    ]
)

ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("gateway_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField(
            "columns",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]
                )
            ),
        ),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
    ]
)
