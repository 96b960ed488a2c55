"""Small made-up readings for unit tests (invented sensors and values)."""

from fieldpulse.config import RAW_SCHEMA


def raw(spark, rows, source_file="2025-06-01.parquet"):
    """Rows of (sensor_id, timestamp, reading_type, value, battery_level),
    numbered in order within one file."""
    data = [(*r, source_file, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def by_row(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("source_file", "file_row").collect()]
