"""fieldpulse: Spark-native processing of farm field sensor readings.

The library ingests landed Parquet readings incrementally, cleans, fills,
calibrates and time-normalises them, flags and clips outliers, computes daily
and rolling averages, reports on data quality and publishes a partitioned
Parquet store. Every operator is a lazy ``DataFrame -> DataFrame`` function;
only the jobs in :mod:`fieldpulse.plans` and :mod:`fieldpulse.streaming`
write anything.
"""

from fieldpulse.config import (
    CALIBRATION,
    EXPECTED_COLUMNS,
    KNOWN_TYPES,
    LOCAL_TZ,
    RANGES,
)
from fieldpulse.session import use_utc

__all__ = [
    "CALIBRATION",
    "EXPECTED_COLUMNS",
    "KNOWN_TYPES",
    "LOCAL_TZ",
    "RANGES",
    "use_utc",
]
