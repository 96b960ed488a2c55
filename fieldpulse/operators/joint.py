"""Readings of different types that belong together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import ARRIVAL_ORDER
from fieldpulse.operators.ordered import forward_fill, in_ranges


def latest_humidity_per_temperature(df: DataFrame, tolerance: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Each temperature reading with the sensor's latest humidity reading that is
    not after it and at most ``tolerance`` before it; nulls where there is none.

    ``df`` has value_calibrated and ts_utc; rows without an instant are left out.
    Of several humidity readings at one instant, the first to arrive counts. Both
    types stand in one time order, cut into ranges, and the latest humidity is
    filled forward, so that a busy sensor spreads over many tasks.
    """
    timed = df.where(F.col("ts_utc").isNotNull())
    first = F.min(F.struct(*ARRIVAL_ORDER, "value_calibrated"))
    humidity = timed.where("reading_type = 'humidity'").groupBy("sensor_id", "ts_utc").agg(first.alias("_first")).select(
        "sensor_id", "ts_utc", F.lit(0).alias("_kind"), *[F.col(f"_first.{c}") for c in ARRIVAL_ORDER],
        F.lit(None).cast("double").alias("temperature"),
        F.struct(F.col("_first.value_calibrated").alias("value"), F.col("ts_utc").alias("at")).alias("_humidity"))
    temperature = timed.where("reading_type = 'temperature'").select(
        "sensor_id", "ts_utc", F.lit(1).alias("_kind"), *ARRIVAL_ORDER, F.col("value_calibrated").alias("temperature"))
    order = ["ts_utc", "_kind", *ARRIVAL_ORDER]
    rows = in_ranges(humidity.unionByName(temperature, allowMissingColumns=True), ["sensor_id", *order], "_range")
    filled = forward_fill(rows, "_humidity", order=order, buckets=[F.col("_range")], part=["sensor_id"], backward=False)
    near = F.col("_humidity.at") >= F.col("ts_utc") - F.expr(tolerance)
    return filled.where("_kind = 1").select(
        *ARRIVAL_ORDER, "sensor_id", "ts_utc", "temperature",
        F.when(near, F.col("_humidity.value")).alias("humidity"), F.when(near, F.col("_humidity.at")).alias("humidity_ts_utc"))
