"""Stored daily summaries of values, from which percentiles of longer spans come.

A summary is a KLL sketch: a small sample of a day's values whose ranks are known
to about 0.3 %, whatever their number. Summaries merge, so a week's percentiles need
seven of them for each type and no readings. Each batch of rows adds summaries
for its own dates in its own folder, and readers merge those of one date; what
earlier batches stored is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpulse.config import ROLLING_DAYS
from fieldpulse.sinks.folders import folder_exists, move_folder
from fieldpulse.sinks.store import STAGING

# Size parameter of the sketches: about 1,000 values stay exact, and larger days
# are off by some 0.3 % of their ranks.
SKETCH_SIZE = 1000

SUMMARY_SCHEMA = "reading_type string, date date, readings bigint, sketch binary"
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def add_summaries(rows: DataFrame, path: str, batch_id: int, value: str = "value_calibrated") -> bool:
    """Store one summary for each type and date of ``rows``; rows without a date are left out.

    The batch appears by one rename. Returns False, and changes nothing, if that
    batch is already stored, so a repeated run never counts rows twice.
    """
    spark, name = rows.sparkSession, f"batch_id={int(batch_id)}"
    if folder_exists(spark, f"{path}/{name}"):
        return False
    summaries = rows.where("date is not null").groupBy("reading_type", "date").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
    summaries.write.mode("overwrite").parquet(f"{path}/{STAGING}/{name}")
    return move_folder(spark, f"{path}/{STAGING}/{name}", f"{path}/{name}")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary for each type and date, merged over all batches."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("reading_type", "date").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))


def rolling_percentiles(summaries: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Percentiles per type over each date and up to ``days - 1`` latest earlier
    dates that have rows; every reading weighs the same."""
    later = Window.partitionBy("reading_type").orderBy("date").rowsBetween(0, days - 1)
    windows = summaries.withColumn("_ends", F.collect_list("date").over(later)).select(
        "reading_type", F.explode("_ends").alias("date"), "readings", "sketch")
    merged = windows.groupBy("reading_type", "date").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("reading_type", "date", "readings", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()])
