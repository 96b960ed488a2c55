"""Series that dirty names and mixed units keep apart, put together again."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import KNOWN_TYPES
from fieldpulse.operators.cleaning import dedup_by_instant
from fieldpulse.operators.stats import soil_unit_detection
from fieldpulse.session import checkpoint_dir

# Sensors that report in percent are broadcast up to this many, some 40 MB.
MAX_BROADCAST_SENSORS = 1_000_000


def _plain(c: str) -> Column:
    """The text without ASCII white space at its ends, A-Z lower-cased."""
    bare = F.regexp_replace(c, r"^[\x09-\x0D ]+|[\x09-\x0D ]+\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def repaired_sensor_id(c: str = "sensor_id") -> Column:
    """``sensor_<digits>`` where white space, letter case or copies joined by ``|``
    are all that is wrong with an id; other ids as they are."""
    found = F.regexp_extract(_plain(c), r"^(sensor_[0-9]+)(?:\|\1)*+\z", 1)
    return F.when(found != "", found).otherwise(F.col(c))


def repaired_type(c: str = "reading_type") -> Column:
    """The known type that a name spells but for white space and letter case; others as they are."""
    return F.when(_plain(c).isin(*KNOWN_TYPES), _plain(c)).otherwise(F.col(c))


def harmonise_readings(df: DataFrame) -> DataFrame:
    """Repair sensor ids and types, turn soil moisture in percent into fractions,
    and keep the first row of each sensor, type and instant, with ts_utc.

    Whether a sensor reports in percent follows from all its soil readings under
    the repaired names. Null ids, types and values and unparseable times stay.
    """
    checkpoint_dir(df.sparkSession)
    named = df.withColumn("sensor_id", repaired_sensor_id()).withColumn("reading_type", repaired_type())
    percent = soil_unit_detection(named).where("unit = 'percent'").select("sensor_id", F.lit(True).alias("_percent")).checkpoint()
    if percent.count() <= MAX_BROADCAST_SENSORS:
        percent = F.broadcast(percent)
    scaled = named.join(percent, "sensor_id", "left").withColumn(
        "value", F.when(F.col("_percent") & (F.col("reading_type") == "soil_moisture"), F.col("value") / 100).otherwise(F.col("value")))
    return dedup_by_instant(scaled.select(*df.columns))
