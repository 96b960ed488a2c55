"""Published daily means that resent and corrected readings change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import ARRIVAL_ORDER, READING_KEY, SERIES
from fieldpulse.functions.nulls import nan_to_null
from fieldpulse.functions.rules import calibrated
from fieldpulse.operators.enrich import local_time_fields


def restate_daily_means(df: DataFrame) -> DataFrame:
    """Series and local days whose mean changes when each reading key's last copy
    with a value replaces its first copy.

    Returns the number of keys whose value changes, and the calibrated means
    before and after; either is null where a day has no values. Keys with a null
    part or an unparseable timestamp are left out, and NaN counts as null.
    """
    copy = F.struct(*ARRIVAL_ORDER, "_v")
    keys = df.dropna(subset=list(READING_KEY)).withColumn("_v", nan_to_null("value")).groupBy(*READING_KEY).agg(
        F.min(copy)["_v"].alias("_old"), F.max(F.when(F.col("_v").isNotNull(), copy))["_v"].alias("_new"))
    return (
        local_time_fields(keys).where("date is not null").groupBy(*SERIES, "date").agg(
            F.count_if(~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed_readings"),
            F.avg(calibrated("_old")).alias("published_mean"),
            F.avg(calibrated("_new")).alias("restated_mean"),
        ).where("changed_readings > 0")
    )
