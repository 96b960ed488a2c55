"""Exact grouped medians without holding a group in one task.

Equal values are counted first. The counts are range-partitioned by group and
value, so a large group spreads over many partitions in order; the counts of
whole partitions before a value, and of values before it in its own, give its
ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.session import checkpoint_dir


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of non-null ``keys`` (the mean of
    the two middle values for an even count). Null values are ignored."""
    keys = list(keys)
    checkpoint_dir(df.sparkSession)
    counts = df.select(*keys, F.col(value).alias("_v")).dropna(subset=keys).where("_v is not null").groupBy(
        *keys, "_v").agg(F.count("*").alias("_c"))
    # The partition number is kept with the rows, so both uses below see the same one.
    spread = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    group, earlier = Window.partitionBy(*keys), Window.unboundedPreceding
    parts = spread.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in")).withColumns({
        "_before": F.coalesce(F.sum("_in").over(group.orderBy("_part").rowsBetween(earlier, -1)), F.lit(0)),
        "_n": F.sum("_in").over(group),
    })
    within = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(earlier, 0)
    ranked = spread.join(parts, [*keys, "_part"]).withColumn("_last", F.col("_before") + F.sum("_c").over(within))
    middle = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_last") * 2 >= F.col("_n"), F.col("_v"))).alias("_low"),
        F.min(F.when(F.col("_last") * 2 > F.col("_n"), F.col("_v"))).alias("_high"),
    )
    mean = F.col("_low") / 2 + F.col("_high") / 2
    return middle.select(*keys, F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(mean).alias(out))
