"""How much of the fleet reports, hour by hour, and which sensors drift from their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.timeparse import utc_date, utc_hour
from fieldpulse.operators.selection import grouped_median
from fieldpulse.session import checkpoint_dir


def _reporting(rows: DataFrame, member: str) -> DataFrame:
    """Per type and hour, the members expected (between their first and last hour
    of that type) and those reporting."""
    hour = F.expr("INTERVAL 1 HOUR")
    seen = rows.where(F.col(member).isNotNull()).select("reading_type", "hour_utc", member).distinct()
    span = seen.groupBy("reading_type", member).agg(F.min("hour_utc").alias("first"), F.max("hour_utc").alias("last"))
    change = F.explode(F.array(F.struct(F.col("first").alias("h"), F.lit(1).alias("d")), F.struct((F.col("last") + hour).alias("h"), F.lit(-1).alias("d"))))
    changes = span.select("reading_type", change.alias("c")).groupBy("reading_type", "c.h").agg(F.sum("c.d").alias("d"))
    order = Window.partitionBy("reading_type").orderBy("h")
    steady = changes.select("reading_type", "h", F.sum("d").over(order).alias("expected"), F.lead("h").over(order).alias("next")).where("expected > 0")
    expected = steady.select("reading_type", "expected", F.explode(F.sequence("h", F.col("next") - hour, hour)).alias("hour_utc"))
    found = seen.groupBy("reading_type", "hour_utc").agg(F.count("*").alias("reporting")).withColumnRenamed("reading_type", "t").withColumnRenamed("hour_utc", "h")
    same = F.col("reading_type").eqNullSafe(F.col("t")) & (F.col("hour_utc") == F.col("h"))
    return expected.join(found, same, "left").select(
        "reading_type", "hour_utc", F.col("expected").alias(f"expected_{member}"), F.coalesce("reporting", F.lit(0)).alias(f"reporting_{member}"))


def _in_landed_dates(timed: DataFrame, files: DataFrame, file_date: Column) -> DataFrame:
    """Readings of a sensor between the first and last date of the landed files."""
    days = files.agg(F.min(file_date).alias("from"), F.max(file_date).alias("to"))
    return (
        timed.where("sensor_id is not null and ts_utc is not null").crossJoin(F.broadcast(days))
        .where(utc_date("ts_utc").between(F.col("from"), F.col("to")))
    )


def _gateways(files: DataFrame) -> DataFrame:
    """The gateway of each landed file."""
    return files.groupBy(F.col("file_name").alias("source_file")).agg(F.min("gateway_id").alias("gateway_id"))


def sensor_fleet_coverage(timed: DataFrame, files: DataFrame, file_date: Column) -> DataFrame:
    """Share of sensors, and number of gateways, that report each type in each UTC hour.

    ``timed`` has readings with their instant ts_utc. Only dates between the
    first and last date of the landed files count. A sensor or gateway is expected
    from its first to its last hour of a type.
    """
    rows = (
        _in_landed_dates(timed, files, file_date)
        .select("reading_type", utc_hour("ts_utc").alias("hour_utc"), F.col("sensor_id").alias("sensor"), "source_file").distinct()
        .join(_gateways(files), "source_file", "left")
        .select("reading_type", "hour_utc", "sensor", F.col("gateway_id").alias("gateway")).distinct()
    )
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    sensors, own = _reporting(rows, "sensor"), _reporting(rows, "gateway").withColumnsRenamed({"reading_type": "gt", "hour_utc": "gh"})
    same = F.col("reading_type").eqNullSafe(F.col("gt")) & (F.col("hour_utc") == F.col("gh"))
    return sensors.join(own, same, "left").select(
        "reading_type", "hour_utc", F.col("expected_sensor").alias("expected_sensors"), F.col("reporting_sensor").alias("reporting_sensors"),
        (F.col("reporting_sensor") / F.col("expected_sensor")).alias("share"), F.coalesce("expected_gateway", F.lit(0)).alias("expected_gateways"),
        F.coalesce("reporting_gateway", F.lit(0)).alias("reporting_gateways"))


def gateway_peer_drift(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each sensor's daily median beside the median of its gateway's other sensors.

    ``rows`` have value_calibrated and a local date; a row's gateway is that of
    its file in ``files``. Only the medians, one per gateway, sensor, type and
    day, are ranked among each other. Taking a sensor out shifts the ranks above
    its own by one, so three values around the middle give every peer median.
    """
    gateways = files.select(F.col("file_name").alias("source_file"), "gateway_id").distinct()
    keys = ["gateway_id", "sensor_id", "reading_type", "date"]
    medians = grouped_median(rows.join(gateways, "source_file"), keys, "value_calibrated", "sensor_median")
    group = Window.partitionBy("gateway_id", "reading_type", "date")
    ranked = medians.withColumns({
        "peers": F.count("*").over(group) - 1,
        "_rank": F.row_number().over(group.orderBy("sensor_median", "sensor_id")),
    }).where("peers > 0").withColumn("_middle", F.floor((F.col("peers") + 1) / 2))
    near = ranked.withColumns({
        f"_{k}": F.max(F.when(F.col("_rank") == F.col("_middle") + k, F.col("sensor_median"))).over(group) for k in range(3)
    })
    low = F.when(F.col("_rank") > F.col("_middle"), F.col("_0")).otherwise(F.col("_1"))
    high = F.when(F.col("peers") % 2 == 1, low).when(F.col("_rank") > F.col("_middle") + 1, F.col("_1")).otherwise(F.col("_2"))
    return near.select(*keys, "sensor_median", "peers", F.when(low == high, low).otherwise(low / 2 + high / 2).alias("peer_median"))


def overlapping_outages(timed: DataFrame, files: DataFrame, file_date: Column) -> DataFrame:
    """Pairs of outages that two sensors of one gateway share for an hour or more.

    An outage is a run of UTC hours in which a gateway hears nothing of a sensor,
    between the first and last hours in which it does. Only well-formed sensor
    ids and listed files count. Two outages overlap when one of them goes on in the hour in which
    the other starts, so each start meets the outages of that hour, and no other
    pairs are formed.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    heard = (
        _in_landed_dates(timed, files, file_date).where(F.col("sensor_id").rlike(r"^sensor_[0-9]+\z"))
        .select("source_file", "sensor_id", utc_hour("ts_utc").alias("hour")).distinct()
        .join(_gateways(files), "source_file").select("gateway_id", "sensor_id", "hour").distinct()
    )
    before = F.lag("hour").over(Window.partitionBy("gateway_id", "sensor_id").orderBy("hour"))
    checkpoint_dir(heard.sparkSession)
    outages = heard.withColumn("last", before).where(F.col("last") + hour < F.col("hour")).select(
        "gateway_id", F.struct("sensor_id", (F.col("last") + hour).alias("start"), (F.col("hour") - hour).alias("end")).alias("outage")).checkpoint()
    going_on = outages.select("gateway_id", F.explode(F.sequence("outage.start", "outage.end", hour)).alias("hour"), F.col("outage").alias("x"))
    starting = outages.select("gateway_id", F.col("outage.start").alias("hour"), F.col("outage").alias("y"))
    # Where both start in the same hour, the pair would be met twice.
    once = (F.col("x.start") < F.col("y.start")) | (F.col("x.sensor_id") < F.col("y.sensor_id"))
    pairs = going_on.join(starting, ["gateway_id", "hour"]).where((F.col("x.sensor_id") != F.col("y.sensor_id")) & once)
    a, b = F.least("x", "y"), F.greatest("x", "y")
    end = F.least("x.end", "y.end")
    return pairs.select(
        "gateway_id", a["sensor_id"].alias("sensor_a"), a["start"].alias("start_a"), b["sensor_id"].alias("sensor_b"), b["start"].alias("start_b"),
        F.col("hour").alias("overlap_start"), end.alias("overlap_end"), (F.timestamp_diff("HOUR", F.col("hour"), end) + 1).alias("overlap_hours"))
