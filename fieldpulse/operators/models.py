"""Learned views of the readings: next-day forecasts, daily-profile
clusters and multivariate anomaly scores.

All three learn from aggregates Spark computes in parallel; only small,
bounded model parameters (per reading type or per cluster) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.config import SERIES
from fieldpulse.operators.enrich import attach_per_type

# Days after which an average counts half as much towards a forecast.
HALF_LIFE = 5.0


def forecast_next_day_avg(daily: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Forecast each series' next local-day average from all its days.

    Level and trend come from a least-squares line through the daily averages,
    whose weights halve every ``half_life`` days before the last one; the trend
    is 0 with fewer than three days. The line extends from the weighted centre
    of the days to the day after the last one.
    """
    last = daily.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    d = daily.join(last, list(SERIES)).withColumns({
        "_y": F.col("daily_avg"), "_x": -F.datediff("last_date", "date").cast("double"),
        "_w": F.pow(F.lit(0.5), F.datediff("last_date", "date") / half_life)})
    total = lambda c: F.sum(F.col("_w") * c)
    x, y = F.col("_x"), F.col("_y")
    fit = d.groupBy(*SERIES, "last_date").agg(
        F.count("_y").alias("days_used"), (total(y) / F.sum("_w")).alias("level"), (total(x) / F.sum("_w")).alias("_xc"),
        (total(x * x) / F.sum("_w")).alias("_xx"), (total(x * y) / F.sum("_w")).alias("_xy"))
    spread = F.col("_xx") - F.col("_xc") * F.col("_xc")
    slope = F.when((F.col("days_used") >= 3) & (spread > 0), (F.col("_xy") - F.col("_xc") * F.col("level")) / spread).otherwise(0.0)
    return fit.select(
        *SERIES,
        "last_date",
        F.date_add("last_date", 1).alias("forecast_date"),
        "level",
        slope.alias("trend_per_day"),
        (F.col("level") + slope * (1 - F.col("_xc"))).alias("forecast"),
        "days_used",
    )


def temperature_profiles(enriched: DataFrame, reading_type: str = "temperature") -> DataFrame:
    """Per sensor, the 24 hourly means of the local-time profile, centred and
    scaled to unit spread so clusters compare shapes, not levels.

    Hours without readings take the sensor's mean (0 after centring).
    """
    hod = F.hour("timestamp_ist")
    per_hour = (
        enriched.where((F.col("reading_type") == reading_type) & F.col("timestamp_ist").isNotNull())
        .groupBy("sensor_id", hod.alias("_h"))
        .agg(F.avg("value_corrected").alias("_m"))
    )
    stats = per_hour.groupBy("sensor_id").agg(
        F.avg("_m").alias("_mu"), F.stddev_pop("_m").alias("_sd"), F.count(F.lit(1)).alias("hours_observed")
    )
    wide = per_hour.groupBy("sensor_id").pivot("_h", list(range(24))).agg(F.first("_m"))
    d = wide.join(stats, "sensor_id")
    scale = F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    cols = [F.coalesce((F.col(str(h)) - F.col("_mu")) / scale, F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)]
    return d.select("sensor_id", "hours_observed", *cols)


def sensor_profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of the profile shapes (Spark ML, distributed).

    Returns sensor_id, cluster, distance to its centre, and the profile.
    """
    hours = [f"h{h:02d}" for h in range(24)]
    vec = VectorAssembler(inputCols=hours, outputCol="features").transform(profiles)
    n = profiles.count()
    if n == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    assigned = model.transform(vec).withColumn("_f", vector_to_array("features"))
    dist = None
    for i, c in enumerate(centres):
        sq = sum((F.col("_f")[j] - F.lit(float(c[j]))) ** 2 for j in range(len(hours)))
        dist = F.when(F.col("cluster") == i, F.sqrt(sq)) if dist is None else dist.when(F.col("cluster") == i, F.sqrt(sq))
    return assigned.select("sensor_id", F.col("cluster").cast("int"), dist.alias("distance"), "hours_observed", *hours)


ANOMALY_FEATURES = ("value_calibrated", "_hsin", "_hcos", "_battery")


def _anomaly_features(df: DataFrame) -> DataFrame:
    angle = (F.hour("timestamp_ist") + F.minute("timestamp_ist") / 60.0) * F.lit(2 * math.pi / 24)
    return df.withColumns(
        {
            "_hsin": F.sin(angle),
            "_hcos": F.cos(angle),
            "_battery": F.nanvl(F.col("battery_level"), F.lit(None).cast("double")),
        }
    )


def fit_anomaly_model(enriched: DataFrame) -> DataFrame:
    """Per reading type, the mean vector and inverse covariance of (value,
    time of day as a circle, battery level), as columns mean and inverse.

    The model is fitted on inliers (in range, within three standard
    deviations) so that device error codes do not inflate the covariance
    they are meant to stand out from.
    """
    d = _anomaly_features(enriched)
    if "anomalous_reading" in d.columns:
        d = d.where(~F.col("anomalous_reading"))
    if "zscore" in d.columns:
        d = d.where(F.abs(F.col("zscore")) <= 3)
    feats = list(ANOMALY_FEATURES)
    moments = d.dropna(subset=feats).groupBy("reading_type").agg(
        F.array(*(F.avg(f) for f in feats)).alias("mean"), F.array(*(F.covar_pop(f, g) for f in feats for g in feats)).alias("covariance"))

    def invert(batches):
        for pdf in batches:
            n = len(feats)
            covariance = [np.asarray(c, float).reshape(n, n) for c in pdf.pop("covariance")]
            pdf["inverse"] = [np.linalg.pinv(c + np.eye(n) * 1e-9 * max(1.0, np.trace(c))).ravel() for c in covariance]
            yield pdf

    return moments.mapInPandas(invert, "reading_type string, mean array<double>, inverse array<double>")


def anomaly_model_scores(enriched: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Mahalanobis distance of each reading from its type's learned model.

    Rows that miss a feature, or whose type has no complete inlier, score null.
    """
    model = fit_anomaly_model(enriched) if model is None else model
    n = len(ANOMALY_FEATURES)
    d = attach_per_type(_anomaly_features(enriched), model)
    dev = [F.col(f) - F.col("mean")[i] for i, f in enumerate(ANOMALY_FEATURES)]
    quad = sum(dev[i] * dev[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n))
    out = d.withColumn("anomaly_score", F.sqrt(F.when(quad.isNotNull(), F.greatest(quad, F.lit(0.0)))))
    return out.select(*enriched.columns, "anomaly_score")
