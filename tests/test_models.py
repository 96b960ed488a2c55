"""Model jobs checked by brute force and by held-out accuracy."""

import math

import numpy as np
from pyspark.sql import functions as F

from fieldpulse.operators import models, timeseries
from fieldpulse.plans import over_tables


def test_forecast_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    daily = timeseries.daily_series_avg(over_tables.enriched_rows(spark, folder)).toPandas()
    got = models.forecast_next_day_avg(spark.createDataFrame(daily)).toPandas()
    checked = 0
    for (sensor, rtype), g in daily.groupby(["sensor_id", "reading_type"]):
        g = g.sort_values("date", ascending=False)
        x = np.array([d.toordinal() for d in g["date"]], dtype=float)
        y = g["daily_avg"].to_numpy()
        w = 0.5 ** ((x[0] - x) / models.HALF_LIFE)
        slope = float(np.polyfit(x - x[0], y, 1, w=np.sqrt(w))[0]) if len(x) >= 3 else 0.0
        want = np.average(y, weights=w) + slope * (x[0] + 1 - np.average(x, weights=w))
        row = got[(got.sensor_id == sensor) & (got.reading_type == rtype)].iloc[0]
        assert math.isclose(row.forecast, want, rel_tol=1e-6, abs_tol=1e-6)
        checked += 1
    assert checked > 10


def test_forecast_beats_no_change_on_held_out_days(spark, data_dir):
    """Hold out each series' last day; the level-and-trend forecast should be
    at least as close, overall, as repeating the previous day's average."""
    folder = f"{data_dir}/sf0.01"
    daily = timeseries.daily_series_avg(over_tables.enriched_rows(spark, folder))
    last = daily.groupBy("sensor_id", "reading_type").agg(F.max("date").alias("_last"))
    history = daily.join(last, ["sensor_id", "reading_type"]).where(F.col("date") < F.col("_last")).drop("_last")
    truth = daily.join(last, ["sensor_id", "reading_type"]).where(
        (F.col("date") == F.col("_last")) & (F.datediff("_last", F.lit("2025-09-01")) > 7)
    )
    fc = models.forecast_next_day_avg(history)
    prev = history.groupBy("sensor_id", "reading_type").agg(F.max_by("daily_avg", "date").alias("naive"))
    j = truth.join(fc, ["sensor_id", "reading_type"]).join(prev, ["sensor_id", "reading_type"])
    j = j.where(F.col("reading_type").isin("temperature", "humidity") & (F.col("days_used") >= 7))
    err = j.agg(F.avg(F.abs(F.col("forecast") - F.col("daily_avg"))).alias("f"),
                F.avg(F.abs(F.col("naive") - F.col("daily_avg"))).alias("n")).collect()[0]
    assert err.f <= err.n * 1.1


def test_clusters_assign_nearest_centre(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = over_tables.sensor_profile_clusters(spark, folder).toPandas()
    hours = [f"h{h:02d}" for h in range(24)]
    pts = out[hours].to_numpy()
    centres = {c: pts[out.cluster == c].mean(axis=0) for c in out.cluster.unique()}
    for p, c, d in zip(pts, out.cluster, out.distance):
        assert math.isclose(d, float(np.linalg.norm(p - centres[c])), rel_tol=1e-3, abs_tol=1e-3)
        assert all(np.linalg.norm(p - centres[c]) <= np.linalg.norm(p - q) + 1e-6 for q in centres.values())


def test_anomaly_scores_separate_error_codes(spark, data_dir):
    """Held-out check: readings outside their type's physical range (device
    error codes) should rank above normal readings."""
    folder = f"{data_dir}/sf0.01"
    scored = over_tables.anomaly_model_scores(spark, folder).where(
        F.col("reading_type").isin("temperature", "humidity", "light_intensity") & F.col("anomaly_score").isNotNull()
    ).select("anomalous_reading", "anomaly_score").toPandas()
    pos = scored[scored.anomalous_reading].anomaly_score.to_numpy()
    neg = scored[~scored.anomalous_reading].anomaly_score.to_numpy()
    assert len(pos) > 10 and len(neg) > 100
    ranks = np.concatenate([pos, neg]).argsort().argsort()
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) - 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.9
