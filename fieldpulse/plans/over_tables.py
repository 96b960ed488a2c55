"""Jobs over a folder of landed-data tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``readings`` (every row of every readable landed file),
``landing_files`` (the landing listing with footers) and ``file_ledger``
(names published by earlier runs), and returns a DataFrame. Functions that
publish (store, report, ledger) write below a fresh folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.config import ENRICHED_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA, SERIES
from fieldpulse.operators import diagnostics, quality, stats, timeseries
from fieldpulse.operators.cleaning import (
    clean_readings,
    dedup_by_instant as _dedup_by_instant,
    dedup_keep_first as _dedup_keep_first,
    fill_battery_by_sensor as _fill_battery_by_sensor,
    fill_battery_level as _fill_battery_level,
)
from fieldpulse.operators.enrich import (
    calibrate,
    flag_range_anomaly as _flag_range_anomaly,
    flag_zscore_outlier as _flag_zscore_outlier,
    local_time_fields as _local_time_fields,
    score_and_clip,
    with_instant,
)
from fieldpulse.operators.patterns import spike_detection as _spike_detection
from fieldpulse.operators.patterns import stuck_value_runs as _stuck_value_runs
from fieldpulse.operators.restated import restate_daily_means as _restate_daily_means
from fieldpulse.plans.batch import run_batch, run_file_summary as _run_file_summary
from fieldpulse.plans.transform import enrich_rows, transform_readings as _transform_readings
from fieldpulse.session import checkpoint_dir, use_small_reads, use_small_shuffles, use_utc, work_dir
from fieldpulse.sinks.compact import compact_store as _compact_store, read_compacted
from fieldpulse.sinks.report import render_quality_report, write_quality_report as _write_report
from fieldpulse.sinks.store import DATE_LAYOUT, SENSOR_LAYOUT, read_store, write_store
from fieldpulse.sources import landing
from fieldpulse.sources.ledger import append_ledger


def readings(spark: SparkSession, folder: str) -> DataFrame:
    use_small_shuffles(use_small_reads(use_utc(spark)), f"{folder}/readings.parquet")
    checkpoint_dir(spark)
    return spark.read.schema(RAW_SCHEMA).parquet(f"{folder}/readings.parquet")


def area(spark: SparkSession, folder: str) -> landing.LandingArea:
    use_small_shuffles(use_small_reads(use_utc(spark)), f"{folder}/readings.parquet")
    checkpoint_dir(spark)
    return landing.landing_from_tables(spark, folder)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_ledger_table(spark, f"{folder}/file_ledger.parquet")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(readings(spark, folder))


def cleaned_once(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows, computed once for plans that read them several times."""
    checkpoint_dir(spark)
    return cleaned(spark, folder).checkpoint()


def calibrated_clean(spark: SparkSession, folder: str) -> DataFrame:
    return calibrate(cleaned(spark, folder))


def flagged_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with value_calibrated, anomalous_reading and local time fields."""
    return _local_time_fields(_flag_range_anomaly(calibrated_clean(spark, folder)))


def enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, enriched rows for averages, which use neither battery levels nor files.

    Only what they use is kept on disk, with the instant in place of its text.
    """
    rows = with_instant(clean_readings(readings(spark, folder).drop("battery_level")))
    return enrich_rows(rows.select(*SERIES, "value", "ts_utc").checkpoint(), keep_instant=True)


# ---- ingest and landing area ------------------------------------------------


def ingest_new_files(spark, folder):
    return landing.ingest_new_files(area(spark, folder), ledger(spark, folder))


def ingest_run_counters(spark, folder):
    return landing.ingest_run_counters(area(spark, folder), ledger(spark, folder))


def list_landed_parquet(spark, folder):
    return landing.list_landed_parquet(area(spark, folder).files)


def file_schemas(spark, folder):
    return landing.file_schemas(area(spark, folder).files)


def schema_gate(spark, folder):
    return landing.schema_gate(area(spark, folder).files)


def quarantine_files(spark, folder):
    return landing.quarantine_files(area(spark, folder), ledger(spark, folder))


def unprocessed_files(spark, folder):
    return landing.unprocessed_files(area(spark, folder).files, ledger(spark, folder))


def commit_file_ledger(spark, folder):
    """Store the rows of accepted new files, then the ledger that names them; returns that ledger."""
    a, led = area(spark, folder), ledger(spark, folder)
    audit = landing.file_audit(a, led).checkpoint()
    landing.accepted_rows(a, audit).write.parquet(work_dir(spark, "accepted"))
    path = work_dir(spark, "ledger")
    after = landing.ledger_after_run(led, audit.where(F.col("accepted")))
    after.coalesce(1).write.parquet(path)
    return spark.read.schema(after.schema).parquet(path)


def file_null_stats(spark, folder):
    return landing.file_null_stats(area(spark, folder), ledger(spark, folder))


def ledger_state(spark, folder):
    return landing.ledger_state(ledger(spark, folder), area(spark, folder).files)


def gateway_file_health(spark, folder):
    return landing.gateway_file_health(area(spark, folder))


def late_file_report(spark, folder):
    return landing.late_file_report(area(spark, folder).files)


def retry_file_changes(spark, folder):
    return landing.retry_file_changes(area(spark, folder))


# ---- cleaning ---------------------------------------------------------------


def dedup_keep_first(spark, folder):
    return _dedup_keep_first(readings(spark, folder))


def drop_incomplete(spark, folder):
    return cleaned(spark, folder)


def fill_battery_level(spark, folder):
    return _fill_battery_level(cleaned(spark, folder)).select(
        "source_file", "file_row", "sensor_id", "battery_level"
    )


def fill_battery_by_sensor(spark, folder):
    return _fill_battery_by_sensor(cleaned(spark, folder)).select(
        "source_file", "file_row", "sensor_id", "battery_level"
    )


def dedup_by_instant(spark, folder):
    return _dedup_by_instant(readings(spark, folder))


def duplicate_key_report(spark, folder):
    return diagnostics.duplicate_key_report(readings(spark, folder))


def conflicting_readings(spark, folder):
    return diagnostics.conflicting_readings(readings(spark, folder))


def sensor_id_anomalies(spark, folder):
    return diagnostics.sensor_id_anomalies(readings(spark, folder))


def unknown_type_report(spark, folder):
    return diagnostics.unknown_type_report(readings(spark, folder))


def timestamp_parse_failures(spark, folder):
    return diagnostics.timestamp_parse_failures(readings(spark, folder))


def late_readings_by_file(spark, folder):
    return diagnostics.late_readings_by_file(readings(spark, folder))


# ---- enrichment -------------------------------------------------------------


def calibrate_readings(spark, folder):
    return calibrated_clean(spark, folder).select(
        "source_file", "file_row", "reading_type", "value", "value_calibrated"
    )


def flag_range_anomaly(spark, folder):
    return _flag_range_anomaly(calibrated_clean(spark, folder)).select(
        "source_file", "file_row", "reading_type", "value_calibrated", "anomalous_reading"
    )


def zscore_by_type(spark, folder):
    return score_and_clip(calibrate(cleaned_once(spark, folder))).select(
        "source_file", "file_row", "reading_type", "value_calibrated", "zscore"
    )


def clip_outliers(spark, folder):
    return score_and_clip(calibrate(cleaned_once(spark, folder))).select(
        "source_file", "file_row", "reading_type", "value_calibrated", "value_corrected"
    )


def flag_zscore_outlier(spark, folder):
    return _flag_zscore_outlier(score_and_clip(calibrate(cleaned_once(spark, folder)))).select(
        "source_file", "file_row", "reading_type", "zscore", "is_outlier"
    )


def iterative_sigma_clip(spark, folder):
    return stats.iterative_sigma_clip(calibrated_clean(spark, folder)).select(
        "source_file", "file_row", "reading_type", "value_clipped", "rounds"
    )


def local_time_fields(spark, folder):
    return _local_time_fields(readings(spark, folder)).select(
        "source_file", "file_row", "timestamp", "ts_utc", "timestamp_ist", "timestamp_iso", "date", "hour"
    )


def transform_readings(spark, folder):
    return _transform_readings(readings(spark, folder))


def soil_unit_detection(spark, folder):
    return stats.soil_unit_detection(readings(spark, folder))


def range_violations(spark, folder):
    return quality.range_violations(calibrated_clean(spark, folder))


# ---- time series ------------------------------------------------------------


def daily_series_avg(spark, folder):
    return timeseries.daily_series_avg(enriched_rows(spark, folder))


def rolling_7d_avg(spark, folder):
    return timeseries.rolling_7d_avg(enriched_rows(spark, folder))


def calendar_rolling_7d(spark, folder):
    return timeseries.calendar_rolling(timeseries.daily_series_avg(enriched_rows(spark, folder)))


def daily_series_stats(spark, folder):
    return timeseries.daily_series_stats(flagged_clean(spark, folder))


def hourly_series_means(spark, folder):
    return timeseries.hourly_series_means(enriched_rows(spark, folder))


def hourly_interpolated(spark, folder):
    return timeseries.hourly_interpolated(hourly_series_means(spark, folder))


def daily_hour_coverage(spark, folder):
    return timeseries.daily_hour_coverage(_local_time_fields(readings(spark, folder)))


def fleet_daily_summary(spark, folder):
    return timeseries.fleet_daily_summary(enriched_rows(spark, folder))


def battery_drain_rate(spark, folder):
    return stats.battery_drain_rate(_dedup_keep_first(readings(spark, folder)))


def hourly_gaps(spark, folder):
    return timeseries.hourly_gaps(readings(spark, folder))


def missing_hours_list(spark, folder):
    return timeseries.missing_hours_list(readings(spark, folder))


def outage_intervals(spark, folder):
    return timeseries.outage_intervals(readings(spark, folder))


def stuck_value_runs(spark, folder):
    return _stuck_value_runs(with_instant(cleaned(spark, folder)))


def spike_detection(spark, folder):
    return _spike_detection(with_instant(calibrated_clean(spark, folder)))


def temp_humidity_correlation(spark, folder):
    return stats.temp_humidity_correlation(hourly_series_means(spark, folder))


# ---- quality ----------------------------------------------------------------


def type_checks(spark, folder):
    return quality.type_checks(readings(spark, folder))


def range_profile(spark, folder):
    return quality.range_profile(readings(spark, folder))


def missing_values(spark, folder):
    return quality.missing_values(readings(spark, folder))


def quality_percentages(spark, folder):
    return quality.quality_percentages(readings(spark, folder)).select(
        "reading_type", "rows", "pct_missing", "pct_anomalous"
    )


def quality_report(spark, folder):
    """The long-form report; the text rendering is also written to a work folder."""
    report = quality.quality_report(readings(spark, folder)).checkpoint(eager=True)
    _write_report(report, work_dir(spark, "report") + "/quality_report")
    return report


def write_quality_report(spark, folder):
    """Write the text report for all readings and return its rendered lines."""
    report = quality.quality_report(readings(spark, folder)).checkpoint(eager=True)
    _write_report(report, work_dir(spark, "report") + "/quality_report")
    return render_quality_report(report)


def sensor_quality_scorecard(spark, folder):
    return quality.sensor_quality_scorecard(readings(spark, folder))


def top_anomalous_sensors(spark, folder):
    return quality.top_anomalous_sensors(_flag_range_anomaly(calibrated_clean(spark, folder)))


def type_percentiles_approx(spark, folder):
    return stats.type_percentiles_approx(calibrated_clean(spark, folder))


def distinct_sensors_approx(spark, folder):
    return stats.distinct_sensors_approx(_local_time_fields(cleaned(spark, folder)))


def daily_median_approx(spark, folder):
    return stats.daily_median_approx(_local_time_fields(calibrated_clean(spark, folder)))


# ---- publishing -------------------------------------------------------------


def write_partitioned_store(spark, folder):
    path = work_dir(spark, "store") + "/store"
    write_store(_transform_readings(readings(spark, folder)), path, layout=SENSOR_LAYOUT)
    return read_store(spark, path, SENSOR_LAYOUT)


def write_by_date_store(spark, folder):
    path = work_dir(spark, "store") + "/store"
    write_store(_transform_readings(readings(spark, folder)), path, layout=DATE_LAYOUT)
    return read_store(spark, path, DATE_LAYOUT)


def job_paths(spark, folder):
    """New ledger, store and report paths; the ledger has the names of earlier runs."""
    base = work_dir(spark, "batch")
    ledger_path = f"{base}/ledger"
    append_ledger(ledger_path, ledger(spark, folder).select(*LEDGER_SCHEMA.fieldNames()))
    return ledger_path, f"{base}/store", f"{base}/quality_report"


def batch_run(spark, folder):
    ledger_path, store_path, report_path = job_paths(spark, folder)
    result = run_batch(spark, area(spark, folder), ledger_path, store_path, report_path)
    if result.stored is None:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return result.stored


def compact_store(spark, folder):
    """All rows of a store of many small files, rewritten as a few files for each date."""
    path = work_dir(spark, "store") + "/store"
    write_store(_transform_readings(readings(spark, folder)), path, layout=SENSOR_LAYOUT)
    _compact_store(spark, path)
    return read_compacted(spark, path)


def incremental_daily_rollup(spark, folder):
    """Accepted new files processed in weekly landing groups; the final rollup."""
    from fieldpulse.plans.rollup import rollup_in_runs

    root = work_dir(spark, "rollup")
    week = F.floor(F.unix_seconds("landed_at") / F.lit(7 * 86400))
    return rollup_in_runs(spark, area(spark, folder), ledger(spark, folder), root, week)


def hourly_spine_coverage(spark, folder):
    """Every UTC hour of each series' span with whether it holds a reading."""
    return timeseries.hourly_coverage(readings(spark, folder))


def forecast_next_day_avg(spark, folder):
    """Next local-day forecast per series from its daily averages."""
    from fieldpulse.operators.models import forecast_next_day_avg as forecast

    return forecast(timeseries.daily_series_avg(enriched_rows(spark, folder)))


def sensor_profile_clusters(spark, folder):
    """Sensors clustered by the shape of their 24-hour local temperature profile."""
    from fieldpulse.operators.models import sensor_profile_clusters as clusters
    from fieldpulse.operators.models import temperature_profiles

    return clusters(temperature_profiles(enriched_rows(spark, folder)))


def anomaly_model_scores(spark, folder):
    """Cleaned, filled readings scored by their type's multivariate model."""
    from fieldpulse.operators.models import anomaly_model_scores as scores

    rows = _transform_readings(readings(spark, folder))
    return scores(rows).select(
        "source_file", "file_row", "sensor_id", "reading_type", "value_calibrated", "timestamp_ist",
        "battery_level", "anomalous_reading", "anomaly_score",
    )


def sensor_fleet_coverage(spark, folder):
    """Share of the fleet that reports each type, hour by hour."""
    from fieldpulse.operators.fleet import sensor_fleet_coverage as coverage

    return coverage(with_instant(readings(spark, folder)), area(spark, folder).files, _file_date())


def _file_date():
    """The UTC date that a landed file's name starts with."""
    return F.try_to_date(F.regexp_extract("file_name", r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def overlapping_outages(spark, folder):
    """Outages that sensors on one gateway share, which point to the gateway or its power."""
    from fieldpulse.operators.fleet import overlapping_outages as overlaps

    return overlaps(with_instant(readings(spark, folder)), area(spark, folder).files, _file_date())


def latest_humidity_per_temperature(spark, folder):
    """Each temperature reading with the sensor's latest humidity of the hour before it."""
    from fieldpulse.operators.joint import latest_humidity_per_temperature as latest

    return latest(with_instant(calibrated_clean(spark, folder)))


def level_shifts(spark, folder):
    """Days on which a series moved to a new level, as after a swap of the unit."""
    from fieldpulse.operators.levels import level_shifts as shifts

    return shifts(timeseries.daily_series_avg(enriched_rows(spark, folder)))


def daily_quantile_sketches(spark, folder):
    """Weekly percentiles per type, from stored daily summaries alone."""
    from fieldpulse.sinks.summaries import add_summaries, read_summaries, rolling_percentiles

    path = work_dir(spark, "summaries")
    add_summaries(flagged_clean(spark, folder), path, batch_id=0)
    return rolling_percentiles(read_summaries(spark, path))


def gateway_peer_drift(spark, folder):
    """Daily medians of each sensor and of the other sensors on its gateway."""
    from fieldpulse.operators.fleet import gateway_peer_drift as drift

    return drift(flagged_clean(spark, folder).where("date is not null"), area(spark, folder).files)


def restate_daily_means(spark, folder):
    """Daily means that change once corrected readings replace the first copies."""
    return _restate_daily_means(readings(spark, folder))


def run_file_summary(spark, folder):
    """What a batch run does with each listed file and its rows."""
    return _run_file_summary(area(spark, folder), ledger(spark, folder))


def recover_quarantined_files(spark, folder):
    """Readings of new files that were set aside only because their columns drifted."""
    from fieldpulse.sources.recovery import recover_quarantined_files as recover

    path = work_dir(spark, "ledger")
    append_ledger(path, ledger(spark, folder))
    return recover(area(spark, folder), path, work_dir(spark, "recovered"))


def late_file_impact(spark, folder):
    """Stored dates that late files reopen, by run: the daily figures to rebuild."""
    from fieldpulse.plans.impact import late_file_impact as impact

    return impact(area(spark, folder), ledger(spark, folder))


def harmonise_readings(spark, folder):
    """Readings with repaired sensor ids, types and soil units, each instant once."""
    from fieldpulse.operators.harmonise import harmonise_readings as harmonise

    return harmonise(readings(spark, folder))


def upsert_corrections(spark, folder):
    """Each reading at its latest known value, after one run over the files that
    landed in the first half of the time and one over the others."""
    from fieldpulse.sinks.latest import latest_readings, upsert_new_files

    landed, store, committed = area(spark, folder), work_dir(spark, "latest"), work_dir(spark, "ledger")
    first, last = landed.files.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is not None:
        upsert_new_files(landed, store, committed, until=first + (last - first) / 2)
    upsert_new_files(landed, store, committed)
    return latest_readings(spark, store, committed)
