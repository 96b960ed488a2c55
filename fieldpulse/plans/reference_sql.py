"""Reference SQL for the table jobs, written independently for DuckDB.

Each ``*_SQL`` constant states, over the views ``readings``,
``landing_files`` and ``file_ledger``, what the job of the same name in
:mod:`fieldpulse.plans.over_tables` returns. The tests run both and compare.
Shared steps are CTE fragments; they use plain window functions over the
whole table, which is fine for a single-node check and exactly what the
Spark jobs avoid.
"""

# A parseable raw timestamp, and the suffix that carries a zone.
ISO_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
ZONE_RE = r"(Z|[+-]\d{2}:\d{2})$"

# UTC instant of a raw timestamp column t, as a naive UTC TIMESTAMP.
def _instant(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '{ISO_RE}') THEN timezone('UTC', try_cast("
        f"CASE WHEN regexp_matches({t}, '{ZONE_RE}') THEN {t} ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END"
    )


CALIBRATED = (
    "value * CASE reading_type WHEN 'temperature' THEN 1.01e0 WHEN 'humidity' THEN 1.00e0 "
    "WHEN 'soil_moisture' THEN 0.98e0 WHEN 'light_intensity' THEN 1.00e0 ELSE 1e0 END "
    "+ CASE reading_type WHEN 'temperature' THEN -0.2e0 WHEN 'humidity' THEN 0e0 "
    "WHEN 'soil_moisture' THEN 0.5e0 WHEN 'light_intensity' THEN 0e0 ELSE 0e0 END"
)
LOW = (
    "CASE reading_type WHEN 'temperature' THEN -10e0 WHEN 'humidity' THEN 0e0 WHEN 'soil_moisture' "
    "THEN 0e0 WHEN 'light_intensity' THEN 0e0 WHEN 'battery_level' THEN 0e0 END"
)
HIGH = (
    "CASE reading_type WHEN 'temperature' THEN 60e0 WHEN 'humidity' THEN 100e0 WHEN 'soil_moisture' "
    "THEN 1e0 WHEN 'light_intensity' THEN 2000e0 WHEN 'battery_level' THEN 100e0 END"
)

_DEDUP = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type
                               ORDER BY source_file, file_row) AS rn
  FROM readings),
dedup AS (SELECT sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row
          FROM ranked WHERE rn = 1)"""

_CLEAN = _DEDUP + """,
clean AS (
  SELECT * FROM dedup
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value))"""

_CAL = _CLEAN + f""",
cal AS (SELECT *, {CALIBRATED} AS value_calibrated FROM clean)"""

_SCORED = _CAL + f""",
moments AS (
  SELECT reading_type, count(*) AS n, avg(value_calibrated) AS mu, stddev_pop(value_calibrated) AS sd
  FROM cal GROUP BY reading_type),
scored AS (
  SELECT c.*,
    CASE WHEN m.sd IS NULL OR m.sd = 0 OR m.n < 3 THEN 0e0
         ELSE (c.value_calibrated - m.mu) / m.sd END AS zscore,
    CASE WHEN m.sd IS NULL OR isnan(m.sd) OR m.sd = 0 THEN c.value_calibrated
         ELSE least(greatest(c.value_calibrated, m.mu - 3 * m.sd), m.mu + 3 * m.sd) END AS value_corrected,
    coalesce(c.value_calibrated < {LOW} OR c.value_calibrated > {HIGH}, false) AS anomalous_reading,
    {_instant('c.timestamp')} AS ts
  FROM cal c JOIN moments m USING (reading_type)),
timed AS (
  SELECT *, ts + INTERVAL 330 MINUTE AS timestamp_ist,
    strftime(ts + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp_iso,
    CAST(ts + INTERVAL 330 MINUTE AS DATE) AS date,
    date_trunc('hour', ts + INTERVAL 330 MINUTE) AS hour
  FROM scored),
daily AS (
  SELECT sensor_id, reading_type, date, avg(value_corrected) AS daily_avg
  FROM timed WHERE date IS NOT NULL GROUP BY ALL),
rolling AS (
  SELECT *, avg(daily_avg) OVER (PARTITION BY sensor_id, reading_type ORDER BY date
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d
  FROM daily)"""

_FILLED = """
filled AS (
  SELECT * REPLACE (coalesce(
      CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END,
      last_value(CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END IGNORE NULLS)
        OVER (ORDER BY source_file, file_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END IGNORE NULLS)
        OVER (ORDER BY source_file, file_row ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ) AS battery_level)
  FROM timed)"""

_ENRICHED_COLUMNS = """sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row,
  value_calibrated, zscore, value_corrected, anomalous_reading, timestamp_ist, timestamp_iso,
  date, hour, daily_avg, rolling_7d"""

DEDUP_KEEP_FIRST_SQL = f"WITH {_DEDUP} SELECT * FROM dedup"

DROP_INCOMPLETE_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

FILL_BATTERY_LEVEL_SQL = f"""WITH {_CLEAN},
b AS (SELECT *, CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS bl FROM clean)
SELECT source_file, file_row, sensor_id,
  coalesce(bl,
    last_value(bl IGNORE NULLS) OVER (ORDER BY source_file, file_row
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(bl IGNORE NULLS) OVER (ORDER BY source_file, file_row
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS battery_level
FROM b"""

FILL_BATTERY_BY_SENSOR_SQL = f"""WITH {_CLEAN},
b AS (SELECT *, CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS bl FROM clean)
SELECT source_file, file_row, sensor_id,
  coalesce(bl,
    last_value(bl IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY source_file, file_row
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(bl IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY source_file, file_row
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS battery_level
FROM b"""

CALIBRATE_READINGS_SQL = f"""WITH {_CAL}
SELECT source_file, file_row, reading_type, value, value_calibrated FROM cal"""

FLAG_RANGE_ANOMALY_SQL = f"""WITH {_CAL}
SELECT source_file, file_row, reading_type, value_calibrated,
  coalesce(value_calibrated < {LOW} OR value_calibrated > {HIGH}, false) AS anomalous_reading
FROM cal"""

ZSCORE_BY_TYPE_SQL = f"""WITH {_SCORED}
SELECT source_file, file_row, reading_type, value_calibrated, zscore FROM scored"""

CLIP_OUTLIERS_SQL = f"""WITH {_SCORED}
SELECT source_file, file_row, reading_type, value_calibrated, value_corrected FROM scored"""

FLAG_ZSCORE_OUTLIER_SQL = f"""WITH {_SCORED}
SELECT source_file, file_row, reading_type, zscore, coalesce(abs(zscore) > 3, false) AS is_outlier
FROM scored"""

TRANSFORM_READINGS_SQL = f"""WITH {_SCORED}, {_FILLED}
SELECT {_ENRICHED_COLUMNS}
FROM filled LEFT JOIN rolling USING (sensor_id, reading_type, date)"""

DAILY_SERIES_AVG_SQL = f"WITH {_SCORED} SELECT sensor_id, reading_type, date, daily_avg FROM daily"

ROLLING_7D_AVG_SQL = f"WITH {_SCORED} SELECT sensor_id, reading_type, date, daily_avg, rolling_7d FROM rolling"

CALENDAR_ROLLING_7D_SQL = f"""WITH {_SCORED}
SELECT sensor_id, reading_type, date,
  avg(daily_avg) OVER (PARTITION BY sensor_id, reading_type ORDER BY date
                       RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d_calendar
FROM daily"""

FLEET_DAILY_SUMMARY_SQL = f"""WITH {_SCORED}
SELECT date, reading_type, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
  avg(value_corrected) AS mean_value, CAST(count_if(anomalous_reading) AS BIGINT) AS anomalies
FROM timed WHERE date IS NOT NULL GROUP BY date, reading_type"""

DAILY_SERIES_STATS_SQL = f"""WITH {_SCORED}
SELECT sensor_id, reading_type, date, count(*) AS readings, min(value_calibrated) AS min_value,
  max(value_calibrated) AS max_value, avg(value_calibrated) AS mean_value,
  CAST(count_if(anomalous_reading) AS BIGINT) AS anomalies
FROM timed WHERE date IS NOT NULL GROUP BY sensor_id, reading_type, date"""

HOURLY_SERIES_MEANS_SQL = f"""WITH {_SCORED}
SELECT sensor_id, reading_type, date_trunc('hour', ts) AS hour_utc,
  avg(value_corrected) AS mean_value, count(*) AS readings
FROM timed WHERE ts IS NOT NULL GROUP BY ALL"""

HOURLY_INTERPOLATED_SQL = f"""WITH {_SCORED},
hourly AS (
  SELECT sensor_id, reading_type, date_trunc('hour', ts) AS h, avg(value_corrected) AS v
  FROM timed WHERE ts IS NOT NULL GROUP BY ALL),
spans AS (SELECT sensor_id, reading_type, min(h) AS lo, max(h) AS hi FROM hourly GROUP BY ALL),
grid AS (
  SELECT s.sensor_id, s.reading_type, g.generate_series AS h
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 HOUR) g),
joined AS (
  SELECT g.sensor_id, g.reading_type, g.h, o.v, o.h AS oh
  FROM grid g LEFT JOIN hourly o
    ON g.sensor_id IS NOT DISTINCT FROM o.sensor_id
   AND g.reading_type IS NOT DISTINCT FROM o.reading_type AND g.h = o.h),
nb AS (
  SELECT *,
    last_value(oh IGNORE NULLS) OVER w1 AS ph, last_value(v IGNORE NULLS) OVER w1 AS pv,
    first_value(oh IGNORE NULLS) OVER w2 AS nh, first_value(v IGNORE NULLS) OVER w2 AS nv
  FROM joined
  WINDOW w1 AS (PARTITION BY sensor_id, reading_type ORDER BY h
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY sensor_id, reading_type ORDER BY h
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sensor_id, reading_type, h AS hour_utc,
  CASE WHEN v IS NOT NULL THEN v
       ELSE pv + (nv - pv) * (epoch(h) - epoch(ph)) / (epoch(nh) - epoch(ph)) END AS value,
  oh IS NULL AS is_filled
FROM nb"""

_OBSERVED = f"""
obs AS (
  SELECT DISTINCT sensor_id, reading_type, date_trunc('hour', {_instant('timestamp')}) AS h
  FROM readings WHERE {_instant('timestamp')} IS NOT NULL)"""

HOURLY_GAPS_SQL = f"""WITH {_OBSERVED}
SELECT sensor_id, reading_type,
  CAST(date_diff('hour', min(h), max(h)) + 1 AS BIGINT) AS expected_hours,
  count(*) AS actual_hours,
  CAST(date_diff('hour', min(h), max(h)) + 1 - count(*) AS BIGINT) AS missing_hours
FROM obs GROUP BY sensor_id, reading_type"""

MISSING_HOURS_LIST_SQL = f"""WITH {_OBSERVED},
spans AS (SELECT sensor_id, reading_type, min(h) AS lo, max(h) AS hi FROM obs GROUP BY ALL),
grid AS (
  SELECT s.sensor_id, s.reading_type, g.generate_series AS h
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 HOUR) g)
SELECT g.sensor_id, g.reading_type, g.h AS hour_utc
FROM grid g ANTI JOIN obs o
  ON g.sensor_id IS NOT DISTINCT FROM o.sensor_id
 AND g.reading_type IS NOT DISTINCT FROM o.reading_type AND g.h = o.h"""

HOURLY_SPINE_COVERAGE_SQL = f"""WITH {_OBSERVED},
spans AS (SELECT sensor_id, reading_type, min(h) AS lo, max(h) AS hi FROM obs GROUP BY ALL),
grid AS (
  SELECT s.sensor_id, s.reading_type, g.generate_series AS h
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 HOUR) g)
SELECT g.sensor_id, g.reading_type, g.h AS hour_utc, o.h IS NOT NULL AS matched
FROM grid g LEFT JOIN obs o
  ON g.sensor_id IS NOT DISTINCT FROM o.sensor_id
 AND g.reading_type IS NOT DISTINCT FROM o.reading_type AND g.h = o.h"""

OUTAGE_INTERVALS_SQL = f"""WITH {_OBSERVED},
nb AS (SELECT *, lag(h) OVER (PARTITION BY sensor_id, reading_type ORDER BY h) AS ph FROM obs)
SELECT sensor_id, reading_type, ph + INTERVAL 1 HOUR AS outage_start, h - INTERVAL 1 HOUR AS outage_end,
  CAST(date_diff('hour', ph, h) - 1 AS BIGINT) AS hours
FROM nb WHERE ph IS NOT NULL AND date_diff('hour', ph, h) > 1"""

DAILY_HOUR_COVERAGE_SQL = f"""WITH t AS (
  SELECT sensor_id, reading_type, {_instant('timestamp')} + INTERVAL 330 MINUTE AS l FROM readings)
SELECT sensor_id, reading_type, CAST(l AS DATE) AS date,
  count(DISTINCT date_trunc('hour', l)) AS observed_hours,
  count(DISTINCT date_trunc('hour', l)) / 24.0e0 AS coverage
FROM t WHERE l IS NOT NULL GROUP BY ALL"""

LOCAL_TIME_FIELDS_SQL = f"""WITH t AS (SELECT *, {_instant('timestamp')} AS ts FROM readings)
SELECT source_file, file_row, timestamp, ts AS ts_utc, ts + INTERVAL 330 MINUTE AS timestamp_ist,
  strftime(ts + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp_iso,
  CAST(ts + INTERVAL 330 MINUTE AS DATE) AS date,
  date_trunc('hour', ts + INTERVAL 330 MINUTE) AS hour
FROM t"""

DEDUP_BY_INSTANT_SQL = f"""WITH t AS (SELECT *, {_instant('timestamp')} AS ts_utc FROM readings),
r AS (SELECT *, row_number() OVER (
        PARTITION BY sensor_id, reading_type, ts_utc, CASE WHEN ts_utc IS NULL THEN timestamp END
        ORDER BY source_file, file_row) AS rn FROM t)
SELECT sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row, ts_utc
FROM r WHERE rn = 1"""

TYPE_CHECKS_SQL = f"""SELECT 0::BIGINT AS invalid_value_type, 0::BIGINT AS invalid_timestamp_storage_type,
  CAST(count_if({_instant('timestamp')} IS NULL) AS BIGINT) AS unparsable_timestamp_rows
FROM readings"""

RANGE_PROFILE_SQL = """SELECT reading_type,
  min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS min_value,
  max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS max_value
FROM readings GROUP BY reading_type"""

MISSING_VALUES_SQL = """SELECT reading_type, count(*) AS total,
  CAST(count_if(value IS NULL OR isnan(value)) AS BIGINT) AS missing_values,
  CAST(count_if(value IS NULL OR isnan(value)) AS BIGINT) AS null_values
FROM readings GROUP BY reading_type"""

QUALITY_PERCENTAGES_SQL = f"""WITH v AS (
  SELECT reading_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM readings),
c AS (SELECT reading_type, value, {CALIBRATED} AS vc FROM v)
SELECT reading_type, count(*) AS rows,
  100e0 * count_if(value IS NULL) / count(*) AS pct_missing,
  100e0 * count_if(value IS NOT NULL AND coalesce(vc < {LOW} OR vc > {HIGH}, false)) / count(*) AS pct_anomalous
FROM c GROUP BY reading_type"""

RANGE_VIOLATIONS_SQL = f"""WITH {_CAL}
SELECT reading_type, count(*) AS rows,
  CAST(count_if(value_calibrated < {LOW}) AS BIGINT) AS below_min,
  CAST(count_if(value_calibrated > {HIGH}) AS BIGINT) AS above_max
FROM cal
WHERE reading_type IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity', 'battery_level')
GROUP BY reading_type"""

TIMESTAMP_PARSE_FAILURES_SQL = f"""SELECT source_file, count(*) AS rows,
  CAST(count_if({_instant('timestamp')} IS NULL) AS BIGINT) AS unparsable_rows
FROM readings GROUP BY source_file"""

SENSOR_ID_ANOMALIES_SQL = """SELECT sensor_id, count(*) AS rows, CAST(length(sensor_id) AS INTEGER) AS id_length
FROM readings
WHERE sensor_id IS NULL OR NOT regexp_full_match(sensor_id, 'sensor_[0-9]+')
GROUP BY sensor_id"""

UNKNOWN_TYPE_REPORT_SQL = """SELECT reading_type, count(*) AS rows, count(DISTINCT sensor_id) AS sensors
FROM readings
WHERE reading_type IS NULL
   OR reading_type NOT IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity', 'battery_level')
GROUP BY reading_type"""

DUPLICATE_KEY_REPORT_SQL = """WITH r AS (
  SELECT source_file,
    row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type
                       ORDER BY source_file, file_row) AS any_rn,
    row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type, source_file
                       ORDER BY file_row) AS file_rn
  FROM readings)
SELECT source_file, count(*) AS rows, CAST(count_if(any_rn > 1) AS BIGINT) AS repeats_any,
  CAST(count_if(file_rn > 1) AS BIGINT) AS repeats_in_file
FROM r GROUP BY source_file"""

CONFLICTING_READINGS_SQL = """WITH v AS (
  SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM readings
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL),
g AS (
  SELECT sensor_id, timestamp, reading_type, count(*) AS copies, count(DISTINCT v) AS distinct_values,
    bool_or(v IS NULL) AS has_null,
    first(v ORDER BY source_file, file_row) AS first_value,
    last(v ORDER BY source_file, file_row) AS last_value
  FROM v GROUP BY ALL)
SELECT * FROM g
WHERE copies >= 2 AND (distinct_values >= 2 OR (has_null AND distinct_values >= 1))"""

LATE_READINGS_BY_FILE_SQL = f"""WITH t AS (
  SELECT source_file, try_cast(substr(source_file, 1, 10) AS DATE) AS file_date,
    CAST({_instant('timestamp')} AS DATE) AS d
  FROM readings WHERE regexp_matches(source_file, '^\\d{{4}}-\\d{{2}}-\\d{{2}}'))
SELECT source_file, file_date, count(*) AS rows,
  CAST(count_if(d < file_date) AS BIGINT) AS late_rows,
  CAST(max(CASE WHEN d < file_date THEN date_diff('day', d, file_date) END) AS INTEGER) AS max_lag_days
FROM t WHERE file_date IS NOT NULL GROUP BY source_file, file_date"""

SOIL_UNIT_DETECTION_SQL = """SELECT sensor_id, count(*) AS soil_rows, median(value) AS median_value,
  CASE WHEN median(value) > 1.5 THEN 'percent' ELSE 'fraction' END AS unit
FROM readings
WHERE reading_type = 'soil_moisture' AND sensor_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY sensor_id"""

BATTERY_DRAIN_RATE_SQL = f"""WITH {_DEDUP},
p AS (
  SELECT sensor_id, epoch_us({_instant('timestamp')}) / 86400000000e0 AS x, battery_level AS y
  FROM dedup
  WHERE sensor_id IS NOT NULL AND {_instant('timestamp')} IS NOT NULL AND battery_level IS NOT NULL
    AND NOT isnan(battery_level) AND battery_level BETWEEN 0 AND 100)
SELECT sensor_id, count(*) AS points,
  CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS slope_per_day
FROM p GROUP BY sensor_id"""

TEMP_HUMIDITY_CORRELATION_SQL = f"""WITH {_SCORED},
hourly AS (
  SELECT sensor_id, reading_type, date_trunc('hour', ts) AS h, avg(value_corrected) AS v
  FROM timed WHERE ts IS NOT NULL GROUP BY ALL),
p AS (
  SELECT t.sensor_id, t.v AS tv, u.v AS hv FROM hourly t JOIN hourly u
    ON t.sensor_id = u.sensor_id AND t.h = u.h
  WHERE t.reading_type = 'temperature' AND u.reading_type = 'humidity')
SELECT sensor_id, count(*) AS pairs,
  CASE WHEN count(*) >= 3 AND var_pop(tv) > 0 AND var_pop(hv) > 0 THEN corr(tv, hv) END AS correlation
FROM p GROUP BY sensor_id"""

SPIKE_DETECTION_SQL = f"""WITH {_CAL},
t AS (SELECT *, {_instant('timestamp')} AS ts FROM cal),
s AS (
  SELECT *, abs(value_calibrated - lag(value_calibrated) OVER (
      PARTITION BY sensor_id, reading_type ORDER BY ts, source_file, file_row)) AS step
  FROM t WHERE ts IS NOT NULL),
sc AS (SELECT sensor_id, reading_type, median(step) AS scale FROM s WHERE step IS NOT NULL GROUP BY ALL)
SELECT s.source_file, s.file_row, s.sensor_id, s.reading_type, s.ts AS ts_utc, s.step, sc.scale
FROM s JOIN sc USING (sensor_id, reading_type)
WHERE sc.scale > 0 AND s.step > 5 * sc.scale"""

STUCK_VALUE_RUNS_SQL = f"""WITH {_CLEAN},
t AS (SELECT *, {_instant('timestamp')} AS ts FROM clean),
o AS (
  SELECT *, CASE WHEN value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS brk
  FROM t WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id, reading_type ORDER BY ts, source_file, file_row)),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY sensor_id, reading_type ORDER BY ts, source_file, file_row
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM o)
SELECT sensor_id, reading_type, min(ts) AS run_start, max(ts) AS run_end, count(*) AS run_rows,
  any_value(value) AS value
FROM g GROUP BY sensor_id, reading_type, run_no HAVING count(*) >= 24"""

SENSOR_QUALITY_SCORECARD_SQL = f"""WITH r AS (
  SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type ORDER BY source_file, file_row) AS rn
  FROM readings WHERE sensor_id IS NOT NULL),
c AS (SELECT *, v * CASE reading_type WHEN 'temperature' THEN 1.01e0 WHEN 'humidity' THEN 1.00e0
        WHEN 'soil_moisture' THEN 0.98e0 WHEN 'light_intensity' THEN 1.00e0 ELSE 1e0 END
        + CASE reading_type WHEN 'temperature' THEN -0.2e0 WHEN 'soil_moisture' THEN 0.5e0 ELSE 0e0 END AS vc
      FROM r)
SELECT sensor_id, count(*) AS rows, CAST(count_if(v IS NULL) AS BIGINT) AS null_values,
  CAST(count_if(rn > 1) AS BIGINT) AS repeated_keys,
  CAST(count_if({_instant('timestamp')} IS NULL) AS BIGINT) AS unparsable_times,
  CAST(count_if(v IS NOT NULL AND coalesce(vc < {LOW} OR vc > {HIGH}, false)) AS BIGINT) AS anomalies,
  count(DISTINCT reading_type) AS types
FROM c GROUP BY sensor_id"""

TOP_ANOMALOUS_SENSORS_SQL = f"""WITH {_CAL},
s AS (
  SELECT sensor_id, count(*) AS rows,
    CAST(count_if(coalesce(value_calibrated < {LOW} OR value_calibrated > {HIGH}, false)) AS BIGINT) AS anomalies
  FROM cal GROUP BY sensor_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY anomalies / rows DESC, sensor_id) AS INTEGER) AS rank,
  sensor_id, rows, anomalies, anomalies / rows AS anomaly_rate
FROM s ORDER BY rank LIMIT 20"""

GATEWAY_PEER_DRIFT_SQL = f"""WITH {_CAL},
g AS (
  SELECT f.gateway_id, c.sensor_id, c.reading_type,
    CAST({_instant('c.timestamp')} + INTERVAL 330 MINUTE AS DATE) AS date, median(c.value_calibrated) AS sensor_median
  FROM cal c JOIN landing_files f ON f.file_name = c.source_file GROUP BY ALL)
SELECT a.gateway_id, a.sensor_id, a.reading_type, a.date, a.sensor_median,
  count(*) AS peers, median(b.sensor_median) AS peer_median
FROM g a JOIN g b USING (gateway_id, reading_type, date) WHERE a.sensor_id <> b.sensor_id GROUP BY ALL"""

RESTATE_DAILY_MEANS_SQL = f"""WITH v AS (
  SELECT sensor_id, reading_type, timestamp, source_file, file_row, CASE WHEN NOT isnan(value) THEN value END AS v,
    CAST({_instant('timestamp')} + INTERVAL 330 MINUTE AS DATE) AS date FROM readings),
k AS (
  SELECT sensor_id, reading_type, timestamp, date, first(v ORDER BY source_file, file_row) AS old,
    last(v ORDER BY source_file, file_row) FILTER (v IS NOT NULL) AS new
  FROM v WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT sensor_id, reading_type, date, count(*) FILTER (old IS DISTINCT FROM new) AS changed_readings,
  avg({CALIBRATED.replace('value', 'old', 1)}) AS published_mean, avg({CALIBRATED.replace('value', 'new', 1)}) AS restated_mean
FROM k GROUP BY ALL HAVING changed_readings > 0"""

LATEST_HUMIDITY_PER_TEMPERATURE_SQL = f"""WITH {_CAL},
t AS (SELECT *, {_instant('timestamp')} AS ts FROM cal),
h AS (
  SELECT sensor_id, ts, first(value_calibrated ORDER BY source_file, file_row) AS v
  FROM t WHERE reading_type = 'humidity' AND ts IS NOT NULL GROUP BY ALL),
p AS (
  SELECT t.*, h.v, h.ts AS hts FROM t ASOF LEFT JOIN h ON t.sensor_id = h.sensor_id AND t.ts >= h.ts
  WHERE t.reading_type = 'temperature' AND t.ts IS NOT NULL)
SELECT source_file, file_row, sensor_id, ts AS ts_utc, value_calibrated AS temperature,
  CASE WHEN hts >= ts - INTERVAL 1 HOUR THEN v END AS humidity, CASE WHEN hts >= ts - INTERVAL 1 HOUR THEN hts END AS humidity_ts_utc
FROM p"""

OVERLAPPING_OUTAGES_SQL = f"""WITH d AS (
  SELECT min(try_cast(left(file_name, 10) AS DATE)) AS low, max(try_cast(left(file_name, 10) AS DATE)) AS high FROM landing_files),
r AS (
  SELECT DISTINCT gateway_id, sensor_id, date_trunc('hour', {_instant('timestamp')}) AS h
  FROM readings JOIN landing_files ON file_name = source_file WHERE regexp_full_match(sensor_id, 'sensor_[0-9]+')),
g AS (
  SELECT gateway_id, sensor_id, h AS until, lag(h) OVER (PARTITION BY gateway_id, sensor_id ORDER BY h) AS since
  FROM r, d WHERE CAST(h AS DATE) BETWEEN low AND high),
o AS (
  SELECT gateway_id, sensor_id, since + INTERVAL 1 HOUR AS s, until - INTERVAL 1 HOUR AS e
  FROM g WHERE until > since + INTERVAL 1 HOUR)
SELECT gateway_id, a.sensor_id AS sensor_a, a.s AS start_a, b.sensor_id AS sensor_b, b.s AS start_b,
  greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
  date_diff('hour', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS overlap_hours
FROM o a JOIN o b USING (gateway_id) WHERE a.sensor_id < b.sensor_id AND a.s <= b.e AND b.s <= a.e"""

_LISTED = "SELECT * FROM landing_files WHERE suffix(file_name, '.parquet')"

_AUDIT = f"""
listed AS ({_LISTED}),
new_files AS (SELECT * FROM listed WHERE file_name NOT IN (SELECT file_name FROM file_ledger)),
found AS (SELECT source_file, count(*) AS n FROM readings GROUP BY source_file),
gated AS (
  SELECT f.*, coalesce(found.n, 0) AS rows_found,
    (SELECT list_sort(list_distinct(list_transform(f.columns, lambda c: lower(c.name))))) AS names
  FROM new_files f LEFT JOIN found ON found.source_file = f.file_name),
audit AS (
  SELECT *, CASE
      WHEN columns IS NULL THEN 'unreadable'
      WHEN names <> ['battery_level', 'reading_type', 'sensor_id', 'timestamp', 'value'] THEN 'schema_mismatch'
      WHEN row_count IS DISTINCT FROM rows_found THEN 'short_read' END AS reason
  FROM gated)"""

LIST_LANDED_PARQUET_SQL = f"""SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_order
FROM ({_LISTED})"""

FILE_SCHEMAS_SQL = f"""SELECT file_name, CAST(generate_subscripts(columns, 1) AS INTEGER) AS position,
  unnest(columns).name AS column_name, unnest(columns).type AS column_type
FROM ({_LISTED}) WHERE columns IS NOT NULL"""

SCHEMA_GATE_SQL = f"""WITH l AS (
  SELECT file_name, list_distinct(list_transform(columns, lambda c: lower(c.name))) AS names
  FROM ({_LISTED}) WHERE columns IS NOT NULL),
e AS (SELECT ['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level'] AS expected)
SELECT file_name,
  len(list_filter(expected, lambda x: NOT list_contains(names, x))) = 0
    AND len(list_filter(names, lambda x: NOT list_contains(expected, x))) = 0 AS accepted,
  list_sort(list_filter(expected, lambda x: NOT list_contains(names, x))) AS missing_columns,
  list_sort(list_filter(names, lambda x: NOT list_contains(expected, x))) AS extra_columns
FROM l, e"""

UNPROCESSED_FILES_SQL = f"""SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at FROM ({_LISTED})
WHERE file_name NOT IN (SELECT file_name FROM file_ledger)"""

QUARANTINE_FILES_SQL = f"""WITH {_AUDIT}
SELECT file_name, reason, landed_at AT TIME ZONE 'UTC' AS landed_at FROM audit WHERE reason IS NOT NULL"""

INGEST_NEW_FILES_SQL = f"""WITH {_AUDIT}
SELECT r.* FROM readings r WHERE r.source_file IN (SELECT file_name FROM audit WHERE reason IS NULL)"""

INGEST_RUN_COUNTERS_SQL = f"""WITH {_AUDIT},
rows AS (SELECT * FROM readings WHERE source_file IN (SELECT file_name FROM audit WHERE reason IS NULL))
SELECT
  (SELECT count(*) FROM audit WHERE reason IS NULL) AS files_read,
  (SELECT CAST(coalesce(sum(rows_found), 0) AS BIGINT) FROM audit WHERE reason IS NULL) AS records_total,
  (SELECT count(*) FROM audit WHERE reason IS NOT NULL) AS files_failed,
  (SELECT CAST(count_if(value IS NULL OR isnan(value) OR battery_level IS NULL OR isnan(battery_level)) AS BIGINT)
   FROM rows) AS invalid_rows"""

RUN_FILE_SUMMARY_SQL = f"""WITH {_AUDIT},
r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type ORDER BY source_file, file_row) AS copy,
    sensor_id IS NULL OR timestamp IS NULL OR reading_type IS NULL OR value IS NULL OR isnan(value) AS incomplete
  FROM readings WHERE source_file IN (SELECT file_name FROM audit WHERE reason IS NULL)),
n AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (copy > 1) AS repeated,
    count(*) FILTER (copy = 1 AND incomplete) AS incomplete, count(*) FILTER (copy = 1 AND NOT incomplete) AS stored
  FROM r GROUP BY source_file)
SELECT l.file_name, CASE WHEN a.file_name IS NULL THEN 'skipped' WHEN a.reason IS NULL THEN 'read' ELSE 'failed' END AS status,
  a.reason, CASE WHEN status = 'read' THEN coalesce(n.n, 0) END AS rows_read,
  CASE WHEN status = 'read' THEN coalesce(n.repeated, 0) END AS rows_repeated,
  CASE WHEN status = 'read' THEN coalesce(n.incomplete, 0) END AS rows_incomplete,
  CASE WHEN status = 'read' THEN coalesce(n.stored, 0) END AS rows_stored
FROM listed l LEFT JOIN audit a USING (file_name) LEFT JOIN n ON n.source_file = l.file_name"""

FILE_NULL_STATS_SQL = f"""WITH {_AUDIT}
SELECT a.file_name AS source_file, count(r.source_file) AS total,
  CAST(count_if(r.source_file IS NOT NULL AND (r.value IS NULL OR isnan(r.value))) AS BIGINT) AS null_values,
  CAST(count_if(r.source_file IS NOT NULL AND (r.battery_level IS NULL OR isnan(r.battery_level))) AS BIGINT)
    AS null_battery
FROM audit a LEFT JOIN readings r ON r.source_file = a.file_name
WHERE a.reason IS NULL GROUP BY a.file_name"""

LEDGER_STATE_SQL = """SELECT file_name, min(committed_at) AT TIME ZONE 'UTC' AS first_committed_at,
  arg_min(run_id, (committed_at, run_id)) AS first_run_id, count(*) AS commits,
  file_name IN (SELECT file_name FROM landing_files) AS still_landed
FROM file_ledger GROUP BY file_name"""

LATE_FILE_REPORT_SQL = """WITH d AS (
  SELECT file_name, try_cast(substr(file_name, 1, 10) AS DATE) AS file_date,
    landed_at AT TIME ZONE 'UTC' AS landed_at
  FROM landing_files WHERE regexp_matches(file_name, '^\\d{4}-\\d{2}-\\d{2}'))
SELECT file_name, file_date, landed_at,
  (epoch_us(landed_at) - epoch_us(CAST(file_date + 2 AS TIMESTAMP))) / 3600000000e0 AS hours_late
FROM d WHERE file_date IS NOT NULL AND landed_at > CAST(file_date + 2 AS TIMESTAMP)"""

GATEWAY_FILE_HEALTH_SQL = """WITH found AS (SELECT source_file, count(*) AS n FROM readings GROUP BY source_file),
f AS (
  SELECT l.*, suffix(file_name, '.parquet') AS listed, coalesce(found.n, 0) AS rows_found,
    list_sort(list_distinct(list_transform(columns, lambda c: lower(c.name))))
      = ['battery_level', 'reading_type', 'sensor_id', 'timestamp', 'value'] AS gate_ok,
    try_cast(substr(file_name, 1, 10) AS DATE) AS file_date
  FROM landing_files l LEFT JOIN found ON found.source_file = l.file_name)
SELECT gateway_id, count(*) AS files, CAST(count_if(listed) AS BIGINT) AS listed,
  CAST(count_if(listed AND columns IS NULL) AS BIGINT) AS unreadable,
  CAST(count_if(listed AND columns IS NOT NULL AND NOT gate_ok) AS BIGINT) AS schema_rejected,
  CAST(count_if(listed AND columns IS NOT NULL AND gate_ok AND row_count IS DISTINCT FROM rows_found) AS BIGINT)
    AS short_read,
  CAST(count_if(regexp_matches(file_name, '^\\d{4}-\\d{2}-\\d{2}') AND file_date IS NOT NULL
                AND landed_at AT TIME ZONE 'UTC' > CAST(file_date + 2 AS TIMESTAMP)) AS BIGINT) AS late
FROM f GROUP BY gateway_id"""

RETRY_FILE_CHANGES_SQL = """WITH r AS (
  SELECT file_name AS retry_file,
    regexp_extract(file_name, '^(.*)_r1\\.parquet$', 1) || '.parquet' AS original_file
  FROM landing_files WHERE regexp_matches(file_name, '^(.*)_r1\\.parquet$'))
SELECT r.retry_file, r.original_file,
  (SELECT count(*) FROM readings x WHERE x.source_file = r.retry_file) AS retry_rows,
  (SELECT count(*) FROM readings x WHERE x.source_file = r.original_file) AS original_rows,
  (SELECT count(*) FROM readings a JOIN readings b ON a.file_row = b.file_row
    WHERE a.source_file = r.retry_file AND b.source_file = r.original_file
      AND a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND a.timestamp IS NOT DISTINCT FROM b.timestamp
      AND a.reading_type IS NOT DISTINCT FROM b.reading_type
      AND a.value IS DISTINCT FROM b.value) AS changed_values,
  (SELECT count(*) FROM readings a JOIN readings b ON a.file_row = b.file_row
    WHERE a.source_file = r.retry_file AND b.source_file = r.original_file
      AND (a.sensor_id IS DISTINCT FROM b.sensor_id OR a.timestamp IS DISTINCT FROM b.timestamp
           OR a.reading_type IS DISTINCT FROM b.reading_type)) AS key_mismatches,
  (SELECT count(*) FROM readings a WHERE a.source_file = r.retry_file
     AND NOT EXISTS (SELECT 1 FROM readings b WHERE b.source_file = r.original_file
                     AND b.file_row = a.file_row)) AS unmatched_rows
FROM r"""

QUALITY_REPORT_SQL = f"""WITH {_OBSERVED},
tc AS (
  SELECT CAST(count_if({_instant('timestamp')} IS NULL) AS DOUBLE) AS u FROM readings),
pt AS (
  SELECT reading_type, count(*) AS total,
    count_if(value IS NULL OR isnan(value)) AS miss,
    min(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mn,
    max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS mx
  FROM readings GROUP BY reading_type),
gp AS (
  SELECT sensor_id, reading_type, date_diff('hour', min(h), max(h)) + 1 AS e, count(*) AS a
  FROM obs GROUP BY ALL)
SELECT 'type_checks' AS section, NULL::VARCHAR AS sensor_id, NULL::VARCHAR AS reading_type,
  'invalid_value_type' AS metric, 0e0 AS value FROM tc
UNION ALL SELECT 'type_checks', NULL, NULL, 'invalid_timestamp_storage_type', 0e0 FROM tc
UNION ALL SELECT 'type_checks', NULL, NULL, 'unparsable_timestamp_rows', u FROM tc
UNION ALL SELECT 'range_checks', NULL, reading_type, 'min_value', mn FROM pt
UNION ALL SELECT 'range_checks', NULL, reading_type, 'max_value', mx FROM pt
UNION ALL SELECT 'missing', NULL, reading_type, 'total', total FROM pt
UNION ALL SELECT 'missing', NULL, reading_type, 'missing_values', miss FROM pt
UNION ALL SELECT 'profile', NULL, reading_type, 'total', total FROM pt
UNION ALL SELECT 'profile', NULL, reading_type, 'null_values', miss FROM pt
UNION ALL SELECT 'gaps', sensor_id, reading_type, 'expected_hours', e FROM gp
UNION ALL SELECT 'gaps', sensor_id, reading_type, 'actual_hours', a FROM gp
UNION ALL SELECT 'gaps', sensor_id, reading_type, 'missing_hours', e - a FROM gp"""

# The store round trips and the batch job return transform_readings of their
# input: all readings for the stores, the accepted new files for a run.
WRITE_PARTITIONED_STORE_SQL = TRANSFORM_READINGS_SQL
WRITE_BY_DATE_STORE_SQL = TRANSFORM_READINGS_SQL
BATCH_RUN_SQL = f"""WITH {_AUDIT},
batch AS (SELECT * FROM readings WHERE source_file IN (SELECT file_name FROM audit WHERE reason IS NULL))
""" + TRANSFORM_READINGS_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1).replace(
    "FROM readings", "FROM batch"
) + ")"

# Compaction changes no row of the store. Files have names of their own.
COMPACT_STORE_SQL = TRANSFORM_READINGS_SQL

# The rollup after all runs equals the daily and rolling means of all
# accepted new files' rows taken as one batch.
INCREMENTAL_DAILY_ROLLUP_SQL = f"""WITH {_AUDIT},
batch AS (SELECT * FROM readings WHERE source_file IN (SELECT file_name FROM audit WHERE reason IS NULL))
""" + ROLLING_7D_AVG_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1).replace(
    "FROM readings", "FROM batch"
) + ")"

RECOVER_QUARANTINED_FILES_SQL = f"""WITH {_AUDIT},
good AS (
  SELECT file_name, list_contains(names, 'battery_level') AS has_battery FROM audit
  WHERE reason = 'schema_mismatch' AND row_count = rows_found
    AND list_has_all(names, ['sensor_id', 'timestamp', 'reading_type', 'value']))
SELECT sensor_id, timestamp, reading_type, value, CASE WHEN has_battery THEN battery_level END AS battery_level,
  source_file, file_row
FROM readings JOIN good ON file_name = source_file"""

LATE_FILE_IMPACT_SQL = f"""WITH {_AUDIT},
starts AS (SELECT run_id, min(committed_at) AS start FROM file_ledger GROUP BY run_id),
firsts AS (SELECT file_name, arg_min(run_id, (committed_at, run_id)) AS run_id FROM file_ledger GROUP BY file_name),
files AS (
  SELECT file_name, run_id, start FROM firsts JOIN starts USING (run_id)
  UNION ALL SELECT file_name, NULL, 'infinity'::TIMESTAMPTZ FROM audit WHERE reason IS NULL),
ranked AS (
  SELECT r.*, f.run_id, f.start, row_number() OVER (
    PARTITION BY f.run_id, sensor_id, timestamp, reading_type ORDER BY source_file, file_row) AS nth
  FROM readings r JOIN files f ON f.file_name = r.source_file),
stored AS (
  SELECT run_id, start, source_file, CAST({_instant('timestamp')} + INTERVAL 330 MINUTE AS DATE) AS date
  FROM ranked WHERE nth = 1 AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)),
late AS ({LATE_FILE_REPORT_SQL})
SELECT run_id, date, count(DISTINCT source_file) AS late_files, count(*) AS late_rows
FROM stored s
WHERE date IS NOT NULL AND source_file IN (SELECT file_name FROM late)
  AND start > (SELECT min(e.start) FROM stored e WHERE e.date = s.date)
GROUP BY run_id, date"""

UPSERT_CORRECTIONS_SQL = f"""WITH {_AUDIT.replace(" WHERE file_name NOT IN (SELECT file_name FROM file_ledger)", "")},
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type
    ORDER BY landed_at DESC, source_file DESC, file_row DESC) AS nth
  FROM readings r JOIN audit ON file_name = source_file
  WHERE reason IS NULL AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)),
cal AS (SELECT *, {CALIBRATED} AS value_calibrated FROM ranked WHERE nth = 1)
SELECT sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row, value_calibrated,
  coalesce(value_calibrated < {LOW} OR value_calibrated > {HIGH}, false) AS anomalous_reading,
  CAST({_instant('timestamp')} + INTERVAL 330 MINUTE AS DATE) AS date
FROM cal"""



def _plain(c: str) -> str:
    """Without ASCII white space at the ends, A-Z lower-cased."""
    space = " || ".join(f"chr({n})" for n in (9, 10, 11, 12, 13, 32))
    return f"translate(trim({c}, {space}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


HARMONISE_READINGS_SQL = f"""WITH split AS (
  SELECT *, list_distinct(string_split({_plain('sensor_id')}, '|')) AS ids, {_plain('reading_type')} AS kind FROM readings),
named AS (
  SELECT CASE WHEN len(ids) = 1 AND regexp_full_match(ids[1], 'sensor_[0-9]+') THEN ids[1] ELSE sensor_id END AS sensor_id,
    timestamp, CASE WHEN kind IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity', 'battery_level')
      THEN kind ELSE reading_type END AS reading_type,
    value, battery_level, source_file, file_row, {_instant('timestamp')} AS ts_utc
  FROM split),
wet AS (
  SELECT sensor_id FROM named WHERE reading_type = 'soil_moisture' AND NOT isnan(value)
  GROUP BY sensor_id HAVING median(value) > 1.5)
SELECT sensor_id, timestamp, reading_type,
  CASE WHEN reading_type = 'soil_moisture' AND sensor_id IN (SELECT sensor_id FROM wet WHERE sensor_id IS NOT NULL)
    THEN value / 100 ELSE value END AS value, battery_level, source_file, file_row, ts_utc
FROM named
QUALIFY row_number() OVER (PARTITION BY sensor_id, reading_type, ts_utc, CASE WHEN ts_utc IS NULL THEN timestamp END
  ORDER BY source_file, file_row) = 1"""


# Job name -> reference SQL, for the jobs that have one.
BY_JOB = {
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "fill_battery_level": FILL_BATTERY_LEVEL_SQL,
    "fill_battery_by_sensor": FILL_BATTERY_BY_SENSOR_SQL,
    "calibrate_readings": CALIBRATE_READINGS_SQL,
    "flag_range_anomaly": FLAG_RANGE_ANOMALY_SQL,
    "zscore_by_type": ZSCORE_BY_TYPE_SQL,
    "clip_outliers": CLIP_OUTLIERS_SQL,
    "flag_zscore_outlier": FLAG_ZSCORE_OUTLIER_SQL,
    "transform_readings": TRANSFORM_READINGS_SQL,
    "daily_series_avg": DAILY_SERIES_AVG_SQL,
    "rolling_7d_avg": ROLLING_7D_AVG_SQL,
    "calendar_rolling_7d": CALENDAR_ROLLING_7D_SQL,
    "fleet_daily_summary": FLEET_DAILY_SUMMARY_SQL,
    "daily_series_stats": DAILY_SERIES_STATS_SQL,
    "hourly_series_means": HOURLY_SERIES_MEANS_SQL,
    "hourly_interpolated": HOURLY_INTERPOLATED_SQL,
    "hourly_gaps": HOURLY_GAPS_SQL,
    "missing_hours_list": MISSING_HOURS_LIST_SQL,
    "outage_intervals": OUTAGE_INTERVALS_SQL,
    "hourly_spine_coverage": HOURLY_SPINE_COVERAGE_SQL,
    "daily_hour_coverage": DAILY_HOUR_COVERAGE_SQL,
    "local_time_fields": LOCAL_TIME_FIELDS_SQL,
    "dedup_by_instant": DEDUP_BY_INSTANT_SQL,
    "type_checks": TYPE_CHECKS_SQL,
    "range_profile": RANGE_PROFILE_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "quality_percentages": QUALITY_PERCENTAGES_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES_SQL,
    "sensor_id_anomalies": SENSOR_ID_ANOMALIES_SQL,
    "unknown_type_report": UNKNOWN_TYPE_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "conflicting_readings": CONFLICTING_READINGS_SQL,
    "late_readings_by_file": LATE_READINGS_BY_FILE_SQL,
    "soil_unit_detection": SOIL_UNIT_DETECTION_SQL,
    "battery_drain_rate": BATTERY_DRAIN_RATE_SQL,
    "temp_humidity_correlation": TEMP_HUMIDITY_CORRELATION_SQL,
    "spike_detection": SPIKE_DETECTION_SQL,
    "stuck_value_runs": STUCK_VALUE_RUNS_SQL,
    "sensor_quality_scorecard": SENSOR_QUALITY_SCORECARD_SQL,
    "top_anomalous_sensors": TOP_ANOMALOUS_SENSORS_SQL,
    "list_landed_parquet": LIST_LANDED_PARQUET_SQL,
    "file_schemas": FILE_SCHEMAS_SQL,
    "schema_gate": SCHEMA_GATE_SQL,
    "unprocessed_files": UNPROCESSED_FILES_SQL,
    "quarantine_files": QUARANTINE_FILES_SQL,
    "ingest_new_files": INGEST_NEW_FILES_SQL,
    "ingest_run_counters": INGEST_RUN_COUNTERS_SQL,
    "file_null_stats": FILE_NULL_STATS_SQL,
    "ledger_state": LEDGER_STATE_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "gateway_file_health": GATEWAY_FILE_HEALTH_SQL,
    "retry_file_changes": RETRY_FILE_CHANGES_SQL,
    "gateway_peer_drift": GATEWAY_PEER_DRIFT_SQL,
    "restate_daily_means": RESTATE_DAILY_MEANS_SQL,
    "latest_humidity_per_temperature": LATEST_HUMIDITY_PER_TEMPERATURE_SQL,
    "overlapping_outages": OVERLAPPING_OUTAGES_SQL,
    "run_file_summary": RUN_FILE_SUMMARY_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "write_partitioned_store": WRITE_PARTITIONED_STORE_SQL,
    "write_by_date_store": WRITE_BY_DATE_STORE_SQL,
    "batch_run": BATCH_RUN_SQL,
    "incremental_daily_rollup": INCREMENTAL_DAILY_ROLLUP_SQL,
    "recover_quarantined_files": RECOVER_QUARANTINED_FILES_SQL,
    "late_file_impact": LATE_FILE_IMPACT_SQL,
    "harmonise_readings": HARMONISE_READINGS_SQL,
    "upsert_corrections": UPSERT_CORRECTIONS_SQL,
}
